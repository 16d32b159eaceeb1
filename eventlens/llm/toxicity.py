"""Toxic texts by class-conditional Kneser-Ney models of words.

A word counts once for every labelled text that holds it, so a text that
repeats itself says no more than another. The models of toxic and of ordinary
texts discount their own counts and give what is left to the words' shared
counts over both classes: a rare word leans on them, and one that only
unlabelled texts hold speaks for neither class. A text is judged by the mean
log-likelihood ratio of its words, and by its strongest toxic words, which a
long text would dilute. Logistic regression turns both into a probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import fit_logistic, labelled, saved
from eventlens.operators.joins import bounded_broadcast

DISCOUNT = 0.75
#: A word enters the models once so many labelled texts hold it.
LEAST_TEXTS = 2
#: About this many labelled texts calibrate the score.
CALIBRATION_ROWS = 20_000
#: Labelled texts are counted in so many parts; those that calibrate are measured by models of the other parts.
PARTS = 3
#: Neutral words added to every text, so that a few words alone say little.
NEUTRAL = 20
#: How much more the strongest word counts than the next ones.
SHARPNESS = 3.0


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and of characters beyond ASCII."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-`{-\x7F]+"), lambda word: word != "")


def word_ratios(known: DataFrame, text_col: str) -> DataFrame:
    """For every word of the labelled texts, by its hash ``word``: ``ratios``, the log-likelihood ratios of toxic to ordinary texts.

    The first ratios leave out one ``part`` of the texts each; the last one is of all texts.
    """
    held = known.select("part", "label", F.explode(F.array_distinct(words_of(F.col(text_col)))).alias("word"))
    counts = saved(held.groupBy(F.xxhash64("word").alias("word")).agg(
        *[F.count_if((F.col("part") == p) & (F.col("label") == c)).alias(f"n{c}_{p}") for p in range(PARTS) for c in (0, 1)])
        .where(" + ".join(f"n{c}_{p}" for p in range(PARTS) for c in (0, 1)) + f" >= {LEAST_TEXTS}"))

    def of(label: int, left_out: int) -> Column:
        return sum((F.col(f"n{label}_{p}") for p in range(PARTS) if p != left_out), F.lit(0))

    views = range(PARTS + 1)
    sums = counts.agg(*[f(of(c, v)).alias(f"{name}{c}_{v}") for v in views for c in (0, 1)
                        for name, f in (("all", F.sum), ("kinds", lambda n: F.count_if(n > 0)))]).first()

    def ratio(view: int) -> Column:
        total = sum(sums[f"all{c}_{view}"] or 0 for c in (0, 1))
        shared = (of(0, view) + of(1, view)) / F.lit(float(max(total, 1)))
        likelihood = [(F.greatest(of(c, view) - DISCOUNT, F.lit(0.0)) + DISCOUNT * sums[f"kinds{c}_{view}"] * shared)
                      / F.lit(float(max(sums[f"all{c}_{view}"] or 0, 1))) for c in (0, 1)]
        return F.when((likelihood[0] > 0) & (likelihood[1] > 0), F.log(likelihood[1] / likelihood[0])).otherwise(0.0)

    return counts.select("word", F.array(*map(ratio, views)).alias("ratios"))


def measure(rows: DataFrame, ratios: DataFrame, text_col: str, view: Column, keep: list[str]) -> DataFrame:
    """One row for every text, with the columns ``keep``: its ``mean`` ratio, and how ``strong`` its most toxic words are."""
    # Texts are numbered before their words become rows.
    texts = rows.select(*keep, view.alias("_view"), F.monotonically_increasing_id().alias("_text"), F.col(text_col).alias("_words"))
    words = texts.withColumn("_word", F.explode_outer(words_of(F.col("_words"))))
    known = ratios.select(F.col("word").alias("_hash"), F.col("ratios").alias("_ratios"))
    ratio = F.coalesce(F.get("_ratios", "_view"), F.lit(0.0))
    return words.join(known, F.xxhash64("_word") == F.col("_hash"), "left").groupBy("_text", *keep).agg(
        (F.sum(ratio) / (F.count("_word") + NEUTRAL)).alias("mean"),
        (F.log1p(F.sum(F.expm1(SHARPNESS * F.greatest(ratio, F.lit(0.0))))) / SHARPNESS).alias("strong")).drop("_text")


def score_toxicity(docs: DataFrame, labels: DataFrame, training: str | Column = "true", id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id_col`` and ``score``, the probability that a text is toxic, for every row of ``docs``.

    The models count all labelled rows for which the condition ``training``
    holds. Only the text of a row enters its score. Null and empty texts get
    the score of a neutral text; repeated rows are scored each; other columns
    are ignored, whatever their names. Without labels of both classes, all
    texts get the share of toxic labels, or 0; an empty table gives no rows.
    """
    known = labelled(docs.where(training).select(id_col, text_col), labels, id_col, label_col)
    known = known.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(PARTS)).cast("int"))
    toxic, count = known.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not toxic or toxic == count:
        return docs.select(id_col, F.lit(toxic / count if count else 0.0).alias("score"))
    ratios = bounded_broadcast(word_ratios(known, text_col))

    chosen = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(count)) < CALIBRATION_ROWS
    sample = measure(known.where(chosen), ratios, text_col, F.col("part"), ["label"]).toPandas()
    if sample["label"].nunique() < 2:
        return docs.select(id_col, F.lit(toxic / count).alias("score"))
    mean, strong, constant = fit_logistic(sample[["mean", "strong"]].to_numpy(), sample["label"].to_numpy()).tolist()
    scored = measure(docs, ratios, text_col, F.lit(PARTS), [id_col])
    return scored.select(id_col, (1 / (1 + F.exp(-(mean * F.col("mean") + strong * F.col("strong") + constant)))).alias("score"))
