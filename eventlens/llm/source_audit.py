"""How far the sources of a language differ in their words.

Every source gives every common term a smoothed share of its words. Two sources
are compared term by term, which depends only on how often each of them has the
term. So the terms of a language are cut into blocks of similar frequency, and
each block becomes a matrix with a row for each term and an indicator column
for each source and count level. Its product with its own transpose holds, for
all pairs of sources at once, how many terms have which pair of levels; every
pair of levels is then priced once. All numbers stay exact integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import saved
from eventlens.operators.joins import bounded_broadcast

#: Terms in a matrix, sources in a matrix, and columns in one product.
BLOCK_TERMS = 512
BLOCK_SOURCES = 64
TILE = 2048
#: Shares are in billionths.
UNIT = 1_000_000_000
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000

#: Lower-cases A-Z, keeps a-z and every byte of a non-ASCII character, and turns the rest into spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def count_terms(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """How often each source of a language has each term (``n``), in how many of its rows (``docs``).

    Tasks pass on partial counts. A row with an empty term stands for every
    source, also for one without terms.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = defaultdict(Counter), defaultdict(Counter)

        def partial() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms = list(found)
                seen = rows[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                     pa.array([seen[t] for t in terms], pa.int64())], names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, value in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                words = value.as_py().translate(LETTERS).split()
                counts[lang, source][b""] += 0
                counts[lang, source].update(words)
                rows[lang, source].update(set(words))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from partial()
                counts.clear()
                rows.clear()
        yield from partial()

    return (docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"),
                        text(text_col).cast("binary").alias("text"))
            .mapInArrow(step, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, words: Column, terms: Column) -> Column:
    """One more than a term's smoothed share of a source's words, in billionths, rounded down."""
    return F.lit(1).cast("long") + F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(UNIT),
                                                   (words + 2 * terms).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    """How much two shares of one term differ: their squared difference over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_differences(p: np.ndarray, term: np.ndarray, owner: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The summed differences of all pairs of sources over a block of terms.

    ``p`` holds the shares of the terms that a source has, ``term`` and
    ``owner`` the row and the source of each; ``least`` is each source's share
    of a term that it lacks.
    """
    sources = np.arange(len(least))
    levels, column = np.unique(np.concatenate([sources, owner]) << 32 | np.concatenate([least, p]), return_inverse=True)
    lacking, column = column[:len(least)], column[len(least):]
    rows = int(term.max()) + 1 if len(term) else 0
    matrix = np.zeros((rows, len(levels)), np.float32)
    matrix[:, lacking] = 1
    matrix[term, lacking[owner]] = 0
    matrix[term, column] = 1
    price, source = levels & 0xFFFFFFFF, levels >> 32
    total = np.zeros((len(least), len(least)), np.int64)
    for i in range(0, len(levels), TILE):
        for j in range(i, len(levels), TILE):
            # Counts of up to BLOCK_TERMS terms are exact in this type.
            joint = matrix[:, i:i + TILE].T @ matrix[:, j:j + TILE]
            a, b = np.nonzero(joint)
            a_price, b_price = price[i + a], price[j + b]
            value = (a_price - b_price) ** 2 // (a_price + b_price) * joint[a, b].astype(np.int64)
            part = np.zeros_like(total)
            np.add.at(part, (source[i + a], source[j + b]), value)
            total += part if i == j else part + part.T
    return total


def _pair_sums(key: tuple, block: pa.Table) -> pa.Table:
    """The sums of one block, for the sources of its one set or between those of its two sets."""
    block = block.combine_chunks()
    names = block["source"].dictionary_encode().combine_chunks()
    owner, sources = names.indices.to_numpy().astype(np.int64), names.dictionary
    has, p = block["term"].is_valid().to_numpy(), block["p"].to_numpy()
    least, side = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    least[owner[~has]], side[owner] = p[~has], block["side"].to_numpy()
    terms = block["term"].filter(block["term"].is_valid()).dictionary_encode().combine_chunks()
    total = joint_differences(p[has], terms.indices.to_numpy().astype(np.int64), owner[has], least)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool) & ((side[:, None] != side) | (side.max(initial=0) == 0)))
    return pa.table({"lang": pa.repeat(key[0], len(a)), "source": sources.take(a), "item": sources.take(b),
                     "value": pa.array(total[a, b])})


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  least_docs: int = 10, top: int = 10) -> DataFrame:
    """What sets the sources of a language apart: ``lang, source, part, item, value, rank``.

    Rows of the part ``pair`` compare a source with every other one of its
    language, the most different first. Rows of the part ``term`` are the
    ``top`` terms that a source uses more than its language does. Only terms in
    at least ``least_docs`` rows of a language count. Null texts, languages and
    sources are taken as empty ones, repeated rows count each time, and other
    columns are ignored; a table without rows gives no rows.
    """
    per_term = Window.partitionBy("lang", "term")
    counts = saved(count_terms(docs, lang_col, source_col, text_col).select(
        "lang", "source", "term", "n", F.sum("docs").over(per_term).alias("docs"), F.sum("n").over(per_term).alias("all_n"),
        (F.row_number().over(per_term.orderBy("source")) == 1).alias("once")).where(f"term = '' OR docs >= {least_docs}"))

    # One row for each source.
    by_lang = Window.partitionBy("lang")
    sources = saved(counts.groupBy("lang", "source").agg(
        F.sum("n").alias("words"), F.count_if((F.col("term") != "") & F.col("once")).alias("terms")).select(
        "lang", "source", "words", F.sum("words").over(by_lang).alias("all_words"), F.sum("terms").over(by_lang).alias("terms"),
        F.floor((F.row_number().over(by_lang.orderBy("source")) - 1) / BLOCK_SOURCES).alias("set"),
        F.floor((F.count(F.lit(1)).over(by_lang) - 1) / BLOCK_SOURCES).alias("last_set")))

    kept = counts.where("term != ''").join(bounded_broadcast(sources), ["lang", "source"]).select(
        "lang", "source", "term", "once", "set", "last_set", share(F.col("n"), F.col("words"), F.col("terms")).alias("p"),
        share(F.col("all_n"), F.col("all_words"), F.col("terms")).alias("q"), F.floor(F.log2("all_n")).alias("size"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = kept.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         difference(F.col("p"), F.col("q")).alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # Terms of one size class are dealt to so many blocks; every language has one block without terms too.
    classes = kept.where("once").groupBy("lang", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).alias("blocks"))
    dealt = kept.join(classes, ["lang", "size"]).select(
        "lang", "size", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p", "set", "last_set")
    blocks = classes.select("lang", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.union(sources.select("lang", F.lit(-1).cast("long"), F.lit(0).cast("long")).distinct())
    lacking = blocks.join(sources, "lang").select(
        "lang", "size", "block", "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("words"), F.col("terms"))).otherwise(1).alias("p"), "set", "last_set")
    # A set of sources meets every set of its language, itself included.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_set"))).alias("other")
    met = dealt.union(lacking).select("*", other).select(
        "lang", "size", "block", F.least("set", "other").alias("left"), F.greatest("set", "other").alias("right"),
        "source", "term", "p", (F.col("set") > F.col("other")).cast("int").alias("side"))
    pairs = (met.groupBy("lang", "size", "block", "left", "right")
             .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked.union(telling)
