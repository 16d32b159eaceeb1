"""Licence notices found by diagonal voting.

Every pair of neighbouring words of a document is joined with the same pair in
the notice templates. A match votes for the diagonal "document position minus
template position". A complete diagonal is an exact copy of the notice;
incomplete neighbouring diagonals (words inserted, changed or left out) are
merged into one span, which counts only if it covers enough of the template
and is not much longer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import lower_ascii


class Notice(NamedTuple):
    """A label and the words that earn it; ``exact`` notices must appear word for word."""

    label: str
    words: str
    exact: bool = True


#: Names that must appear literally.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

#: Longer notices, which may be slightly altered.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", False),
    Notice("gpl-notice", "is licensed under the gnu general public license version", False),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", False),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files to deal in the software without restriction", False),
    Notice("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", False),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", False),
    Notice("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted", False),
    Notice("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation", False),
)

GRAM = 2
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NAMES + NOTICES, id_col: str = "doc_id",
                 text_col: str = "text", min_coverage: float = 0.8, max_shift: int = 3) -> DataFrame:
    """Licence notices in every text.

    Returns ``id_col``, ``n_words`` and ``matches``, an array of (notice, label,
    exact, start, end, coverage) with word positions from 0 and exclusive ends,
    ordered by start. There is one row for each input row: a repeated row gives
    a repeated result, a null or empty text has no words and no matches, and an
    empty table gives no rows. Other columns are left out, whatever their names.
    """
    grams_per_notice = [len(n.words.split()) - GRAM + 1 for n in notices]
    if min(grams_per_notice, default=1) < 1:
        raise ValueError(f"a notice needs at least {GRAM} words")
    # The empty gram, which no text holds, is added after the last word: its row carries the word count.
    rows = [("", -1, 0)]
    for i, notice in enumerate(notices):
        words = notice.words.split()
        rows += [(" ".join(words[p:p + GRAM]), i, p) for p in range(len(words) - GRAM + 1)]
    places = docs.sparkSession.createDataFrame(rows, "t_gram string, notice int, t_pos int")
    places = F.broadcast(places.withColumn("t_hash", F.xxhash64("t_gram")))

    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                        F.array_remove(F.split(lower_ascii(text), _GAPS), "").alias("words"))
    pair = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.get("words", i + 1)))
    grams = words.select("id", "text_key", F.posexplode(F.concat(pair, F.array(F.lit("")))).alias("pos", "gram"))
    votes = (grams.where("gram IS NOT NULL")
             .join(places, (F.xxhash64("gram") == F.col("t_hash")) & (F.col("gram") == F.col("t_gram")))
             .groupBy("id", "text_key", "notice", (F.col("pos") - F.col("t_pos")).alias("diagonal"))
             .agg(F.count("*").alias("n"), F.collect_set("t_pos").alias("voted"),
                  F.min("pos").alias("start"), (F.max("pos") + GRAM).alias("end")))

    kinds = F.array(*[F.struct(F.lit(n.label).alias("label"), F.lit(n.exact).alias("exact"), F.lit(g).alias("grams"))
                      for n, g in zip(notices, grams_per_notice)])
    votes = votes.withColumn("kind", F.get(kinds, F.col("notice")))
    complete = F.size("voted") == F.col("kind.grams")
    votes = votes.where(F.col("notice").eqNullSafe(-1) | complete | ~F.col("kind.exact"))

    # Incomplete diagonals of one notice form a span while they stay close in the text and in their offset. A single
    # pair may be a chance repeat from elsewhere in the notice, as "the software" is, so its offset decides nothing.
    near = Window.partitionBy("id", "text_key", "notice", "whole").orderBy("start", "diagonal")
    before = near.rowsBetween(Window.unboundedPreceding, -1)
    several = F.when(F.col("n") > 1, F.col("diagonal"))
    jump = F.abs(several - F.last(several, ignorenulls=True).over(before)) > max_shift
    apart = (F.col("start") > F.max("end").over(before) + max_shift) | F.coalesce(jump, F.lit(False))
    spans = (votes.withColumn("whole", F.when(F.coalesce(complete, F.lit(True)), F.col("diagonal")))
             .withColumn("first", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("first").over(near))
             .groupBy("id", "text_key", "notice", "whole", "span")
             .agg(F.first("kind").alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("voted")))).alias("covered"), F.max("n").alias("n")))
    coverage = F.col("covered") / F.col("kind.grams")
    short = F.col("end") - F.col("start") <= 1.5 * (F.col("kind.grams") + GRAM)
    found = F.when((F.col("notice") >= 0) & (coverage >= min_coverage) & short,
                   F.struct("start", "end", "notice", F.col("kind.label").alias("label"),
                            F.col("kind.exact").alias("exact"), coverage.alias("coverage")))
    counted = F.col("notice") == -1
    per_text = (spans.groupBy("id", "text_key")
                .agg(F.max(F.when(counted, F.col("start"))).alias("n_words"),
                     F.max(F.when(counted, F.col("n"))).alias("copies"),
                     F.array_sort(F.collect_list(found)).alias("matches")))
    return (per_text.select("id", F.col("n_words").cast("long").alias("n_words"), "matches",
                            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(F.col("id").alias(id_col), "n_words", "matches"))
