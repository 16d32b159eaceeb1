"""Aggregations beyond a plain ``groupBy().agg()``.

All of them aggregate partially before any shuffle, so a hot key costs one
row per task and key on the wire, not one row per input row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import percent_half_even


def sliding_window_sums(df: DataFrame, keys: Sequence[str], ts: str | Column, size: int, slide: int,
                        measures: dict[str, Column], first_start: Column | None = None,
                        start: str = "window_start", end: str | None = "window_end",
                        expand_limit: int = 16) -> DataFrame:
    """Sums of ``measures`` per key in windows ``[s, s + size)``, ``s`` a multiple of ``slide``.

    Rows are first summed per pane of ``gcd(size, slide)`` seconds. ``ts`` is
    epoch seconds; ``first_start`` optionally gives, per row, the earliest
    window start the row may count toward (later windows only). Only windows
    with a non-zero measure are returned; bounds come out as timestamps.

    A pane belongs to a run of consecutive windows. With few windows per pane
    (at most ``expand_limit``) the pane totals are copied into each window.
    With many, each pane instead adds its totals at its first window start
    and removes them after its last; a running sum per key (over key ranges,
    so hot keys are split) gives the totals of every run of identical
    windows, which is then expanded once. The work is proportional to the
    output rather than to panes times windows per pane.
    """
    from eventlens.operators.ordered import keyed_scan

    ts_col = F.col(ts) if isinstance(ts, str) else ts
    pane = math.gcd(size, slide)
    group = [*keys, (ts_col - F.pmod(ts_col, F.lit(pane))).alias("_pane")]
    if first_start is not None:
        group.append(first_start.alias("_first"))
    panes = df.groupBy(*group).agg(*[F.sum(m).alias(n) for n, m in measures.items()],
                                    F.count(F.lit(1)).alias("_rows"))
    p = F.col("_pane")
    lo = F.ceil((p - size + pane) / slide).cast("long") * slide
    if first_start is not None:
        lo = F.greatest(lo, F.ceil(F.col("_first") / slide).cast("long") * slide)
    hi = F.floor(p / slide).cast("long") * slide
    live = panes.where(lo <= hi)

    if size // slide <= expand_limit:
        windows = live.select(
            *keys, F.explode(F.sequence(lo, hi, F.lit(slide).cast("long"))).alias("_start"), *measures.keys())
        out = windows.groupBy(*keys, "_start").agg(*[F.sum(n).alias(n) for n in measures])
    else:
        counted = [*measures, "_rows"]

        def edge(at: Column, sign: int) -> Column:
            return F.struct(at.alias("_pos"), *[(F.col(n) * sign).alias(n) for n in counted])
        deltas = live.select(*keys, F.explode(F.array(edge(lo, 1), edge(hi + slide, -1))).alias("_d")).select(
            *keys, "_d.*")
        per_pos = deltas.groupBy(*keys, "_pos").agg(*[F.sum(n).alias(f"_d_{n}") for n in counted])
        runs = keyed_scan(per_pos, list(keys), ["_pos"], "_pos", sums={n: f"_d_{n}" for n in counted},
                          lead=["_pos"], lead_prefix="_next")
        out = runs.where((F.col("_rows") != 0) & F.col("_next_pos").isNotNull()).select(
            *keys, F.explode(F.sequence(F.col("_pos"), F.col("_next_pos") - slide, F.lit(slide).cast("long")))
            .alias("_start"), *[F.col(n) for n in measures])
    cols = [*keys, F.timestamp_seconds("_start").alias(start)]
    if end:
        cols.append(F.timestamp_seconds(F.col("_start") + size).alias(end))
    return out.select(*cols, *[F.col(n).cast("long").alias(n) for n in measures])


def two_level_agg(df: DataFrame, keys: Sequence[str], bucket: Column, value: str,
                  zero: int, bucket_count: str = "bucket_count", total: str = "total") -> DataFrame:
    """Per key: the larger of ``zero`` and the maximum of each bucket, summed over buckets."""
    per_bucket = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.greatest(F.lit(zero), F.max(value)).alias("_m"))
    return per_bucket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(bucket_count), F.sum("_m").cast("long").alias(total))


def fold_all(df: DataFrame, bucket: Column, value: str, zero: int) -> DataFrame:
    """Global fold: the zero enters once per bucket (via ``max``) and once more when merging."""
    per_bucket = df.groupBy(bucket.alias("_bucket")).agg(F.greatest(F.lit(zero), F.max(value)).alias("_m"))
    return per_bucket.agg(F.count(F.lit(1)).alias("bucket_count"),
                          (F.lit(zero) + F.coalesce(F.sum("_m"), F.lit(0))).cast("long").alias("folded"))


def salted_agg(df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], sums: dict[str, Column],
               salts: int = 16) -> DataFrame:
    """Sums per key, spread over ``salts`` sub-groups first so no key lands on one task."""
    salt = F.pmod(F.xxhash64(*salt_by), F.lit(salts))
    partial = df.groupBy(*keys, salt.alias("_salt")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return partial.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums])


def count_map(df: DataFrame, keys: Sequence[str], value: str, counts: str = "counts",
              total: str = "total") -> DataFrame:
    """Per key, a map from each value to its row count, and the sum of those counts."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(value), F.col("_n")))).alias(counts),
        F.sum("_n").alias(total))


def merge_counts(m1: Column, m2: Column) -> Column:
    """Union of two count maps, adding the counts of shared keys."""
    return F.map_zip_with(m1, m2, lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def bitmap_distinct(df: DataFrame, keys: Sequence[str], slot: Column, out: str) -> DataFrame:
    """Number of distinct non-negative ``slot`` values per key, counted with bitmaps.

    Each key holds one 32,768-bit bitmap per occupied block of slots, so the
    state is bounded by the slot range, not by the number of rows.
    """
    pos = slot + 1
    blocks = df.groupBy(*keys, F.bitmap_bucket_number(pos).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(pos)).alias("_bits"))
    return blocks.groupBy(*keys).agg(F.sum(F.bitmap_count("_bits")).cast("long").alias(out))


def share_summary(counts: DataFrame, keys: Sequence[str], label: str, count: str, top: int = 2,
                  other: str = "other", sep: str = ",", out: str = "remark") -> DataFrame:
    """Text such as ``A:21.20%,B:13.20%,other:65.60%`` per key from label counts.

    ``counts`` holds one row per key and label. The ``top`` labels by count
    (ties by label) are listed with their share of the key's total; the rest
    is summed into ``other`` when there are more than ``top`` labels. Shares
    are exact ratios rounded half to even.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(label))
    best = (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_r", label, count))).alias("_best")))
    stats = counts.groupBy(*keys).agg(F.sum(count).alias("_total"), F.count(F.lit(1)).alias("_labels"))
    joined = best.join(stats, list(keys))
    total = F.col("_total")
    shown = F.transform("_best", lambda x: F.concat(x[label], F.lit(":"), percent_half_even(x[count], total)))
    rest = total - F.aggregate("_best", F.lit(0).cast("long"), lambda acc, x: acc + x[count])
    text = F.when(F.col("_labels") > top,
                  F.concat(F.array_join(shown, sep), F.lit(sep + other + ":"), percent_half_even(rest, total))
                  ).otherwise(F.array_join(shown, sep))
    return joined.select(*keys, text.alias(out))
