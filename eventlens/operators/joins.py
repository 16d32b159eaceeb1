"""Joins the analytics jobs need beyond a plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to these limits are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and their size as text.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; then the join is left to a shuffle.
    """
    n, used = df.limit(max_rows + 1).select(F.struct("*").alias("row")).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json("row")))).first()
    return F.broadcast(df) if n <= max_rows and (used or 0) <= max_bytes else df


def lookup_first(df: DataFrame, dim: DataFrame, left_key: Column, dim_key: Column, order: str,
                 values: dict[str, str], default: dict[str, object]) -> DataFrame:
    """Map-side lookup: for each row, the first matching dimension row by ``order``.

    The dimension is reduced to one row per key first (``min_by``), so the
    join can never add rows; unmatched rows get ``default`` values.
    """
    first = dim.groupBy(dim_key.alias("_key")).agg(
        *[F.min_by(F.col(src), F.col(order)).alias(out) for out, src in values.items()])
    joined = df.join(bounded_broadcast(first), left_key == F.col("_key"), "left").drop("_key")
    for out in values:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(default[out])))
    return joined


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``."""
    return df.join(bounded_broadcast(keys_df.select(*on).distinct()), list(on), "left_semi")


def bag_subtract(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key never occurs in ``right``; duplicates on the left are kept.

    Keys compare null-safely, as whole-row subtraction does.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on]).distinct()
    cond = None
    for c in on:
        part = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, "left_anti")


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """Per key on either side, the sorted lists of both sides' values; a missing side is empty."""
    lft = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    rgt = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    both = lft.join(rgt, key, "full")
    return both.select(
        key,
        F.coalesce(left_out, F.array().cast(lft.schema[left_out].dataType)).alias(left_out),
        F.coalesce(right_out, F.array().cast(rgt.schema[right_out].dataType)).alias(right_out))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: int, upper: int, how: str = "inner") -> DataFrame:
    """Equal key and ``left_ts + lower <= right_ts <= left_ts + upper`` (bounds inclusive)."""
    cond = ((left[key] == right[key]) & (right[right_ts] >= left[left_ts] + lower)
            & (right[right_ts] <= left[left_ts] + upper))
    return left.join(right, cond, how)


def validity_ranges(changes: DataFrame, at: str, order: Sequence[str], value: str,
                    initial: object, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Turn a stream of changes into ranges ``[valid_from, valid_to)`` of the value in force.

    At equal ``at`` the last change in ``order`` wins. Before the first change
    the value is ``initial``; the last range is open-ended (``valid_to`` null).
    """
    from eventlens.operators.ordered import keyed_scan

    latest = changes.groupBy(at).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))
    # Each change is valid until the next one; the scan runs over ranges of
    # change times, so even a long control history never lands in one task.
    nexts = keyed_scan(latest.withColumn("_all", F.lit(0)), ["_all"], [at], at, lead=[at])
    ranges = nexts.select(F.col(at).alias(start), F.col(f"next_{at}").alias(end), value)
    first = latest.agg(F.min(at).alias(end))
    head = first.select(F.lit(None).cast(changes.schema[at].dataType).alias(start), end,
                        F.lit(initial).cast(changes.schema[value].dataType).alias(value))
    return ranges.unionByName(head)


def asof_lookup(df: DataFrame, ts: str, ranges: DataFrame, value: str,
                start: str = "valid_from", end: str = "valid_to", bucket: int = 86400,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach the value whose range ``[start, end)`` holds ``ts``; null bounds are open.

    Ranges are cut into ``bucket``-wide slices of ``ts`` and joined on the slice
    number, an equi-join, so no row is ever compared with all ranges. All times
    before the first bound share one slice, and so do all after the last. Up to
    ``max_rows`` sliced ranges are broadcast, which saves the shuffle.
    """
    lo, hi = ranges.agg(F.min(F.least(start, end)), F.max(F.greatest(start, end))).first()
    if lo is None:
        lo = hi = 0
    outer = lo // bucket - 1, hi // bucket + 1
    first = F.coalesce(F.floor(F.col(start) / bucket), F.lit(outer[0]))
    last = F.coalesce(F.floor((F.col(end) - 1) / bucket), F.lit(outer[1]))
    sliced = ranges.where(F.coalesce(F.col(start) < F.col(end), F.lit(True))).withColumn(
        "_range_slice", F.explode(F.sequence(first, last)))
    on = ((F.col("_slice") == F.col("_range_slice"))
          & (F.col(start).isNull() | (F.col(ts) >= F.col(start))) & (F.col(end).isNull() | (F.col(ts) < F.col(end))))
    tagged = df.withColumn("_slice", F.greatest(F.lit(outer[0]), F.least(F.lit(outer[1]), F.floor(F.col(ts) / bucket))))
    return (tagged.join(bounded_broadcast(sliced, max_rows), on, "left")
            .drop("_slice", "_range_slice", start, end))
