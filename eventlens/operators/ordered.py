"""Order-dependent operators: rankings, top-k, and scans over a total order.

A window without ``partitionBy`` runs in a single task, and a window
partitioned by a hot key runs that key in a single task. The global scans here
avoid both: rows are cut into balanced ranges of the order key (bounds from
``approxQuantile``), each range is scanned by its own task, and a small table
of per-range totals - one row per range - supplies the offset every range
starts from. That table is bounded by the number of ranges, so broadcasting
it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.layout import partition_by

OrderSpec = Sequence[str | Column]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a single top-k, not a full sort."""
    best = df.orderBy(*_cols(order)).limit(k)
    if rank_col is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec, k: int,
                    ties: bool = False, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows per group; with ``ties``, rows tied at rank k are kept too.

    The filter on the ranking function is planned as ``WindowGroupLimit``,
    which keeps only k rows per group in every task before the shuffle, so a
    hot group never sends more than k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def range_bucket(x: Column, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``x``: the number of ``bounds`` at or below it.

    Built as a balanced tree of comparisons so it compiles to straight code.
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(bounds[mid - 1]), tree(lo, mid - 1)).otherwise(tree(mid, hi))
    return tree(0, len(bounds))


def quantile_bounds(df: DataFrame, col: str, ranges: int | None = None,
                    rel_error: float = 0.001) -> list[float]:
    """Distinct cut points that split ``col`` into about ``ranges`` equal parts.

    Returns at most ``ranges - 1`` numbers, so the driver receives a bounded list.
    ``rel_error`` is lowered where it would blur that many ranges.
    """
    spark = df.sparkSession
    if ranges is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
        ranges = int(setting) if setting.isdigit() else 200
    n = ranges
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    cuts = df.approxQuantile(col, probs, min(rel_error, 0.5 / n))
    return sorted({float(c) for c in cuts if c is not None and c == c})


def global_scan(df: DataFrame, order: OrderSpec, bucket_by: str, position: str | None = "pos",
                sums: dict[str, str] | None = None, ranges: int | None = None) -> DataFrame:
    """Row number and running sums over one total order, without a single-task window.

    ``order`` must be a total order whose first column is the numeric
    ``bucket_by``; rows equal in all order columns may be numbered either way.
    ``sums`` maps an output name to the column summed from the first row up to
    and including the current one.
    """
    sums = sums or {}
    bounds = quantile_bounds(df.where(F.col(bucket_by).isNotNull()), bucket_by, ranges)
    tagged = df.withColumn("_range", range_bucket(F.col(bucket_by), bounds))
    w = (Window.partitionBy("_range").orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged
    if position:
        local = local.withColumn("_local_pos", F.row_number().over(Window.partitionBy("_range")
                                                                   .orderBy(*_cols(order))))
    for name, col in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(col).over(w))

    totals = tagged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the totals of every earlier range.
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    out = local.join(F.broadcast(offsets), "_range")
    if position:
        out = out.withColumn(position, F.col("_local_pos") + F.col("_rows_before"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.col(f"_off_{name}"))
    drop = ["_range", "_local_pos", "_rows_before"] + [f"_local_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*drop)


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str = "prior_max",
              ranges: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    ``order_col`` must be integral (for example epoch microseconds). Null for
    rows with no earlier row. Equal order values stay in one range, so the
    strict comparison is exact.
    """
    bounds = quantile_bounds(df, order_col, ranges)
    tagged = df.withColumn("_range", range_bucket(F.col(order_col), bounds))
    w = (Window.partitionBy("_range").orderBy(F.col(order_col))
         .rangeBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local_max", F.max(value_col).over(w))
    maxima = tagged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the maximum over every earlier range.
    carry = maxima.select("_range", F.max("_range_max").over(before).alias("_carry"))
    return (local.join(F.broadcast(carry), "_range")
            .withColumn(out, F.greatest("_local_max", "_carry"))
            .drop("_range", "_local_max", "_carry"))


class KeyedRanges:
    """Per-key ordered scans that split hot keys over many tasks.

    Each key's rows, in ``order``, are cut into ranges: the range of a row is
    found from quantile bounds of ``hash(key) + by / 2**31`` (``by`` is the
    numeric first order column in epoch seconds, or microseconds scaled by
    2**51; the hash has 20 bits), which grows with ``by`` inside every key,
    so a key's ranges follow its order and a key holding a third of all rows
    is spread over about a third of the ranges. Rows equal in ``by`` share
    a range. Window functions then run per key and range, and a summary
    table with one row per key and range carries counts, sums, maxima and
    neighbouring rows across range boundaries.

    ``filled`` tells that no row lacks ``by``. Then only keys whose hash
    equals that of a bound can have several ranges, so the summary leaves out
    nearly all keys.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str], by: str,
                 ranges: int | None = None, unit: str = "seconds", filled: bool = False):
        self.keys, self.order, self.filled = list(keys), list(order), filled
        # Epoch seconds stay below 2**31 and epoch microseconds below 2**51 until
        # 2038 and 2041, so the scaled order value lies in [0, 1) and a double
        # still resolves about half a second of it next to a 20-bit hash.
        scale = float(1 << (31 if unit == "seconds" else 51))
        key_hash, part = F.pmod(F.xxhash64(*self.keys), F.lit(1 << 20)), F.col(by).cast("double") / scale
        if filled:
            # Times beyond those years stay at the ends of their key's ranges.
            part = F.least(F.greatest(part, F.lit(0.0)), F.lit(1 - 2.0 ** -31))
        spot = key_hash.cast("double") + part
        probe = df.select(spot.alias("_spot")).where(F.col("_spot").isNotNull())
        bounds = quantile_bounds(probe, "_spot", ranges, rel_error=0.005)
        self.df = df.withColumn("_range", range_bucket(spot, bounds) if bounds else F.lit(0))
        self._cut = F.lit(True)
        if filled:
            self._cut = key_hash.isin(sorted({int(b) for b in bounds}))
            # As many tasks as ranges, each with about as many rows to sort as a range has.
            self.df = partition_by(self.df, len(bounds) + 1, [*self.keys, "_range"])
        self._local = Window.partitionBy(*self.keys, "_range").orderBy(*_cols(self.order))
        self._across = Window.partitionBy(*self.keys).orderBy("_range")

    def scan(self, df: DataFrame | None = None, seq: str | None = None, sums: dict[str, str] | None = None,
             maxima: dict[str, Column] | None = None, lag: Sequence[str] = (), lead: Sequence[str] = (),
             lag_prefix: str = "prev_", lead_prefix: str = "next_", repeats: bool = True) -> DataFrame:
        """Add, per key in order: ``seq`` (1, 2, ...), running ``sums``, running ``maxima``
        (of any orderable expression), and the previous (``lag``) or next (``lead``) row's values.

        ``df`` defaults to the ranged input; a later scan may pass an earlier
        scan's output, which still carries the ``_range`` column. Without
        ``repeats``, rows of a key that are equal in ``order`` count once; they
        are neighbours in the scan, so this takes no exchange of its own.
        """
        def once(rows: DataFrame) -> DataFrame:
            if repeats:
                return rows
            same = reduce(and_, [F.lag(c).over(self._local).eqNullSafe(F.col(c)) for c in self.order])
            return rows.withColumn("_same", same).where("NOT _same").drop("_same")

        rows = self.df if df is None else df
        if self.filled:
            rows = rows.where(reduce(and_, [F.col(k).isNotNull() for k in self.keys]))
        base = once(rows.where(self._cut))
        sums, maxima = sums or {}, maxima or {}
        frame = self._local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = once(rows).withColumn("_lrn", F.row_number().over(self._local))
        for name, col in sums.items():
            local = local.withColumn(f"_ls_{name}", F.sum(col).over(frame))
        for name, expr in maxima.items():
            local = local.withColumn(f"_lm_{name}", F.max(expr).over(frame))
        for c in lag:
            local = local.withColumn(f"_lag_{c}", F.lag(c).over(self._local))
        for c in lead:
            local = local.withColumn(f"_lead_{c}", F.lead(c).over(self._local))

        aggs = [F.count(F.lit(1)).alias("_n")]
        aggs += [F.sum(col).alias(f"_ts_{name}") for name, col in sums.items()]
        aggs += [F.max(expr).alias(f"_tm_{name}") for name, expr in maxima.items()]
        order_struct = F.struct(*self.order)
        if lag:
            aggs.append(F.max_by(F.struct(*lag), order_struct).alias("_last"))
        if lead:
            aggs.append(F.min_by(F.struct(*lead), order_struct).alias("_first"))
        summary = base.groupBy(*self.keys, "_range").agg(*aggs)
        before = self._across.rowsBetween(Window.unboundedPreceding, -1)
        carry = [*self.keys, "_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before")]
        carry += [F.coalesce(F.sum(f"_ts_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums]
        carry += [F.max(f"_tm_{n}").over(before).alias(f"_offm_{n}") for n in maxima]
        if lag:
            carry.append(F.lag("_last").over(self._across).alias("_prev_last"))
        if lead:
            carry.append(F.lead("_first").over(self._across).alias("_next_first"))
        # One row per key and range: small next to the rows it annotates. Keys without one have a single range.
        out = local.join(summary.select(*carry), [*self.keys, "_range"], "left" if self.filled else "inner")
        if seq:
            out = out.withColumn(seq, (F.col("_lrn") + F.coalesce("_rows_before", F.lit(0))).cast("long"))
        for name in sums:
            out = out.withColumn(name, F.col(f"_ls_{name}") + F.coalesce(f"_off_{name}", F.lit(0)))
        for name in maxima:
            out = out.withColumn(name, F.greatest(f"_lm_{name}", f"_offm_{name}"))
        for c in lag:
            out = out.withColumn(f"{lag_prefix}{c}", F.when(F.col("_lrn") == 1, F.col(f"_prev_last.{c}"))
                                 .otherwise(F.col(f"_lag_{c}")))
        for c in lead:
            out = out.withColumn(f"{lead_prefix}{c}", F.when(F.col("_lrn") == F.col("_n"), F.col(f"_next_first.{c}"))
                                 .otherwise(F.col(f"_lead_{c}")))
        helpers = ["_lrn", "_n", "_rows_before", "_prev_last", "_next_first"]
        helpers += [f"_{p}_{n}" for n in sums for p in ("ls", "off")]
        helpers += [f"_{p}_{n}" for n in maxima for p in ("lm", "offm")]
        helpers += [f"_lag_{c}" for c in lag] + [f"_lead_{c}" for c in lead]
        return out.drop(*[h for h in helpers if h in out.columns])

    def done(self, df: DataFrame) -> DataFrame:
        """Drop the range column once a caller no longer needs it."""
        return df.drop("_range")


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], by: str,
               ranges: int | None = None, unit: str = "seconds", filled: bool = False, **kwargs) -> DataFrame:
    """One ``KeyedRanges.scan`` with the range column dropped afterwards."""
    kr = KeyedRanges(df, keys, order, by, ranges, unit, filled)
    return kr.done(kr.scan(**kwargs))


def moving_sums(df: DataFrame, keys: Sequence[str], seq: str, running: dict[str, str], rows: int) -> DataFrame:
    """Sums over each row and the ``rows - 1`` rows before it, from running sums.

    ``running`` maps an output name to a running-sum column; the window sum is
    the running sum minus the running sum ``rows`` places earlier, found by an
    equi-join on (key, seq), which spreads a hot key over all tasks.
    """
    earlier = df.select(*keys, (F.col(seq) + rows).alias(seq),
                        *[F.col(col).alias(f"_early_{name}") for name, col in running.items()])
    out = df.join(earlier, [*keys, seq], "left")
    for name, col in running.items():
        out = out.withColumn(name, F.col(col) - F.coalesce(F.col(f"_early_{name}"), F.lit(0)))
    return out.drop(*[f"_early_{n}" for n in running])
