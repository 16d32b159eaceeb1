"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of equal cells; a row belongs to the
next point clockwise of its key's hash. Each shard holds a fixed number of
rows: what overflows a full shard continues clockwise to the next one with
room. Counts therefore differ by at most one row, and a change in the number
of shards moves only the rows near the changed points and the overflow.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import saved

CELLS = 16_384
COPIES_AT_ONCE = 4_096


def ring_owners(spark: SparkSession, shards: int, points: int) -> list[int]:
    """The owner of each ring cell: the shard of the next virtual node clockwise."""
    shard = F.col("id") % shards
    nodes = (spark.range(shards * points)
             .select(shard.alias("shard"), F.xxhash64(shard, F.floor(F.col("id") / shards)).alias("hash"))
             .groupBy(F.pmod("hash", F.lit(CELLS)).alias("cell")).agg(F.min_by("shard", "hash").alias("shard")))
    at = {row.cell: row.shard for row in nodes.collect()}  # at most one row for each cell
    owner, owners = at[min(at)], [0] * CELLS
    for cell in reversed(range(CELLS)):
        owner = owners[cell] = at.get(cell, owner)
    return owners


def fill_ring(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go, as (cell, first rank, end rank, shard, first slot).

    Owners take their own rows first; the overflow then walks clockwise past
    full shards. The input and the result have at most a row for each cell,
    plus one for each time that a shard fills up.
    """
    total = sum(counts.values())
    limit = [total // shards + (s < total % shards) for s in range(shards)]
    held, moves, over = [0] * shards, [], []

    def put(cell: int, rank: int, n: int, shard: int) -> int:
        taken = min(n, limit[shard] - held[shard])
        if taken:
            moves.append((cell, rank, rank + taken, shard, held[shard]))
            held[shard] += taken
        return taken

    for cell in sorted(counts):
        taken = put(cell, 0, counts[cell], owners[cell])
        if taken < counts[cell]:
            over.append((cell, taken, counts[cell] - taken))
    for cell, rank, n in over:
        step = cell
        while n:
            step = (step + 1) % CELLS
            taken = put(cell, rank, n, owners[step])
            rank, n = rank + taken, n - taken
    return moves


def assign_shards(rows: DataFrame, key: str, shards: int = 16, points: int = 64, cell_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by at most one row. ``key`` places a row on the ring; a
    null key has a place of its own. Rows that are equal in all columns are
    counted before any shuffle and dealt out again at the end, and the rows of
    one key are ranked in parts of about ``cell_rows``, so neither a frequent
    key nor a frequent row ends up in one task. Columns named ``shard`` or
    ``slot`` are replaced. An empty input gives no rows.
    """
    spark, given = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    columns = [f"_value{i}" for i in range(len(given))]  # the table's names never meet those used here
    key, rows = columns[given.index(key)], rows.select(*given).toDF(*columns)
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")
    counted = saved(rows.groupBy(*columns).agg(F.count("*").alias("_n")).withColumn("_cell", cell))
    by_cell = {r._cell: r.n for r in counted.groupBy("_cell").agg(F.sum("_n").alias("n")).collect()}  # CELLS at most
    if not by_cell:
        return rows.toDF(*given).select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    moves = fill_ring(by_cell, ring_owners(spark, shards, points), shards)
    names = ("cell", "from", "to", "shard", "slot")
    plan = F.from_json(F.lit(json.dumps([dict(zip(names, m)) for m in moves])),
                       "array<struct<cell:int,from:long,to:long,shard:int,slot:long>>")
    plan = F.broadcast(spark.range(1).select(F.inline(plan).alias("_to_cell", "_from", "_to", "shard", "_slot")))

    # Ranks within a cell: the rank within a part, after all rows of the earlier parts.
    parts = -(-max(by_cell.values()) // cell_rows)
    counted = counted.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (counted.groupBy("_cell", "_part").agg(F.sum("_n").alias("_all"))
              .select("_cell", "_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_cell", "_part").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counted.withColumn("_rank", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              .join(before, ["_cell", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    # Copies come back in two steps, so that no array grows with their number.
    ranked = (ranked.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_AT_ONCE))))
              .withColumn("_copy", F.explode(F.sequence(
                  F.col("_block"), F.least(F.col("_block") + COPIES_AT_ONCE, F.col("_n")) - 1)))
              .withColumn("_rank", F.col("_rank") + F.col("_copy")))
    placed = ranked.join(plan, (F.col("_cell") == F.col("_to_cell")) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to")))
    slot = F.col("_slot") + F.col("_rank") - F.col("_from")
    return placed.select(*columns, "shard", slot).toDF(*given, "shard", "slot")
