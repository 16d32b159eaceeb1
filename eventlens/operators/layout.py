"""Partition layout and reuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_dir


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """``n`` partitions: a balancing shuffle, or merging neighbours without one."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_by(df: DataFrame, n: int, keys: Sequence[str] | None = None,
                 rule: Column | None = None) -> DataFrame:
    """Place rows by key hash, or by a rule giving each row its partition number."""
    if rule is not None:
        return df.repartitionById(n, rule)
    return df.repartition(n, *(keys or []))


def partition_profile(df: DataFrame, name: str = "partition") -> DataFrame:
    """Tag each row with the partition it is in."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame) -> DataFrame:
    """Row count per partition: a cheap check for skew."""
    return partition_profile(df).groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                durable: bool = False) -> DataFrame:
    """Reuse a table across several reports.

    ``durable=False`` caches it on the executors; ``durable=True`` writes it to
    the shared checkpoint folder and cuts the lineage, so a lost executor
    re-reads it instead of recomputing it.
    """
    if durable:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(level)


#: Rows that ``spread`` gives to one task.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Bring equal ``keys`` together in as many partitions as keep a task at about ``rows`` rows, however large the table.

    Aggregations and joins on the keys then need no further exchange, and their
    memory in one task stays the same as the table grows.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, df.count() // (rows or TASK_ROWS) + 1), *keys)
