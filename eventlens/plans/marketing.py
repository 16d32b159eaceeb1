"""App-marketing event counts per channel and behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import load


def market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "market_events")


def channel_counts(events: DataFrame) -> DataFrame:
    """Events per channel and behaviour, a null channel counted as its own group."""
    return events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("event_count"))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running counts of marketing events per channel and behaviour."""
    return channel_counts(market_events(spark, data_dir))


def channel_documents(events: DataFrame, sep: str = "-") -> DataFrame:
    """Count documents keyed ``channel-behavior``; events without a channel are skipped."""
    counts = channel_counts(events.where(F.col("channel").isNotNull()))
    return counts.select(F.concat_ws(sep, "channel", "behavior").alias("doc_id"), "channel", "behavior",
                         "event_count")


def channel_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document store's content: one count document per channel and behaviour."""
    return channel_documents(market_events(spark, data_dir))


def per_batch_counts(events: DataFrame, batch_millis: int = 3000) -> DataFrame:
    """Counts per behaviour within each micro-batch of ``batch_millis`` of event time, no carried state."""
    start = F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(batch_millis)))
    return events.groupBy(start.alias("batch_start"), "behavior").agg(F.count(F.lit(1)).alias("event_count"))


def market_counts_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing event counts per behaviour and three-second interval of event time."""
    return per_batch_counts(market_events(spark, data_dir))


# --- Expected results as DuckDB SQL ------------------------------------------

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS event_count FROM market_events GROUP BY 1, 2
"""

CHANNEL_COUNTS_UPSERT_SQL = """
SELECT channel || '-' || behavior AS doc_id, channel, behavior, count(*) AS event_count
FROM market_events WHERE channel IS NOT NULL GROUP BY 2, 3
"""

MARKET_COUNTS_PER_INTERVAL_SQL = """
SELECT make_timestamp((ts - ts % 3000) * 1000) AS batch_start, behavior, count(*) AS event_count
FROM market_events GROUP BY 1, 2
"""
