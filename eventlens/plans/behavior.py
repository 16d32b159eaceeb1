"""Shopper-behaviour analytics: page views and visitors per hour, hot items in
sliding windows, value profiles, viewer and buyer sets, sampling and a
date-partitioned archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_seconds, utc_date
from eventlens.operators.aggregates import bitmap_distinct, count_map, salted_agg, sliding_window_sums
from eventlens.operators.joins import bag_subtract
from eventlens.operators.ordered import global_scan, prior_max, top_k_per_group
from eventlens.session import job_dir
from eventlens.sources.tables import load

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts", "recv_ts"]
HOUR = 3600


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "user_behavior")


def views(events: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``; case or spacing variants are not views."""
    return events.where(F.col("behavior") == "pv")


def hour_start(ts: str = "ts") -> Column:
    return floor_seconds(F.col(ts), HOUR)


def hourly_views(events: DataFrame) -> DataFrame:
    per_hour = views(events).groupBy(hour_start().alias("_h")).agg(F.count(F.lit(1)).alias("pv_count"))
    return per_hour.select(F.timestamp_seconds("_h").alias("window_start"),
                           F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "pv_count")


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product page views per event-time hour."""
    return hourly_views(behavior(spark, data_dir))


def hourly_views_salted(events: DataFrame, salts: int = 16) -> DataFrame:
    """Hourly page views counted in ``salts`` sub-groups per hour first, then merged.

    Spreading each hour over sub-groups keyed by a hash of the item keeps a
    hot item or a hot hour from landing on one task even where partial
    aggregation cannot help (for example in a streaming aggregation).
    """
    per_hour = salted_agg(views(events).withColumn("_h", hour_start()), ["_h"], ["item_id", "user_id", "ts"],
                          {"pv_count": F.lit(1).cast("long")}, salts)
    return per_hour.select(F.timestamp_seconds("_h").alias("window_start"),
                           F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "pv_count")


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views with salted two-step counting."""
    return hourly_views_salted(behavior(spark, data_dir))


def hourly_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct viewing users per hour, labelled by the hour's end."""
    per_hour = views(events).groupBy(hour_start().alias("_h")).agg(
        F.count_distinct("user_id").alias("uv_count"))
    return per_hour.select(F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "uv_count")


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per event-time hour."""
    return hourly_visitors(behavior(spark, data_dir))


def hourly_visitors_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per hour (relative standard error ``rsd``)."""
    per_hour = views(events).groupBy(hour_start().alias("_h")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"))
    return per_hour.select(F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "uv_estimate")


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers per event-time hour."""
    return hourly_visitors_approx(behavior(spark, data_dir))


def visitor_slot(user_id: Column, bits: int = 30) -> Column:
    """Slot of a user id in a one-hash bitmap of ``2**bits`` bits.

    The hash reads the id's decimal text: ``h = 32 * h + code(c)`` per
    character, in wrapping 64-bit arithmetic, and keeps the low ``bits`` bits.
    Because 32 is 2**5, only the last ``ceil(bits / 5)`` characters reach the
    low bits, so the slot is computed from those characters alone.
    """
    text = user_id.cast("string")
    n = F.length(text)
    chars = -(-bits // 5)
    h = F.lit(0).cast("long")
    for k in range(chars):
        code = F.when(n > k, F.ascii(F.substring(text, n - k, 1)).cast("long")).otherwise(0)
        h = h + code * F.lit(32 ** k)
    return h.bitwiseAND(F.lit((1 << bits) - 1))


def hourly_visitor_slots(events: DataFrame, bits: int = 30) -> DataFrame:
    """Occupied bitmap slots per hour: a visitor count that can only undercount."""
    v = views(events).select(hour_start().alias("_h"), visitor_slot(F.col("user_id"), bits).alias("_slot"))
    per_hour = bitmap_distinct(v, ["_h"], F.col("_slot"), "slot_count")
    return per_hour.select(F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "slot_count")


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per hour as occupied slots of a 2^30-bit one-hash bitmap."""
    return hourly_visitor_slots(behavior(spark, data_dir))


def early_visitors(events: DataFrame) -> DataFrame:
    """For every view, the hour's distinct viewers so far (views at the same second share a value).

    Each user's first view per hour is found by aggregation; per hour only the
    distinct view seconds (at most 3,600) are scanned in order.
    """
    v = views(events).select("user_id", "ts", hour_start().alias("_h"))
    firsts = v.groupBy("_h", "user_id").agg(F.min("ts").alias("ts"))
    new_at = firsts.groupBy("_h", "ts").agg(F.count(F.lit(1)).alias("_new"))
    seconds = v.select("_h", "ts").distinct().join(new_at, ["_h", "ts"], "left")
    w = Window.partitionBy("_h").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = seconds.select("_h", "ts", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("long").alias("uv_so_far"))
    return v.join(so_far, ["_h", "ts"]).select(
        "user_id", "ts", F.timestamp_seconds(F.col("_h") + HOUR).alias("window_end"), "uv_so_far")


def unique_visitors_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct viewers inside each hour after every view."""
    return early_visitors(behavior(spark, data_dir))


def sliding_top_items(v: DataFrame, size: int = HOUR, slide: int = 300, k: int = 5) -> DataFrame:
    """The ``k`` most viewed items per sliding window, labelled by window end."""
    counts = sliding_window_sums(v, ["item_id"], "ts", size, slide, {"view_count": F.lit(1).cast("long")},
                                 start="window_start", end="window_end")
    best = top_k_per_group(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id")], k)
    return best.select("window_end", "item_id", "view_count", "rank")


def hot_items_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most viewed items per hour-long window sliding by five minutes."""
    return sliding_top_items(views(behavior(spark, data_dir)))


def drop_late(v: DataFrame, delay: int, until: Column | None = None) -> DataFrame:
    """Drop rows too late for a watermark of ``delay`` seconds in arrival order.

    The watermark a row meets is the largest ``ts`` among rows that arrived
    strictly earlier, minus ``delay``; a row is late when the watermark has
    reached ``until``, by default its own ``ts``.
    """
    until = F.col("ts") if until is None else until
    arrived = v.withColumn("_arrival", F.unix_micros("recv_ts"))
    seen = prior_max(arrived, "_arrival", "ts", "_seen")
    return seen.where(F.col("_seen").isNull() | (until > F.col("_seen") - delay)).drop("_arrival", "_seen")


def hot_items_stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding hot-items ranking as the replayed stream produces it, late views dropped."""
    return sliding_top_items(drop_late(views(behavior(spark, data_dir)), HOUR))


def item_hour_views(events: DataFrame) -> DataFrame:
    """Views per hour and item; partial aggregation absorbs the hot item before the shuffle."""
    counts = views(events).groupBy(hour_start().alias("_h"), "item_id").agg(
        F.count(F.lit(1)).alias("view_count"))
    return counts.select(F.timestamp_seconds("_h").alias("window_start"), "item_id", "view_count")


def item_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts per item and event-time hour."""
    return item_hour_views(behavior(spark, data_dir))


def behavior_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per raw behaviour value, nulls and variants included."""
    return behavior(spark, data_dir).groupBy("behavior").agg(F.count(F.lit(1)).alias("row_count"))


def category_behavior_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, a map from behaviour to row count and its total."""
    events = behavior(spark, data_dir).where(F.col("behavior").isNotNull())
    return count_map(events, ["category_id"], "behavior")


def viewers_and_buyers(events: DataFrame) -> DataFrame:
    both = (events.where(F.col("behavior").isin("pv", "buy")).groupBy("user_id")
            .agg(F.bool_or(F.col("behavior") == "pv").alias("_pv"),
                 F.bool_or(F.col("behavior") == "buy").alias("_buy")))
    return both.where("_pv AND _buy").select("user_id")


def users_viewed_and_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one view and at least one purchase."""
    return viewers_and_buyers(behavior(spark, data_dir))


def users_viewed_not_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per view of a user who never bought."""
    events = behavior(spark, data_dir)
    viewers = views(events).select("user_id")
    buyers = events.where(F.col("behavior") == "buy").select("user_id")
    return bag_subtract(viewers, buyers, ["user_id"])


def behavior_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 2026) -> DataFrame:
    """Seeded Bernoulli sample of behaviour rows, each row kept independently.

    The draw hashes the seed with the row's place in its file, so the same
    seed and files give the same rows however the files are split into tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    events = load(spark, data_dir, "user_behavior")
    return events.where(F.pmod(draw, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(*BEHAVIOR_COLUMNS)


def archive_by_date(events: DataFrame, path: str) -> None:
    """Write rows partitioned by UTC event date ``dt``, replacing only the dates present.

    Rows are gathered by date, and a date too large for one task is split over several.
    """
    dated = events.withColumn("dt", F.date_format(F.date_from_unix_date(
        F.floor(F.col("ts") / 86400).cast("int")), "yyyy-MM-dd"))
    (dated.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))


def behavior_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive behaviour rows by event date and read the archive back."""
    path = job_dir(spark, "behavior_daily_archive")
    archive_by_date(behavior(spark, data_dir), path)
    return (spark.read.option("basePath", path).parquet(path)
            .select(*BEHAVIOR_COLUMNS, F.col("dt").cast("string").alias("dt")))


def first_visitors(events: DataFrame) -> DataFrame:
    """Each viewing user's first view, numbered in order of first view time."""
    firsts = views(events).groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    return global_scan(firsts, ["first_ts", "user_id"], "first_ts", position="visitor_no").select(
        "user_id", "first_ts", F.col("visitor_no").cast("long").alias("visitor_no"))


def new_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per new viewing user with the running distinct count."""
    return first_visitors(behavior(spark, data_dir))


def visitor_summaries(events: DataFrame) -> DataFrame:
    """One row per hour with views: their number, and a sketch of the users that can be merged with others."""
    return views(events).groupBy(hour_start().alias("hour")).agg(
        F.count(F.lit(1)).alias("view_count"), F.hll_sketch_agg("user_id", F.lit(14)).alias("visitors"))


def visitors_by_day_and_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and estimated distinct visitors per day and week, from stored summaries of the hours.

    A sketch of this size is off by less than 1 % as a rule, whatever the number of users.
    """
    path = f"{job_dir(spark, 'visitor_summaries')}/hours"
    visitor_summaries(behavior(spark, data_dir)).write.parquet(path)
    day = utc_date(F.col("hour"))
    periods = F.array(F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
                      F.struct(F.lit("week").alias("grain"), F.date_sub(day, F.weekday(day)).alias("period_start")))
    hours = spark.read.parquet(path).select("view_count", "visitors", F.inline(periods))
    return hours.groupBy("grain", "period_start").agg(
        F.sum("view_count").alias("view_count"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitor_estimate"))


# --- Expected results as DuckDB SQL ------------------------------------------

_VIEWS = "WITH v AS (SELECT *, ts - ts % 3600 AS h FROM user_behavior WHERE behavior = 'pv')"

PAGE_VIEWS_HOURLY_SQL = _VIEWS + """
SELECT to_timestamp(h) AS window_start, to_timestamp(h + 3600) AS window_end, count(*) AS pv_count
FROM v GROUP BY h
"""

PAGE_VIEWS_SALTED_SQL = PAGE_VIEWS_HOURLY_SQL

UNIQUE_VISITORS_HOURLY_SQL = _VIEWS + """
SELECT to_timestamp(h + 3600) AS window_end, count(DISTINCT user_id) AS uv_count FROM v GROUP BY h
"""

UNIQUE_VISITORS_BITMAP_SQL = _VIEWS + """,
slots AS (
  SELECT h, list_reduce(list_transform(range(1, length(CAST(user_id AS VARCHAR)) + 1),
                        lambda i: ascii(substr(CAST(user_id AS VARCHAR), i, 1))::BIGINT),
                        lambda acc, c: (acc * 32 + c) % 1073741824) AS slot
  FROM v
)
SELECT to_timestamp(h + 3600) AS window_end, count(DISTINCT slot) AS slot_count FROM slots GROUP BY h
"""

UNIQUE_VISITORS_EARLY_SQL = _VIEWS + """,
firsts AS (SELECT h, user_id, min(ts) AS f FROM v GROUP BY 1, 2),
new_at AS (SELECT h, f AS ts, count(*) AS n FROM firsts GROUP BY 1, 2),
seconds AS (
  SELECT s.h, s.ts, sum(COALESCE(n.n, 0)) OVER (PARTITION BY s.h ORDER BY s.ts) AS uv_so_far
  FROM (SELECT DISTINCT h, ts FROM v) s LEFT JOIN new_at n USING (h, ts)
)
SELECT v.user_id, v.ts, to_timestamp(v.h + 3600) AS window_end, CAST(s.uv_so_far AS BIGINT) AS uv_so_far
FROM v JOIN seconds s USING (h, ts)
"""

_SLIDING_TOP_ITEMS = """,
starts AS (SELECT item_id, unnest(generate_series(ts // 300 * 300 - 3300, ts // 300 * 300, 300)) AS s FROM kept),
counts AS (SELECT s, item_id, count(*) AS view_count FROM starts GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY view_count DESC, item_id) AS INTEGER) AS rank
  FROM counts
)
SELECT to_timestamp(s + 3600) AS window_end, item_id, view_count, rank FROM ranked WHERE rank <= 5
"""

HOT_ITEMS_SLIDING_SQL = _VIEWS + ", kept AS (SELECT * FROM v)" + _SLIDING_TOP_ITEMS

HOT_ITEMS_STREAM_BACKFILL_SQL = _VIEWS + """,
seen AS (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(recv_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior
  FROM v
), kept AS (SELECT * FROM seen WHERE prior IS NULL OR ts > prior - 3600)""" + _SLIDING_TOP_ITEMS

HOT_ITEMS_STREAM_SQL = _VIEWS + """,
newest AS (SELECT epoch_us(recv_ts) // 21600000000 AS batch, max(ts) AS ts FROM v GROUP BY 1),
clock AS (SELECT batch, max(ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
          FROM newest),
starts AS (
  SELECT item_id, watermark, unnest(generate_series(ts // 300 * 300 - 3300, ts // 300 * 300, 300)) AS s
  FROM v JOIN clock ON batch = epoch_us(recv_ts) // 21600000000
), counts AS (
  SELECT s, item_id, count(*) AS view_count FROM starts WHERE watermark IS NULL OR s + 3600 > watermark GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY view_count DESC, item_id) AS INTEGER) AS rank FROM counts
)
SELECT to_timestamp(s + 3600) AS window_end, item_id, view_count, rank FROM ranked WHERE rank <= 5
"""

PAGE_VIEWS_HOURLY_STREAM_SQL = _VIEWS + """,
seen AS (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(recv_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v
)
SELECT to_timestamp(h) AS window_start, to_timestamp(h + 3600) AS window_end, count(*) AS pv_count
FROM seen WHERE prior IS NULL OR h + 3600 > prior - 7200 GROUP BY h
"""

ITEM_VIEWS_HOURLY_SQL = _VIEWS + """
SELECT to_timestamp(h) AS window_start, item_id, count(*) AS view_count FROM v GROUP BY h, item_id
"""

BEHAVIOR_VALUE_COUNTS_SQL = """
SELECT behavior, count(*) AS row_count FROM user_behavior GROUP BY behavior
"""

CATEGORY_BEHAVIOR_MAP_SQL = """
WITH c AS (
  SELECT category_id, behavior, count(*) AS n FROM user_behavior WHERE behavior IS NOT NULL GROUP BY 1, 2
)
SELECT category_id, map_from_entries(list(struct_pack(k := behavior, v := n))) AS counts, sum(n)::BIGINT AS total
FROM c GROUP BY category_id
"""

USERS_VIEWED_AND_BOUGHT_SQL = """
SELECT user_id FROM user_behavior GROUP BY user_id
HAVING bool_or(behavior = 'pv') AND bool_or(behavior = 'buy')
"""

USERS_VIEWED_NOT_BOUGHT_SQL = """
SELECT user_id FROM user_behavior
WHERE behavior = 'pv' AND user_id NOT IN (SELECT user_id FROM user_behavior WHERE behavior = 'buy')
"""

BEHAVIOR_DAILY_ARCHIVE_SQL = """
SELECT *, strftime(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER), '%Y-%m-%d') AS dt FROM user_behavior
"""

NEW_VISITORS_RUNNING_SQL = """
WITH firsts AS (SELECT user_id, min(ts) AS first_ts FROM user_behavior WHERE behavior = 'pv' GROUP BY 1)
SELECT user_id, first_ts, row_number() OVER (ORDER BY first_ts, user_id) AS visitor_no FROM firsts
"""
