"""Web-traffic analytics over the access log: hits per hour of day, the ranking
of URLs in sliding windows, and item-page requests next to the item's views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import full_match
from eventlens.functions.time import hour_of_day, utc_date
from eventlens.operators.aggregates import sliding_window_sums
from eventlens.operators.ordered import top_k_per_group
from eventlens.plans.ingest import ACCESS_REQUESTS_SQL
from eventlens.sources.logs import access_requests
from eventlens.sources.tables import load


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_requests(load(spark, data_dir, "access_log"))


def hits_per_hour(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy(hour_of_day(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("hit_count"))


def hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour of day over all dates."""
    return hits_per_hour(requests(spark, data_dir))


def hits_per_day_hour(reqs: DataFrame) -> DataFrame:
    """Requests per UTC date and hour of day."""
    return reqs.groupBy(utc_date(F.unix_seconds("ts")).alias("day"), hour_of_day(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hit_count"))


def hits_by_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour of day, separately for every date of the log."""
    return hits_per_day_hour(requests(spark, data_dir))


def first_open_window(seen: Column, size: int, slide: int, delay: int, allowed: int) -> Column:
    """The earliest window start that still takes rows when ``seen`` is the newest event time: ``seen < end + delay + allowed``."""
    return (F.floor((seen - size - delay - allowed) / slide) + 1).cast("long") * slide


def able_to_rank(counts: DataFrame, gets: DataFrame, size: int, first: Column, k: int) -> DataFrame:
    """Window counts of URLs, without most of those that lie below the ``k`` highest of their window.

    Every window holds a whole pane of half its size. The ``k``-th URL of that
    pane has at least its requests there in the window, so no URL with fewer
    can rank.
    """
    half = (size + 1) // 2
    pane = F.floor(F.col("t") / half) * half
    # A late request counts here only if all windows around its pane take it.
    in_all = F.coalesce(first <= pane + half - size, F.lit(True))
    in_panes = gets.where(in_all).groupBy("url", pane.alias("pane")).agg(F.count(F.lit(1)).alias("least"))
    least = top_k_per_group(in_panes, ["pane"], [F.col("least").desc()], k).where(F.col("rank") == k).select("pane", "least")
    held = F.ceil(F.unix_seconds("window_start") / half) * half
    # At most one row per pane of the log is broadcast.
    return counts.join(F.broadcast(least), held == F.col("pane"), "left").where(
        F.coalesce(F.col("hit_count") >= F.col("least"), F.lit(True))).select(counts.columns)


def rank_urls(gets: DataFrame, size: int, slide: int, first: Column, k: int = 5) -> DataFrame:
    """The ``k`` most requested URLs of every sliding window; a request counts from the window start ``first`` on.

    Rarely requested URLs make up most of the counts, and are left out before the sort.
    """
    counts = sliding_window_sums(gets, ["url"], "t", size, slide, {"hit_count": F.lit(1).cast("long")}, first_start=first)
    best = top_k_per_group(able_to_rank(counts, gets, size, first, k), ["window_end"], [F.col("hit_count").desc(), F.col("url")], k)
    return best.select("window_end", "url", "hit_count", "rank")


def item_requests(reqs: DataFrame, events: DataFrame) -> DataFrame:
    """GET requests per item page with the item's view count from the behaviour log."""
    item = F.when(full_match(F.col("url"), r"/item/[0-9]+"),
                  F.substring(F.col("url"), 7, 1 << 20).try_cast("long"))
    pages = (reqs.where(F.col("method") == "GET").select(item.alias("item_id")).where(F.col("item_id").isNotNull())
             .groupBy("item_id").agg(F.count(F.lit(1)).alias("request_count")))
    pv = (events.where(F.col("behavior") == "pv").groupBy("item_id")
          .agg(F.count(F.lit(1)).alias("pv_count")))
    return pages.join(pv, "item_id", "left").select(
        "item_id", "request_count", F.coalesce("pv_count", F.lit(0)).alias("pv_count"))


def item_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per item page joined with the item's page views."""
    return item_requests(requests(spark, data_dir), load(spark, data_dir, "user_behavior"))


# --- Expected results as DuckDB SQL ------------------------------------------

_REQUESTS = f"WITH requests AS ({ACCESS_REQUESTS_SQL})"

HITS_BY_HOUR_SQL = _REQUESTS + """
SELECT CAST((epoch(ts)::BIGINT // 3600) % 24 AS INTEGER) AS hour, count(*) AS hit_count FROM requests GROUP BY 1
"""

HITS_BY_HOUR_PER_DAY_SQL = _REQUESTS + """
SELECT DATE '1970-01-01' + CAST(epoch(ts)::BIGINT // 86400 AS INTEGER) AS day,
       CAST((epoch(ts)::BIGINT // 3600) % 24 AS INTEGER) AS hour, count(*) AS hit_count
FROM requests GROUP BY 1, 2
"""

HOT_URLS_SQL = _REQUESTS + """,
seen AS (
  SELECT *, epoch(ts)::BIGINT AS t,
         max(epoch(ts)::BIGINT) OVER (ORDER BY epoch_us(recv_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior
  FROM requests WHERE method = 'GET'
), starts AS (
  SELECT url, prior, unnest(generate_series(t // 5 * 5 - 595, t // 5 * 5, 5)) AS s
  FROM seen
), counts AS (
  SELECT s, url, count(*) AS hit_count FROM starts WHERE prior IS NULL OR prior < s + 600 + 61 GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY hit_count DESC, url) AS INTEGER) AS rank FROM counts
)
SELECT to_timestamp(s + 600) AS window_end, url, hit_count, rank FROM ranked WHERE rank <= 5
"""

ITEM_PAGE_REQUESTS_SQL = _REQUESTS + """,
pages AS (
  SELECT CAST(substr(url, 7) AS BIGINT) AS item_id, count(*) AS request_count
  FROM requests WHERE method = 'GET' AND regexp_full_match(url, '/item/[0-9]+') GROUP BY 1
), pv AS (
  SELECT item_id, count(*) AS pv_count FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
)
SELECT p.item_id, p.request_count, COALESCE(v.pv_count, 0) AS pv_count FROM pages p LEFT JOIN pv v USING (item_id)
"""
