"""Reports for the people who run the shop: its days, marketing channels, payment
channels, failing pages, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.operators.graph import connected_groups
from eventlens.plans.ingest import ACCESS_REQUESTS_SQL, VISIT_ACTIONS_SQL
from eventlens.sources.logs import access_requests, visit_actions
from eventlens.sources.tables import load

DAILY_FIGURES = ["view_count", "visitor_count", "new_visitor_count", "purchase_count", "buyer_count", "session_count",
                 "order_count", "paid_count", "ad_click_count"]


def summarize_days(events: DataFrame, visits: DataFrame, orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per UTC day with the key figures of all four logs; exact repeats of a row count once.

    Each log is first counted per day and user, session or order, which
    replaces distinct counts by sums and spreads a busy day over all tasks.
    """
    users = (events.distinct().groupBy("user_id", utc_date(F.unix_seconds("recv_ts")).alias("day"))
             .agg(F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys")))
    newcomers = users.where("views > 0").groupBy("user_id").agg(F.min("day").alias("day"))
    sessions = visits.select(utc_date(F.unix_seconds("action_time")).alias("day"), "session_id").distinct()
    bought = (orders.groupBy(utc_date(F.col("event_time")).alias("day"), "order_id")
              .agg(F.max(F.col("event_type") == "create").alias("created"), F.max(F.col("event_type") == "pay").alias("paid")))

    def figures(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.groupBy("day").agg(*[sums.get(c, F.max(F.lit(0))).cast("bigint").alias(c) for c in DAILY_FIGURES])

    parts = [
        figures(users, view_count=F.sum("views"), visitor_count=F.count_if(F.col("views") > 0),
                purchase_count=F.sum("buys"), buyer_count=F.count_if(F.col("buys") > 0)),
        figures(newcomers, new_visitor_count=F.count("*")),
        figures(sessions, session_count=F.count("session_id")),
        figures(bought, order_count=F.count_if("created"), paid_count=F.count_if("paid")),
        figures(clicks.distinct().select(utc_date(F.col("ts")).alias("day")), ad_click_count=F.count("*")),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part)
    return days.groupBy("day").agg(*[F.sum(c).alias(c) for c in DAILY_FIGURES])


def daily_shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, views, purchases, sessions, orders, payments and ad clicks of every day."""
    return summarize_days(load(spark, data_dir, "user_behavior"), visit_actions(load(spark, data_dir, "visit_log")),
                          load(spark, data_dir, "order_events"), load(spark, data_dir, "ad_clicks"))


def customers_by_channel(marketing: DataFrame, events: DataFrame) -> DataFrame:
    """Users per channel of their first install, and how many of them later uninstalled or bought.

    Marketing times are milliseconds, shop times seconds. Purchases are summed
    per user before they meet the channels, of which there are few.
    """
    install = F.struct("ts", F.col("channel").isNull().alias("unnamed"), "channel")
    users = (marketing.groupBy("user_id")
             .agg(F.min(F.when(F.col("behavior") == "install", install)).alias("install"),
                  F.max(F.when(F.col("behavior") == "uninstall", F.col("ts"))).alias("left_at"))
             .where("install IS NOT NULL"))
    bought = events.where(F.col("behavior") == "buy").distinct().select("user_id", F.col("ts").alias("bought_at"))
    later = F.col("bought_at").cast("decimal(20,0)") * 1000 >= F.col("install.ts")
    purchases = (bought.join(users.select("user_id", "install"), "user_id").where(later)
                 .groupBy("user_id").agg(F.count("*").alias("purchases")))
    return (users.join(purchases, "user_id", "left").groupBy(F.col("install.channel").alias("channel"))
            .agg(F.count("*").alias("user_count"), F.count_if(F.col("left_at") > F.col("install.ts")).alias("uninstall_count"),
                 F.count("purchases").alias("buyer_count"), F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchase_count"))
            .withColumn("buyer_share", F.col("buyer_count") / F.col("user_count")))


def channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each marketing channel brings: users, and those who later bought or uninstalled."""
    return customers_by_channel(load(spark, data_dir, "market_events"), load(spark, data_dir, "user_behavior"))


def link_accounts(logins: DataFrame) -> DataFrame:
    """Accounts that shared addresses connect, with the size of their group.

    An address links its accounts to the smallest of them, so one with very many accounts gives one link for each.
    """
    used = logins.where((F.col("event_type") == "success") & F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    owners = used.groupBy("ip").agg(F.min("user_id").alias("owner"))
    groups = connected_groups(used.join(owners, "ip"), "user_id", "owner")
    addresses = (owners.join(groups, F.col("owner") == F.col("node")).groupBy("group_id")
                 .agg(F.count("*").alias("address_count")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("account_count")).join(addresses, "group_id")
    return groups.join(sizes, "group_id").select(F.col("node").alias("user_id"), "group_id", "account_count", "address_count")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that probably belong together, by the addresses that logged into them."""
    return link_accounts(load(spark, data_dir, "logins"))


def confirmation_delays(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts per payment channel, those without a payment, and the seconds from payment to receipt.

    Delays are counted by value first, so percentiles are exact and no channel is gathered in one task.
    """
    paid = (orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != "")).groupBy("tx_id")
            .agg(F.min("event_time").alias("paid_at")))
    receipt = F.struct("event_time", F.col("pay_channel").isNull().alias("unnamed"), "pay_channel")
    first = receipts.where(F.col("tx_id") != "").groupBy("tx_id").agg(F.min(receipt).alias("receipt"))
    counts = (first.join(paid, "tx_id", "left")
              .groupBy(F.col("receipt.pay_channel").alias("pay_channel"),
                       (F.col("receipt.event_time") - F.col("paid_at")).alias("delay")).agg(F.count("*").alias("n")))
    channel = Window.partitionBy("pay_channel", F.col("delay").isNull())
    ranked = counts.withColumns({"up_to": F.sum("n").over(channel.orderBy("delay")), "all": F.sum("n").over(channel)})

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("delay")))

    return ranked.groupBy("pay_channel").agg(
        F.sum("n").alias("receipt_count"), F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("unpaid_count"),
        reached(50).alias("median_delay"), reached(95).alias("p95_delay"), F.max("delay").alias("max_delay"))


def payment_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many receipts each payment channel sent, and how long they took."""
    return confirmation_delays(load(spark, data_dir, "order_events"), load(spark, data_dir, "receipts"))


def page_failures(requests: DataFrame) -> DataFrame:
    """Requests, missing pages, server errors and addresses that met them, per UTC day and page without its query."""
    error = F.col("status").between(500, 599)
    return (requests.groupBy(utc_date(F.unix_seconds("ts")).alias("day"), F.substring_index("url", "?", 1).alias("page"))
            .agg(F.count("*").alias("request_count"), F.count_if(F.col("status") == 404).alias("missing_count"),
                 F.count_if(error).alias("error_count"), F.count_distinct(F.when(error, F.col("ip"))).alias("affected_count"))
            .withColumn("error_share", F.col("error_count") / F.col("request_count")))


def failing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages of the site fail, on which days, and for how many addresses."""
    return page_failures(access_requests(load(spark, data_dir, "access_log")))


# --- Expected results as DuckDB SQL ------------------------------------------

_DAY = "DATE '1970-01-01' + CAST(floor({} / 86400) AS INTEGER)"

DAILY_SHOP_SUMMARY_SQL = f"""
WITH e AS (SELECT *, {_DAY.format("epoch(recv_ts)")} AS day FROM (SELECT DISTINCT * FROM user_behavior)),
a AS (SELECT DISTINCT {_DAY.format("epoch(action_time)")} AS day, session_id FROM ({VISIT_ACTIONS_SQL})),
o AS (SELECT *, {_DAY.format("event_time")} AS day FROM order_events),
c AS (SELECT {_DAY.format("ts")} AS day FROM (SELECT DISTINCT * FROM ad_clicks)),
days AS (SELECT day FROM e UNION SELECT day FROM a UNION SELECT day FROM o UNION SELECT day FROM c)
SELECT day,
  (SELECT count(*) FROM e WHERE e.day = d.day AND behavior = 'pv') AS view_count,
  (SELECT count(DISTINCT user_id) FROM e WHERE e.day = d.day AND behavior = 'pv') AS visitor_count,
  (SELECT count(*) FROM (SELECT min(day) AS day FROM e WHERE behavior = 'pv' GROUP BY user_id) f WHERE f.day = d.day)
    AS new_visitor_count,
  (SELECT count(*) FROM e WHERE e.day = d.day AND behavior = 'buy') AS purchase_count,
  (SELECT count(DISTINCT user_id) FROM e WHERE e.day = d.day AND behavior = 'buy') AS buyer_count,
  (SELECT count(session_id) FROM a WHERE a.day = d.day) AS session_count,
  (SELECT count(DISTINCT order_id) FROM o WHERE o.day = d.day AND event_type = 'create') AS order_count,
  (SELECT count(DISTINCT order_id) FROM o WHERE o.day = d.day AND event_type = 'pay') AS paid_count,
  (SELECT count(*) FROM c WHERE c.day = d.day) AS ad_click_count
FROM days d
"""

CHANNEL_CUSTOMERS_SQL = """
WITH installs AS (
  SELECT user_id, ts, channel FROM market_events WHERE behavior = 'install'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel NULLS LAST) = 1
), buys AS (
  SELECT i.user_id, count(*) AS n FROM installs i
  JOIN (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy') b ON b.user_id = i.user_id AND b.ts * 1000 >= i.ts GROUP BY 1
)
SELECT channel, count(*) AS user_count,
  count(*) FILTER (EXISTS (SELECT 1 FROM market_events m WHERE m.user_id = i.user_id AND m.behavior = 'uninstall' AND m.ts > i.ts))
    AS uninstall_count,
  count(n) AS buyer_count, CAST(COALESCE(sum(n), 0) AS BIGINT) AS purchase_count, count(n) / count(*) AS buyer_share
FROM installs i LEFT JOIN buys USING (user_id) GROUP BY channel
"""

PAYMENT_CHANNEL_REPORT_SQL = """
WITH paid AS (
  SELECT tx_id, min(event_time) AS paid_at FROM order_events WHERE event_type = 'pay' AND tx_id <> '' GROUP BY 1
), delays AS (
  SELECT pay_channel, event_time - paid_at AS delay,
    cume_dist() OVER (PARTITION BY pay_channel, paid_at IS NULL ORDER BY event_time - paid_at) AS share
  FROM (SELECT * FROM receipts WHERE tx_id <> ''
        QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY event_time, pay_channel NULLS LAST) = 1)
  LEFT JOIN paid USING (tx_id)
)
SELECT pay_channel, count(*) AS receipt_count, count(*) - count(delay) AS unpaid_count,
  min(delay) FILTER (share >= 0.5) AS median_delay, min(delay) FILTER (share >= 0.95) AS p95_delay, max(delay) AS max_delay
FROM delays GROUP BY 1
"""

FAILING_PAGES_SQL = f"""
SELECT {_DAY.format("epoch(ts)")} AS day, string_split(url, '?')[1] AS page, count(*) AS request_count,
  count(*) FILTER (status = 404) AS missing_count, count(*) FILTER (status BETWEEN 500 AND 599) AS error_count,
  count(DISTINCT ip) FILTER (status BETWEEN 500 AND 599) AS affected_count,
  count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_share
FROM ({ACCESS_REQUESTS_SQL}) GROUP BY 1, 2
"""
