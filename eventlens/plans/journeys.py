"""Reports that follow shoppers through the logs: from ad to purchase, from view
to purchase, from search to order, from one day to the next, and all logs
together in one profile per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import mask_emails
from eventlens.functions.time import utc_date
from eventlens.operators.joins import bounded_broadcast
from eventlens.operators.layout import spread
from eventlens.operators.ordered import keyed_scan
from eventlens.plans.ingest import ACCESS_REQUESTS_SQL, VISIT_ACTIONS_SQL
from eventlens.session import job_dir
from eventlens.sources.logs import access_requests, parse_visit_log, visit_actions
from eventlens.sources.tables import load

DAY = 86400


def attribute_purchases(clicks: DataFrame, events: DataFrame, span: int = DAY) -> DataFrame:
    """Purchases and buyers per ad, each purchase credited to its buyer's last click within ``span`` seconds.

    Clicks and purchases form one sequence per user, in which the latest click
    is carried forward as a running maximum; a user with very many clicks is
    split over several tasks. Purchases without such a click have a null ad.
    """
    clicked = clicks.distinct().select("user_id", "ts", F.lit(0).alias("bought"), "ad_id", "recv_ts")
    bought = events.where(F.col("behavior") == "buy").distinct().select(
        "user_id", "ts", F.lit(1).alias("bought"), F.lit(None).cast("bigint").alias("ad_id"), "recv_ts")
    click = F.when(F.col("bought") == 0, F.struct("ts", "recv_ts", (-F.col("ad_id")).alias("minus_ad")))
    seen = keyed_scan(clicked.unionByName(bought), ["user_id"], ["ts", "bought"], "ts", maxima={"click": click})
    is_buy = F.col("bought") == 1
    credited = F.when(F.col("click.ts") >= F.col("ts") - span, -F.col("click.minus_ad"))
    return (seen.select(F.when(is_buy, credited).otherwise(F.col("ad_id")).alias("ad_id"), "bought",
                        F.when(is_buy, F.col("user_id")).alias("buyer"))
            .groupBy("ad_id").agg(F.count_if(F.col("bought") == 0).alias("click_count"),
                                  F.count_if(F.col("bought") == 1).alias("purchase_count"),
                                  F.count_distinct("buyer").alias("buyer_count")))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, credited purchases and buyers of every ad."""
    return attribute_purchases(load(spark, data_dir, "ad_clicks"), load(spark, data_dir, "user_behavior"))


PROFILE_COUNTS = ["view_count", "purchase_count", "ad_click_count", "login_count", "failed_login_count",
                  "marketing_count", "visit_count", "request_count"]


def _activity(rows: DataFrame, last_seen: Column, **counts: Column) -> DataFrame:
    """One log's share of the profiles: its counts, zero for those of other logs."""
    return rows.select("user_id", *[counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COUNTS],
                       counts.get("favourite", F.lit(None)).cast("bigint").alias("favourite"), last_seen.cast("bigint").alias("last_seen"))


def activity_profiles(events: DataFrame, clicks: DataFrame, logins: DataFrame, marketing: DataFrame,
                      visits: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per user of any log: counts, most viewed category and latest event time.

    Behaviour is first counted per user and category, and visits per user and
    session; all logs then meet in one aggregation, which Spark starts before
    the shuffle, so a very active user sends few rows. A favourite is one
    number, views before category, since values of fixed size need no sort.
    """
    one = F.lit(1)
    events = spread(events.select("user_id", "category_id", "behavior", "ts"), "user_id", "category_id")
    per_category = events.groupBy("user_id", "category_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.max("ts").alias("last"))
    favourite = F.when(F.col("views") > 0, F.col("views") * (1 << 32) - F.col("category_id"))
    sessions = visits.groupBy("user_id", "session_id").agg(F.max(F.unix_seconds("action_time")).alias("last"))
    logs = [
        _activity(per_category, F.col("last"), view_count=F.col("views"), purchase_count=F.col("buys"),
                  favourite=favourite),
        _activity(clicks, F.col("ts"), ad_click_count=one),
        _activity(logins, F.col("event_time"), login_count=one,
                  failed_login_count=F.when(F.col("event_type") == "fail", 1).otherwise(0)),
        _activity(marketing, F.floor(F.col("ts") / 1000), marketing_count=one),
        _activity(sessions, F.col("last"), visit_count=one),
        _activity(requests.where(F.col("user_id").isNotNull()), F.unix_seconds("ts"), request_count=one),
    ]
    # The category is an int: what a multiple of 2**32 lacks or exceeds by at most 2**31.
    category = (1 << 31) - 1 - F.pmod(F.col("favourite") + ((1 << 31) - 1), F.lit(1 << 32))
    return (reduce(DataFrame.unionByName, logs).groupBy("user_id")
            .agg(*[F.sum(c).alias(c) for c in PROFILE_COUNTS], F.max("favourite").alias("favourite"),
                 F.max("last_seen").alias("last_seen"))
            .select("user_id", *PROFILE_COUNTS, category.cast("int").alias("favourite_category"),
                    "last_seen"))


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity profile of every user over all logs."""
    tables = [load(spark, data_dir, t) for t in ("user_behavior", "ad_clicks", "logins", "market_events")]
    return activity_profiles(*tables, visit_actions(load(spark, data_dir, "visit_log")),
                             access_requests(load(spark, data_dir, "access_log")))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Users per category who viewed, then chose (cart or favourite), then bought, each step after the one before.

    A user's funnel needs only three times: the first view, the first choice
    from then on, and the last purchase. They come from aggregations, so no
    user's rows are sorted or held together, in tasks of a bounded number of rows.
    """
    keys = ["user_id", "category_id"]
    events = spread(events.select(*keys, "behavior", "ts"), *keys)
    is_view, is_buy = F.col("behavior") == "pv", F.col("behavior") == "buy"
    viewers = (events.where(F.col("behavior").isin("pv", "buy")).groupBy(*keys)
               .agg(F.min(F.when(is_view, F.col("ts"))).alias("viewed"), F.max(F.when(is_buy, F.col("ts"))).alias("last_buy"))
               .where(F.col("viewed").isNotNull()))
    choices = events.where(F.col("behavior").isin("cart", "fav")).select(*keys, F.col("ts").alias("chosen")).distinct()
    steps = (viewers.join(choices, keys, "left").groupBy(*keys)
             .agg(F.min(F.when(F.col("chosen") >= F.col("viewed"), F.col("chosen"))).alias("chosen"),
                  F.max("last_buy").alias("last_buy")))
    return (steps.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("viewer_count"), F.count("chosen").alias("chooser_count"),
                 F.count_if(F.col("last_buy") >= F.col("chosen")).alias("buyer_count"))
            .withColumn("buy_rate", F.col("buyer_count") / F.col("viewer_count")))


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel from view to purchase per category."""
    return purchase_funnel(load(spark, data_dir, "user_behavior"))


def purchase_cohorts(events: DataFrame) -> DataFrame:
    """For users who first bought on a day, the share that bought again so many days later.

    Days are those of arrival, since device clocks may be far off.
    """
    days = (events.where(F.col("behavior") == "buy")
            .select("user_id", utc_date(F.unix_seconds("recv_ts")).alias("day")).distinct())
    # At most one row per user and day reaches this window.
    first = F.min("day").over(Window.partitionBy("user_id"))
    per_day = (days.withColumn("cohort_day", first)
               .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
               .agg(F.count(F.lit(1)).alias("buyer_count")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("buyer_count"))).over(Window.partitionBy("cohort_day"))
    return per_day.withColumn("cohort_size", size).select(
        "cohort_day", "days_later", "cohort_size", "buyer_count",
        (F.col("buyer_count") / F.col("cohort_size")).alias("buyer_share"))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat purchases by day of first purchase."""
    return purchase_cohorts(load(spark, data_dir, "user_behavior"))


def landing_pages(acts: DataFrame) -> DataFrame:
    """Sessions, bounces, paying sessions and mean length in seconds per page on which sessions begin."""
    at = F.unix_seconds("action_time")
    sessions = acts.groupBy("session_id").agg(
        F.min(F.struct("action_time", "page_id"))["page_id"].alias("landing_page"),
        F.count(F.lit(1)).alias("actions"), F.bool_or(F.col("action_type") == "pay").alias("paid"),
        (F.max(at) - F.min(at)).alias("seconds"))
    return sessions.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("session_count"), F.count_if(F.col("actions") == 1).alias("bounce_count"),
        F.count_if("paid").alias("paying_count"), F.avg("seconds").alias("mean_seconds"))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of sessions, by the page they begin on; repeated lines count once."""
    return landing_pages(visit_actions(load(spark, data_dir, "visit_log").select("line").distinct()))


def search_keyword(col: Column) -> Column:
    """A search text without e-mail names, in lower case and with single spaces, as reports group it."""
    return F.trim(F.regexp_replace(F.lower(mask_emails(col)), " +", " "))


def searches_with_outcome(lines: DataFrame) -> DataFrame:
    """Per keyword, how many searches were followed by a click, an order or a payment before the next search.

    A running count of searches numbers each session's stretches; every
    stretch begins with its search. Long sessions are split over tasks.
    Repeated lines meet in this scan and count once.
    """
    acts = (parse_visit_log(lines.select("line")).where("valid")
            .select("session_id", F.unix_seconds("action_time").alias("t"), "page_id", "line", "action_type",
                    search_keyword(F.col("search_keyword")).alias("keyword"))
            .withColumn("is_search", F.when(F.col("action_type") == "search", 1).otherwise(0)))
    numbered = keyed_scan(acts, ["session_id"], ["t", "page_id", "line"], "t", filled=True, sums={"search_no": "is_search"},
                          repeats=False)
    kind = F.col("action_type")
    searches = numbered.where(F.col("search_no") > 0).groupBy("session_id", "search_no").agg(
        F.max("keyword").alias("keyword"), F.bool_or(kind == "click").alias("clicked"),
        F.bool_or(kind == "order").alias("ordered"), F.bool_or(kind == "pay").alias("paid"),
        F.count(F.lit(1)).alias("actions"))
    return searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("search_count"), F.count_if("clicked").alias("clicked_count"),
        F.count_if("ordered").alias("ordered_count"), F.count_if("paid").alias("paid_count"),
        F.count_if(F.col("actions") == 1).alias("dead_end_count"))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What searches lead to, per keyword."""
    return searches_with_outcome(load(spark, data_dir, "visit_log"))


def basket_pairs(acts: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Products ordered together, with the number of such orders and the lift over chance.

    One pass counts all pairs ``a <= b`` of each order's products. A product
    paired with itself gives its own orders, and the pair of nulls gives all
    orders. The counts are stored under ``path``, for the report reads them
    in each of these roles.
    """
    items = F.array_sort(F.array_distinct("order_product_ids"))
    orders = acts.where((F.col("action_type") == "order") & (F.size("order_product_ids") > 0)).select(items.alias("items"))
    first = orders.select("items", F.posexplode("items").alias("i", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("i") + 1, F.size("items"))).alias("b"))
    every = orders.select(F.lit(None).cast("bigint").alias("a"), F.lit(None).cast("bigint").alias("b"))
    pairs.unionByName(every).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)

    counts = acts.sparkSession.read.parquet(path)
    alone = counts.where("a = b").select("a", "n")
    orders_in_all = counts.where("a IS NULL").select(F.max("n")).scalar()
    names = bounded_broadcast(products.select("product_id", "product_name"))
    out = counts.where("a < b")
    for side in ("a", "b"):
        out = (out.join(alone.select(F.col("a").alias(side), F.col("n").alias(f"n_{side}")), side)
               .join(names.select(F.col("product_id").alias(side), F.col("product_name").alias(f"name_{side}")),
                     side, "left"))
    lift = F.col("n").cast("double") * orders_in_all / (F.col("n_a").cast("double") * F.col("n_b"))
    return out.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "name_a", "name_b",
                      F.col("n").alias("pair_count"), lift.alias("lift"))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least one order holds together."""
    return basket_pairs(visit_actions(load(spark, data_dir, "visit_log")), load(spark, data_dir, "product_info"),
                        job_dir(spark, "products_ordered_together") + "/pair_counts")


def city_sales(acts: DataFrame, cities: DataFrame) -> DataFrame:
    """Sessions, clicks, orders and payments of every listed city, best payers first.

    Actions are counted per city and session before they meet the city table.
    """
    kinds = {f"{k}_count": k for k in ("click", "order", "pay")}
    sessions = acts.groupBy("city_id", "session_id").agg(
        *[F.count_if(F.col("action_type") == k).alias(c) for c, k in kinds.items()])
    per_city = sessions.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("session_count"), *[F.sum(c).alias(c) for c in kinds],
        F.count_if(F.col("pay_count") > 0).alias("paying"))
    counted = per_city.join(cities, "city_id", "right").select(
        "city_id", "city_name", "area", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("session_count", *kinds)],
        (F.col("paying") / F.col("session_count")).alias("pay_share"))
    order = [F.desc("pay_count"), F.desc("order_count"), F.desc("click_count"), F.col("city_id")]
    # One row per listed city reaches this window.
    return counted.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "city_id", "city_name", "area",
                          "session_count", *kinds, "pay_share").orderBy("position")


def city_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales report over all cities, those without visits included."""
    return city_sales(visit_actions(load(spark, data_dir, "visit_log")), load(spark, data_dir, "city_info"))


# --- Expected results as DuckDB SQL ------------------------------------------

AD_PURCHASE_ATTRIBUTION_SQL = """
WITH clicks AS (SELECT DISTINCT * FROM ad_clicks),
buys AS (SELECT row_number() OVER () AS buy_id, * FROM (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy')),
credited AS (
  SELECT b.buy_id, b.user_id, c.ad_id
  FROM buys b LEFT JOIN clicks c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts
  QUALIFY row_number() OVER (PARTITION BY b.buy_id ORDER BY c.ts DESC, c.recv_ts DESC, c.ad_id) = 1
), per_ad AS (
  SELECT ad_id, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count FROM credited GROUP BY ad_id
), clicked AS (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ad_id)
SELECT COALESCE(c.ad_id, p.ad_id) AS ad_id, COALESCE(click_count, 0) AS click_count,
       COALESCE(purchase_count, 0) AS purchase_count, COALESCE(buyer_count, 0) AS buyer_count
FROM clicked c FULL JOIN per_ad p ON c.ad_id IS NOT DISTINCT FROM p.ad_id
"""

USER_ACTIVITY_PROFILES_SQL = f"""
WITH actions AS ({VISIT_ACTIONS_SQL}), requests AS ({ACCESS_REQUESTS_SQL}),
seen AS (
  SELECT user_id, ts AS t FROM user_behavior UNION ALL SELECT user_id, ts FROM ad_clicks
  UNION ALL SELECT user_id, event_time FROM logins UNION ALL SELECT user_id, ts // 1000 FROM market_events
  UNION ALL SELECT user_id, epoch(action_time)::BIGINT FROM actions
  UNION ALL SELECT user_id, epoch(ts)::BIGINT FROM requests WHERE user_id IS NOT NULL
), users AS (SELECT user_id, max(t) AS last_seen FROM seen GROUP BY 1),
b AS (SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS buys
      FROM user_behavior GROUP BY 1),
favourite AS (
  SELECT user_id, category_id FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
),
a AS (SELECT user_id, count(*) AS n FROM ad_clicks GROUP BY 1),
l AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE event_type = 'fail') AS fails FROM logins GROUP BY 1),
m AS (SELECT user_id, count(*) AS n FROM market_events GROUP BY 1),
v AS (SELECT user_id, count(DISTINCT session_id) AS n FROM actions GROUP BY 1),
r AS (SELECT user_id, count(*) AS n FROM requests GROUP BY 1)
SELECT u.user_id, COALESCE(b.views, 0) AS view_count, COALESCE(b.buys, 0) AS purchase_count,
       COALESCE(a.n, 0) AS ad_click_count, COALESCE(l.n, 0) AS login_count, COALESCE(l.fails, 0) AS failed_login_count,
       COALESCE(m.n, 0) AS marketing_count, COALESCE(v.n, 0) AS visit_count, COALESCE(r.n, 0) AS request_count,
       favourite.category_id AS favourite_category, u.last_seen
FROM users u LEFT JOIN b USING (user_id) LEFT JOIN favourite USING (user_id) LEFT JOIN a USING (user_id)
LEFT JOIN l USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN r USING (user_id)
"""

CATEGORY_PURCHASE_FUNNEL_SQL = """
WITH viewed AS (SELECT user_id, category_id, min(ts) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
chosen AS (
  SELECT user_id, category_id, min(e.ts) AS t FROM viewed v JOIN user_behavior e USING (user_id, category_id)
  WHERE e.behavior IN ('cart', 'fav') AND e.ts >= v.t GROUP BY 1, 2
), bought AS (
  SELECT DISTINCT user_id, category_id FROM chosen c JOIN user_behavior e USING (user_id, category_id)
  WHERE e.behavior = 'buy' AND e.ts >= c.t
)
SELECT v.category_id, count(*) AS viewer_count, count(c.t) AS chooser_count, count(b.user_id) AS buyer_count,
       count(b.user_id) / count(*) AS buy_rate
FROM viewed v LEFT JOIN chosen c USING (user_id, category_id)
LEFT JOIN bought b ON b.user_id = v.user_id AND b.category_id = v.category_id GROUP BY 1
"""

REPEAT_PURCHASE_COHORTS_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(epoch_us(recv_ts) // 86400000000 AS INTEGER) AS day
  FROM user_behavior WHERE behavior = 'buy'
), firsts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS days_later, cohort_size,
       count(*) AS buyer_count, count(*) / cohort_size AS buyer_share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2, 3
"""

# The visit log without repeated lines, under the name that the parsing query reads.
_DISTINCT_ACTIONS = f"""
WITH actions AS (WITH visit_log AS (SELECT DISTINCT line FROM visit_log) SELECT * FROM ({VISIT_ACTIONS_SQL}))"""

LANDING_PAGE_REPORT_SQL = _DISTINCT_ACTIONS + """,
sessions AS (
  SELECT session_id, first(page_id ORDER BY action_time, page_id) AS landing_page, count(*) AS n,
         bool_or(action_type = 'pay') AS paid, epoch(max(action_time))::BIGINT - epoch(min(action_time))::BIGINT AS seconds
  FROM actions GROUP BY 1
)
SELECT landing_page, count(*) AS session_count, count(*) FILTER (WHERE n = 1) AS bounce_count,
       count(*) FILTER (WHERE paid) AS paying_count, avg(seconds) AS mean_seconds
FROM sessions GROUP BY 1
"""

SEARCH_OUTCOMES_SQL = (_DISTINCT_ACTIONS.replace("SELECT action_date,", "SELECT line, action_date,") + r""",
numbered AS (
  SELECT *, count(*) FILTER (WHERE action_type = 'search') OVER (
    PARTITION BY session_id ORDER BY action_time, page_id, line ROWS UNBOUNDED PRECEDING) AS search_no
  FROM actions
), searches AS (
  SELECT session_id, search_no, count(*) AS n, max(search_keyword) AS search_keyword,
         bool_or(action_type = 'click') AS c, bool_or(action_type = 'order') AS o, bool_or(action_type = 'pay') AS p
  FROM numbered WHERE search_no > 0 GROUP BY 1, 2
)
SELECT trim(regexp_replace(lower(regexp_replace(search_keyword,
         '[A-Za-z0-9_-]+(\.[A-Za-z0-9_+-]+)*@(([A-Za-z0-9-]+\.)+[A-Za-z]{2,})', '*****@\2', 'g')), ' +', ' ', 'g'))
         AS keyword, count(*) AS search_count, count(*) FILTER (WHERE c) AS clicked_count,
       count(*) FILTER (WHERE o) AS ordered_count, count(*) FILTER (WHERE p) AS paid_count,
       count(*) FILTER (WHERE n = 1) AS dead_end_count
FROM searches GROUP BY 1
""")

PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH actions AS ({VISIT_ACTIONS_SQL}), orders AS (
  SELECT row_number() OVER () AS order_no, list_distinct(order_product_ids) AS ids
  FROM actions WHERE action_type = 'order' AND len(order_product_ids) > 0
), held AS (SELECT order_no, unnest(ids) AS id FROM orders),
alone AS (SELECT id, count(*) AS n FROM held GROUP BY 1)
SELECT x.id AS product_a, y.id AS product_b, max(p.product_name) AS name_a, max(q.product_name) AS name_b,
       count(*) AS pair_count,
       count(*) * (SELECT count(*) FROM orders) / (max(a.n) * max(b.n)) AS lift
FROM held x JOIN held y ON x.order_no = y.order_no AND x.id < y.id
JOIN alone a ON a.id = x.id JOIN alone b ON b.id = y.id
LEFT JOIN product_info p ON p.product_id = x.id LEFT JOIN product_info q ON q.product_id = y.id
GROUP BY 1, 2
"""

CITY_SALES_REPORT_SQL = f"""
WITH actions AS ({VISIT_ACTIONS_SQL}), counted AS (
  SELECT c.city_id, c.city_name, c.area, count(DISTINCT session_id) AS session_count,
         count(*) FILTER (WHERE action_type = 'click') AS click_count,
         count(*) FILTER (WHERE action_type = 'order') AS order_count,
         count(*) FILTER (WHERE action_type = 'pay') AS pay_count,
         count(DISTINCT session_id) FILTER (WHERE action_type = 'pay') AS paying
  FROM city_info c LEFT JOIN actions a USING (city_id) GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY pay_count DESC, order_count DESC, click_count DESC, city_id) AS INTEGER) AS position,
       city_id, city_name, area, session_count, click_count, order_count, pay_count,
       CASE WHEN session_count > 0 THEN paying / session_count END AS pay_share
FROM counted
"""
