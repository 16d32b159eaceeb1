"""Shop reports over the visit log: hot categories, their top sessions, page
conversion, top products per sales area, product order counts and search
keywords with personal data masked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import flag_mobile_numbers, mask_emails
from eventlens.operators.aggregates import share_summary
from eventlens.operators.joins import bounded_broadcast
from eventlens.operators.ordered import keyed_scan, top_k, top_k_per_group
from eventlens.plans.ingest import VISIT_ACTIONS_SQL
from eventlens.session import job_dir
from eventlens.sources.logs import visit_actions
from eventlens.sources.tables import load


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_actions(load(spark, data_dir, "visit_log"))


def category_counts(acts: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one scan.

    A click counts for its category; an order or a payment counts once for
    every entry of its category list, repeats included.
    """
    def tagged(c, o, p):
        return lambda x: F.struct(x.alias("category_id"), F.lit(c).alias("c"),
                                  F.lit(o).alias("o"), F.lit(p).alias("p"))
    at = F.col("action_type")
    events = acts.select(F.explode(
        F.when(at == "click", F.array(tagged(1, 0, 0)(F.col("click_category_id"))))
        .when(at == "order", F.transform("order_category_ids", tagged(0, 1, 0)))
        .when(at == "pay", F.transform("pay_category_ids", tagged(0, 0, 1)))
    ).alias("e")).select("e.*")
    return events.groupBy("category_id").agg(
        F.sum("c").alias("click_count"), F.sum("o").alias("order_count"), F.sum("p").alias("pay_count"))


def hot_order() -> list:
    return [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
            F.col("category_id")]


def hot_categories(acts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest categories by clicks, then orders, then payments."""
    return top_k(category_counts(acts), hot_order(), k).select(
        "rank", "category_id", "click_count", "order_count", "pay_count")


def hot_categories_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by clicks, orders and payments; keep the ten hottest."""
    return hot_categories(actions(spark, data_dir), 10)


def top_sessions(acts: DataFrame, categories: int = 10, k: int = 10) -> DataFrame:
    """For each hot category, the ``k`` sessions that clicked it most often."""
    hot = hot_categories(acts, categories).select("category_id")
    clicks = (acts.where(F.col("action_type") == "click")
              .select(F.col("click_category_id").alias("category_id"), "session_id"))
    # ``hot`` has at most ``categories`` rows by construction.
    counts = (clicks.join(F.broadcast(hot), "category_id", "left_semi")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count")))
    return top_k_per_group(counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id")], k)


def hot_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sessions of each of the ten hottest categories."""
    return top_sessions(actions(spark, data_dir)).select("category_id", "session_id", "click_count", "rank")


def page_conversion(acts: DataFrame, flow: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Single-step conversion between adjacent pages of ``flow``.

    Jumps are formed from all actions of a session in time order before any
    filtering; the rate divides direct a-to-b jumps by all views of a.
    """
    timed = acts.select("session_id", "page_id", "action_time", F.unix_seconds("action_time").alias("t"))
    jumps = keyed_scan(timed, ["session_id"], ["t", "page_id"], "t", lead=["page_id"]).select(
        "page_id", F.col("next_page_id").alias("next_page"))
    pairs = list(zip(flow[:-1], flow[1:]))
    nxt = F.element_at(F.map_from_arrays(F.array(*[F.lit(a) for a, _ in pairs]),
                                         F.array(*[F.lit(b) for _, b in pairs])), F.col("page_id"))
    per_page = (jumps.where(F.col("page_id").isin([a for a, _ in pairs]))
                .groupBy("page_id").agg(F.count(F.lit(1)).alias("view_count"),
                                        F.count_if(F.col("next_page") == nxt).alias("jump_count")))
    return per_page.where(F.col("jump_count") > 0).select(
        F.col("page_id").alias("from_page"), nxt.cast("long").alias("to_page"), "jump_count", "view_count",
        (F.col("jump_count") / F.col("view_count")).alias("rate"))


def page_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates of the page flow 1 to 7."""
    return page_conversion(actions(spark, data_dir))


def area_product_city_clicks(acts: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per area, product name and city name (dimension matches only)."""
    clicks = acts.where(F.col("action_type") == "click").select("city_id", "click_product_id")
    dims_city = bounded_broadcast(cities.select("city_id", "city_name", "area"))
    dims_product = bounded_broadcast(products.select(F.col("product_id").alias("click_product_id"),
                                                     "product_name"))
    return (clicks.join(dims_city, "city_id").join(dims_product, "click_product_id")
            .groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("clicks")))


def top_products_per_area(acts: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3,
                          ties: bool = False, remarks: bool = True) -> DataFrame:
    """The ``k`` most clicked product names per area, with their top-city shares.

    ``ties=False`` numbers rows 1..k (ties by name); ``ties=True`` keeps every
    name whose rank, with ties sharing a rank, is at most k.
    """
    per_city = area_product_city_clicks(acts, cities, products)
    per_product = per_city.groupBy("area", "product_name").agg(F.sum("clicks").alias("click_count"))
    order = [F.col("click_count").desc()] + ([] if ties else [F.col("product_name")])
    best = top_k_per_group(per_product, ["area"], order, k, ties=ties)
    if not remarks:
        return best.select("area", "product_name", "click_count", "rank")
    # ``best`` holds at most k rows per area (more only with ties).
    chosen = per_city.join(F.broadcast(best.select("area", "product_name")), ["area", "product_name"],
                           "left_semi")
    remark = share_summary(chosen, ["area", "product_name"], "city_name", "clicks", top=2,
                           out="city_remark")
    return best.join(remark, ["area", "product_name"]).select(
        "area", "product_name", "click_count", "rank", "city_remark")


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The city and product dimensions, registered as catalog views and read from there."""
    for name in ("city_info", "product_info"):
        load(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.table("city_info"), spark.table("product_info")


def top_products_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three product names per area with city shares, written as a table."""
    cities, products = _dims(spark, data_dir)
    ranking = top_products_per_area(actions(spark, data_dir), cities, products)
    out = job_dir(spark, "top_products_by_area") + "/ranking"
    ranking.write.parquet(out)
    return spark.read.parquet(out)


def top_products_by_area_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names per area whose click rank, ties sharing a rank, is at most three."""
    cities, products = _dims(spark, data_dir)
    return top_products_per_area(actions(spark, data_dir), cities, products, ties=True, remarks=False)


def product_counts(acts: DataFrame, products: DataFrame) -> DataFrame:
    """Order and payment counts per product from the id lists, with product names."""
    at = F.col("action_type")
    events = acts.select(F.explode(
        F.when(at == "order", F.transform("order_product_ids",
                                          lambda x: F.struct(x.alias("product_id"), F.lit(1).alias("o"),
                                                             F.lit(0).alias("p"))))
        .when(at == "pay", F.transform("pay_product_ids",
                                       lambda x: F.struct(x.alias("product_id"), F.lit(0).alias("o"),
                                                          F.lit(1).alias("p"))))
    ).alias("e")).select("e.*")
    counts = events.groupBy("product_id").agg(F.sum("o").alias("order_count"), F.sum("p").alias("pay_count"))
    names = bounded_broadcast(products.select("product_id", "product_name"))
    return counts.join(names, "product_id", "left").select("product_id", "product_name", "order_count",
                                                            "pay_count")


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product was ordered and paid, with its name."""
    return product_counts(actions(spark, data_dir), load(spark, data_dir, "product_info"))


def keyword_report(acts: DataFrame) -> DataFrame:
    """Search counts per keyword with e-mail local parts masked, flagging trailing mobile numbers."""
    searches = acts.where(F.col("action_type") == "search").select(
        mask_emails(F.col("search_keyword")).alias("masked_keyword"),
        flag_mobile_numbers(F.col("search_keyword")).alias("has_mobile"))
    return searches.groupBy("masked_keyword").agg(F.bool_or("has_mobile").alias("has_mobile"),
                                                  F.count(F.lit(1)).alias("search_count"))


def search_keyword_pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per masked keyword, with a mobile-number flag."""
    return keyword_report(actions(spark, data_dir))


def page_paths(acts: DataFrame) -> DataFrame:
    """One row per session: its pages in order, a page that follows itself written once, and the place of the first payment."""
    steps = acts.groupBy("session_id", "action_time", "page_id").agg(F.bool_or(F.col("action_type") == "pay").alias("pays"))
    sessions = steps.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("action_time", "page_id", "pays"))).alias("steps"))

    def turns(part: Column) -> Column:
        """The steps of ``part``, the first ones of a session, that come to another page."""
        return F.filter(part, lambda x, i: (i == 0) | ~F.get("steps", i - 1)["page_id"].eqNullSafe(x["page_id"]))

    paid = F.array_position(F.transform("steps", lambda x: F.coalesce(x["pays"], F.lit(False))), True)
    paths = sessions.select("session_id", F.get("steps", F.lit(0))["action_time"].alias("start_time"),
                            F.transform(turns(F.col("steps")), lambda x: x["page_id"]).alias("page_path"),
                            F.when(paid > 0, F.size(turns(F.slice("steps", 1, paid.cast("int"))))).alias("paid_position"))
    return paths.select("session_id", "start_time", "page_path",
                        F.size(F.array_distinct("page_path")).cast("long").alias("page_count"), "paid_position")


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of every session in order, and the place on that path of the first payment."""
    return page_paths(actions(spark, data_dir))


# --- Expected results as DuckDB SQL ------------------------------------------

_ACTIONS = f"WITH actions AS ({VISIT_ACTIONS_SQL})"

_CATEGORY_RANKING = _ACTIONS + """,
events AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM actions WHERE action_type = 'click'
  UNION ALL SELECT unnest(order_category_ids), 0, 1, 0 FROM actions WHERE action_type = 'order'
  UNION ALL SELECT unnest(pay_category_ids), 0, 0, 1 FROM actions WHERE action_type = 'pay'
), counts AS (
  SELECT category_id, sum(c)::BIGINT AS click_count, sum(o)::BIGINT AS order_count,
         sum(p)::BIGINT AS pay_count
  FROM events GROUP BY category_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                 category_id) AS INTEGER) AS rank, *
  FROM counts
)"""

HOT_CATEGORIES_TOP10_SQL = _CATEGORY_RANKING + """
SELECT rank, category_id, click_count, order_count, pay_count FROM ranked WHERE rank <= 10
"""

HOT_CATEGORY_TOP_SESSIONS_SQL = _CATEGORY_RANKING + """,
sessions AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions
  WHERE action_type = 'click' AND click_category_id IN (SELECT category_id FROM ranked WHERE rank <= 10)
  GROUP BY 1, 2
), best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)
                 AS INTEGER) AS rank
  FROM sessions
)
SELECT category_id, session_id, click_count, rank FROM best WHERE rank <= 10
"""

PAGE_CONVERSION_RATES_SQL = _ACTIONS + """,
jumps AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM actions
), per_page AS (
  SELECT page_id AS from_page, page_id + 1 AS to_page, count(*) AS view_count,
         count(*) FILTER (WHERE next_page = page_id + 1) AS jump_count
  FROM jumps WHERE page_id BETWEEN 1 AND 6 GROUP BY page_id
)
SELECT from_page, to_page, jump_count, view_count, jump_count / view_count AS rate
FROM per_page WHERE jump_count > 0
"""

_AREA_CLICKS = _ACTIONS + """,
clicks AS (
  SELECT c.area, p.product_name, c.city_name
  FROM actions a JOIN city_info c ON a.city_id = c.city_id
  JOIN product_info p ON a.click_product_id = p.product_id
  WHERE a.action_type = 'click'
), per_product AS (
  SELECT area, product_name, count(*) AS click_count FROM clicks GROUP BY 1, 2
)"""

# Exact percentage text: the ratio n / d rounded half to even at two decimals.
_PCT = """(
  CAST((({n}) * 10000) // ({d}) + CASE
      WHEN 2 * ((({n}) * 10000) % ({d})) > ({d}) THEN 1
      WHEN 2 * ((({n}) * 10000) % ({d})) = ({d}) AND ((({n}) * 10000) // ({d})) % 2 = 1 THEN 1
      ELSE 0 END AS BIGINT) // 100 || '.' ||
  lpad(CAST((CAST((({n}) * 10000) // ({d}) + CASE
      WHEN 2 * ((({n}) * 10000) % ({d})) > ({d}) THEN 1
      WHEN 2 * ((({n}) * 10000) % ({d})) = ({d}) AND ((({n}) * 10000) // ({d})) % 2 = 1 THEN 1
      ELSE 0 END AS BIGINT)) % 100 AS VARCHAR), 2, '0') || '%')"""

TOP_PRODUCTS_BY_AREA_SQL = _AREA_CLICKS + """,
best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_name) AS INTEGER)
         AS rank
  FROM per_product
), city_counts AS (
  SELECT area, product_name, city_name, count(*) AS clicks FROM clicks GROUP BY 1, 2, 3
), city_ranked AS (
  SELECT cc.*, b.click_count,
         row_number() OVER (PARTITION BY cc.area, cc.product_name ORDER BY clicks DESC, city_name) AS r,
         count(*) OVER (PARTITION BY cc.area, cc.product_name) AS n_cities
  FROM city_counts cc JOIN best b USING (area, product_name)
  WHERE b.rank <= 3
), remark AS (
  SELECT area, product_name,
    string_agg(city_name || ':' || """ + _PCT.format(n="clicks", d="click_count") + """, ',' ORDER BY r)
    || CASE WHEN max(n_cities) > 2 THEN ',other:' || """ + _PCT.format(
        n="max(click_count) - sum(clicks)", d="max(click_count)") + """ ELSE '' END AS city_remark
  FROM city_ranked WHERE r <= 2 GROUP BY 1, 2
)
SELECT b.area, b.product_name, b.click_count, b.rank, r.city_remark
FROM best b JOIN remark r USING (area, product_name) WHERE b.rank <= 3
"""

TOP_PRODUCTS_BY_AREA_RANKED_SQL = _AREA_CLICKS + """,
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM per_product
)
SELECT area, product_name, click_count, rank FROM ranked WHERE rank <= 3
"""

PRODUCT_ORDER_COUNTS_SQL = _ACTIONS + """,
events AS (
  SELECT unnest(order_product_ids) AS product_id, 1 AS o, 0 AS p FROM actions WHERE action_type = 'order'
  UNION ALL SELECT unnest(pay_product_ids), 0, 1 FROM actions WHERE action_type = 'pay'
), counts AS (
  SELECT product_id, sum(o)::BIGINT AS order_count, sum(p)::BIGINT AS pay_count FROM events GROUP BY 1
)
SELECT c.product_id, p.product_name, c.order_count, c.pay_count
FROM counts c LEFT JOIN product_info p USING (product_id)
"""

SEARCH_KEYWORD_PII_MASK_SQL = _ACTIONS + r""",
searches AS (
  SELECT regexp_replace(search_keyword,
           '[A-Za-z0-9_-]+(\.[A-Za-z0-9_+-]+)*@(([A-Za-z0-9-]+\.)+[A-Za-z]{2,})', '*****@\2', 'g')
           AS masked_keyword,
         COALESCE(regexp_full_match(right(search_keyword, 11),
           '(13[0-9]|14[579]|15[0-35-9]|18[0-9]|17[0135678])[0-9]{8}'), false) AS has_mobile
  FROM actions WHERE action_type = 'search'
)
SELECT masked_keyword, bool_or(has_mobile) AS has_mobile, count(*) AS search_count
FROM searches GROUP BY masked_keyword
"""

SESSION_PAGE_PATHS_SQL = f"""
WITH acts AS ({VISIT_ACTIONS_SQL}), a AS (
  SELECT session_id, action_time, page_id, bool_or(action_type = 'pay') AS pays FROM acts GROUP BY 1, 2, 3
), turns AS (
  SELECT *, page_id IS DISTINCT FROM lag(page_id) OVER w AS turn FROM a WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
), placed AS (
  SELECT *, sum(turn::INT) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS place FROM turns
)
SELECT session_id, min(action_time) AS start_time, list(page_id ORDER BY place) FILTER (turn) AS page_path,
       count(DISTINCT page_id) AS page_count, CAST(min(place) FILTER (pays) AS INTEGER) AS paid_position
FROM placed GROUP BY 1
"""
