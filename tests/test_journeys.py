"""Shopper journeys against answers worked out by hand (all rows are made up)."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.operators.layout import spread
from eventlens.plans import ingest, journeys
from eventlens.session import job_dir
from eventlens.sources.logs import parse_sensor_log, visit_actions

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
T = int(NOON.timestamp())
EVENTS = "user_id long, item_id long, category_id int, behavior string, ts long, recv_ts timestamp"
CLICKS = "user_id long, ad_id long, province string, city string, ts long, recv_ts timestamp"


def events(spark, rows):
    """Behaviour rows from (user, category, behaviour, seconds after noon)."""
    return spark.createDataFrame([(u, 1, c, b, T + s, NOON + timedelta(seconds=s)) for u, c, b, s in rows], EVENTS)


def visits(spark, rows):
    """Valid actions' lines from (session, page, second, field, value)."""
    lines = []
    for session, page, second, field, value in rows:
        set_fields = {"search": "null", "category": "-1", "product": "-1", "orders": "null", "pays": "null", field: value}
        if field == "click":
            set_fields.update(category="3", product=value)
        f = set_fields
        lines.append((f"2026-03-01_7_{session}_{page}_2026-03-01 12:00:{second:02d}_{f['search']}_{f['category']}_"
                      f"{f['product']}_{f['orders']}_{f['orders']}_{f['pays']}_{f['pays']}_1",))
    return spark.createDataFrame(lines, "line string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_purchase_goes_to_the_last_click_within_a_day(spark):
    clicks = spark.createDataFrame([
        (1, 10, None, "c", T, NOON), (1, 20, "p", "c", T + 5, NOON), (1, 20, "p", "c", T + 5, NOON),  # the last one repeats
        (1, 30, "p", "c", T + 50, NOON), (2, 10, "p", "c", T, NOON), (3, 40, "p", "c", T, NOON)], CLICKS)
    bought = events(spark, [(1, 1, "buy", 5), (1, 1, "buy", 6), (1, 1, "buy", 6), (2, 1, "buy", 86400),
                            (3, 1, "buy", 86401), (4, 1, "buy", 0), (1, 1, "pv", 7)])
    got = rows(journeys.attribute_purchases(clicks, bought))
    assert got == sorted([(10, 2, 1, 1), (20, 1, 2, 1), (30, 1, 0, 0), (40, 1, 0, 0), (None, 0, 2, 2)], key=str)


def test_funnel_needs_its_steps_in_order(spark):
    got = rows(journeys.purchase_funnel(events(spark, [
        (1, 1, "pv", 1), (1, 1, "cart", 2), (1, 1, "buy", 3),      # all steps
        (2, 1, "cart", 1), (2, 1, "pv", 2), (2, 1, "buy", 3),      # chosen before the view only
        (3, 1, "pv", 1), (3, 1, "buy", 2), (3, 1, "fav", 3),       # bought before the choice
        (4, 1, "buy", 1), (5, 2, "pv", 1), (5, 2, "fav", 1), (5, 2, "buy", 1), (6, 3, "PV", 1)])))
    assert got == [(1, 3, 2, 1, 1 / 3), (2, 1, 1, 1, 1.0)]


def test_cohorts_count_buyers_by_day(spark):
    day = 86400
    got = rows(journeys.purchase_cohorts(events(spark, [
        (1, 1, "buy", 0), (1, 1, "buy", 60), (1, 1, "buy", 2 * day), (2, 1, "buy", 0), (3, 1, "buy", day), (4, 1, "pv", 0)])))
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert got == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_search_leads_to_the_actions_before_the_next_search(spark):
    lines = visits(spark, [("a", 1, 1, "search", " Red  Shoes"), ("a", 2, 2, "click", "5"), ("a", 3, 3, "search", "hat"),
                           ("a", 3, 3, "search", "hat"), ("a", 4, 4, "search", "red shoes"), ("a", 5, 5, "orders", "1,2"),
                           ("a", 6, 6, "pays", "1"), ("b", 1, 1, "click", "5")])
    assert rows(journeys.searches_with_outcome(lines)) == [("hat", 1, 0, 0, 0, 1), ("red shoes", 2, 1, 1, 1, 0)]


def test_repeated_searches_take_no_exchange_of_their_own(spark):
    lines = visits(spark, [("a", 1, 1, "search", "hat"), ("a", 1, 1, "search", "hat"), ("a", 1, 1, "search", "cap"), ("a", 2, 2, "click", "5"),
                           ("a", 2, 2, "click", "5"), ("b", 1, 1, "search", "hat"), ("b", 1, 1, "search", "hat")])
    found = journeys.searches_with_outcome(lines)
    # Searches of the same second and page follow in the order of their lines.
    assert rows(found) == [("cap", 1, 0, 0, 0, 1), ("hat", 2, 1, 0, 0, 1)]
    plan = found._jdf.queryExecution().toString()
    assert "hashpartitioning(session_id" in plan and "hashpartitioning(line" not in plan


def test_landing_pages_and_baskets(spark):
    acts = visit_actions(visits(spark, [
        ("a", 9, 1, "click", "5"), ("a", 4, 1, "click", "5"), ("a", 2, 11, "pays", "1"), ("b", 4, 30, "click", "5"),
        ("c", 1, 1, "orders", "2,1,2"), ("c", 1, 2, "orders", "1"), ("c", 1, 3, "orders", "3,1,2")]))
    assert rows(journeys.landing_pages(acts)) == [(1, 1, 0, 0, 2.0), (4, 2, 1, 1, 5.0)]
    products = spark.createDataFrame([(1, "cup"), (2, "cup")], "product_id long, product_name string")
    pairs = journeys.basket_pairs(acts, products, job_dir(spark, "baskets_test") + "/pairs")
    assert rows(pairs) == [(1, 2, "cup", "cup", 2, 1.0), (1, 3, "cup", None, 1, 1.0), (2, 3, "cup", None, 1, 1.5)]


def test_line_quality_of_dirty_and_empty_logs(spark):
    log = spark.createDataFrame([(x, NOON) for x in ("s,1,2", "s,1,2", "", "  ", "# note", "s,1,x")],
                                "line string, recv_ts timestamp")
    assert rows(ingest.line_quality(parse_sensor_log(log), "sensor_log")) == [("sensor_log", 6, 2, 4, 2, 1)]
    assert rows(ingest.line_quality(parse_sensor_log(log.limit(0)), "sensor_log")) == [("sensor_log", 0, 0, 0, 0, 0)]


def test_tasks_keep_their_size_as_a_table_grows(spark):
    keyed = spark.range(400).selectExpr("id % 100 AS k")
    for times in (1, 4):
        table = keyed.crossJoin(spark.range(times).select())
        places = spread(table, "k", rows=20).select("k", F.spark_partition_id().alias("task"))
        assert places.distinct().count() == 100
        assert places.agg(F.max("task")).first()[0] >= 15 * times


def test_favourites_are_found_without_a_sort(spark, capsys):
    # Made-up views: user 1 has a tie, user 2 a category at either end of the int range, user 3 none.
    views = [(1, 5), (1, 5), (1, 4), (1, 4), (1, 3), (2, -2**31), (2, 2**31 - 1), (4, 2**31 - 1)]
    events = spark.createDataFrame([(u, c, "pv", 10) for u, c in views] + [(3, 1, "buy", 10)],
                                   "user_id long, category_id int, behavior string, ts long")
    others = [spark.createDataFrame([], s) for s in (
        "user_id long, ts long", "user_id long, event_time long, event_type string", "user_id long, ts long",
        "user_id long, session_id string, action_time timestamp", "user_id long, ts timestamp")]
    profiles = journeys.activity_profiles(events, *others)
    assert {r.user_id: r.favourite_category for r in profiles.collect()} == {1: 4, 2: -2**31, 3: None, 4: 2**31 - 1}
    profiles.explain()
    assert "SortAggregate" not in capsys.readouterr().out
