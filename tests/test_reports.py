"""Shop reports against answers worked out by hand or by plain code (all rows are made up)."""

import random
from datetime import datetime, timedelta, timezone

from eventlens.operators.graph import connected_groups
from eventlens.plans import reports

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def plain_groups(links):
    """The smallest node of each node's group, by joining sets."""
    groups = {}
    for a, b in links:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(joined, joined))
    return {node: min(group) for node, group in groups.items() if len(group) > 1}


def test_groups_follow_chains_stars_and_loops(spark):
    rnd = random.Random(4)
    chain = [(i, i + 1) for i in range(1_000, 1_150)]
    rnd.shuffle(chain)
    links = chain + [(7, i) for i in range(20, 90)] + [(5, 5), (300, 301), (301, 302), (302, 300), (300, 301)]
    links += [(rnd.randrange(2_000, 2_400), rnd.randrange(2_000, 2_400)) for _ in range(150)]
    found = connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.group_id for r in found} == plain_groups(links)
    assert connected_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_accounts_are_linked_by_successful_logins_only(spark):
    rows = [(3, "a", "success"), (2, "a", "success"), (2, "b", "success"), (9, "b", "success"), (9, "b", "success"),
            (1, "b", "fail"), (4, None, "success"), (5, None, "success"), (6, "c", "success"), (9, "d", "success")]
    logins = spark.createDataFrame([(u, ip, kind, 0, NOON) for u, ip, kind in rows],
                                   "user_id long, ip string, event_type string, event_time long, recv_ts timestamp")
    assert sorted(map(tuple, reports.link_accounts(logins).collect())) == [(2, 2, 3, 3), (3, 2, 3, 3), (9, 2, 3, 3)]


def test_first_install_decides_the_channel(spark):
    market = spark.createDataFrame([
        (1, "install", "b", 5_000), (1, "install", "a", 5_000), (1, "install", None, 5_000), (1, "uninstall", "b", 5_000),
        (2, "install", None, 1_000), (2, "uninstall", "a", 1_001), (3, "download", "a", 0), (4, "install", "a", 9_000)],
        "user_id long, behavior string, channel string, ts long")
    bought = [(1, 4), (1, 5), (1, 5), (1, 6), (3, 9), (4, 8)]
    events = spark.createDataFrame([(u, 1, 1, "buy", s, NOON + timedelta(seconds=s)) for u, s in bought],
                                   "user_id long, item_id long, category_id int, behavior string, ts long, recv_ts timestamp")
    assert sorted(map(tuple, reports.customers_by_channel(market, events).collect()), key=str) == [
        ("a", 2, 0, 1, 2, 0.5), (None, 1, 1, 0, 0, 0.0)]


def test_delays_are_exact_and_may_be_missing(spark):
    orders = spark.createDataFrame([(i, "pay", f"t{i}", 100) for i in range(20)] + [(99, "create", "", 0)],
                                   "order_id long, event_type string, tx_id string, event_time long")
    receipts = spark.createDataFrame([(f"t{i}", "card", 99 + i) for i in range(20)] + [("t3", "bank", 500), ("x", None, 1), ("", "card", 1)],
                                     "tx_id string, pay_channel string, event_time long")
    assert sorted(map(tuple, reports.confirmation_delays(orders, receipts).collect()), key=str) == [
        ("card", 20, 0, 8, 17, 18), (None, 1, 1, None, None, None)]
