"""Stored tables read in place as streams: several batches, late rows, far-off clocks and empty tables (all rows are made up)."""

import os
import random
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.plans import sensors, streams, traffic
from eventlens.session import job_dir, shared_dir, use_rocksdb
from eventlens.streaming import changelog, run
from eventlens.streaming.changelog import count_changes
from eventlens.streaming.run import StoredStream, per_batch, run_stored
from tests.compare import data_dir

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def table_of_files(spark, path, schema: str, files: list[list[tuple]]) -> str:
    """A table whose files were written one after the other."""
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))
    return str(path)


def request(at: int, url: str, arrival: int) -> tuple:
    stamp = (NOON + timedelta(seconds=at)).strftime("%d/%m/%Y:%H:%M:%S")
    return f"10.0.0.1 - - {stamp} +0000 GET {url} 200 5", NOON + timedelta(seconds=arrival)


def test_a_late_request_changes_a_ranking(spark, tmp_path):
    first = [request(0, "/a", 0), request(1, "/b", 1), request(2, "/b", 2), request(601, "/c", 601)]
    # Two requests for /a come late: the window that ends at 600 still takes those that arrive before 661.
    second = [request(3, "/a", 640), request(4, "/a", 641), request(700, "/c", 700), request(5, "/b", 701), request(6, "/b", 702)]
    path = table_of_files(spark, tmp_path / "log", "line string, recv_ts timestamp", [first, second])
    base = job_dir(spark, "late_urls")
    found = streams.rank_url_stream(spark, StoredStream(spark, path, batch_bytes=1), base)

    def ranking(rows) -> list[tuple]:
        window = rows.where(F.unix_seconds("window_end") == int(NOON.timestamp()) + 600)
        return sorted((r["rank"], r["url"], r["hit_count"]) for r in window.collect())

    before = spark.read.parquet(f"{base}/ranking/batch=0").select("window_end", F.inline("top"))
    assert ranking(before) == [(1, "/b", 2), (2, "/a", 1)]
    assert ranking(found) == [(1, "/a", 3), (2, "/b", 2)]
    # All windows together equal those of one batch.
    whole = streams.rank_url_stream(spark, StoredStream(spark, path), job_dir(spark, "late_urls"))
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_rare_urls_are_left_out_before_windows_are_sorted(spark):
    rng = random.Random(3)
    # Five popular pages and many rare ones; late requests count from a later window on.
    urls = ["/a", "/b", "/c", "/d", "/e"] * 60 + [f"/item/{i}" for i in range(150)]
    data = []
    for url in urls * 2:
        t = rng.randrange(0, 120)
        data.append((url, t, rng.choice([None, None, None, t - t % 5 - 40, t - t % 5 - 10])))
    data += [("/x", 500, None), ("/y", 503, None), ("/y", 503, None)]  # a quiet time with fewer than five urls
    gets = spark.createDataFrame(data, "url string, t long, first long")
    expected = Counter()
    for url, t, first in data:
        for start in range(t // 5 * 5 - 55, t // 5 * 5 + 1, 5):
            if first is None or start >= first:
                expected[start, url] += 1
    best = []
    for start in {s for s, _ in expected}:
        ranked = sorted((-n, url) for (s, url), n in expected.items() if s == start)[:5]
        best += [(start + 60, url, -n, rank) for rank, (n, url) in enumerate(ranked, 1)]
    found = traffic.rank_urls(gets, 60, 5, F.col("first")).select(F.unix_seconds("window_end"), "url", "hit_count", "rank")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, best))

    counts = spark.createDataFrame([(datetime.fromtimestamp(s, timezone.utc), url, n) for (s, url), n in expected.items()],
                                   "window_start timestamp, url string, hit_count long")
    assert traffic.able_to_rank(counts, gets, 60, F.col("first"), 5).count() < counts.count() / 3


def test_batches_follow_the_files_and_leave_the_table_alone(spark, tmp_path):
    path = table_of_files(spark, tmp_path / "t", "n long", [[(1,)], [(2,), (3,)], [(4,)]])
    sizes = []
    source = StoredStream(spark, path, {"n": 99}, f"{tmp_path}/end", batch_bytes=1)
    run_stored(source, lambda stream: per_batch(stream, lambda rows, batch: sizes.append(rows.count())), f"{tmp_path}/checkpoint")
    assert [n for n in sizes if n] == [1, 2, 1, 1]
    assert spark.read.parquet(path).count() == 4


def test_hours_close_while_the_stream_runs(spark, tmp_path):
    start, hour = int(NOON.timestamp()), 3600
    files = [[(1, "pv", start + h * hour, NOON + timedelta(hours=h))] for h in range(8)]
    files[7].append((1, "pv", start + 6 * hour, NOON + timedelta(hours=7)))  # an hour late
    files[7].append((1, "pv", start - 400 * 86_400, NOON + timedelta(hours=7)))  # a wrong clock
    table_of_files(spark, tmp_path / "user_behavior.parquet", "item_id long, behavior string, ts long, recv_ts timestamp", files)
    found = {r["s"]: r["pv_count"] for r in streams.page_views_hourly(spark, str(tmp_path)).select(
        F.unix_seconds("window_start").alias("s"), "pv_count").collect()}
    expected = {start + h * hour: 1 for h in range(8)} | {start + 6 * hour: 2, (start - 400 * 86_400) // hour * hour: 1}
    assert found == expected


FAR = "z,99999999999999999,5"  # a valid reading whose clock is far off
SENSOR_JOBS = [streams.sensor_no_drop_alerts, streams.sensor_heartbeat, streams.late_readings_side_output,
               streams.late_readings_stream, sensors.sensor_threshold_control]


@pytest.mark.parametrize("job", SENSOR_JOBS, ids=lambda job: job.__name__)
def test_one_far_off_reading_changes_nothing_else(spark, tmp_path, job):
    start = int(NOON.timestamp())
    rows = [(f"s,{start + t},{vc}", NOON + timedelta(seconds=t)) for t, vc in [(0, 50), (1, 60), (2, 70), (30, 40), (31, 90)]]
    limits = [(1, start + 10, 45)]
    found = []
    for name, lines in (("plain", rows), ("far", [*rows, (FAR, NOON + timedelta(seconds=40))])):
        folder = tmp_path / name
        spark.createDataFrame(lines, "line string, recv_ts timestamp").write.parquet(f"{folder}/sensor_log.parquet")
        spark.createDataFrame(limits, "change_id long, changed_at long, limit_vc int").write.parquet(f"{folder}/level_limits.parquet")
        found.append(sorted(str(r) for r in job(spark, str(folder)).where("id != 'z'").collect()))
    assert found[0] == found[1] != []


EMPTY_JOBS = [streams.word_count_stream_upsert, streams.daily_top_ads_by_area, streams.channel_counts_upsert,
              streams.channel_behavior_counts, streams.sensor_latest_upsert, streams.market_per_batch_counts, streams.hot_urls,
              streams.page_views_hourly, streams.order_pay_timeouts]


@pytest.mark.parametrize("job", EMPTY_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    for table in ("documents", "ad_clicks", "city_info", "market_events", "sensor_log", "access_log", "user_behavior", "order_events"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_changes_add_up_to_the_counts_after_restarts(spark, tmp_path):
    table, out = tmp_path / "clicks", f"{tmp_path}/changes"
    use_rocksdb(spark)
    for rows in ([(1,), (1,), (2,)], [(2,), (3,), (None,)], [(1,)]):
        table_of_files(spark, table, "ad_id long", [rows])
        # Each run starts anew from the checkpoint and finds one more file.
        streams.write_changes(lambda clicks: count_changes(clicks, "ad_id"), [StoredStream(spark, str(table))], out, f"{tmp_path}/checkpoint")
    changes = spark.read.parquet(out)
    assert sorted((r.change, r.op, r.n) for r in changes.where("ad_id = 1").collect()) == [(1, "+I", 2), (2, "+U", 3), (2, "-U", 2)]
    sign = F.when(F.col("op") == "-U", -F.col("n")).otherwise(F.col("n"))
    assert {r.ad_id: r.n for r in changes.groupBy("ad_id").agg(F.sum(sign).alias("n")).collect()} == {1: 3, 2: 2, 3: 1, None: 1}


@pytest.mark.parametrize("idle_seconds", [600, 1])
def test_join_pads_takes_back_and_forgets(spark, tmp_path, idle_seconds):
    use_rocksdb(spark)
    pays, receipts, out = tmp_path / "pays", tmp_path / "receipts", f"{tmp_path}/changes"
    order, found = 2**60 + 1, []
    for paid, received in ((["a", "b"], ["c"]), (["c"], ["a"])):
        table_of_files(spark, pays, "order_id long, event_type string, tx_id string, event_time long, recv_ts timestamp",
                       [[(order, "pay", tx, 5, NOON) for tx in paid]])
        table_of_files(spark, receipts, "tx_id string, pay_channel string, event_time long, recv_ts timestamp",
                       [[(tx, "card", 6, NOON) for tx in received]])
        time.sleep(1.5)
        streams.write_changes(lambda p, r: streams.join_receipts(p, r, idle_seconds),
                              [StoredStream(spark, str(t)) for t in (pays, receipts)], out, f"{tmp_path}/checkpoint")
        rows = spark.read.parquet(out).select("tx_id", "op", "order_id", "receipt_time").collect()
        found.append({tuple(r) for r in rows})
    padded = {("a", "+I", order, None), ("b", "+I", order, None)}
    assert found[0] == padded
    # With a second of memory, the partners of the first run are forgotten, and the late payment stays without one.
    late = {("a", "-D", order, None), ("a", "+I", order, 6), ("c", "+I", order, 6)} if idle_seconds > 1 else {("c", "+I", order, None)}
    assert found[1] == padded | late


def test_keys_that_share_a_state_are_joined_apart(spark, tmp_path, monkeypatch):
    use_rocksdb(spark)
    monkeypatch.setattr(changelog, "BUCKETS", 1)
    at = lambda seconds: NOON + timedelta(seconds=seconds)
    # Made-up payments and receipts: a is paid before its receipt, b after it, c has no receipt, d comes twice on both sides.
    table_of_files(spark, tmp_path / "pays", "order_id long, event_type string, tx_id string, event_time long, recv_ts timestamp",
                   [[(1, "pay", "a", 1, at(1)), (2, "pay", "b", 2, at(4)), (3, "pay", "c", 3, at(2)), (4, "pay", "d", 4, at(1)),
                     (5, "pay", "d", 5, at(6))]])
    table_of_files(spark, tmp_path / "receipts", "tx_id string, pay_channel string, event_time long, recv_ts timestamp",
                   [[("a", "card", 11, at(3)), ("b", "card", 12, at(3)), ("d", "card", 13, at(5)), ("d", "card", 14, at(7))]])
    streams.write_changes(streams.join_receipts, [StoredStream(spark, f"{tmp_path}/{t}") for t in ("pays", "receipts")],
                          f"{tmp_path}/changes", f"{tmp_path}/checkpoint")
    rows = [(r.tx_id, r.op, r.order_id, r.receipt_time) for r in spark.read.parquet(f"{tmp_path}/changes/batch=0").collect()]
    assert [r for r in rows if r[0] == "d"] == [
        ("d", "+I", 4, None), ("d", "-D", 4, None), ("d", "+I", 4, 13), ("d", "+I", 5, 13), ("d", "+I", 4, 14), ("d", "+I", 5, 14)]
    assert [r for r in rows if r[0] != "d"] == [
        ("a", "+I", 1, None), ("c", "+I", 3, None), ("a", "-D", 1, None), ("a", "+I", 1, 11), ("b", "+I", 2, 12)]


def test_keyed_state_has_few_tasks_however_many_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run, "STATE_TASKS", 1)
    start = int(NOON.timestamp())
    # Made-up logins: each of the users fails twice.
    table_of_files(spark, tmp_path / "logins.parquet", "user_id long, ip string, event_type string, event_time long, recv_ts timestamp",
                   [[(user, "10.0.0.1", "fail", start + t, NOON + timedelta(seconds=t)) for user in range(20) for t in (0, 1)]])
    jobs = f"{shared_dir(spark)}/eventlens/login_failure_bursts"
    known = set(os.listdir(jobs)) if os.path.isdir(jobs) else set()
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "20")
    try:
        found = streams.login_failure_bursts(spark, str(tmp_path)).collect()
        assert spark.conf.get(name) == "20"
    finally:
        spark.conf.set(name, before)
    assert sorted(tuple(r) for r in found) == [(user, start, start + 1, 2) for user in range(20)]
    job, = set(os.listdir(jobs)) - known
    stores = [d for d in os.listdir(f"{jobs}/{job}/checkpoint/state/0") if d.isdigit()]
    assert len(stores) == 2 * spark.sparkContext.defaultParallelism


def test_a_view_is_kept_once_for_all_its_windows(spark, tmp_path):
    start = int(NOON.timestamp())
    views = [(1, "pv", start + t, NOON + timedelta(seconds=t)) for t in (0, 10, 20, 400)]
    table_of_files(spark, tmp_path / "user_behavior.parquet", "item_id long, behavior string, ts long, recv_ts timestamp", [views])
    panes = f"{shared_dir(spark)}/eventlens/panes"
    before = set(os.listdir(panes)) if os.path.isdir(panes) else set()
    counts = sorted(r.view_count for r in streams.hot_items_sliding(spark, str(tmp_path)).collect())
    assert counts == [1, 3] + [4] * 11
    query, = set(os.listdir(panes)) - before
    kept = spark.read.parquet(f"{panes}/{query}/counts/batch=0", f"{panes}/{query}/counts/batch=1").where("item_id = 1")
    assert {(r.pane - start, r.n) for r in kept.collect()} <= {(0, 3), (300, 1), (0, 2), (0, 1)}


def test_watermark_waits_for_views_that_arrive_together(spark):
    start = int(NOON.timestamp())
    # Made-up views: the second pair arrives at one time, 50 seconds apart by their own clocks.
    views = spark.createDataFrame([(start - 60, NOON - timedelta(minutes=2)), (start, NOON), (start - 50, NOON)], "ts long, recv_ts timestamp")
    assert streams.longest_delay(views, "ts") == 51
    assert streams.longest_delay(views.union(spark.createDataFrame([(start - 90, None)], views.schema)), "ts") == 91
    assert streams.longest_delay(views.limit(0), "ts") == 1


def test_only_actions_of_open_sessions_are_kept(spark, tmp_path):
    start = int(NOON.timestamp())
    # Made-up actions: user 1 is done long before the end, user 2 is active until then.
    actions = [(user, 7, 1, "pv", start + t, NOON + timedelta(seconds=t))
               for user, t in ((1, 0), (1, 1800), (1, 3601), (2, 0), (2, 40_000), (2, 41_800), (3, 43_000))]
    table_of_files(spark, tmp_path / "user_behavior.parquet",
                   "user_id long, item_id long, category_id int, behavior string, ts long, recv_ts timestamp", [actions])
    runs = f"{shared_dir(spark)}/eventlens/shopping_sessions"
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    found = sorted((r.user_id, int(r.session_start.timestamp()) - start, r.action_count)
                   for r in streams.shopping_sessions(spark, str(tmp_path)).collect())
    assert found == [(1, 0, 2), (1, 3601, 1), (2, 0, 1), (2, 40_000, 2), (3, 43_000, 1)]
    run, = set(os.listdir(runs)) - before
    assert {(r.user_id, r.ts - start) for r in spark.read.parquet(f"{runs}/{run}/open/batch=0").collect()} == {
        (2, 40_000), (2, 41_800), (3, 43_000)}
