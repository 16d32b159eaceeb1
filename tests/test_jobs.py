"""Jobs on hand-made rows (worked answers) and jobs whose result has no single exact form."""

import math

from pyspark.sql import functions as F

from eventlens.plans import behavior, sensors, streams
from tests.compare import data_dir

CLICK_SCHEMA = "user_id long, ad_id long, province string, city string, ts long, recv_ts timestamp"


def _ts(spark, rows, schema):
    return spark.createDataFrame(rows, schema.replace("recv_ts timestamp", "recv long")).withColumn(
        "recv_ts", F.timestamp_seconds("recv")).drop("recv")


LOGIN_SCHEMA = "user_id long, ip string, event_type string, event_time long, recv_ts timestamp"


ORDER_SCHEMA = "order_id long, event_type string, tx_id string, event_time long, recv_ts timestamp"


def test_no_drop_alerts(spark):
    # made-up readings of one sensor: rising, a drop, a rise that outlives the timer, end of input
    data = [(0, 10), (3, 12), (11, 12), (12, 5), (13, 6), (30, 7), (31, 8)]
    rd = _ts(spark, [("s", ts, vc, i) for i, (ts, vc) in enumerate(data)],
             "id string, ts long, vc int, recv_ts timestamp")
    out = sorted(tuple(r) for r in sensors.no_drop_alerts(rd).collect())
    assert out == [("s", 0, 10), ("s", 13, 23), ("s", 30, 40)]


def test_sample_size_and_repeatability(spark):
    d = data_dir("sf0.01")
    n = behavior.behavior(spark, d).count()
    first = behavior.behavior_sample(spark, d)
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, behavior.behavior_sample(spark, d).collect()))


def test_approx_visitors_within_bound(spark):
    d = data_dir("sf0.01")
    exact = {r.window_end: r.uv_count for r in behavior.unique_visitors_hourly(spark, d).collect()}
    approx = {r.window_end: r.uv_estimate for r in behavior.unique_visitors_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.06 * exact[w] for w in exact)


def test_market_batches_add_up(spark, tmp_path):
    events = streams.load(spark, data_dir("sf0.01"), "market_events")
    for half in (0, 1):
        events.where(F.col("user_id") % 2 == half).write.mode("append").parquet(f"{tmp_path}/market_events.parquet")
    got = {r.behavior: r.n for r in streams.market_per_batch_counts(spark, str(tmp_path)).groupBy("behavior").agg(
        F.sum("event_count").alias("n")).collect()}
    assert got == {r.behavior: r.n for r in events.groupBy("behavior").agg(F.count(F.lit(1)).alias("n")).collect()}
