"""Worked cases of very late rows, returning keys, and single lines of extreme length (all made up)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import mask_emails
from eventlens.plans import behavior, streams
from eventlens.sources.logs import parse_sensor_log, parse_visit_log
from eventlens.sources.custom import read_custom
from eventlens.streaming.run import start
from tests.compare import data_dir

DAY = 86_400
START = 1_772_323_200


def at(second: int) -> datetime:
    return datetime.fromtimestamp(START + second, timezone.utc)


@pytest.fixture
def shop(spark, tmp_path):
    """Orders, receipts and logins with rows that arrive five days late; other rows move the clock on."""
    orders = [(1, "create", "", 0, 1), (1, "pay", "a", 100, 5 * DAY), (2, "create", "", 10, 11), (2, "pay", "b", 20, 21),
              (2, "pay", "c", 5 * DAY, 5 * DAY + 1), (3, "create", "", 50, 51)]
    orders += [(100 + i, "create", "", i * DAY, i * DAY + 1) for i in range(1, 6)]
    receipts = [("a", "card", 103, 5 * DAY + 2), ("b", "card", 25, 30), *[(f"r{i}", "card", i * DAY, i * DAY) for i in range(1, 6)]]
    logins = [(7, "ip", "fail", 0, 1), (7, "ip", "fail", 1, 5 * DAY), *[(8, "ip", "success", i * DAY, i * DAY) for i in range(6)]]
    spark.createDataFrame([(o, k, t, START + e, at(r)) for o, k, t, e, r in orders],
                          "order_id bigint, event_type string, tx_id string, event_time bigint, recv_ts timestamp") \
        .write.parquet(f"{tmp_path}/order_events.parquet")
    spark.createDataFrame([(t, c, START + e, at(r)) for t, c, e, r in receipts],
                          "tx_id string, pay_channel string, event_time bigint, recv_ts timestamp") \
        .write.parquet(f"{tmp_path}/receipts.parquet")
    spark.createDataFrame([(u, i, k, START + e, at(r)) for u, i, k, e, r in logins],
                          "user_id bigint, ip string, event_type string, event_time bigint, recv_ts timestamp") \
        .write.parquet(f"{tmp_path}/logins.parquet")
    return str(tmp_path)


def test_late_payment_counts_and_second_payment_changes_nothing(spark, shop):
    rows = streams.order_pay_timeouts(spark, shop).where("order_id < 100").collect()
    assert sorted((r.order_id, r.status, r.tx_id) for r in rows) == [(1, "paid", "a"), (2, "paid", "b"), (3, "timeout", None)]


def test_late_failure_keeps_its_alerts(spark, shop):
    bursts = streams.login_failure_bursts(spark, shop).collect()
    pairs = streams.consecutive_login_failures(spark, shop).collect()
    assert [(r.user_id, r.fail_count) for r in bursts] == [(7, 2)]
    assert [(r.user_id, r.second_time - r.first_time) for r in pairs] == [(7, 1)]


def test_late_receipt_matches_its_payment(spark, shop):
    rows = streams.payment_receipt_reconcile(spark, shop).where("tx_id IN ('a', 'b', 'c')").collect()
    assert sorted((r.tx_id, r.status) for r in rows) == [("a", "matched"), ("b", "matched"), ("c", "no_receipt")]


def test_long_lines_are_parsed(spark):
    ids = ",".join(["12"] * 100_000)
    line = f"2026-03-01_1_s_2_2026-03-01 10:00:00_null_-1_-1_{ids}_{ids}_null_null_3"
    bad = line.replace("12,12_", "12,x_")
    rows = parse_visit_log(spark.createDataFrame([(line,), (bad,)], "line string")).select(
        "valid", F.size("order_product_ids").alias("n")).collect()
    assert [(r.valid, r.n) for r in rows] == [(True, 100_000), (False, 100_000)]
    dotted = ".".join(["a"] * 10_000)
    masked = spark.createDataFrame([(dotted,), (f"{dotted}@mail.example.com x",), (f"me@{dotted}.com",)], "t string") \
        .select(mask_emails(F.col("t")).alias("t")).collect()
    assert masked[0].t == dotted and masked[1].t == "*****@mail.example.com x"
    far = parse_sensor_log(spark.createDataFrame([("x,99999999999999999,5", None)], "line string, recv_ts timestamp")).first()
    assert far.valid and far.ts == 99999999999999999 and far.event_time is None


def test_sample_does_not_depend_on_the_file_split(spark):
    def sample(split: str):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return sorted(map(str, behavior.behavior_sample(spark, data_dir("sf0.01"), fraction=0.05).collect()))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        assert sample("64k") == sample("128m") != []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_new_file_with_an_earlier_name_is_read_once(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for name in ("b.txt", "a.txt"):
        (folder / name).write_text(f"line of {name}\n")
        start(read_custom(spark, str(folder)).writeStream.format("parquet").option("path", f"{tmp_path}/out"),
              f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["line of a.txt", "line of b.txt"]
