"""Jobs with several outputs: each one is read back and compared with a worked answer (all rows are made up)."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.plans import ingest, sensors, streams
from eventlens.session import job_dir

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def arrivals(rows):
    """Each row with an arrival time one second after the row before it."""
    return [(*row, NOON + timedelta(seconds=i)) for i, row in enumerate(rows)]


def test_ingest_keeps_rejected_lines_and_counts(spark):
    lines = ["s1,100,5", "s1,x,5", '{"id": "s2", "ts": 101, "vc": 6}', "", None, "# note"]
    log = spark.createDataFrame(arrivals([(line,) for line in lines]), "line string, recv_ts timestamp")
    result = ingest.ingest_sensor_log(log, job_dir(spark, "ingest_test") + "/tables")
    parsed = spark.read.parquet(result.parsed_path)
    assert sorted((r.id, r.ts, r.vc, r.line) for r in parsed.collect()) == [("s1", 100, 5, None), ("s2", 101, 6, None)]
    rejected = spark.read.parquet(result.quarantine_path)
    assert {(r.line, r.recv_ts is None) for r in rejected.collect()} == {(lines[i], False) for i in (1, 3, 4, 5)}
    assert tuple(spark.read.parquet(result.counts_path).first()) == (2, 4)


def test_late_reading_leaves_the_counts_and_an_accepted_one_revises_them(spark):
    # 101 comes after 108, within the allowed lateness; 102 comes after 120, too late for its window.
    rows = arrivals([("s", ts, 1) for ts in (100, 108, 101, 120, 102)])
    readings = spark.createDataFrame(rows, "id string, ts long, vc int, recv_ts timestamp")
    base = job_dir(spark, "late_test")
    streams.divert_late_readings(spark, sensors.tag_late(readings), base, slices=3)
    assert [r.ts for r in spark.read.parquet(f"{base}/readings/is_late=true").collect()] == [102]
    counts = streams.KeyedTable(spark, f"{base}/window_counts", ["id", "window_start"]).read()
    found = counts.select(F.unix_seconds("window_start").alias("start"), "n").collect()
    assert sorted(map(tuple, found)) == [(100, 2), (105, 1), (120, 1)]


def test_view_stamped_a_year_early_forms_its_own_hour(spark, tmp_path):
    now, year = int(NOON.timestamp()), 365 * 86_400
    rows = arrivals([(1, 5, 1, "pv", ts) for ts in (now, now + 4000, now - year, now + 1, now + 8000)] + [(1, 5, 1, "PV", now)])
    spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, ts long, recv_ts timestamp") \
        .write.parquet(f"{tmp_path}/user_behavior.parquet")
    hours = streams.page_views_hourly(spark, str(tmp_path)).select(F.unix_seconds("window_start").alias("s"), "pv_count")
    assert sorted(map(tuple, hours.collect())) == [(now - year, 1), (now, 2), (now + 3600, 1), (now + 7200, 1)]
