"""Streams against their batch forms, restarts, idempotent sinks and payloads."""

import os

from pyspark.sql import functions as F

from eventlens.plans import behavior
from eventlens.session import job_dir
from eventlens.sources.custom import read_custom
from eventlens.streaming.run import Replay, run_replayed, start
from tests.compare import data_dir


def test_windowed_stream_matches_batch_when_nothing_is_late(spark):
    events = behavior.behavior(spark, data_dir("sf0.01")).where(F.col("ts") >= 1772323200)
    # Arrival in event order, so no row can be late for the watermark.
    ordered = events.withColumn("recv_ts", F.timestamp_seconds("ts"))
    base = job_dir(spark, "views_stream")
    replay = Replay(ordered, F.col("ts"), 3, f"{base}/input")

    def build(stream):
        timed = stream.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "1 hour")
        counts = (timed.where(F.col("behavior") == "pv").groupBy(F.window("event_time", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("pv_count")))
        return counts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")

    run_replayed(spark, replay, build, f"{base}/checkpoint")
    streamed = {r.w.start: r.pv_count for r in spark.read.parquet(f"{base}/out").collect()}
    batch = {r.window_start: r.pv_count for r in behavior.hourly_views(ordered).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())
    # Only the hours still open at the end of input are missing.
    assert len(batch) - len(streamed) <= 2


def test_custom_source_resumes_from_checkpoint(spark):
    base = job_dir(spark, "custom_source")
    folder = f"{base}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as fh:  # made-up lines
        fh.write("one\ntwo\n")
    sink, ckpt = f"{base}/out", f"{base}/ckpt"

    def run():
        q = start(read_custom(spark, folder).writeStream.format("parquet").option("path", sink), ckpt,
                  available_now=True)
        q.awaitTermination()
    run()
    with open(f"{folder}/b.txt", "w") as fh:
        fh.write("three\n")
    run()
    got = sorted((r.file, r.line_no, r.line) for r in spark.read.parquet(sink).collect())
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("b.txt", 1, "three")]


def test_stream_joins_and_first_seen(spark):
    from eventlens.operators.joins import validity_ranges
    from eventlens.streaming.joins import first_seen, stream_match, with_control
    base = job_dir(spark, "stream_joins")
    schema_l, schema_r = "tx string, p long", "tx string, r long"
    # made-up payments and receipts arriving in two rounds, some receipts first
    rounds = [([("a", 1), ("b", 2)], [("b", 3), ("c", 4)]), ([("c", 5), ("a", 1)], [("a", 6)])]
    out, ckpt = f"{base}/pairs", f"{base}/ckpt"
    for left_rows, right_rows in rounds:
        spark.createDataFrame(left_rows, schema_l).write.mode("append").parquet(f"{base}/l")
        spark.createDataFrame(right_rows, schema_r).write.mode("append").parquet(f"{base}/r")
        left = spark.readStream.schema(schema_l).parquet(f"{base}/l")
        right = spark.readStream.schema(schema_r).parquet(f"{base}/r")
        start(stream_match(left, right, ["tx"]).writeStream.format("parquet").option("path", out), ckpt,
              available_now=True).awaitTermination()
    pairs = sorted(map(tuple, spark.read.parquet(out).select("tx", "p", "r").collect()))
    assert pairs == [("a", 1, 6), ("a", 1, 6), ("b", 2, 3), ("c", 5, 4)]

    firsts = f"{base}/firsts"
    start(first_seen(spark.readStream.schema(schema_l).parquet(f"{base}/l"), ["tx"]).writeStream
          .format("parquet").option("path", firsts), f"{base}/ckpt2", available_now=True).awaitTermination()
    assert sorted(r.tx for r in spark.read.parquet(firsts).collect()) == ["a", "b", "c"]

    changes = spark.createDataFrame([(1, 10, 50), (2, 20, 60)], "change_id long, changed_at long, limit_vc int")
    checked = f"{base}/checked"
    readings = spark.createDataFrame([(5,), (10,), (25,)], "ts long")
    readings.write.parquet(f"{base}/readings")

    def load_control():
        return validity_ranges(changes, "changed_at", ["changed_at", "change_id"], "limit_vc", 30)
    start(with_control(spark.readStream.schema("ts long").parquet(f"{base}/readings"), load_control, "ts",
                       "limit_vc", lambda rows, b: rows.write.mode("append").parquet(checked)),
          f"{base}/ckpt3", available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(checked).collect())) == [(5, 30), (10, 50), (25, 60)]


def test_text_readers_handle_bad_lines(spark):
    import pytest
    from eventlens.sources import tables
    base = job_dir(spark, "readers")
    os.makedirs(f"{base}/csv")
    with open(f"{base}/csv/readings.txt", "w") as fh:  # made-up sensor lines, one malformed
        fh.write("s1,100,5\ns2,oops,7\ns3,102,9\n")
    schema = "id string, ts long, vc int"
    assert sorted(map(tuple, tables.read_delimited(spark, f"{base}/csv", schema, on_error="drop").collect())) == [
        ("s1", 100, 5), ("s3", 102, 9)]
    kept = tables.read_delimited(spark, f"{base}/csv", schema + ", _corrupt_record string", on_error="keep")
    assert sorted(r._corrupt_record for r in kept.collect() if r._corrupt_record) == ["s2,oops,7"]
    with pytest.raises(Exception):
        tables.read_delimited(spark, f"{base}/csv", schema, on_error="fail").collect()
    assert sorted(r.line for r in tables.read_lines(spark, f"{base}/csv").collect()) == [
        "s1,100,5", "s2,oops,7", "s3,102,9"]
    os.makedirs(f"{base}/json")
    with open(f"{base}/json/people.json", "w") as fh:  # made-up people
        fh.write('{"name": "ann", "age": 30}\n{"name": "bo"}\n')
    people = tables.read_json(spark, f"{base}/json")
    assert sorted((r.name, r.age) for r in people.collect()) == [("ann", 30), ("bo", None)]
