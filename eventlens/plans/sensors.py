"""Water-level sensor analytics: windows by time and by count, running and
moving statistics, alerts with keyed state and timers, routing, control-stream
thresholds, folds and late-data tagging."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_seconds, timestamp_or_null
from eventlens.operators.aggregates import fold_all, two_level_agg
from eventlens.operators.joins import asof_lookup, validity_ranges
from eventlens.operators.ordered import (KeyedRanges, global_scan, keyed_scan, moving_sums, prior_max,
                                         top_k_per_group)
from eventlens.operators.udfs import ordered_group_scan, window_apply
from eventlens.streaming import machines
from eventlens.plans.ingest import SENSOR_READINGS_SQL
from eventlens.session import job_dir
from eventlens.sources.logs import sensor_readings
from eventlens.sources.sinks import write_routes
from eventlens.sources.tables import load

READING_ORDER = ["ts", "recv_ts", "vc"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(load(spark, data_dir, "sensor_log"))


def numbered(rd: DataFrame, sums: dict[str, str] | None = None) -> DataFrame:
    """Readings numbered ``seq`` 1, 2, ... per sensor in reading order, with optional running sums.

    Computed per sensor and range of its readings, so one busy sensor is
    spread over many tasks.
    """
    return keyed_scan(rd, ["id"], READING_ORDER, "ts", seq="seq", sums=sums)


def count_slides(rd: DataFrame, n: int = 5, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, count and sum of its last ``n`` readings."""
    moved = moving_sums(numbered(rd, {"cum_vc": "vc"}), ["id"], "seq", {"vc_sum": "cum_vc"}, n)
    return moved.where(F.col("seq") % slide == 0).select(
        "id", "seq", "ts", F.least(F.col("seq"), F.lit(n)).cast("long").alias("reading_count"),
        F.col("vc_sum").cast("long").alias("vc_sum"))


def sensor_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the last five levels on every second reading of a sensor."""
    return count_slides(readings(spark, data_dir))


def count_blocks(rd: DataFrame, n: int = 5) -> DataFrame:
    """Sum of levels per complete block of ``n`` consecutive readings of a sensor."""
    blocks = numbered(rd).withColumn("block_no", F.floor((F.col("seq") - 1) / n).cast("long") + 1)
    per_block = blocks.groupBy("id", "block_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts"), F.sum("vc").alias("vc_sum"))
    return per_block.where(F.col("_n") == n).select("id", "block_no", "first_ts", "last_ts", "vc_sum")


def sensor_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sums over blocks of five readings; an unfinished block emits nothing."""
    return count_blocks(readings(spark, data_dir))


def cumulative_counts(rd: DataFrame) -> DataFrame:
    """Per reading, the sensor's count and level sum over readings at or before its time."""
    per_second = rd.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("s"))
    cum = keyed_scan(per_second, ["id"], ["ts"], "ts", sums={"cum_count": "n", "cum_vc_sum": "s"})
    return rd.join(cum.select("id", "ts", "cum_count", "cum_vc_sum"), ["id", "ts"]).select(
        "id", "ts", "vc", F.col("cum_count").cast("long").alias("cum_count"),
        F.col("cum_vc_sum").cast("long").alias("cum_vc_sum"))


def sensor_cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's reading count and level sum up to its event time."""
    return cumulative_counts(readings(spark, data_dir))


def sensor_daily_max_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maxima of all levels, each at least ten, folded with a starting ten."""
    return fold_all(readings(spark, data_dir), F.floor(F.col("ts") / 86400), "vc", 10)


RELAY_SENSOR = "lvl-000-0001"


def relay_json(rd: DataFrame, sensor: str = RELAY_SENSOR) -> DataFrame:
    """One sensor's readings as JSON messages."""
    return rd.where(F.col("id") == sensor).select(F.to_json(F.struct("id", "ts", "vc")).alias("value"))


def sensor_filter_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sensor's readings relayed from the CSV feed to a JSON feed."""
    return relay_json(readings(spark, data_dir))


def heartbeats(rd: DataFrame, every: int = 1, timeout: int = 5) -> DataFrame:
    """Per-sensor liveness timers in event time.

    A reading arms the sensor's timer; it fires at every multiple of ``every``
    seconds and re-arms itself until ``timeout`` seconds pass without a
    reading. Each firing reports the latest reading time and the readings of
    the interval just ended.
    """
    first = (F.floor(F.col("ts") / every) + 1).cast("long") * every
    fires = rd.select("id", "ts", F.explode(F.sequence(first, F.col("ts") + timeout, F.lit(every).cast("long")))
                      .alias("_fire"))
    per_fire = fires.groupBy("id", "_fire").agg(
        F.max("ts").alias("last_reading_ts"),
        F.count_if(F.col("ts") >= F.col("_fire") - every).alias("readings_in_interval"))
    return per_fire.select("id", F.timestamp_seconds("_fire").alias("fired_at"), "last_reading_ts",
                           "readings_in_interval")


def sensor_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeat firings every second per active sensor."""
    return heartbeats(readings(spark, data_dir))


def sensor_hourly_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, hourly maxima (at least ten) summed over its hours."""
    return two_level_agg(readings(spark, data_dir), ["id"], F.floor(F.col("ts") / 3600), "vc", 10,
                         "bucket_count", "max_sum")


def jump_alerts(rd: DataFrame, threshold: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous reading by more than ``threshold``."""
    prev = keyed_scan(rd.select("id", "ts", "recv_ts", "vc"), ["id"], READING_ORDER, "ts", lag=["ts", "vc"])
    return prev.where(F.abs(F.col("vc") - F.col("prev_vc")) > threshold).select(
        "id", "ts", "vc", "prev_ts", "prev_vc")


def sensor_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level jumps of more than ten between consecutive readings."""
    return jump_alerts(readings(spark, data_dir))


def latest_per_sensor(rd: DataFrame) -> DataFrame:
    """Each sensor's last reading (by ts, then arrival, then level) and reading count."""
    per = rd.groupBy("id").agg(F.max(F.struct(*READING_ORDER)).alias("_last"),
                               F.count(F.lit(1)).alias("reading_count"))
    return per.select("id", F.col("_last.ts").alias("ts"), F.col("_last.vc").alias("vc"), "reading_count")


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of latest readings per sensor."""
    return latest_per_sensor(readings(spark, data_dir))


def route_levels(rd: DataFrame, high: int = 30) -> DataFrame:
    """Tag each reading ``main`` (level at least ``high``) or ``side``."""
    return rd.select("id", "ts", "vc", F.when(F.col("vc") >= high, "main").otherwise("side").alias("route"))


def sensor_level_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings split into a high-water main table and a side table, read back from both."""
    return write_routes(route_levels(readings(spark, data_dir)), "route",
                        job_dir(spark, "sensor_level_routing") + "/readings")


def mean_levels(rd: DataFrame) -> DataFrame:
    per = rd.groupBy("id").agg(F.count(F.lit(1)).alias("reading_count"), F.sum("vc").alias("vc_sum"))
    return per.select("id", "reading_count", "vc_sum",
                      (F.col("vc_sum") / F.col("reading_count")).alias("mean_vc"),
                      F.expr("vc_sum div reading_count").alias("int_mean_vc"))


def sensor_mean_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor, exact and truncated."""
    return mean_levels(readings(spark, data_dir))


PROFILE_SCHEMA = "id string, window_start timestamp, window_end timestamp, reading_count bigint, levels array<int>"


def _levels_in_order(window) -> list[tuple]:
    """User code for one window: the levels in reading order."""
    return [(window["id"][0], window["window_start"][0], window["window_end"][0], len(window),
             window["vc"].tolist())]


def sensor_minute_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor-minute handed to user code, which lists the levels in order."""
    rd = readings(spark, data_dir).select("id", "ts", "recv_ts", "vc", "event_time")
    return window_apply(rd, ["id"], "event_time", "1 minute", _levels_in_order, PROFILE_SCHEMA,
                        order=READING_ORDER)


def moving_window(rd: DataFrame, rows: int = 3) -> DataFrame:
    """Count and level sum of each reading and the ``rows - 1`` readings before it."""
    moved = moving_sums(numbered(rd, {"cum_vc": "vc"}), ["id"], "seq", {"win_sum": "cum_vc"}, rows)
    return moved.select("id", "seq", "ts", "vc", F.least(F.col("seq"), F.lit(rows)).cast("long").alias("win_count"),
                        F.col("win_sum").cast("long").alias("win_sum"))


def sensor_moving_sum3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of each sensor's last three readings after every reading."""
    return moving_window(readings(spark, data_dir))


NO_DROP_SCHEMA = "id string, armed_ts bigint, alert_ts bigint"


def _no_drop_scan(span: int):
    machine = machines.no_drop(span)

    def scan(piece) -> list[tuple]:
        after = piece["next_ts"][-1]
        until = float("inf") if pd.isna(after) else int(after) - 1
        return [(piece["id"][0], *row) for row in machines.run_to_end(machine, piece.records(), until)]
    return scan


def no_drop_alerts(rd: DataFrame, span: int = 10) -> DataFrame:
    """Alerts when a sensor's level has not dropped for ``span`` seconds since a timer was armed.

    A reading not below the previous one arms a timer at ``ts + span`` unless
    one is set; a drop cancels it. The timer fires before the first later
    reading past it, or at the end of input. State is empty after every drop
    and after every pause longer than ``span``, so readings are cut into
    pieces there and each piece is replayed independently.
    """
    kr = KeyedRanges(rd.select("id", "ts", "recv_ts", "vc"), ["id"], READING_ORDER, "ts")
    near = kr.scan(lag=["vc", "ts"], lead=["ts"])
    marked = (near.withColumn("is_drop", F.coalesce(F.col("vc") < F.col("prev_vc"), F.lit(False)))
              .withColumn("cut", F.coalesce((F.col("vc") < F.col("prev_vc"))
                                            | (F.col("ts") - F.col("prev_ts") > span), F.lit(True)).cast("int")))
    pieces = kr.done(kr.scan(marked, sums={"piece": "cut"}))
    return ordered_group_scan(pieces, ["id", "piece"], READING_ORDER, _no_drop_scan(span), NO_DROP_SCHEMA)


def sensor_no_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for levels that have not dropped for ten seconds."""
    return no_drop_alerts(readings(spark, data_dir))


def running_stats(rd: DataFrame) -> DataFrame:
    """Running count, sum, mean and maximum per sensor, with the latest reading holding the maximum."""
    best = F.struct(F.col("vc"), F.col("ts"), F.col("recv_ts"))
    ran = keyed_scan(rd, ["id"], READING_ORDER, "ts", seq="seq", sums={"run_sum": "vc"}, maxima={"best": best})
    return ran.select("id", "seq", "ts", "vc", F.col("seq").alias("run_count"),
                      F.col("run_sum").cast("long").alias("run_sum"),
                      (F.col("run_sum") / F.col("seq")).alias("run_avg"),
                      F.col("best.vc").alias("run_max"), F.col("best.ts").alias("max_ts"))


def sensor_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics after each reading of a sensor."""
    return running_stats(readings(spark, data_dir))


TOP3_SCHEMA = "id string, seq bigint, ts bigint, top3 array<int>"
LOCAL_TOP_SCHEMA = "id string, _range int, local_seq bigint, ts bigint, local_top array<int>"


def _running_top(k: int):
    def scan(part) -> list[tuple]:
        best: list[int] = []
        rows = []
        ident, rng = part["id"][0], int(part["_range"][0])
        for seq, (ts, vc) in enumerate(zip(part["ts"].tolist(), part["vc"].tolist()), start=1):
            if len(best) < k:
                heapq.heappush(best, vc)
            elif vc > best[0]:
                heapq.heapreplace(best, vc)
            rows.append((ident, rng, seq, ts, sorted(best, reverse=True)))
        return rows
    return scan


def running_top(rd: DataFrame, k: int = 3) -> DataFrame:
    """After each reading, the sensor's ``k`` highest levels so far, in descending order.

    Each range of a sensor's readings is scanned on its own; the top ``k`` of
    all earlier ranges (a merge of their final top lists) is folded in after.
    """
    kr = KeyedRanges(rd.select("id", "ts", "recv_ts", "vc"), ["id"], READING_ORDER, "ts")
    local = ordered_group_scan(kr.df, ["id", "_range"], READING_ORDER, _running_top(k), LOCAL_TOP_SCHEMA)
    ends = local.groupBy("id", "_range").agg(F.max("local_seq").alias("n"),
                                             F.max_by("local_top", "local_seq").alias("range_top"))
    before = Window.partitionBy("id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("id", "_range",
                        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                        F.slice(F.sort_array(F.flatten(F.collect_list("range_top").over(before)), False), 1, k)
                        .alias("carry_top"))
    joined = local.join(carry, ["id", "_range"])
    merged = F.slice(F.sort_array(F.concat("local_top", F.coalesce("carry_top", F.array().cast("array<int>"))),
                                  False), 1, k)
    return joined.select("id", (F.col("local_seq") + F.col("offset")).alias("seq"), "ts", merged.alias("top3"))


def sensor_running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest levels so far after each reading."""
    return running_top(readings(spark, data_dir))


def running_total(rd: DataFrame) -> DataFrame:
    """Running level total over all sensors in one global event order."""
    scanned = global_scan(rd, ["ts", "id", "recv_ts", "vc"], "ts", position="pos",
                          sums={"running_vc": "vc"})
    return scanned.select(F.col("pos").cast("long").alias("pos"), "id", "ts", "vc",
                          F.col("running_vc").cast("long").alias("running_vc"))


def sensor_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global running total of levels."""
    return running_total(readings(spark, data_dir))


def sessions(rd: DataFrame, gap: int = 5) -> DataFrame:
    """Activity sessions per sensor: a reading more than ``gap`` seconds after the previous one starts a new one."""
    kr = KeyedRanges(rd.select("id", "ts", "vc"), ["id"], ["ts"], "ts")
    near = kr.scan(lag=["ts"]).withColumn(
        "starts", F.coalesce(F.col("ts") - F.col("prev_ts") > gap, F.lit(True)).cast("int"))
    numbered_sessions = kr.done(kr.scan(near, sums={"session_no": "starts"}))
    per = numbered_sessions.groupBy("id", "session_no").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("reading_count"),
        F.max("vc").alias("vc_max"))
    return per.select("id", F.timestamp_seconds("first").alias("session_start"),
                      F.timestamp_seconds(F.col("last") + gap).alias("session_end"), "reading_count", "vc_max")


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of readings per sensor with a five-second gap."""
    return sessions(readings(spark, data_dir))


def windowed_stats(rd: DataFrame, size: str, slide: str | None, aggs: dict[str, Column]) -> DataFrame:
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    per = rd.groupBy("id", w.alias("w")).agg(*[c.alias(n) for n, c in aggs.items()])
    return per.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *aggs.keys())


def sensor_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and highest level per sensor in six-second windows sliding by two."""
    return windowed_stats(readings(spark, data_dir), "6 seconds", "2 seconds",
                          {"reading_count": F.count(F.lit(1)), "vc_max": F.max("vc")})


def sensor_tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and level sum per sensor in five-second windows."""
    return windowed_stats(readings(spark, data_dir), "5 seconds", None,
                          {"reading_count": F.count(F.lit(1)), "vc_sum": F.sum("vc")})


def threshold_alerts(rd: DataFrame, limits: DataFrame, initial: int = 30) -> DataFrame:
    """Readings above the alert level in force at their time, from a control table of changes."""
    ranges = validity_ranges(limits, "changed_at", ["changed_at", "change_id"], "limit_vc", initial)
    checked = asof_lookup(rd.select("id", "ts", "vc"), "ts", ranges, "limit_vc")
    return checked.where(F.col("vc") > F.col("limit_vc")).select("id", "ts", "vc", "limit_vc")


def sensor_threshold_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above the level in force, from the level-change control stream."""
    return threshold_alerts(readings(spark, data_dir), load(spark, data_dir, "level_limits"))


def top_two_levels(rd: DataFrame) -> DataFrame:
    best = top_k_per_group(rd, ["id"], [F.col("vc").desc()], 2)
    return best.select("id", F.concat(F.lit("Top"), F.col("rank").cast("string")).alias("label"), "vc")


def sensor_top2_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and second-highest level per sensor as labelled rows."""
    return top_two_levels(readings(spark, data_dir))


def tag_late(rd: DataFrame, size: int = 5, delay: int = 2, allowed: int = 2) -> DataFrame:
    """Mark readings that arrive after their window closed for good.

    In arrival order the watermark is the largest event time seen before the
    reading minus ``delay``; a reading is late when that watermark has reached
    its window's end plus ``allowed``.
    """
    arrived = rd.withColumn("_arrival", F.unix_micros("recv_ts"))
    seen = prior_max(arrived, "_arrival", "ts", "_seen")
    start = floor_seconds(F.col("ts"), size)
    late = F.coalesce(F.col("_seen") - delay >= start + size + allowed, F.lit(False))
    return seen.select("id", "ts", "vc", "recv_ts", timestamp_or_null(start).alias("window_start"),
                       late.alias("is_late"))


def tag_by_batch(rd: DataFrame, period: int, size: int = 5, delay: int = 2, allowed: int = 2) -> DataFrame:
    """Mark readings as accepted late or as too late, for arrival in batches of ``period`` seconds.

    All readings of a batch meet one watermark, the largest event time of the
    batches before it minus ``delay``. A reading is ``is_accepted`` from its
    window's end on, and ``is_late`` from ``allowed`` seconds after that.
    """
    batch = F.floor(F.unix_seconds("recv_ts") / period)
    before = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per batch: the watermark that it meets.
    clock = (rd.groupBy(batch.alias("_batch")).agg(F.max("ts").alias("_newest"))
             .select("_batch", (F.max("_newest").over(before) - delay).alias("_watermark")))
    start = floor_seconds(F.col("ts"), size)
    late_by = F.coalesce(F.col("_watermark") - (start + size), F.lit(-1))
    return (rd.withColumn("_batch", batch).join(F.broadcast(clock), "_batch")
            .select("id", "ts", "vc", "recv_ts", timestamp_or_null(start).alias("window_start"),
                    late_by.between(0, allowed - 1).alias("is_accepted"), (late_by >= allowed).alias("is_late")))


def late_readings_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged on time or too late for its window."""
    return tag_late(readings(spark, data_dir))


# --- Expected results as DuckDB SQL ------------------------------------------

_READINGS = f"WITH readings AS ({SENSOR_READINGS_SQL}), " + """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, recv_ts, vc) AS seq FROM readings
)"""

SENSOR_COUNT_SLIDING_SQL = _READINGS + """
SELECT id, seq, ts,
       count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS reading_count,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM numbered QUALIFY seq % 2 = 0
"""

SENSOR_COUNT_WINDOWS_SQL = _READINGS + """
SELECT id, (seq - 1) // 5 + 1 AS block_no, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
       sum(vc)::BIGINT AS vc_sum
FROM numbered GROUP BY 1, 2 HAVING count(*) = 5
"""

SENSOR_CUMULATIVE_COUNT_SQL = _READINGS + """
SELECT id, ts, vc,
       count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_count,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cum_vc_sum
FROM readings
"""

SENSOR_DAILY_MAX_FOLD_SQL = _READINGS + """,
buckets AS (SELECT ts // 86400 AS b, greatest(10, max(vc)) AS m FROM readings GROUP BY 1)
SELECT count(*) AS bucket_count, (10 + COALESCE(sum(m), 0))::BIGINT AS folded FROM buckets
"""

SENSOR_FILTER_RELAY_SQL = _READINGS + """
SELECT CAST(json_object('id', id, 'ts', ts, 'vc', vc) AS VARCHAR) AS value FROM readings WHERE id = 'lvl-000-0001'
"""

SENSOR_HEARTBEAT_SQL = _READINGS + """,
fires AS (SELECT id, ts, unnest(generate_series(ts + 1, ts + 5, 1)) AS f FROM readings)
SELECT id, to_timestamp(f) AS fired_at, max(ts) AS last_reading_ts,
       count(*) FILTER (WHERE ts >= f - 1) AS readings_in_interval
FROM fires GROUP BY id, f
"""

SENSOR_HOURLY_MAX_SUM_SQL = _READINGS + """,
buckets AS (SELECT id, ts // 3600 AS b, greatest(10, max(vc)) AS m FROM readings GROUP BY 1, 2)
SELECT id, count(*) AS bucket_count, sum(m)::BIGINT AS max_sum FROM buckets GROUP BY id
"""

SENSOR_JUMP_ALERTS_SQL = _READINGS + """,
prev AS (
  SELECT id, ts, vc, lag(ts) OVER w AS prev_ts, lag(vc) OVER w AS prev_vc
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY ts, recv_ts, vc)
)
SELECT * FROM prev WHERE abs(vc - prev_vc) > 10
"""

SENSOR_LATEST_UPSERT_SQL = _READINGS + """
SELECT id, arg_max(ts, (ts, recv_ts, vc)) AS ts, arg_max(vc, (ts, recv_ts, vc)) AS vc, count(*) AS reading_count
FROM readings GROUP BY id
"""

SENSOR_LEVEL_ROUTING_SQL = _READINGS + """
SELECT id, ts, vc, CASE WHEN vc >= 30 THEN 'main' ELSE 'side' END AS route FROM readings
"""

SENSOR_MEAN_LEVEL_SQL = _READINGS + """
SELECT id, count(*) AS reading_count, sum(vc)::BIGINT AS vc_sum, sum(vc) / count(*) AS mean_vc,
       CAST(trunc(sum(vc) / count(*)) AS BIGINT) AS int_mean_vc
FROM readings GROUP BY id
"""

SENSOR_MINUTE_PROFILES_SQL = _READINGS + """
SELECT id, to_timestamp(ts - ts % 60) AS window_start, to_timestamp(ts - ts % 60 + 60) AS window_end,
       count(*) AS reading_count, list(vc ORDER BY ts, recv_ts, vc) AS levels
FROM readings GROUP BY id, ts - ts % 60
"""

SENSOR_MOVING_SUM3_SQL = _READINGS + """
SELECT id, seq, ts, vc,
       count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS win_count,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS win_sum
FROM numbered
"""

# A row-by-row walk of each sensor's readings with a recursive query.
SENSOR_NO_DROP_ALERTS_SQL = _READINGS.replace("WITH readings", "WITH RECURSIVE readings", 1) + """,
marked AS (
  SELECT id, seq, ts, COALESCE(vc < lag(vc) OVER (PARTITION BY id ORDER BY seq), false) AS drop_
  FROM numbered
), walk AS (
  SELECT id, seq, CASE WHEN drop_ THEN NULL ELSE ts + 10 END AS timer, CASE WHEN drop_ THEN NULL ELSE ts END AS armed,
         CAST(NULL AS BIGINT) AS e_armed, CAST(NULL AS BIGINT) AS e_alert
  FROM marked WHERE seq = 1
  UNION ALL
  SELECT m.id, m.seq,
    CASE WHEN m.drop_ THEN NULL
         WHEN w.timer IS NOT NULL AND m.ts <= w.timer THEN w.timer ELSE m.ts + 10 END,
    CASE WHEN m.drop_ THEN NULL
         WHEN w.timer IS NOT NULL AND m.ts <= w.timer THEN w.armed ELSE m.ts END,
    CASE WHEN w.timer IS NOT NULL AND m.ts > w.timer THEN w.armed END,
    CASE WHEN w.timer IS NOT NULL AND m.ts > w.timer THEN w.timer END
  FROM walk w JOIN marked m ON m.id = w.id AND m.seq = w.seq + 1
), last_rows AS (SELECT id, max(seq) AS seq FROM marked GROUP BY 1)
SELECT id, e_armed AS armed_ts, e_alert AS alert_ts FROM walk WHERE e_alert IS NOT NULL
UNION ALL
SELECT w.id, w.armed, w.timer FROM walk w JOIN last_rows l ON w.id = l.id AND w.seq = l.seq WHERE w.timer IS NOT NULL
"""

SENSOR_RUNNING_STATS_SQL = _READINGS + """
SELECT id, seq, ts, vc, count(*) OVER w AS run_count, CAST(sum(vc) OVER w AS BIGINT) AS run_sum,
       sum(vc) OVER w / count(*) OVER w AS run_avg, max(vc) OVER w AS run_max,
       arg_max(ts, (vc, seq)) OVER w AS max_ts
FROM numbered WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RUNNING_TOP3_SQL = _READINGS + """
SELECT id, seq, ts,
       list_slice(list_sort(list(vc) OVER (PARTITION BY id ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC'), 1, 3) AS top3
FROM numbered
"""

SENSOR_RUNNING_TOTAL_SQL = _READINGS + """
SELECT row_number() OVER w AS pos, id, ts, vc, CAST(sum(vc) OVER w AS BIGINT) AS running_vc
FROM readings WINDOW w AS (ORDER BY ts, id, recv_ts, vc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_SESSIONS_SQL = _READINGS + """,
starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new_session
  FROM readings
), sessions AS (
  SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS s
  FROM starts
)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 5) AS session_end,
       count(*) AS reading_count, max(vc) AS vc_max
FROM sessions GROUP BY id, s
"""

SENSOR_SLIDING_STATS_SQL = _READINGS + """,
starts AS (SELECT id, vc, unnest(generate_series(ts // 2 * 2 - 4, ts // 2 * 2, 2)) AS s FROM readings)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 6) AS window_end, count(*) AS reading_count,
       max(vc) AS vc_max
FROM starts GROUP BY id, s
"""

SENSOR_TUMBLING_STATS_SQL = _READINGS + """
SELECT id, to_timestamp(ts // 5 * 5) AS window_start, to_timestamp(ts // 5 * 5 + 5) AS window_end,
       count(*) AS reading_count, sum(vc)::BIGINT AS vc_sum
FROM readings GROUP BY id, ts // 5 * 5
"""

SENSOR_THRESHOLD_CONTROL_SQL = _READINGS + """,
levels AS (
  SELECT r.id, r.ts, r.vc,
         COALESCE((SELECT arg_max(limit_vc, (changed_at, change_id)) FROM level_limits l WHERE l.changed_at <= r.ts),
                  30) AS limit_vc
  FROM readings r
)
SELECT id, ts, vc, limit_vc FROM levels WHERE vc > limit_vc
"""

SENSOR_TOP2_LEVELS_SQL = _READINGS + """,
ranked AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS r FROM readings)
SELECT id, 'Top' || r AS label, vc FROM ranked WHERE r <= 2
"""

LATE_READINGS_SIDE_OUTPUT_SQL = _READINGS + """,
seen AS (
  SELECT *, max(ts) OVER (ORDER BY epoch_us(recv_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM readings
)
SELECT id, ts, vc, recv_ts, to_timestamp(ts // 5 * 5) AS window_start,
       COALESCE(prior - 2 >= ts // 5 * 5 + 7, false) AS is_late
FROM seen
"""

LATE_READINGS_STREAM_SQL = f"WITH readings AS ({SENSOR_READINGS_SQL})" + """,
newest AS (SELECT epoch_us(recv_ts) // 21600000000 AS batch, max(ts) AS ts FROM readings GROUP BY 1),
clock AS (SELECT batch, max(ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark
          FROM newest),
tagged AS (
  SELECT id, vc, ts // 5 * 5 AS w, COALESCE(watermark - (ts // 5 * 5 + 5), -1) AS late_by
  FROM readings JOIN clock ON batch = epoch_us(recv_ts) // 21600000000
)
SELECT id, to_timestamp(w) AS window_start, count(*) FILTER (WHERE late_by < 0) AS on_time_count,
       count(*) FILTER (WHERE late_by IN (0, 1)) AS accepted_count, count(*) FILTER (WHERE late_by >= 2) AS late_count,
       CAST(sum(vc) FILTER (WHERE late_by < 2) AS BIGINT) AS vc_sum
FROM tagged GROUP BY id, w
"""
