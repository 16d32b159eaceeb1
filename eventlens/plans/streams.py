"""Jobs that run as Structured Streaming queries.

Most jobs read their stored table in place, in batches of files, and then
resume from their checkpoint with a closing row that ends what is still open.
Jobs whose batches follow the time of arrival replay the table in slices of
it. Results land in idempotent sinks (a keyed upsert table or an append-only
file table) and are read back from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventlens.plans import ads, behavior, marketing, payments, security, sensors, text, traffic
from eventlens.functions.time import timestamp_or_null
from eventlens.operators.ordered import prior_max
from eventlens.session import job_dir
from eventlens.sources.logs import access_requests, sensor_readings
from eventlens.sources.sinks import write_routes
from eventlens.sources.tables import load
from eventlens.streaming.run import END_SECOND, Replay, StoredStream, per_batch, pipe, run_keyed, run_replayed, run_stored
from eventlens.session import ship_package, use_rocksdb
from eventlens.streaming.sinks import KeyedTable
from eventlens.streaming import machines
from eventlens.streaming.changelog import count_changes, left_join_changes
from eventlens.streaming.state import ordered_alerts_stream, payment_timeouts_stream
from eventlens.streaming.windows import closed_window_top_k, counts_with_lateness, with_event_time

SLICES = 2
#: How long a stream waits for late rows, which arrive up to two hours after their event.
DELAY_SECONDS = 3 * 3600
DELAY = f"{DELAY_SECONDS} seconds"
SIX_HOURS = 6 * 3600


def in_place(spark: SparkSession, data_dir: str, name: str, base: str = "", **last) -> StoredStream:
    """Table ``name`` as a stream; with values of a ``last`` row, one that ends with it."""
    last = last and {"recv_ts": END_SECOND, **last}
    return StoredStream(spark, f"{data_dir.rstrip('/')}/{name}.parquet", last, f"{base}/end_{name}")


def word_count_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming word count upserting changed counts into a keyed table by word."""
    base = job_dir(spark, "word_count_stream_upsert")
    source = in_place(spark, data_dir, "documents")
    table = KeyedTable(spark, f"{base}/word_counts", ["word"])

    def build(stream: DataFrame):
        counts = text.word_counts(stream)
        return counts.writeStream.outputMode("update").foreachBatch(lambda rows, batch: table.upsert(rows, batch))

    run_stored(source, build, f"{base}/checkpoint")
    return table.read().select("word", "word_count")


def daily_top_ads_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top three ads per day and area, re-ranked for the groups each micro-batch touches."""
    base = job_dir(spark, "daily_top_ads_by_area")
    cities = load(spark, data_dir, "city_info")
    source = in_place(spark, data_dir, "ad_clicks")
    counts = KeyedTable(spark, f"{base}/counts", ["day", "area", "ad_id"])
    ranking = KeyedTable(spark, f"{base}/ranking", ["day", "area"])

    def upsert_and_rank(changed: DataFrame, batch: int) -> None:
        counts.upsert(changed, batch)
        touched = changed.select("day", "area").distinct()
        current = counts.read().join(touched, ["day", "area"], "left_semi")
        best = ads.rank_daily_area(current)
        groups = best.groupBy("day", "area").agg(
            F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count"))).alias("top"))
        ranking.upsert(groups, batch)

    def build(stream: DataFrame):
        return ads.daily_area_counts(stream, cities).writeStream.outputMode("update").foreachBatch(upsert_and_rank)

    run_stored(source, build, f"{base}/checkpoint")
    return ranking.read().select("day", "area", F.explode("top").alias("t")).select(
        "day", "area", "t.ad_id", "t.click_count", "t.rank")


def channel_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and behaviour counts upserted into a document store under ``channel-behavior`` ids."""
    base = job_dir(spark, "channel_counts_upsert")
    source = in_place(spark, data_dir, "market_events")
    store = KeyedTable(spark, f"{base}/documents", ["doc_id"])

    def build(stream: DataFrame):
        docs = marketing.channel_documents(stream)
        return docs.writeStream.outputMode("update").foreachBatch(lambda rows, batch: store.upsert(rows, batch))

    run_stored(source, build, f"{base}/checkpoint")
    return store.read().select("doc_id", "channel", "behavior", "event_count")


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behaviour, kept up to date as they arrive; a null channel is a group of its own."""
    base = job_dir(spark, "channel_behavior_counts")
    source = in_place(spark, data_dir, "market_events")
    table = KeyedTable(spark, f"{base}/counts", ["channel", "behavior"])

    def build(stream: DataFrame):
        counts = marketing.channel_counts(stream)
        return counts.writeStream.outputMode("update").foreachBatch(lambda rows, batch: table.upsert(rows, batch))

    run_stored(source, build, f"{base}/checkpoint")
    return table.read().select("channel", "behavior", "event_count")


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest reading and count, upserted by id into a keyed table."""
    base = job_dir(spark, "sensor_latest_upsert")
    source = in_place(spark, data_dir, "sensor_log")
    table = KeyedTable(spark, f"{base}/latest", ["id"])

    def build(stream: DataFrame):
        latest = sensors.latest_per_sensor(sensor_readings(stream))
        return latest.writeStream.outputMode("update").foreachBatch(lambda rows, batch: table.upsert(rows, batch))

    run_stored(source, build, f"{base}/checkpoint")
    return table.read().select("id", "ts", "vc", "reading_count")


RELAY_SQL = """
SELECT to_json(named_struct('id', id, 'ts', ts, 'vc', vc)) AS value
FROM sensor_readings_feed WHERE id = '{sensor}'
"""


def sensor_filter_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sensor's readings relayed continuously from the CSV feed to a JSON text feed."""
    base = job_dir(spark, "sensor_filter_relay")
    source = in_place(spark, data_dir, "sensor_log")
    sink = f"{base}/json_feed"
    pipe(spark, sensor_readings(source.stream()), "sensor_readings_feed", RELAY_SQL.format(sensor=sensors.RELAY_SENSOR),
         "text", sink, f"{base}/checkpoint", available_now=True).awaitTermination()
    return spark.read.text(sink).select("value")


def market_per_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events counted per micro-batch and behaviour, with no state between batches."""
    base = job_dir(spark, "market_per_batch_counts")
    source = in_place(spark, data_dir, "market_events")
    out = f"{base}/counts"

    def count_batch(rows: DataFrame, batch: int) -> None:
        counts = rows.groupBy("behavior").agg(F.count(F.lit(1)).alias("event_count"))
        counts.write.mode("overwrite").parquet(f"{out}/batch_id={batch}")

    run_stored(source, lambda stream: per_batch(stream, count_batch), f"{base}/checkpoint")
    return spark.read.parquet(out).select(F.col("batch_id").cast("long").alias("batch_id"), "behavior",
                                          "event_count")


def end_of_input(df: DataFrame, time_col: str) -> int:
    """A time so late that a row with it moves the watermark past every row and timer of ``df``."""
    first, last, received = df.agg(F.min(time_col), F.max(time_col), F.max(F.unix_seconds("recv_ts"))).first()
    last = last or 0
    return max(last, received or 0) + last - (first or last) + 30 * 86400


def longest_delay(df: DataFrame, time_col: str) -> int:
    """Seconds that a watermark must wait so that no stored row is late.

    This is the longest time that a row's event time lies behind that of an
    earlier arrival, or of one in the same minute; rows without an arrival time
    may come last.
    """
    minutes = df.where(F.col(time_col).isNotNull()).groupBy(F.floor(F.unix_seconds("recv_ts") / 60).alias("minute")).agg(
        F.max(time_col).alias("newest"), F.min(time_col).alias("oldest"))
    # One row per minute of arrival reaches this window.
    seen = F.max("newest").over(Window.orderBy(F.col("minute").asc_nulls_last()))
    return max(minutes.select((seen - F.col("oldest")).alias("late")).agg(F.max("late")).first()[0] or 0, 0) + 1


def measured_delay(df: DataFrame, time_col: str) -> str:
    """``longest_delay`` as a watermark delay."""
    return f"{longest_delay(df, time_col)} seconds"


def with_end_marker(df: DataFrame, time_col: str, values: dict) -> DataFrame:
    """Add one row far past the last event, so the watermark passes every pending timer.

    Replays of a finite table end with it; the jobs ignore the row itself.
    """
    end = end_of_input(df, time_col)
    marker = {c: F.lit(values.get(c)).cast(t) for c, t in df.dtypes}
    marker[time_col] = F.lit(end).cast(dict(df.dtypes)[time_col])
    marker["recv_ts"] = F.timestamp_seconds(F.lit(end))
    return df.unionByName(df.sparkSession.range(1).select(*[marker[c].alias(c) for c in df.columns]))


def rank_url_stream(spark: SparkSession, source: StoredStream, base: str, size: int = 600, slide: int = 5, delay: int = 1,
                    allowed: int = 60) -> DataFrame:
    """The five most requested URLs of every sliding window, ranked again whenever requests come in for it.

    A window takes requests until the newest event time is ``delay + allowed``
    seconds past its end. So a micro-batch keeps only the requests of the last
    minutes, beside one row that tells how far the log had come; it ranks the
    windows that were open when it began, and its ranking of a window replaces
    the one before. A batch that runs again replaces what it wrote.
    """
    ranking = KeyedTable(spark, f"{base}/ranking", ["window_end"])
    columns = "url string, t long, first long"
    clock = "arrival long, before long, at long"

    def revise(lines: DataFrame, batch: int) -> None:
        # Lines are parsed once; all further steps read three columns.
        access_requests(lines).where(F.col("method") == "GET").select(
            "url", F.unix_seconds("ts").alias("t"), F.unix_micros("recv_ts").alias("arrival")).write.mode(
            "overwrite").parquet(f"{base}/gets/batch={batch}")
        gets = spark.read.schema("url string, t long, arrival long").parquet(f"{base}/gets/batch={batch}")
        held = spark.createDataFrame([], columns)
        arrival = before = at = None
        if batch:
            held = spark.read.schema(columns).parquet(f"{base}/open/batch={batch - 1}")
            arrival, before, at = spark.read.schema(clock).parquet(f"{base}/clock/batch={batch - 1}").first()
        # Only requests with a strictly earlier arrival tell how far the log had come.
        last_arrival, upto, until = (F.lit(v).cast("long") for v in (arrival, before, at))
        carried = F.when(F.col("arrival") > last_arrival, F.greatest(upto, until)).otherwise(upto)
        seen = F.greatest("seen", carried)
        fresh = prior_max(gets, "arrival", "t", "seen").select(
            "url", "t", traffic.first_open_window(seen, size, slide, delay, allowed).alias("first"))

        def newest(*times: int | None) -> int | None:
            return max((t for t in times if t is not None), default=None)

        began, latest = newest(before, at), gets.agg(F.max("arrival")).first()[0]
        if latest is not None:
            is_last = F.col("arrival") == latest
            first_ones, last_ones = gets.agg(F.max(F.when(~is_last, F.col("t"))), F.max(F.when(is_last, F.col("t")))).first()
            before = newest(before, first_ones, None if latest == arrival else at)
            arrival, at = latest, newest(last_ones, at if latest == arrival else None)
        spark.createDataFrame([(arrival, before, at)], clock).write.mode("overwrite").parquet(f"{base}/clock/batch={batch}")

        def opened(time: int | None) -> Column:
            return traffic.first_open_window(F.lit(time).cast("long"), size, slide, delay, allowed)

        # Stored, since three steps read them and their first windows take a sort to find.
        held.union(fresh).write.mode("overwrite").parquet(f"{base}/requests/batch={batch}")
        requests = spark.read.schema(columns).parquet(f"{base}/requests/batch={batch}")
        still_open = F.coalesce(F.col("t") >= opened(newest(before, at)), F.lit(True))
        requests.where(still_open).write.mode("overwrite").parquet(f"{base}/open/batch={batch}")
        best = traffic.rank_urls(requests, size, slide, F.greatest("first", opened(began)))
        ranking.upsert(best.groupBy("window_end").agg(F.collect_list(F.struct("rank", "url", "hit_count")).alias("top")), batch)

    run_stored(source, lambda stream: per_batch(stream, revise), f"{base}/checkpoint")
    return ranking.read().select("window_end", F.explode("top").alias("t")).select("window_end", "t.url", "t.hit_count", "t.rank")


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most requested GET URLs per ten-minute window sliding by five seconds, revised by requests up to a minute late."""
    return rank_url_stream(spark, in_place(spark, data_dir, "access_log"), job_dir(spark, "hot_urls"))


END_ITEM = -1


def write_closed_hours(spark: SparkSession, views: DataFrame, delay: str, slices: int, base: str) -> DataFrame:
    """View counts per event-time hour from a stream, each hour written once, when the watermark closes it."""
    use_rocksdb(spark)
    views = with_end_marker(views.select("ts", "recv_ts"), "ts", {})
    replay = Replay(views, F.unix_micros("recv_ts"), slices, f"{base}/input")
    out = f"{base}/hours"

    def build(stream: DataFrame):
        hours = (with_event_time(stream, "ts", delay).groupBy(F.window("event_time", "1 hour").alias("w"))
                 .agg(F.count(F.lit(1)).alias("pv_count")))
        rows = hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv_count")
        return rows.writeStream.outputMode("append").format("parquet").option("path", out)

    run_replayed(spark, replay, build, f"{base}/checkpoint")
    return spark.read.parquet(out)


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per event-time hour from a stream that writes each hour once it closes.

    The watermark follows the views that arrive within hours of their event.
    The few whose client clock is wrong are counted apart and added, so views
    stamped far too early still form their own hours.
    """
    use_rocksdb(spark)
    base = job_dir(spark, "page_views_hourly")
    source = in_place(spark, data_dir, "user_behavior", base, behavior="pv", ts=END_SECOND)
    punctual = F.coalesce((F.unix_seconds("recv_ts") - F.col("ts")).between(0, DELAY_SECONDS), F.lit(False))

    def per_hour(views: DataFrame) -> DataFrame:
        hours = views.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("pv_count"))
        return hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv_count")

    def build(stream: DataFrame):
        closed = per_hour(with_event_time(behavior.views(stream).where(punctual), "ts", DELAY))
        return closed.writeStream.outputMode("append").format("parquet").option("path", f"{base}/hours")

    run_stored(source, build, f"{base}/checkpoint")
    views = behavior.views(behavior.behavior(spark, data_dir))
    stray = per_hour(views.where(~punctual).withColumn("event_time", F.timestamp_seconds("ts")))
    closed = spark.read.schema(stray.schema).parquet(f"{base}/hours").where(F.unix_seconds("window_end") < END_SECOND)
    return closed.union(stray).groupBy("window_start", "window_end").agg(F.sum("pv_count").alias("pv_count"))


def page_views_hourly_stream(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Page views per event-time hour from a stream that waits two hours for late views.

    Views whose hour the watermark had passed when they arrived are left out
    first, row by row, so the result does not depend on where batches end.
    """
    kept = behavior.drop_late(behavior.views(behavior.behavior(spark, data_dir)), 2 * behavior.HOUR,
                              behavior.hour_start() + behavior.HOUR)
    return write_closed_hours(spark, kept, "2 hours", slices, job_dir(spark, "page_views_hourly_stream"))


def rank_closed_windows(spark: SparkSession, views: DataFrame, delay: str, slices: int, base: str,
                        period: int | None = None) -> DataFrame:
    """The five most viewed items of every hour-long window sliding by five minutes, written once it has closed.

    With ``period`` the stream has one batch for each such span of arrival time, in seconds.
    """
    use_rocksdb(spark)
    views = with_end_marker(views.select("item_id", "ts", "recv_ts"), "ts", {"item_id": END_ITEM})
    replay = Replay(views, F.unix_micros("recv_ts"), slices, f"{base}/input", period and period * 1_000_000)
    out = f"{base}/ranking"

    def write(ranking: DataFrame, batch: int) -> None:
        ranking.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    run_replayed(spark, replay, lambda stream: closed_window_top_k(
        stream, "item_id", "ts", "1 hour", "5 minutes", 5, delay, write), f"{base}/checkpoint", restart=not period)
    return spark.read.parquet(out).select("window_end", "item_id", "view_count", "rank")


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items per sliding window from a stream in six-hour batches whose watermark is one hour behind."""
    views = behavior.views(behavior.behavior(spark, data_dir))
    return rank_closed_windows(spark, views, "1 hour", SLICES, job_dir(spark, "hot_items_stream"), SIX_HOURS)


def hot_items_sliding(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Hot items per sliding window from a stream whose watermark waits for every stored view."""
    views = behavior.views(behavior.behavior(spark, data_dir))
    return rank_closed_windows(spark, views, measured_delay(views, "ts"), slices, job_dir(spark, "hot_items_sliding"))


def hot_items_stream_backfill(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Hot items per sliding window from a stream with a watermark of one hour.

    Views that the watermark had passed when they arrived are dropped first,
    row by row, so the result does not depend on where micro-batches end.
    """
    kept = behavior.drop_late(behavior.views(behavior.behavior(spark, data_dir)), behavior.HOUR)
    return rank_closed_windows(spark, kept, "1 hour", slices, job_dir(spark, "hot_items_stream_backfill"))


def divert_late_readings(spark: SparkSession, tagged: DataFrame, base: str, slices: int = SLICES,
                         period: int | None = None, **sums: Column) -> DataFrame:
    """Late readings to a side table, the others to a stream of window counts; returns all readings as stored.

    ``<base>/readings`` has a folder for late readings (``is_late=true``) and
    one for the rest. ``<base>/window_counts`` is a keyed table of the rest's
    counts, and any further ``sums``, by ``id`` and five-second window, where a
    reading that comes after the watermark, but within the allowed lateness,
    revises its window. With ``period`` the stream has one batch for each such
    span of arrival time, in seconds.
    """
    use_rocksdb(spark)
    stored = write_routes(tagged, "is_late", f"{base}/readings")
    replay = Replay(stored.where("NOT is_late"), F.unix_micros("recv_ts"), slices, f"{base}/input",
                    period and period * 1_000_000)
    counts = KeyedTable(spark, f"{base}/window_counts", ["id", "window_start"])

    def build(stream: DataFrame):
        revised = counts_with_lateness(stream, ["id"], "ts", "5 seconds", delay=2, allowed=2, **sums)
        return revised.writeStream.outputMode("update").foreachBatch(lambda rows, batch: counts.upsert(rows, batch))

    run_replayed(spark, replay, build, f"{base}/checkpoint", restart=not period)
    return stored


def late_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sums per sensor and five-second window, read in six-hour batches, with late ones apart."""
    base = job_dir(spark, "late_readings_stream")
    tagged = sensors.tag_by_batch(sensors.readings(spark, data_dir), SIX_HOURS)
    stored = divert_late_readings(spark, tagged, base, period=SIX_HOURS, accepted_count=F.count_if("is_accepted"),
                                  vc_sum=F.sum("vc"))
    keys = ["id", "window_start"]
    late = stored.where("is_late").groupBy(*keys).agg(F.count(F.lit(1)).alias("late_count"))
    windows = KeyedTable(spark, f"{base}/window_counts", keys).read().join(late, keys, "full")
    counts = {"on_time_count": F.col("n") - F.col("accepted_count"), "accepted_count": F.col("accepted_count"),
              "late_count": F.col("late_count")}
    return windows.select(*keys, *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items()], "vc_sum")


def late_readings_side_output(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Readings tagged on time or late; on-time ones are counted per window, late ones go to a side table."""
    return divert_late_readings(spark, sensors.tag_late(sensors.readings(spark, data_dir)),
                                job_dir(spark, "late_readings_side_output"), slices)


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid, timed-out and orphan payments decided by event-time timers on a stream of order events."""
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "order_pay_timeouts")
    events = in_place(spark, data_dir, "order_events", base, order_id=-1, event_type="end", tx_id="", event_time=END_SECOND)
    out = f"{base}/decisions"

    def build(stream: DataFrame):
        decided = payment_timeouts_stream(stream, delay=DELAY)
        return decided.writeStream.outputMode("append").format("parquet").option("path", out)

    run_keyed(events, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("order_id") != -1)


BURST_ROWS = StructType([StructField("event_time", LongType()), StructField("arrival", LongType()),
                         StructField("fail_first", IntegerType()), StructField("event_type", StringType())])
BURST_OUTPUT = StructType([StructField("user_id", LongType()), StructField("first_fail_time", LongType()),
                           StructField("last_fail_time", LongType()), StructField("fail_count", LongType())])


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure bursts from an event-time stream of logins, spans closed by event-time timers."""
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "login_failure_bursts")
    logins = in_place(spark, data_dir, "logins", base, user_id=-1, event_type="end", event_time=END_SECOND)
    out = f"{base}/bursts"

    def build(stream: DataFrame):
        prepared = stream.select("user_id", "event_time", "recv_ts", F.unix_micros("recv_ts").alias("arrival"),
                                 security.fail_first().alias("fail_first"), "event_type")
        bursts = ordered_alerts_stream(prepared, ["user_id"], machines.failure_bursts(2, 2), BURST_ROWS,
                                       "event_time", security.event_order(), BURST_OUTPUT, DELAY)
        return bursts.writeStream.outputMode("append").format("parquet").option("path", out)

    run_keyed(logins, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("user_id") != -1)


def filter_click_stream(spark: SparkSession, data_dir: str, base: str, limit: int = 100) -> tuple[DataFrame, DataFrame]:
    """Passed clicks and warnings of the click-fraud filter, decided day by day on a stream.

    Arriving clicks are stored by local day. A day is decided once the newest
    click is so far past its end that no click of that day can still arrive;
    clicks are then judged by event time, whatever order they came in. Each
    micro-batch decides the days that it completes, in folders of its own, so
    a batch that runs again after a failure replaces what it wrote.
    """
    clicks = ads.clicks(spark, data_dir)
    wait = longest_delay(clicks, "ts")
    source = in_place(spark, data_dir, "ad_clicks", base, user_id=-1, ad_id=-1, ts=END_SECOND)
    held_schema = StructType([*clicks.schema.fields, StructField("batch", LongType()), StructField("day_no", LongType())])

    def day_no(ts: Column) -> Column:
        return F.floor((ts + ads.LOCAL_OFFSET) / 86400)

    def settle(rows: DataFrame, batch: int) -> None:
        rows.withColumn("day_no", day_no(F.col("ts"))).write.mode("overwrite").partitionBy("day_no").parquet(
            f"{base}/held/batch={batch}")
        rows.agg(F.max("ts").alias("ts")).write.mode("overwrite").parquet(f"{base}/newest/batch={batch}")
        newest = spark.read.schema("ts bigint, batch bigint").parquet(f"{base}/newest")
        day = day_no(F.col("ts") - wait)
        done, due = newest.agg(F.max(F.when(F.col("batch") < batch, day)), F.max(day)).first()
        if due is not None and due != done:
            held = spark.read.schema(held_schema).parquet(f"{base}/held").where(F.col("day_no") < due)
            fresh = held if done is None else held.where(F.col("day_no") >= done)
            ads.filter_clicks(fresh.select(*clicks.columns), f"{base}/decided/batch={batch}", limit)

    run_stored(source, lambda stream: per_batch(stream, settle), f"{base}/checkpoint")
    return tuple(spark.read.parquet(f"{base}/decided/*/{name}") for name in ("passed", "warnings"))


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of the click-fraud filter; the clicks that it passes are forwarded to a table beside them."""
    return filter_click_stream(spark, data_dir, job_dir(spark, "ad_click_blacklist"))[1]


def ad_clicks_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that the click-fraud filter lets through; its warnings go to a table beside them."""
    passed = filter_click_stream(spark, data_dir, job_dir(spark, "ad_clicks_passed"))[0]
    return passed.select(*ads.clicks(spark, data_dir).columns)


BEAT_OUTPUT = StructType([StructField("id", StringType()), StructField("fired", LongType()),
                          StructField("last_reading_ts", LongType()), StructField("readings_in_interval", LongType())])


def sensor_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor heartbeat timers in keyed state: fire every second while readings keep arriving."""
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "sensor_heartbeat")
    log = in_place(spark, data_dir, "sensor_log", base, line=f"{END_SENSOR},{END_SECOND},0")
    out = f"{base}/beats"

    def build(stream: DataFrame):
        rd = sensor_readings(stream).select("id", "ts", "recv_ts", F.unix_micros("recv_ts").alias("arrival"), "vc")
        beats = ordered_alerts_stream(rd, ["id"], machines.heartbeat(1, 5), NO_DROP_ROWS, "ts",
                                      ["ts", "arrival", "vc"], BEAT_OUTPUT, DELAY)
        return beats.writeStream.outputMode("append").format("parquet").option("path", out)

    run_keyed(log, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("id") != END_SENSOR).select(
        "id", timestamp_or_null(F.col("fired")).alias("fired_at"), "last_reading_ts", "readings_in_interval")


PAIR_OUTPUT = StructType([StructField("user_id", LongType()), StructField("first_time", LongType()),
                          StructField("second_time", LongType())])


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two failures in a row in event order, less than five seconds apart, from a login stream.

    Logins wait in keyed state until the watermark passes them, so they are
    matched in event order even when they arrive out of order.
    """
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "consecutive_login_failures")
    logins = in_place(spark, data_dir, "logins", base, user_id=-1, event_type="end", event_time=END_SECOND)
    out = f"{base}/pairs"

    def build(stream: DataFrame):
        prepared = stream.select("user_id", "event_time", "recv_ts", F.unix_micros("recv_ts").alias("arrival"),
                                 security.fail_first().alias("fail_first"), "event_type")
        pairs = ordered_alerts_stream(prepared, ["user_id"], machines.consecutive_failures(5, strict=True),
                                      BURST_ROWS, "event_time", security.event_order(), PAIR_OUTPUT, DELAY)
        return pairs.writeStream.outputMode("append").format("parquet").option("path", out)

    run_keyed(logins, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("user_id") != -1)


def reconcile_streams(pays: DataFrame, receipts_stream: DataFrame, before: int = 5, after: int = 10,
                      delay: str = "3 hours", receipt_delay: str | None = None) -> DataFrame:
    """Stream-stream full outer join of payments and receipts within ``[-before, +after]`` seconds.

    Both sides carry a watermark, so Spark keeps each row only as long as a
    partner can still arrive and emits an unmatched row once its wait is over.
    Repeats are removed per side within the watermark.
    """
    p = (pays.where(F.col("event_type") == "pay")
         .select("tx_id", F.col("event_time").alias("pay_time"), F.timestamp_seconds("event_time").alias("pay_ts"))
         .withWatermark("pay_ts", delay).dropDuplicates(["tx_id", "pay_time", "pay_ts"]))
    r = (receipts_stream.select(F.col("tx_id").alias("r_tx"), F.col("event_time").alias("receipt_time"),
                                F.timestamp_seconds("event_time").alias("receipt_ts"))
         .withWatermark("receipt_ts", receipt_delay or delay).dropDuplicates(["r_tx", "receipt_time", "receipt_ts"]))
    cond = ((F.col("tx_id") == F.col("r_tx"))
            & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {before} SECONDS"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {after} SECONDS")))
    joined = p.join(r, cond, "full_outer")
    status = (F.when(F.col("pay_time").isNotNull() & F.col("receipt_time").isNotNull(), "matched")
              .when(F.col("receipt_time").isNull(), "no_receipt").otherwise("no_payment"))
    return joined.select(F.coalesce("tx_id", "r_tx").alias("tx_id"), status.alias("status"), "pay_time",
                         "receipt_time")


END_TX = "__end__"


def payment_receipt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, unreceipted and unpaid transactions from two watermarked streams."""
    base = job_dir(spark, "payment_receipt_reconcile")
    use_rocksdb(spark)
    tables = [in_place(spark, data_dir, "order_events", base, order_id=-1, event_type="pay", tx_id=END_TX, event_time=END_SECOND),
              in_place(spark, data_dir, "receipts", base, tx_id=END_TX, event_time=END_SECOND)]
    out = f"{base}/reconciled"

    def build(pay_stream: DataFrame, receipt_stream: DataFrame):
        rows = reconcile_streams(pay_stream, receipt_stream, delay=DELAY)
        return rows.writeStream.outputMode("append").format("parquet").option("path", out)

    run_stored(tables, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("tx_id") != END_TX)


NO_DROP_ROWS = StructType([StructField("ts", LongType()), StructField("arrival", LongType()),
                           StructField("vc", IntegerType())])
NO_DROP_OUTPUT = StructType([StructField("id", StringType()), StructField("armed_ts", LongType()),
                             StructField("alert_ts", LongType())])
END_SENSOR = "__end__"


def sensor_no_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-drop alerts from a stream of sensor lines, one event-time timer per sensor in keyed state."""
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "sensor_no_drop_alerts")
    log = in_place(spark, data_dir, "sensor_log", base, line=f"{END_SENSOR},{END_SECOND},0")
    out = f"{base}/alerts"

    def build(stream: DataFrame):
        rd = sensor_readings(stream).select("id", "ts", "recv_ts", F.unix_micros("recv_ts").alias("arrival"), "vc")
        alerts = ordered_alerts_stream(rd, ["id"], machines.no_drop(10), NO_DROP_ROWS, "ts",
                                       ["ts", "arrival", "vc"], NO_DROP_OUTPUT, DELAY)
        return alerts.writeStream.outputMode("append").format("parquet").option("path", out)

    run_keyed(log, build, f"{base}/checkpoint")
    return spark.read.parquet(out).where(F.col("id") != END_SENSOR)


def write_changes(build, sources: list[StoredStream], out: str, checkpoint: str) -> None:
    """Runs a query over whole tables and appends its changes to the table ``out``, one folder for each batch."""
    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch}")

    # State that expires by the clock would otherwise ask for empty batches without end.
    spark, name = sources[0].spark, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        run_keyed(sources, lambda *streams: build(*streams).writeStream.outputMode("update").foreachBatch(write), checkpoint)
    finally:
        spark.conf.set(name, before)


def ad_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad as a changelog: every micro-batch takes back the count it changes and sends the new one."""
    use_rocksdb(spark)
    base = job_dir(spark, "ad_count_changelog")
    write_changes(lambda clicks: count_changes(clicks, "ad_id"), [in_place(spark, data_dir, "ad_clicks")], f"{base}/changes",
                  f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/changes").select("ad_id", "change", "op", F.col("n").alias("click_count"))


def join_receipts(pays: DataFrame, receipts_stream: DataFrame, idle_seconds: float = 10) -> DataFrame:
    """Payments with their receipts as changes; a transaction idle for ``idle_seconds`` is forgotten."""
    left = payments.pay_rows(pays).select("tx_id", "order_id", F.col("event_time").alias("pay_time"),
                                          F.unix_micros("recv_ts").alias("arrival"))
    right = receipts_stream.select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel",
                                   F.unix_micros("recv_ts").alias("arrival"))
    return left_join_changes(left, right, "tx_id", "arrival", int(idle_seconds * 1000))


def stream_left_join_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the left join of payments to receipts, whose state expires after ten idle seconds."""
    use_rocksdb(spark)
    base = job_dir(spark, "stream_left_join_ttl")
    write_changes(join_receipts, [in_place(spark, data_dir, name) for name in ("order_events", "receipts")], f"{base}/changes",
                  f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/changes").drop("batch")


TAKEOVER_ROWS = StructType([*BURST_ROWS.fields, StructField("ip", StringType()), StructField("ip_order", StringType())])
TAKEOVER_OUTPUT = StructType([StructField("user_id", LongType()), StructField("success_time", LongType()),
                              StructField("ip", StringType()), StructField("fail_count", LongType()),
                              StructField("first_fail_time", LongType())])


def login_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that were probably broken into: a successful login after two or more failures within a minute."""
    ship_package(spark)
    use_rocksdb(spark)
    base = job_dir(spark, "login_takeovers")
    pattern = machines.repeated_then(
        lambda row: row["event_type"] == "fail", lambda row: row["event_type"] == "success", 2, 60,
        lambda times, row: (int(row["event_time"]), row["ip"], len(times), min(times)))

    def build(stream: DataFrame):
        logins = stream.select("user_id", "event_time", "recv_ts", F.unix_micros("recv_ts").alias("arrival"),
                               security.fail_first().alias("fail_first"), "event_type", "ip",
                               F.coalesce(F.concat(F.lit("="), "ip"), F.lit("")).alias("ip_order"))
        found = ordered_alerts_stream(logins, ["user_id"], pattern, TAKEOVER_ROWS, "event_time",
                                      ["event_time", "arrival", "fail_first", "ip_order"], TAKEOVER_OUTPUT, DELAY)
        return found.writeStream.outputMode("append").format("parquet").option("path", f"{base}/takeovers")

    source = in_place(spark, data_dir, "logins", base, user_id=-1, event_type="end", event_time=END_SECOND)
    run_keyed(source, build, f"{base}/checkpoint")
    return spark.read.schema(TAKEOVER_OUTPUT).parquet(f"{base}/takeovers")


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop actions of each user in sessions that end after half an hour without action, each written once it is over.

    A late action joins the open sessions on both sides of it. Clocks are off
    by up to two hours either way, so the watermark waits twice as long. Only
    the actions of open sessions are kept from one micro-batch to the next; a
    batch that runs again replaces what it wrote.
    """
    base = job_dir(spark, "shopping_sessions")
    source = in_place(spark, data_dir, "user_behavior", base, user_id=-1, ts=END_SECOND)
    off = F.abs(F.col("ts") * 1_000_000 - F.unix_micros("recv_ts"))
    wait, gap = 4 * 3600, 1800
    schema = ("user_id long, session_start timestamp, session_end timestamp, action_count long, item_count long, "
              "view_count long, purchase_count long, is_over boolean")

    def settle(rows: DataFrame, batch: int) -> None:
        actions = rows.where(off <= 7_200_000_000)
        newest, before = actions.agg(F.max("ts")).first()[0], None
        if batch:
            before = spark.read.schema("at long").parquet(f"{base}/clock/batch={batch - 1}").first()[0]
            held = spark.read.schema(rows.schema).parquet(f"{base}/open/batch={batch - 1}")
            actions = held.union(actions if before is None else actions.where(F.col("ts") >= before))
        after = max((t for t in (before, newest and newest - wait) if t is not None), default=None)
        spark.createDataFrame([(after,)], "at long").write.mode("overwrite").parquet(f"{base}/clock/batch={batch}")

        actions = actions.distinct()
        sessions = actions.groupBy("user_id", F.session_window(F.timestamp_seconds("ts"), f"{gap} seconds").alias("w")).agg(
            F.timestamp_seconds(F.min("ts")).alias("session_start"), F.timestamp_seconds(F.max("ts")).alias("session_end"),
            F.count(F.lit(1)).alias("action_count"), F.size(F.collect_set("item_id")).cast("long").alias("item_count"),
            F.count_if(F.col("behavior") == "pv").alias("view_count"), F.count_if(F.col("behavior") == "buy").alias("purchase_count"))
        is_over = F.coalesce(F.unix_seconds("session_end") + gap < F.lit(after), F.lit(False))
        sessions.drop("w").withColumn("is_over", is_over).write.mode("overwrite").partitionBy("is_over").parquet(
            f"{base}/sessions/batch={batch}")
        # All sessions of a user from the first open one on are open.
        still_open = spark.read.schema(schema).parquet(f"{base}/sessions/batch={batch}").where("NOT is_over").groupBy("user_id").agg(
            F.unix_seconds(F.min("session_start")).alias("since"))
        first = still_open.agg(F.min("since")).first()[0]
        (actions.where(F.col("ts") >= F.lit(first)).join(still_open, "user_id").where(F.col("ts") >= F.col("since"))
         .select(*rows.columns).write.mode("overwrite").parquet(f"{base}/open/batch={batch}"))

    run_stored(source, lambda stream: per_batch(stream, settle), f"{base}/checkpoint")
    return spark.read.schema(schema).parquet(f"{base}/sessions").where("is_over").drop("is_over", "batch")


# --- Expected results as DuckDB SQL: a stream's final result equals the batch result

WORD_COUNT_STREAM_UPSERT_SQL = text.WORD_COUNT_SQL
DAILY_TOP_ADS_BY_AREA_SQL = ads.DAILY_TOP_ADS_BY_AREA_SQL
CHANNEL_COUNTS_UPSERT_SQL = marketing.CHANNEL_COUNTS_UPSERT_SQL
SENSOR_LATEST_UPSERT_SQL = sensors.SENSOR_LATEST_UPSERT_SQL
SENSOR_FILTER_RELAY_SQL = sensors.SENSOR_FILTER_RELAY_SQL
ORDER_PAY_TIMEOUTS_SQL = payments.ORDER_PAY_TIMEOUTS_SQL
LOGIN_FAILURE_BURSTS_SQL = security.LOGIN_FAILURE_BURSTS_SQL
SENSOR_NO_DROP_ALERTS_SQL = sensors.SENSOR_NO_DROP_ALERTS_SQL
CONSECUTIVE_LOGIN_FAILURES_SQL = security.CONSECUTIVE_LOGIN_FAILURES_SQL
PAYMENT_RECEIPT_RECONCILE_SQL = payments.PAYMENT_RECEIPT_RECONCILE_SQL
AD_CLICK_BLACKLIST_SQL = ads.AD_CLICK_BLACKLIST_SQL
AD_CLICKS_PASSED_SQL = ads.AD_CLICKS_PASSED_SQL
CHANNEL_BEHAVIOR_COUNTS_SQL = marketing.CHANNEL_BEHAVIOR_COUNTS_SQL
SENSOR_HEARTBEAT_SQL = sensors.SENSOR_HEARTBEAT_SQL
PAGE_VIEWS_HOURLY_SQL = behavior.PAGE_VIEWS_HOURLY_SQL
HOT_ITEMS_SLIDING_SQL = behavior.HOT_ITEMS_SLIDING_SQL
HOT_ITEMS_STREAM_BACKFILL_SQL = behavior.HOT_ITEMS_STREAM_BACKFILL_SQL
LATE_READINGS_SIDE_OUTPUT_SQL = sensors.LATE_READINGS_SIDE_OUTPUT_SQL
HOT_ITEMS_STREAM_SQL = behavior.HOT_ITEMS_STREAM_SQL
PAGE_VIEWS_HOURLY_STREAM_SQL = behavior.PAGE_VIEWS_HOURLY_STREAM_SQL
LATE_READINGS_STREAM_SQL = sensors.LATE_READINGS_STREAM_SQL
HOT_URLS_SQL = traffic.HOT_URLS_SQL

LOGIN_TAKEOVERS_SQL = """
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, recv_ts, event_type, ip NULLS FIRST) AS n
  FROM (SELECT DISTINCT * FROM logins WHERE event_type IN ('fail', 'success'))
), s AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY user_id ORDER BY n), 0) AS before FROM l WHERE event_type = 'success'
)
SELECT s.user_id, s.event_time AS success_time, s.ip, count(*) AS fail_count, min(f.event_time) AS first_fail_time
FROM s JOIN l f ON f.user_id = s.user_id AND f.n > s.before AND f.n < s.n AND f.event_time >= s.event_time - 60
GROUP BY s.user_id, s.n, s.event_time, s.ip HAVING count(*) >= 2
"""

SHOPPING_SESSIONS_SQL = """
WITH a AS (
  SELECT DISTINCT * FROM user_behavior WHERE abs(ts * 1000000 - epoch_us(recv_ts)) <= 7200000000
), cut AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS begins FROM a
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS s FROM cut
)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end, count(*) AS action_count,
       count(DISTINCT item_id) AS item_count, count(*) FILTER (behavior = 'pv') AS view_count,
       count(*) FILTER (behavior = 'buy') AS purchase_count
FROM numbered GROUP BY user_id, s
"""
