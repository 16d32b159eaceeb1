"""Running streaming queries: stored tables read in place or replayed by arrival,
checkpointed starts, and per-batch work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.operators.ordered import quantile_bounds, range_bucket


class Replay:
    """Feed a stored table to a file-stream source in arrival-ordered slices.

    The table is cut by a numeric arrival column, either into ``slices`` ranges
    of about equal size (bounds from ``approxQuantile``) or, with ``period``,
    into one slice for each span of that length. It is written once,
    partitioned by slice, to a staging folder beside ``folder``. Releasing a
    slice moves its directory into ``folder``: one rename and no data copy on a
    file system, so a file-stream reader sees a slice whole and in order while
    the source is scanned only once. This is the backfill path for stream jobs
    and the way tests drive them.
    """

    def __init__(self, df: DataFrame, arrival: Column, slices: int, folder: str, period: int | None = None):
        self.spark = df.sparkSession
        self.folder = folder.rstrip("/")
        self.staging = f"{self.folder}-staged"
        self.schema = df.schema
        tagged = df.withColumn("_arrival", arrival)
        if period:
            number = F.floor(F.col("_arrival") / period)
        else:
            number = range_bucket(F.col("_arrival"), quantile_bounds(tagged, "_arrival", slices))
        tagged.withColumn("slice_no", number).drop("_arrival").write.partitionBy("slice_no").parquet(self.staging)
        self._fs, self._path = self._file_system()
        self._fs.mkdirs(self._path(self.folder))
        staged = [status.getPath().getName() for status in self._fs.listStatus(self._path(self.staging))]
        # Rows without an arrival time have a slice without a number; they come last.
        self._names = sorted((n for n in staged if n.startswith("slice_no=")),
                             key=lambda n: int(n[9:]) if n[9:].lstrip("-").isdigit() else float("inf"))
        self.slices = max(len(self._names), 1)
        if not self._names:
            # One file without rows, so that the stream still has a batch and its sinks a schema.
            df.withColumn("slice_no", F.lit(0)).limit(0).write.mode("append").parquet(self.folder)

    def _file_system(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path(self.staging).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def write(self, i: int) -> None:
        """Release slice ``i``."""
        if i < len(self._names):
            name = self._names[i]
            self._fs.rename(self._path(f"{self.staging}/{name}"), self._path(f"{self.folder}/{name}"))

    def stream(self, spark: SparkSession, files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(StructType([*self.schema.fields, StructField("slice_no", LongType())]))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self.folder).drop("slice_no")


#: A micro-batch reads files of a stored table up to about this size.
BATCH_BYTES = 1 << 30
#: The time of a closing row, in epoch seconds: the year 2200, later than any event.
END_SECOND = 7_258_118_400


class StoredStream:
    """A stored table read as a stream from where it lies.

    Files come in the order in which they were written, as a growing log has
    them, in batches of bounded size. ``last`` gives values of a closing row
    that ``close`` adds once the table has been read; its time lies so far
    ahead that a watermark passes every open window and timer. Columns that
    ``last`` leaves out are null.
    """

    def __init__(self, spark: SparkSession, path: str, last: dict | None = None, end: str = "",
                 batch_bytes: int = BATCH_BYTES):
        self.spark, self.path, self.last, self.end, self.batch_bytes = spark, path.rstrip("/"), last, end, batch_bytes
        self.schema = spark.read.parquet(path).schema
        if last:
            spark.createDataFrame([], self.schema).write.parquet(end)

    def stream(self) -> DataFrame:
        # A pattern that only this path matches: by its plain name, a table of a single file is refused.
        pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        rows = self.spark.readStream.schema(self.schema).option("maxBytesPerTrigger", self.batch_bytes).parquet(pattern)
        return rows.union(self.spark.readStream.schema(self.schema).parquet(self.end)) if self.last else rows

    def close(self) -> None:
        """Adds the closing row; a stream that starts again reads it last."""
        values = [F.lit(self.last.get(f.name)).cast(f.dataType).alias(f.name) for f in self.schema]
        self.spark.range(1).select(*values).write.mode("append").parquet(self.end)


def run_stored(stored: StoredStream | list[StoredStream], build: Callable[..., DataStreamWriter], checkpoint: str) -> None:
    """Runs a query over whole stored tables; with closing rows it then resumes from its checkpoint to end what is open."""
    tables = stored if isinstance(stored, list) else [stored]
    closing = [t for t in tables if t.last]
    for add_last in ([False, True] if closing else [False]):
        for table in closing if add_last else []:
            table.close()
        start(build(*[t.stream() for t in tables]), checkpoint, available_now=True).awaitTermination()


#: Keyed state is dealt over at least so many tasks, also where most executors have yet to join.
STATE_TASKS = 24


def run_keyed(stored: StoredStream | list[StoredStream], build: Callable[..., DataStreamWriter], checkpoint: str) -> None:
    """``run_stored`` for a query with keyed state, which is dealt over about two tasks for each core.

    In every batch each task starts a Python worker and opens and commits a
    state store, however few rows it has, so more shuffle partitions than that
    only take longer. The checkpoint keeps the number from the first start.
    """
    spark, name = (stored[0] if isinstance(stored, list) else stored).spark, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    tasks = max(STATE_TASKS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(name, min(int(before), tasks) if before.isdigit() else tasks)
    try:
        run_stored(stored, build, checkpoint)
    finally:
        spark.conf.set(name, before)


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = "5 seconds",
          available_now: bool = False) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint`` with exactly-once state.

    ``every`` sets the micro-batch interval; ``available_now`` instead
    processes everything present and stops (backfills and tests).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run_replayed(spark: SparkSession, replay: Replay | list[Replay], build: Callable[..., DataStreamWriter],
                 checkpoint: str, restart: bool = True) -> int:
    """Release each slice and let the query process it fully before the next. Returns the number of slices.

    With ``restart`` every slice is a fresh start of the same query from its
    checkpoint, so each also checks that state and progress resume after a
    stop; otherwise one query runs through, which suits many small slices.
    Several replays (one per input of a join) advance slice by slice together,
    and ``build`` then receives one stream per replay.
    """
    replays = replay if isinstance(replay, list) else [replay]
    slices = max(r.slices for r in replays)
    query = None if restart else start(build(*[r.stream(spark) for r in replays]), checkpoint, every=None)
    for i in range(slices):
        for r in replays:
            r.write(i)
        if not restart:
            query.processAllAvailable()
            continue
        query = start(build(*[r.stream(spark) for r in replays]), checkpoint, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    query.stop()
    return slices


def per_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Run any batch function on each micro-batch, with no state carried between batches."""
    return stream.writeStream.foreachBatch(fn)


def pipe(spark: SparkSession, source: DataFrame, view: str, query: str, sink_format: str, sink_path: str,
         checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Continuous ``INSERT INTO sink SELECT ... FROM source``.

    The streaming ``source`` is declared as the view ``view``, ``query`` is
    plain SQL over it, and the result is appended to a file sink table.
    """
    source.createOrReplaceTempView(view)
    writer = spark.sql(query).writeStream.format(sink_format).option("path", sink_path).outputMode("append")
    return start(writer, checkpoint, available_now=available_now)
