"""Loading the stored tables and other batch sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A table from rows held by the caller (small inputs and tests)."""
    return spark.createDataFrame(list(rows), schema)


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of a file or folder, as a bounded table or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   on_error: str = "drop", streaming: bool = False) -> DataFrame:
    """Typed rows from headerless delimited text.

    ``on_error`` is ``fail`` (stop at the first bad line), ``drop`` (skip bad
    lines) or ``keep`` (nulls for unparsable fields, the raw line in
    ``_corrupt_record``).
    """
    modes = {"fail": "FAILFAST", "drop": "DROPMALFORMED", "keep": "PERMISSIVE"}
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).option("sep", sep).option("header", "false").option("mode", modes[on_error])
    if on_error == "keep":
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              **options: str) -> DataFrame:
    """Scan a database table, split into ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view."""
    return spark.table(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the tables and views in a catalog database."""
    return [t.name for t in spark.catalog.listTables(database)]


def register(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Expose stored tables as temporary views under their own names."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
