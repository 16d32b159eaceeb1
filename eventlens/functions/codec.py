"""Message codecs: tables to and from JSON or CSV text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def encode(df: DataFrame, fmt: str, value: str = "value") -> DataFrame:
    """Each row as one keyless message in a ``value`` column.

    JSON messages keep null members as ``null`` so every message has the same
    members; CSV messages follow the column order.
    """
    row = F.struct(*df.columns)
    if fmt == "json":
        return df.select(F.to_json(row, {"ignoreNullFields": "false"}).alias(value))
    if fmt == "csv":
        return df.select(F.to_csv(row).alias(value))
    raise ValueError(f"unknown format {fmt!r}")


def decode(messages: DataFrame, fmt: str, schema: StructType | str, value: str = "value") -> DataFrame:
    """Rows back from ``value`` messages with a declared schema; bad fields become null."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    if fmt == "json":
        parsed = F.from_json(F.col(value), ddl)
    elif fmt == "csv":
        parsed = F.from_csv(F.col(value), ddl)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return messages.select(parsed.alias("_m")).select("_m.*")
