"""Row-level operators: unnesting mixed values, typed filters, routing,
layout-independent sampling and schema conformance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten_mixed(df: DataFrame, col: str, element: str = "int", out: str | None = None) -> DataFrame:
    """Unnest a text column that holds either a JSON list or a single scalar.

    ``[1, 2]`` yields two rows, ``3`` yields one; anything else yields none.
    """
    as_list = F.from_json(F.col(col), f"array<{element}>")
    as_scalar = F.array(F.col(col).try_cast(element))
    values = F.coalesce(as_list, F.when(F.col(col).try_cast(element).isNotNull(), as_scalar))
    return df.withColumn(out or col, F.explode(values))


def keep_typed(df: DataFrame, col: str, type_name: str, out: str | None = None) -> DataFrame:
    """Keep rows whose ``col`` converts to ``type_name``, with the converted value."""
    converted = F.col(col).try_cast(type_name)
    return df.where(converted.isNotNull()).withColumn(out or col, converted)


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the first rule it satisfies, else ``default``; sinks filter on the tag."""
    tag = F.lit(default)
    for label, cond in reversed(list(rules)):
        tag = F.when(cond, F.lit(label)).otherwise(tag)
    return df.withColumn(name, tag)


def hash_sample(df: DataFrame, fraction: float, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose hash of ``cols`` (all columns by default) falls below ``fraction``.

    Unlike ``DataFrame.sample`` the choice depends only on the row's values and
    the seed, not on how the data is partitioned; equal rows share a fate.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *(cols or df.columns)), F.lit(1_000_000))
    return df.where(h < F.lit(int(round(fraction * 1_000_000))))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and check columns to match ``schema`` by name."""
    return df.to(schema)
