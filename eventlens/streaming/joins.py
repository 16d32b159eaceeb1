"""Stream joins: unbounded key matching, first occurrences, and a control
table that every micro-batch reads afresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventlens.operators.joins import asof_lookup


def stream_match(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pair rows of two streams with equal keys, whichever side arrives first, with no time bound.

    Without a watermark both sides stay in state for good; bound it with
    watermarks and a time condition (see the interval join) when keys recur.
    """
    return left.join(right, list(on), "inner")


def first_seen(stream: DataFrame, keys: Sequence[str], event_time: str | None = None,
               within: str | None = None) -> DataFrame:
    """Emit only the first row of each key.

    With ``event_time`` and ``within`` the remembered keys expire behind the
    watermark, so state stays bounded; otherwise every key is kept.
    """
    if event_time and within:
        return stream.withWatermark(event_time, within).dropDuplicatesWithinWatermark(list(keys))
    return stream.dropDuplicates(list(keys))


def with_control(stream: DataFrame, load_control: Callable[[], DataFrame], ts: str, value: str,
                 write: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Give every row the control value in force at its time, re-reading the control table per micro-batch.

    ``load_control`` returns the current validity ranges (``valid_from``,
    ``valid_to``, ``value``); reading it inside each batch makes new control
    changes visible to every executor without restarting the stream.
    """
    def apply(rows: DataFrame, batch: int) -> None:
        write(asof_lookup(rows, ts, load_control(), value), batch)

    return stream.writeStream.foreachBatch(apply)
