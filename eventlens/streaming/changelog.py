"""Changelogs from keyed state: a stream that takes back what it has sent once it no longer holds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def count_changes(stream: DataFrame, key: str) -> DataFrame:
    """Row counts per key as changes: ``+I`` for a first count, then ``-U`` with the old count and ``+U`` with the new one.

    Tasks count their own rows first, so a frequent key costs the state few
    rows. The state remembers the count last sent; ``change`` numbers a key's
    changes.
    """
    kind = stream.schema[key].dataType.simpleString()
    columns = [key, "change", "op", "n"]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(key, dropna=False).size().rename("n").reset_index()

    class Changes(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.sent = handle.getValueState("sent", "n long, change long")

        def handleInputRows(self, group, frames, timerValues) -> Iterator[pd.DataFrame]:
            old, change = self.sent.get() if self.sent.exists() else (None, 0)
            new = (old or 0) + sum(int(frame["n"].sum()) for frame in frames)
            self.sent.update((new, change + 1))
            rows = [("+I", new)] if old is None else [("-U", old), ("+U", new)]
            yield pd.DataFrame([(group[0], change + 1, *row) for row in rows], columns=columns)

        def close(self) -> None:
            pass

    counted = stream.select(key).mapInPandas(count, f"{key} {kind}, n long")
    return counted.groupBy(key).transformWithStateInPandas(
        Changes(), f"{key} {kind}, change long, op string, n long", outputMode="Update", timeMode="None")


#: Keys share a state by their hash, so a batch costs some hundred calls of the state store, however many keys it has.
BUCKETS = 512


def left_join_changes(left: DataFrame, right: DataFrame, key: str, order: str, idle_ms: int) -> DataFrame:
    """A left join of two streams as changes: ``+I`` adds a row to the result and ``-D`` takes one back.

    A left row without a partner is sent at once with nulls, and taken back
    when a partner comes. Rows are matched in the ``order`` of their arrival.
    What a key holds is forgotten once it has been idle for ``idle_ms``
    milliseconds of wall-clock time; later rows then find no partner.
    """
    import pickle

    left_columns, right_columns = ([c for c in side.columns if c not in (key, order)] for side in (left, right))
    left_schema, right_schema = (", ".join(f"{c} string" for c in names) for names in (left_columns, right_columns))
    columns = [key, "op", *left_columns, *right_columns]

    def side(stream: DataFrame, number: int, names: list[str]) -> DataFrame:
        # Values travel as text: whole numbers beside nulls would become inexact in pandas.
        return stream.select(F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket"), F.col(key).cast("string").alias(key), order,
                             F.lit(number).alias("from_right"), *[F.col(c).cast("string").alias(c) for c in names])

    both = side(left, 0, left_columns).unionByName(side(right, 1, right_columns), allowMissingColumns=True)

    def match(lefts: pd.DataFrame, rights: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Changes in order, and the left rows with their new ``padded``; rows held from before have a negative ``at``."""
        first = lefts[key].map(rights.groupby(key, dropna=False)["at"].min())
        fresh = lefts["at"] >= 0
        pads = fresh & ~(first < lefts["at"])
        padded = lefts["padded"] | pads
        taken = padded & first.notna()
        old_lefts, new_rights = lefts[~fresh], rights[rights["at"] >= 0]
        pairs = pd.concat([lefts[fresh].merge(rights, on=key, suffixes=("", "_right")),
                           old_lefts.merge(new_rights, on=key, suffixes=("", "_right"))])
        changes = pd.concat([
            lefts.assign(op="+I", when=lefts["at"], step=0)[pads],
            lefts.assign(op="-D", when=first, step=1)[taken],
            pairs.assign(op="+I", when=pairs[["at", "at_right"]].max(axis=1), step=2)])
        # A row that comes meets the other side's rows in the order in which those came.
        changes = changes.sort_values(["when", "at", "step", "at_right"], kind="stable", ignore_index=True)
        return changes.reindex(columns=columns), lefts.assign(padded=padded & ~taken)

    class Join(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.held = handle.getValueState("held", "sides binary", idle_ms)

        def handleInputRows(self, group, frames, timerValues) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            frame = pd.concat(list(frames)).sort_values([order, "from_right"], kind="stable", ignore_index=True)
            frame = frame.assign(at=range(len(frame)), padded=False, touched=now)
            is_left = frame["from_right"] == 0
            sides = [frame.loc[is_left, [key, *left_columns, "at", "padded", "touched"]],
                     frame.loc[~is_left, [key, *right_columns, "at", "touched"]]]
            idle = [None, None]
            if self.held.exists():
                for i, held in enumerate(pickle.loads(self.held.get()[0])):
                    held = held[held["touched"] + idle_ms > now]
                    met = held[key].isin(frame[key])
                    idle[i] = held[~met]
                    sides[i] = pd.concat([held[met].assign(touched=now), sides[i]])
            changes, sides[0] = match(*sides)
            # Numbers below zero keep the order of arrival for the batches to come.
            kept = [pd.concat([old, new.assign(at=range(-len(new), 0))]) for old, new in zip(idle, sides)]
            self.held.update((pickle.dumps(kept),))
            if len(changes):
                yield changes

        def close(self) -> None:
            pass

    changes = both.groupBy("bucket").transformWithStateInPandas(
        Join(), f"{key} string, op string, {left_schema}, {right_schema}", outputMode="Update", timeMode="ProcessingTime")
    kinds = {c: stream.schema[c].dataType for stream, names in ((left, [key, *left_columns]), (right, right_columns)) for c in names}
    return changes.select(F.col(key).cast(kinds[key]).alias(key), "op",
                          *[F.col(c).cast(kind).alias(c) for c, kind in kinds.items() if c != key])
