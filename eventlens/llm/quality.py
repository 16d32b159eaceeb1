"""Text quality by compression: which of two dictionaries, of good and of bad texts, shortens a text more.

Texts are compressed in blocks of equal size, each on its own, so that a long
text is judged by its likeness to the labelled ones and not by its own
repetitions. The difference of the compressed sizes for each byte of text, and
the smaller size itself, become a probability by logistic regression on
labelled texts outside the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import fit_logistic, labelled, logistic

BLOCK = 1_000
LEVEL = 3
DICTIONARY_BYTES = 65_536
#: The dictionary of a class is made from at most this many blocks of labelled texts.
DICTIONARY_BLOCKS = 6_000
#: Blocks of one text that may serve a dictionary.
BLOCKS_PER_TEXT = 4
#: Every tenth labelled text, at most this many, calibrates the score and stays out of the dictionaries.
CALIBRATION_ROWS = 20_000


def blocks(text: bytes) -> list[bytes]:
    """The whole text in blocks."""
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like the samples; few samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Sizes:
    """Compressed sizes with the dictionaries of bad and good texts."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.tools = []
        for content in dictionaries:
            data = zstandard.ZstdCompressionDict(content)
            data.precompute_compress(level=LEVEL)
            self.tools.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False))

    def features(self, text: bytes | None) -> tuple[float, float]:
        """How much more the good dictionary saves, and the smaller size, both for each byte; (0, 1) without text."""
        if not text:
            return 0.0, 1.0
        bad, good = (sum(len(tool.compress(b)) for b in blocks(text)) for tool in self.tools)
        return (bad - good) / len(text), min(bad, good) / len(text)


def sample_blocks(known: DataFrame, text_col: str) -> tuple[bytes, bytes]:
    """Dictionaries of label 0 and 1, from a bounded number of blocks chosen by hash.

    The blocks are counted first, so that only about as many as are needed leave their tasks.
    """
    text = F.col(text_col).cast("binary")
    last = F.floor((F.octet_length(text) - 1) / BLOCK).cast("int")
    numbers = F.slice(F.array_sort(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(text, i).alias("order"), i.alias("number")))), 1, BLOCKS_PER_TEXT)
    filled = known.where(F.octet_length(text) > 0)
    total = {r.label: r.n for r in filled.groupBy("label").agg(
        F.sum(F.least(last + 1, F.lit(BLOCKS_PER_TEXT))).alias("n")).collect()}
    dictionaries = []
    for label in (0, 1):
        share = min(1.0, 1.2 * DICTIONARY_BLOCKS / max(total.get(label, 0), 1))
        place = F.pmod(F.xxhash64("block.order"), F.lit(1 << 30)) / (1 << 30)
        some = (filled.where(F.col("label") == label).select(text.alias("body"), F.explode(numbers).alias("block"))
                .where(place < share)
                .select("block.order", F.substring("body", F.col("block.number") * BLOCK + 1, BLOCK).alias("bytes"))
                .distinct())  # copies of a text share their hash
        found = sorted((r.order, bytes(r.bytes)) for r in some.collect())[:DICTIONARY_BLOCKS]
        dictionaries.append(dictionary([b for _, b in found]))
    return tuple(dictionaries)


def score_quality(docs: DataFrame, labels: DataFrame, training: str | Column = "true", id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.

    Dictionaries and calibration use labelled rows for which the condition
    ``training`` holds. Only the text of a row enters its score; a null text
    counts as an empty one. Without labels of both classes all scores are 0.5.
    """
    known = labelled(docs.where(training).select(id_col, text_col), labels, id_col, label_col)
    tenth = F.pmod(F.xxhash64(id_col), F.lit(10)) == 0
    dictionaries = sample_blocks(known.where(~tenth), text_col)

    def measure(rows: DataFrame, weights: np.ndarray | None) -> DataFrame:
        names = ("difference", "size") if weights is None else ("score",)
        rows = rows.withColumns({name: F.lit(0.0) for name in names})

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = Sizes(dictionaries)
            for batch in batches:
                texts = batch.column(text_col).cast(pa.binary())
                found = np.array([sizes.features(t.as_py()) for t in texts]).reshape(-1, 2)
                found = found if weights is None else logistic(found, weights)[:, None]
                for i, name in enumerate(names):
                    place = batch.schema.get_field_index(name)
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(found[:, i].copy()))
                yield batch

        return rows.mapInArrow(step, rows.schema)

    if not all(dictionaries):
        return docs.withColumn("score", F.lit(0.5))
    sample = (measure(known.where(tenth), None).select(id_col, "difference", "size", "label")
              .orderBy(F.xxhash64(id_col, F.lit(1))).limit(CALIBRATION_ROWS).toArrow())
    label = sample["label"].to_numpy()
    weights = np.array([20.0, 0.0, 0.0])  # too few labels to calibrate: the better dictionary decides
    if len(set(label.tolist())) == 2:
        weights = fit_logistic(np.stack([sample["difference"].to_numpy(), sample["size"].to_numpy()], 1), label)
    return measure(docs, weights)
