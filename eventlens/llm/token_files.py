"""Token ids in binary files that give any token without decoding a block.

Ids are cut into chunks of eight bits. The first level holds the lowest chunk
of every id; a bitmap marks the ids that go on, and the next level holds only
the next chunk of those. A directory counts the marks before every 512th id, so
the place of an id at the next level takes one look-up and the marks of one
stretch. A run of neighbouring ids is a run at every level.

A file begins with ``MAGIC`` and five 64-bit numbers: documents, and ids at
each of the four levels. Then come the documents' ids and the end of each
document, as 64-bit integers, and for each level its chunks, marks and
directory. All numbers are little-endian.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.byte_pairs import BytePairEncoder
from eventlens.llm.common import slices

MAGIC = b"TOKENS01"
LEVELS = 4
STRETCH = 512
#: Stands for a document without an id.
NO_ID = np.iinfo(np.int64).min
#: A file is written once it has so many ids, and texts are encoded in pieces of about so many bytes.
FILE_IDS = 4_000_000
PIECE_BYTES = 1_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def pack(ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The parts of a file of ids, with the documents' ids and where each document ends."""
    parts, sizes, rest = [], [], ids.astype(np.uint32)
    for _ in range(LEVELS):
        goes_on = rest > 255
        marks = np.packbits(goes_on, bitorder="little")
        before = np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(rest), STRETCH), dtype=np.int64)) if len(rest) else []
        parts += [rest.astype(np.uint8), marks, np.concatenate([[0], before]).astype("<i8")]
        sizes.append(len(rest))
        rest = rest[goes_on] >> 8
    head = np.array([len(doc_ids), *sizes], "<i8")
    return [MAGIC, *(p.tobytes() for p in (head, doc_ids.astype("<i8"), ends.astype("<i8"), *parts))]


class TokenFile:
    """Reads single ids, runs of ids and documents from an open file, and only the bytes that they need."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        if self._bytes(0, 8) != MAGIC:
            raise ValueError("not a file of token ids")
        self.docs, *self.sizes = self._numbers(8, 1 + LEVELS).tolist()
        self.places, at = [], 8 + 8 * (1 + LEVELS) + 16 * self.docs
        for n in self.sizes:
            marks = at + n
            directory = marks + -(-n // 8)
            self.places.append((at, marks, directory))
            at = directory + 8 * (1 + -(-n // STRETCH))

    def __len__(self) -> int:
        return self.sizes[0]

    def __getitem__(self, i: int) -> int:
        return int(self.run(i, i + 1)[0])

    def _bytes(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self._bytes(at, 8 * count), "<i8")

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The documents' ids, and the place after the last token of each."""
        both = self._numbers(8 + 8 * (1 + LEVELS), 2 * self.docs)
        return both[:self.docs], both[self.docs:]

    def run(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``."""
        if start >= stop:
            return np.empty(0, np.uint32)
        chunks, marks, directory = self.places[level]
        stretch = start // STRETCH
        first = stretch * STRETCH
        bits = np.unpackbits(np.frombuffer(self._bytes(marks + first // 8, -(-stop // 8) - first // 8), np.uint8),
                             count=stop - first, bitorder="little").view(bool)
        goes_on = bits[start - first:]
        ids = np.frombuffer(self._bytes(chunks + start, stop - start), np.uint8).astype(np.uint32)
        if goes_on.any():
            below = int(self._numbers(directory + 8 * stretch, 1)[0]) + int(bits[:start - first].sum())
            ids[goes_on] |= self.run(below, below + int(goes_on.sum()), level + 1) << np.uint32(8)
        return ids


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """The ids of some texts at a time, how many each has, and the documents' ids."""
    encoder = BytePairEncoder(tokenizer)
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for s, e in slices(lengths, PIECE_BYTES):
            part = batch.slice(s, e - s)
            ids, sizes = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            yield np.insert(ids, np.cumsum(sizes), end_id), sizes + 1, pc.fill_null(part.column("id"), int(NO_ID)).to_pylist()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", file_ids: int = FILE_IDS) -> None:
    """Encodes all texts and writes their ids to files in the new folder ``folder``, in ascending order of ``id_col``.

    ``tokenizer`` is the definition of a tokenizer as JSON. Every document ends
    with ``end_id``; a null or empty text has nothing else. Documents without
    an id come first, and those with the same id follow each other in a fixed
    order. ``<folder>/files`` lists the files. Only listed files count: what a
    lost or repeated task has left behind is never read.
    """
    sort = ["id", "tie"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("tie")).repartitionByRange(*sort).sortWithinPartitions(*sort)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        store.create_dir(base)
        part, number, held, sizes, names = TaskContext.get().partitionId(), 0, [], [], []

        def write() -> pa.RecordBatch:
            ids, name = np.concatenate(held), f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{base}/{name}") as file:
                for piece in pack(ids, np.array(names, np.int64), np.cumsum(sizes)):
                    file.write(piece)
            return pa.RecordBatch.from_pylist([{"file": name, "part": part, "number": number, "tokens": len(ids)}], schema)

        for ids, lengths, doc_ids in _encoded(batches, tokenizer, end_id):
            held.append(ids)
            sizes.extend(lengths)
            names += doc_ids
            if sum(map(len, held)) >= file_ids:
                yield write()
                number, held, sizes, names = number + 1, [], [], []
        if held:
            yield write()

    schema = pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("tokens", pa.int64())])
    (rows.select("id", "text").mapInArrow(step, "file string, part long, number long, tokens long")
     .write.parquet(f"{folder}/files"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of token files: ``doc_id``, ``start``, the ids before it, and ``ids``.

    ``ids`` holds unsigned 32-bit integers, lowest byte first, with the end id.
    """
    # One row for each file, so its window is small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['file']}") as file:
                    tokens = TokenFile(file)
                    doc_ids, ends = tokens.documents()
                    starts = np.concatenate([[0], ends[:-1]])
                    for s, e in slices((ends - starts).tolist(), PIECE_BYTES):
                        ids = tokens.run(int(starts[s]), int(ends[e - 1])).astype("<u4")
                        cuts = (4 * np.append(starts[s:e], ends[e - 1]) - 4 * starts[s]).astype(np.int32)
                        values = pa.BinaryArray.from_buffers(pa.binary(), e - s, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                        names = pa.array(doc_ids[s:e], mask=doc_ids[s:e] == NO_ID)
                        yield pa.RecordBatch.from_arrays([names, pa.array(starts[s:e] + row["start"]), values],
                                                         names=["doc_id", "start", "ids"])

    tasks = min(max(files.count(), 1), 10_000)
    return files.repartitionByRange(tasks, "start").mapInArrow(step, "doc_id long, start long, ids binary")
