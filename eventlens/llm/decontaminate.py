"""Benchmark passages in training texts, by winnowing.

Among the hashes of all k-word runs, each sliding window of w runs keeps the
smallest (the last one among equals). A passage of k + w - 1 words or more
that two texts share holds a whole window, so both keep the same fingerprint
in it. Texts meet the benchmark on these fingerprints, and every meeting is
extended word by word to whole benchmark windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import WordHashes, saved, slices, words_of

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
_PAIRS = 200_000


def winnow(hashes: np.ndarray, k: int, w: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-word runs kept from a sequence of word hashes."""
    n = len(hashes) - k + 1
    if n < w:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        runs = runs * _STEP + hashes[i:i + n]
    runs ^= runs >> np.uint64(31)
    runs *= _STEP
    least, at = runs[w - 1:].copy(), np.full(n - w + 1, w - 1, np.int8)
    for i in range(w - 2, -1, -1):
        smaller = runs[i:i + n - w + 1] < least
        np.copyto(least, runs[i:i + n - w + 1], where=smaller)
        at[smaller] = i
    places = np.arange(n - w + 1) + at
    new = np.ones(len(places), bool)
    new[1:] = places[1:] != places[:-1]
    return places[new], least[new]


class Passages:
    """The fingerprints of all benchmark items with one length of window."""

    def __init__(self, items: list[tuple[int, np.ndarray]], length: int, run: int):
        self.length, self.k = length, min(run, length)
        self.w = length - self.k + 1
        self.words = np.concatenate([h for _, h in items])
        sizes = np.array([len(h) for _, h in items])
        self.item = np.repeat(np.array([i for i, _ in items]), sizes)
        self.ends = np.repeat(np.cumsum(sizes), sizes)
        self.starts = self.ends - np.repeat(sizes, sizes)
        found = [winnow(h, self.k, self.w) for _, h in items]
        places = np.concatenate([p + s for (p, _), s in zip(found, np.cumsum(sizes) - sizes)])
        prints = np.concatenate([f for _, f in found])
        order = np.argsort(prints, kind="stable")
        self.prints, self.places = prints[order], places[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.prints >> np.uint64(64 - _TABLE_BITS)] = True

    def meetings(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and in the items that hold the same fingerprint, in blocks."""
        places, prints = winnow(words, self.k, self.w)
        likely = self.seen[prints >> np.uint64(64 - _TABLE_BITS)]
        places, prints = places[likely], prints[likely]
        first = np.searchsorted(self.prints, prints)
        count = np.searchsorted(self.prints, prints, "right") - first
        places, first, count = places[count > 0], first[count > 0], count[count > 0]
        for s, e in slices(count.tolist(), _PAIRS):
            n = count[s:e]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(places[s:e], n), self.places[np.repeat(first[s:e], n) + within]

    def mark(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, cover: np.ndarray) -> np.ndarray:
        """Extends every meeting to whole windows: counts their ends in ``cover``; returns (word, item) pairs."""
        found = [np.empty((0, 2), np.int64)]
        reach = np.arange(self.k - self.length, self.length)
        for here, there in self.meetings(words):
            equal = np.zeros((len(here), len(reach)), np.int16)
            for column, step in enumerate(reach):
                p, q = here + step, there + step
                inside = (p >= starts[here]) & (p < ends[here]) & (q >= self.starts[there]) & (q < self.ends[there])
                equal[inside, column] = words[p[inside]] == self.words[q[inside]]
            total = np.concatenate([np.zeros((len(here), 1), np.int16), equal.cumsum(1, np.int16)], axis=1)
            pair, column = np.nonzero(total[:, self.length:] - total[:, :-self.length] == self.length)
            begin = here[pair] + reach[column]
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + self.length, -1)
            hit = np.unique(pair)
            found.append(np.unique(np.stack([starts[here[hit]], self.item[there[hit]]], axis=1), axis=0))
        return np.concatenate(found)


def read_items(benchmark: DataFrame, id_col: str, text_col: str, window: int, run: int) -> tuple[list[list], list[Passages]]:
    """The ids of every text in a bounded part of the benchmark, and the passages of these texts by length of window."""
    by_text = {}
    for row in benchmark.select(id_col, F.col(text_col).cast("binary").alias("text")).distinct().collect():
        by_text.setdefault(row.text and bytes(row.text), []).append(row[0])
    hashes, ids, by_length = WordHashes(), [], {}
    for text, same in by_text.items():
        if words := words_of(text):
            by_length.setdefault(min(window, len(words)), []).append((len(ids), hashes.array(words)))
            ids.append(same)
    return ids, [Passages(items, length, run) for length, items in sorted(by_length.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, run: int = 5, part_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``items``.

    ``hit_spans`` are the word ranges (start, end exclusive) inside any
    occurrence of ``window`` consecutive words of a benchmark item, ``items``
    the sorted ids of those items. An item with fewer words is one window. A
    null or empty text has no words; an item without words is ignored. Rows and
    other columns stay as they are; columns with those three names are replaced.

    The benchmark is searched in parts of about ``part_bytes`` of text, each
    small enough for every task's memory, also if many items have one text; a
    larger benchmark takes a pass over the texts for each part, with the results
    saved between passes.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    kind = dict(benchmark.dtypes)[item_id]
    found = docs.withColumns({"n_words": F.lit(None).cast("bigint"), "items": F.lit(None).cast(f"array<{kind}>"),
                              "hit_spans": F.lit(None).cast("array<struct<start:int,end:int>>")})
    for part in range(parts):
        some = benchmark if parts == 1 else benchmark.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == part)
        ids, passages = read_items(some, item_id, item_text, window, run)
        found = found.mapInArrow(_search(ids, passages, text_col), found.schema)
        if part + 1 < parts:
            found = saved(found)
    return found


def _search(ids: list[list], passages: list[Passages], text_col: str):
    """The scan of one part of the benchmark; adds to what earlier parts found."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary())
            lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            for s, e in slices(lengths, 8_000_000):
                yield _scan(batch.slice(s, e - s), texts.slice(s, e - s), ids, passages, hashes)
    return step


def _scan(batch: pa.RecordBatch, texts: pa.Array, ids: list[list], passages: list[Passages],
          hashes: WordHashes) -> pa.RecordBatch:
    lists = [hashes.array(words_of(t.as_py())) for t in texts]
    sizes = np.array([len(h) for h in lists])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    words = np.concatenate(lists)
    starts, ends = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    cover = np.zeros(len(words) + 1, np.int64)
    pairs = np.concatenate([np.empty((0, 2), np.int64)] + [p.mark(words, starts, ends, cover) for p in passages])
    old_spans, old_items = batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist()
    for row, spans in enumerate(old_spans):
        for span in spans or ():
            cover[offsets[row] + span["start"]] += 1
            cover[offsets[row] + span["end"]] -= 1
    inside = np.concatenate([[False], cover.cumsum()[:-1] > 0, [False]])
    edge = inside[1:] != inside[:-1]
    opening = offsets[1:-1][sizes[1:] > 0]
    edge[opening] |= inside[1:][opening]  # a span ends with its text
    spans = [[] for _ in lists]
    row_of = np.repeat(np.arange(len(lists)), sizes)
    begins = [p for p in np.flatnonzero(edge) if p < len(words) and inside[p + 1]]
    stops = np.flatnonzero(edge)
    for p in begins:
        row = row_of[p]
        stop = stops[np.searchsorted(stops, p, "right")]
        spans[row].append({"start": int(p - offsets[row]), "end": int(min(stop, offsets[row + 1]) - offsets[row])})
    items = [set(old or ()) for old in old_items]
    for first, item in pairs:
        items[row_of[first]].update(ids[item])
    results = {"n_words": sizes, "hit_spans": spans, "items": [sorted(i, key=lambda x: (x is None, x)) for i in items]}
    return pa.RecordBatch.from_arrays(
        [pa.array(results[f.name], f.type) if f.name in results else batch.column(f.name) for f in batch.schema],
        schema=batch.schema)
