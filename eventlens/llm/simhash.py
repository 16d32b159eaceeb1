"""Near-duplicate texts by SimHash fingerprints, found with the pigeonring principle.

A fingerprint has eight segments of eight bits, seen as a ring. If two
fingerprints differ in at most d bits, then from some segment on every chain
of l consecutive segments differs in at most l * d / 8 bits. For d = 3 the
first two segments are equal and at most one of the next three differs, so
pairs meet on four equal segments (32 bits) out of 24 choices. Chains are
checked against their budgets before the full bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import saved

SEGMENTS = 8
SEED = 42
_LANES = np.uint64(0x0101010101010101)
_BLOCK = 500_000


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, or of all words if there are fewer."""
    if len(words) <= size:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set; eight byte counters share a word, 255 hashes at a time."""
    counts = np.zeros((8, 8), np.int64)  # by byte and by bit within it
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        counts[:, bit] = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8).sum(0, np.int64)
    return counts.reshape(64)


def fingerprint(text: bytes | None, size: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero if it has no words."""
    words = text.lower().split() if text else []
    counts, n = np.zeros(64, np.int64), 0
    for start in range(0, max(len(words) - size + 1, min(len(words), 1)), _BLOCK):
        hashes = shingle_hashes(words[start:start + _BLOCK + size - 1], size)
        counts, n = counts + bit_counts(hashes), n + len(hashes)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", size: int = 3) -> DataFrame:
    """``docs`` without its text and with ``fingerprint`` (bigint).

    Words are runs without ASCII white space, lower-cased in A-Z; shingles of
    ``size`` words count as often as they occur. A null text is an empty one.
    """
    keep = [c for c in docs.columns if c != text_col]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), size) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(values, pa.int64())],
                                             names=[*keep, "fingerprint"])

    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(step, docs.select(*keep, F.lit(0).cast("long").alias("fingerprint")).schema)


def chain_choices(distance: int) -> list[tuple[int, ...]]:
    """Segments that are equal in some pair within ``distance``: for each start, the ways to spend a chain's budget.

    A chain reaches as far as its budget allows one difference at most; one
    segment of its later part may differ, the others are equal.
    """
    free = max(length for length in range(SEGMENTS + 1) if length * distance < SEGMENTS)
    if free < 1:
        raise ValueError(f"at most {SEGMENTS - 1} differing bits can be searched")
    reach = max(length for length in range(SEGMENTS + 1) if length * distance < 2 * SEGMENTS)
    found = set()
    for start in range(SEGMENTS):
        for spare in range(free, reach) if reach > free else [None]:
            found.add(tuple((start + i) % SEGMENTS for i in range(reach) if i != spare))
    return sorted(found)


def close_to(one: np.uint64, others: np.ndarray, distance: int) -> np.ndarray:
    """Which fingerprints lie within ``distance`` bits of one: chains within their budgets first, then all bits."""
    differing = one ^ others
    bits = np.bitwise_count(differing.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int16)
    if len(others) < 64:
        return bits.sum(1) <= distance
    alive = np.zeros(len(others), bool)
    for start in range(SEGMENTS):
        chain, fits = np.zeros(len(others), np.int16), np.ones(len(others), bool)
        for length in range(1, SEGMENTS):
            chain += bits[:, (start + length - 1) % SEGMENTS]
            fits &= chain <= length * distance // SEGMENTS
        alive |= fits
    left = np.flatnonzero(alive)
    alive[left] = bits[left].sum(1) <= distance
    return alive


def star_links(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """For distinct fingerprints that share a key: (first, other) for every other one that chains of links connect."""
    left = members
    while len(left) > 1:
        root, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = close_to(frontier.pop(), left, distance)
            if near.any():
                reached = left[near]
                frontier.extend(reached)
                left = left[~near]
                yield from zip(repeat(root), reached)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join everything within ``distance`` bits.

    Tasks hold the distinct fingerprints of one key, never copies, and give
    one link for each member of a group instead of all its pairs.
    """
    def part(segment: int) -> Column:
        return F.shiftrightunsigned("fingerprint", 8 * segment).bitwiseAND(F.lit(255))

    choices = chain_choices(distance)
    # Up to six segments and the number of the choice fit into a bigint.
    keys = []
    for number, segments in enumerate(choices):
        key = F.lit(number).cast("long")
        for segment in segments[:6]:
            key = F.shiftleft(key, 8).bitwiseOR(part(segment))
        keys.append(key)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
            shared = ends - starts > 1
            found = [pair for s, e in zip(starts[shared], ends[shared]) for pair in star_links(values[s:e], distance)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            held_keys = np.concatenate([held_keys, batch.column("key").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = np.searchsorted(held_keys, held_keys[-1]) if len(held_keys) else 0  # the last key may go on
            if whole:
                yield links(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
        if len(held_keys):
            yield links(held_keys, held)

    return (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(step, "a bigint, b bigint").distinct())


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): one root for each connected component.

    Every round contracts each node into the first of its neighbours, by value
    in even rounds and by a fresh hash in odd ones, so long chains shrink by a
    constant share as well. Only counts reach the driver.
    """
    rounds: list[DataFrame] = []
    links = saved(links.where("a <> b"))
    while not links.isEmpty():
        def order(node: str, turn: int = len(rounds)) -> Column:
            return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order("b").alias("o"), "b")).alias("near"))
        first = saved(first.select("node", F.when(F.col("near.o") < order("node"), F.col("near.b"))
                                   .otherwise(F.col("node")).alias("root")))
        rounds.append(first)
        ends = (links.join(first.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
                .join(first.select(F.col("node").alias("b"), F.col("root").alias("y")), "b").where("x <> y"))
        links = saved(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                          distance: int = 3) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` and ``component_id``.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the own one included
    (null ids do not count; null if there is no other). Texts without words
    have fingerprint zero and are linked like any others. Repeated rows stay;
    columns of the two new names are replaced. An empty table gives no rows.
    """
    prints = saved(fingerprints(docs.drop("fingerprint", "component_id"), text_col, size))
    return with_components(prints, id_col, distance)


def with_components(prints: DataFrame, id_col: str, distance: int) -> DataFrame:
    """``prints`` with ``component_id``, the smallest ``id_col`` among linked fingerprints."""
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = connect(near_links(distinct, distance)).select(F.col("node").alias("fingerprint"), "root")
    rooted = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(*prints.columns, "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                         distance: int = 3) -> DataFrame:
    """One row of each group of near-duplicate texts: that with the smallest id, then the smallest hash of its columns.

    Null ids come last. Of rows equal in every column, one stays. An empty table gives no rows.
    """
    row = F.xxhash64(*docs.columns)
    prints = saved(fingerprints(docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                                                     row.alias("row")).alias("place"), text_col), text_col, size))
    found = with_components(prints, "place", distance)
    kept = saved(found.groupBy("component_id").agg(F.count_if(F.col("place").eqNullSafe(F.col("component_id"))).alias("copies"))
                 .select(F.col("component_id.row").alias("_row"), F.col("copies").alias("_copies")))
    stay = docs.withColumn("_row", row).join(kept, "_row")
    once = stay.where("_copies = 1")
    if not kept.where("_copies > 1").isEmpty():
        once = once.union(stay.where("_copies > 1").dropDuplicates(["_row"]))
    return once.select(*docs.columns)
