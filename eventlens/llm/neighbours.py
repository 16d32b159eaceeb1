"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each shard a greedy search
from the middle proposes neighbours for every vector, and a relaxed distance
rule keeps a few that point in different directions. A beam search then walks
the graph of every shard for each query, and the best answers are merged.

Inner products become distances by one more component that gives all vectors
of a shard the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from eventlens.llm.common import saved

DEGREE = 32
BEAM = 96
RELAX = 1.2
_BATCH = 256
_STEPS = 4


def beam_search(points: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a greedy walk finds for each query, nearest first, with squared distances.

    Places without a point hold -1 and an infinite distance.
    """
    rows = np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True  # the place of missing links

    def measure(found: np.ndarray) -> np.ndarray:
        near = norms[found] - 2 * np.matmul(points[found], queries[:, :, None])[:, :, 0]
        return np.where(found >= 0, near, np.inf)

    ids = np.full((len(queries), beam), -1)
    ids[:, :len(starts)] = starts
    seen[:, starts] = True
    near, open_ = measure(ids), ids >= 0
    while open_.any():
        turn = np.argsort(np.where(open_, near, np.inf), axis=1, kind="stable")[:, :_STEPS]
        walk = np.where(open_[rows, turn], ids[rows, turn], -1)
        open_[rows, turn] = False
        found = np.where(walk[:, :, None] >= 0, links[walk], -1).reshape(len(queries), -1)
        found[seen[rows, found]] = -1
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[rows, found] = True
        found = found[:, (found >= 0).any(0)]
        if not found.shape[1]:
            continue
        ids, near = np.concatenate([ids, found], 1), np.concatenate([near, measure(found)], 1)
        open_ = np.concatenate([open_, found >= 0], 1)
        best = np.argpartition(near, beam - 1, axis=1)[:, :beam]
        ids, near, open_ = ids[rows, best], near[rows, best], open_[rows, best] & np.isfinite(near[rows, best])
    order = np.argsort(near, axis=1, kind="stable")
    return ids[rows, order], near[rows, order] + np.einsum("ij,ij->i", queries, queries)[:, None]


def prune(points: np.ndarray, centres: np.ndarray, found: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each centre from the points found for it (-1: none).

    The nearest stays; what lies nearer to it than to the centre, by the factor ``relax``, goes; and so on.
    """
    rows = np.arange(len(centres))
    found = np.sort(np.where(found == centres[:, None], -1, found), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    near = ((points[found] - points[centres][:, None]) ** 2).sum(2)
    near[found < 0] = np.inf
    order = np.argsort(near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[found]
    norms = (vectors ** 2).sum(2)
    products = np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept, alive = np.full((len(centres), degree), -1), found >= 0
    for place in range(degree):
        any_left = alive.any(1)
        if not any_left.any():
            break
        first = alive.argmax(1)
        kept[:, place] = np.where(any_left, found[rows, first], -1)
        between = norms[rows, first][:, None] + norms - 2 * products[rows, first]
        alive &= relax ** 2 * np.maximum(between, 0) > near
        alive[rows, first] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX,
                seed: int = 7) -> np.ndarray:
    """Links of every point (-1: none), from inserting the points in random order, in growing batches."""
    n = len(points)
    links = np.full((n, degree), -1)
    order = np.random.default_rng(seed).permutation(n)
    middle = start_points(points)
    order = np.concatenate([middle, order[~np.isin(order, middle)]])
    at = len(middle)
    links[middle] = prune(points, middle, np.tile(middle, (at, 1)), degree, relax)
    while at < n:
        batch = order[at:at + min(at, _BATCH)]
        at += len(batch)
        found, _ = beam_search(points, links, middle, points[batch], beam)
        links[batch] = prune(points, batch, np.concatenate([found, np.tile(batch, (len(batch), 1))[:, :16]], 1),
                             degree, relax)
        # Every link also leads back; points with too many links are pruned again.
        source, target = np.repeat(batch, degree), links[batch].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        sort = np.argsort(target, kind="stable")
        source, target = source[sort], target[sort]
        ends, first = np.unique(target, return_index=True)
        within = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(ends), within.max() + 1), -1)
        back[np.searchsorted(ends, target), within] = source
        for s in range(0, len(ends), _BATCH):
            part = ends[s:s + _BATCH]
            links[part] = prune(points, part, np.concatenate([links[part], back[s:s + _BATCH]], 1), degree, relax)
    return links


def start_points(points: np.ndarray, count: int = 8) -> np.ndarray:
    """Where searches begin: the point nearest to the mean, and a few spread over the rows."""
    middle = ((points - points.mean(0)) ** 2).sum(1).argmin()
    return np.unique(np.append(np.linspace(0, len(points) - 1, min(count, len(points))).astype(int), middle))


def same_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, so that all are as long as the longest."""
    norms = (vectors ** 2).sum(1)
    return np.concatenate([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], 1).astype(np.float32)


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(flat), -1)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 20,
                shard_rows: int = 12_000) -> DataFrame:
    """The graph of every shard: (dims, shard, node, ids, vector, links), one row for each distinct vector.

    ``ids`` are the smallest ``most`` + 1 ids with that vector, as many as an
    answer can need, so frequent vectors stay one node. Vectors that are null,
    empty, zero or not finite take no part. Vectors of different length have
    shards of their own. The result is saved in the shared folder.
    """
    rows = usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(rows.withColumn("place", place).where(F.col("place") <= most + 1)
                     .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    shards = -(-distinct.count() // shard_rows) or 1

    def build(key: tuple, table: pa.Table) -> pa.Table:
        links = build_graph(same_length(_matrix(table["vector"], np.float64)))
        return table.append_column("node", pa.array(np.arange(len(links)), pa.int32())) \
            .append_column("links", pa.array(list(links.astype(np.int32)), pa.list_(pa.int32()))) \
            .select(["dims", "shard", "node", "ids", "vector", "links"])

    shape = StructType([StructField("dims", IntegerType()), StructField("shard", IntegerType()),
                        StructField("node", IntegerType()), distinct.schema["ids"], distinct.schema["vector"],
                        StructField("links", ArrayType(IntegerType()))])
    return saved(distinct.withColumn("dims", F.size("vector"))
                 .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                 .groupBy("dims", "shard")
                 .applyInArrow(build, shape))


def search_index(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 most: int = 20, beam: int = 2 * BEAM, block_rows: int = 50_000) -> DataFrame:
    """The ``most`` rows with the largest inner product found for every query, except those with its own id.

    Returns (query_id, rank from 1, id, score): exact products in double
    precision, equal ones by id. A query repeated with the same vector is
    answered once; queries that are null, zero or not finite get no answer.
    Tasks hold one shard and one block of queries.
    """
    asked = saved(usable(queries, vector_col).select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("query"))
                  .distinct().withColumn("dims", F.size("query")))
    blocks = -(-asked.count() // block_rows) or 1
    shards = index.select(F.col("dims").alias("dims"), F.col("shard").alias("shard")).distinct()
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", "query"), F.lit(blocks)).cast("int")) \
        .join(F.broadcast(shards), "dims")  # one row for each shard_rows vectors
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    kinds = dict(asked.dtypes) | dict(index.dtypes)
    id_kind = kinds["ids"][len("array<"):-1]

    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "query": [], "id": [], "score": []}
        if len(nodes) and len(queries):
            nodes = nodes.take(np.argsort(nodes["node"].to_numpy()))
            vectors, links = _matrix(nodes["vector"], np.float64), _matrix(nodes["links"], np.int64)
            points = same_length(vectors)
            starts = start_points(points)
            asked = _matrix(queries["query"], np.float64)
            ids, own = nodes["ids"].to_pylist(), queries["query_id"].to_pylist()
            for s in range(0, len(asked), _BATCH):
                part = asked[s:s + _BATCH]
                wide = np.concatenate([part, np.zeros((len(part), 1))], 1).astype(np.float32)
                near, _ = beam_search(points, links, starts, wide, max(beam, most + 1))
                scores = np.where(near >= 0, np.einsum("bkd,bd->bk", vectors[near], part), -np.inf)
                for row, (places, values) in enumerate(zip(near, scores)):
                    best = sorted(((-v, i) for p, v in zip(places.tolist(), values.tolist()) if p >= 0
                                   for i in ids[p] if i != own[s + row]), key=lambda x: (x[0], x[1] is None, x[1]))
                    for value, i in best[:most]:
                        found["query_id"].append(own[s + row])
                        found["query"].append(s + row)
                        found["id"].append(i)
                        found["score"].append(-value)
            found["query"] = queries["key"].take(pa.array(found["query"], pa.int64())).to_pylist()
        return pa.table(found, schema=pa.schema([("query_id", queries.schema.field("query_id").type),
                                                 ("query", pa.int64()), ("id", nodes.schema.field("ids").type.value_type),
                                                 ("score", pa.float64())]))

    by = ["dims", "shard", "block"]
    local = (spread.groupBy(*by).cogroup(asked.withColumn("key", F.xxhash64("query")).groupBy(*by))
             .applyInArrow(search, f"query_id {kinds['query_id']}, query bigint, id {id_kind}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "id", "score")
