"""A Merkle manifest of a dataset: one digest that vouches for every row.

The rows of each group form a tree whose nodes hash eight consecutive nodes of
the level below; the roots of the groups form one more tree. Only every third
level is stored. A proof needs the missing ones too: each stored subtree of up
to 512 nodes is hashed again from its stored descendants, gives the siblings on
the way up, and is forgotten. No task ever holds more than one such subtree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import saved

ARITY = 8
#: Levels from one stored level to the next.
STRIDE = 3
BLOCK = ARITY ** STRIDE

#: The siblings of a node at every level up to the root: the digests left of it in its run, and those right of it.
PATH = "array<struct<before string, after string>>"


def record_digest(*values: str | Column) -> Column:
    """The SHA-256 of a row's values, each as its length in bytes, a colon and its text; a null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def subtree(digests: list[str], whole: bool) -> list[list[str]]:
    """The levels above some stored nodes, up to the next stored level or, for a ``whole`` tree, to its root."""
    levels = [digests]
    while len(levels) <= STRIDE and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
    return levels


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``pos``, the place in its ``tree`` by ``order`` and digest, and ``size``, the tree's number of rows.

    Rows are sorted over ranges of equal size, so a tree may span many tasks;
    a table with one row for each tree and range shifts the places.
    """
    keys = ["tree", order, "digest"]
    spot = F.monotonically_increasing_id()
    ranged = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumns({"part": F.shiftright(spot, 33), "at": spot.bitwiseAND(F.lit((1 << 33) - 1))}))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return ranged.join(shifts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _levels(spark: SparkSession, folder: str) -> list[int]:
    """The stored levels of the trees in ``folder``."""
    widest = spark.read.parquet(f"{folder}/level=0").agg(F.max("size")).first()[0] or 0
    levels = [0]
    while widest > 1:
        levels.append(levels[-1] + STRIDE)
        widest = -(-widest // BLOCK)
    return levels


def _store_trees(rows: DataFrame, order: str, folder: str) -> DataFrame:
    """Stores every third level of the trees of ``rows``; returns the root of each tree."""
    spark = rows.sparkSession
    _numbered(rows, order).write.parquet(f"{folder}/level=0")

    def fold(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes, size = nodes.sort_by("pos"), nodes["size"][0].as_py()
        root = subtree(nodes["digest"].to_pylist(), size <= BLOCK)[-1][0]
        return pa.Table.from_pylist([{"tree": key[0].as_py(), "digest": root, "size": -(-size // BLOCK),
                                      "pos": key[1].as_py()}], schema)

    schema = pa.schema([("tree", pa.string()), ("digest", pa.string()), ("size", pa.int64()), ("pos", pa.int64())])
    levels = _levels(spark, folder)
    for level in levels[1:]:
        below = spark.read.parquet(f"{folder}/level={level - STRIDE}").where("size > 1")
        (below.select("tree", "digest", "size", "pos", F.expr(f"pos div {BLOCK}").alias("block"))
         .groupBy("tree", "block").applyInArrow(fold, "tree string, digest string, size long, pos long")
         .write.parquet(f"{folder}/level={level}"))
    tops = [spark.read.parquet(f"{folder}/level={level}").where("size = 1").select("tree", "digest") for level in levels]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.union(more)
    return roots


def store_manifest(rows: DataFrame, folder: str, group_col: str, id_col: str, leaf_col: str = "leaf") -> None:
    """Writes the manifest of ``rows`` to the new folder ``folder``.

    The rows of a group follow each other by ``id_col``, nulls first, then by
    ``leaf_col``, the digest of the row (see ``record_digest``); so repeated
    ids and rows have a fixed place too. A null group comes first and is not
    the empty one. All columns are kept beside the leaves, whatever their
    names; leave out what the manifest need not hold, such as long texts.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(leaf_col).alias("digest"), F.col(id_col).alias("id"),
                         F.struct("*").alias("row"))
    roots = _store_trees(saved(leaves), "id", f"{folder}/groups")
    _store_trees(roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("id")), "id",
                 f"{folder}/roots").write.parquet(f"{folder}/root")


def dataset_root(spark: SparkSession, folder: str) -> str | None:
    """The digest of the whole dataset; none if it has no rows."""
    row = spark.read.parquet(f"{folder}/root").first()
    return row and row["digest"]


def _descend(spark: SparkSession, folder: str, above: DataFrame) -> DataFrame:
    """The leaves of all trees with their ``path`` to the top; ``above`` has each tree's ``top`` and the path from there."""
    def regrow(key: tuple, nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("pos")
        paths = [parent["path"][0].as_py()]
        for level in subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py() <= BLOCK)[-2::-1]:
            runs = [level[i - i % ARITY:i - i % ARITY + ARITY] for i in range(len(level))]
            paths = [[{"before": "".join(run[:i % ARITY]), "after": "".join(run[i % ARITY + 1:])}, *paths[i // ARITY]]
                     for i, run in enumerate(runs)]
        top = pa.repeat(parent["top"][0], len(nodes))
        return (nodes.drop_columns("block").append_column("top", top)
                .append_column("path", pa.array(paths, parent.schema.field("path").type)))

    found = None
    for level in reversed(_levels(spark, folder)):
        nodes = spark.read.parquet(f"{folder}/level={level}")
        tops = nodes.where("size = 1").join(above, "tree")
        if found is not None:
            inner = nodes.where("size > 1").withColumn("block", F.expr(f"pos div {BLOCK}"))
            parents = found.select("tree", F.col("pos").alias("block"), "top", "path")
            tops = tops.union(inner.groupBy("tree", "block").cogroup(parents.groupBy("tree", "block"))
                              .applyInArrow(regrow, tops.schema))
        found = tops
    return found


def extract_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a stored manifest with ``subroot``, ``root`` and ``path``, the proof that they belong to it.

    ``path`` lists the siblings level by level up to the root. Older columns of
    these three names are replaced. A manifest without rows gives none.
    """
    root = F.lit(dataset_root(spark, folder)).cast("string")
    whole = spark.createDataFrame([("", "", [])], f"tree string, top string, path {PATH}")
    groups = _descend(spark, f"{folder}/roots", whole).select(
        F.col("id").alias("tree"), F.col("digest").alias("top"), "path")
    leaves = _descend(spark, f"{folder}/groups", groups)
    kept = [c for c in leaves.schema["row"].dataType.names if c not in ("subroot", "root", "path")]
    return leaves.select(*[F.col("row")[c].alias(c) for c in kept], F.col("top").alias("subroot"), root.alias("root"), "path")


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that follows from a row's digest and its proof; another root than the dataset's tells of a changed row."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """The SHA-256 of all siblings of a proof, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
