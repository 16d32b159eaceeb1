"""Helpers shared by the text operators: tables, checkpoints and word hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and turns the rest into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, lower-cased in A-Z."""
    return text.translate(WORD_BYTES).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered until ``limit`` words are held."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        """The hashes of ``words`` in order."""
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slices(sizes: Iterable[int], most: int) -> Iterable[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``most``; a larger item stands alone."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        if total and total + size > most:
            yield start, end - 1
            start, total = end - 1, 0
        total += size
    if end > start:
        yield start, end


#: A table of labels with at most this many rows (16 bytes each) is sent to all tasks.
FEW_LABELS = 2_000_000


def labelled(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """The rows of ``docs`` with a known 0/1 label, as ``label``; an id with both labels counts as 1."""
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.max(label_col).cast("int").alias("label")))
    if known.limit(FEW_LABELS + 1).count() <= FEW_LABELS:
        known = F.broadcast(known)
    return docs.drop("label").join(known, docs[id_col] == F.col("_id")).drop("_id")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id: the CRC32 of its decimal form modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method with a small penalty."""
    x = np.concatenate([features, np.ones((len(features), 1))], 1)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = logistic(features, weights)
        slope = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights = weights - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
