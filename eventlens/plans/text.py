"""Word statistics over document texts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import words
from eventlens.operators.ordered import top_k
from eventlens.sources.tables import load


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")


def word_counts(docs: DataFrame, text: str = "text", weight: str | None = None) -> DataFrame:
    """Occurrences of each word (pieces between spaces and line breaks), optionally weighted per row."""
    exploded = docs.select(F.explode(words(F.col(text))).alias("word"),
                           (F.col(weight) if weight else F.lit(1)).alias("_w"))
    return exploded.groupBy("word").agg(F.sum("_w").cast("long").alias("word_count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word across all documents."""
    return word_counts(documents(spark, data_dir))


def word_count_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent words, ties by word."""
    counts = word_counts(documents(spark, data_dir))
    return top_k(counts, [F.col("word_count").desc(), F.col("word")], 3).select("rank", "word", "word_count")


#: Positions in a text are below this number.
POSITIONS = 1 << 31


def first_occurrences(docs: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Each word's first occurrence in document order: document, an integer, and 1-based position.

    A place is one number, document before position, since the least of values
    of fixed size is found without sorting the words. A missing document
    number comes before all others.
    """
    start = F.coalesce(F.col(doc).cast("decimal(20)"), F.lit(Decimal(-(1 << 63) - 1))) * POSITIONS
    exploded = docs.select(start.alias("_start"), F.posexplode(words(F.col(text))).alias("_pos", "word"))
    firsts = exploded.groupBy("word").agg(F.min(F.col("_start") + F.col("_pos")).alias("_place"))
    position = F.pmod("_place", F.lit(POSITIONS))
    return firsts.select("word", ((F.col("_place") - position) / POSITIONS).try_cast(docs.schema[doc].dataType).alias(doc),
                         (position + 1).cast("long").alias("position"))


def first_seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word emitted once, at its first occurrence."""
    return first_occurrences(documents(spark, data_dir))


# --- Expected results as DuckDB SQL ------------------------------------------

_WORDS = """
WITH pieces AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '[ \\n\\r]+')) AS word FROM documents WHERE text IS NOT NULL
), w AS (SELECT * FROM pieces WHERE word <> '')"""

WORD_COUNT_SQL = _WORDS + """
SELECT word, count(*) AS word_count FROM w GROUP BY word
"""

WORD_COUNT_TOP3_SQL = _WORDS + """,
c AS (SELECT word, count(*) AS word_count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM c ORDER BY word_count DESC, word LIMIT 3
"""

FIRST_SEEN_WORDS_SQL = """
WITH pieces AS (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '[ \\n\\r]+'), lambda x: x <> '')) AS word,
         unnest(range(1, len(list_filter(regexp_split_to_array(text, '[ \\n\\r]+'), lambda x: x <> '')) + 1))
           AS position
  FROM documents WHERE text IS NOT NULL
)
SELECT word, arg_min(doc_id, (doc_id, position)) AS doc_id, arg_min(position, (doc_id, position)) AS position
FROM pieces GROUP BY word
"""

WORD_COUNT_STREAM_UPSERT_SQL = WORD_COUNT_SQL
