"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage works on all that the stage before it kept, written as Parquet in
the folder shared by the cluster and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, pieces, pii, quality, simhash
from eventlens.llm.common import load
from eventlens.llm.jobs import tokenizer_path
from eventlens.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_quality(docs, load(spark, sf_dir, "labels"))
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, size=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontaminate.find_passages(docs, load(spark, sf_dir, "benchmark"))
    return found.where("size(hit_spans) = 0").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = pii.find_personal_data(docs).withColumn("text", pii.redacted(F.col("text"), F.col("findings")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether decoding the ids gives the text back."""
    model = pieces.read_model(spark, tokenizer_path())
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "n_chars", "ids", F.size("ids").alias("n_tokens"),
                          same.alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's rows."""
    docs, folder = load(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
