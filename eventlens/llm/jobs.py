"""The text and vector operators applied to the stored tables, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (decontaminate, license_scan, main_text, manifest, neighbours, pieces, pii, quality, sharding,
                           simhash, source_audit, token_files, toxicity)
from eventlens.llm.common import fold, load, lower_ascii
from eventlens.session import job_dir

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file in ``folder``, by default that named by TOKENIZER_DIR."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{file}"


def _joined(values: Column) -> Column:
    """Distinct strings, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document: counts, first and last place, labels and best coverage."""
    found = license_scan.find_notices(load(spark, data_dir, "documents"))
    names = F.filter("matches", lambda m: m["exact"])
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(names["start"]).cast("long").alias("first_word"),
        F.array_max(names["start"]).cast("long").alias("last_word"),
        _joined(names["label"]).alias("base_labels"), _joined(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of documents whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group that it shares with its near-duplicates."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicate_groups(docs, size=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector, searched among all vectors."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, most=20)
    found = neighbours.search_index(index, vectors.where("vec_id % 20 = 0"), most=20)
    return found.select(F.col("query_id").cast("long"), "rank", F.col("id").cast("long").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic; a quarter of the labels is held out."""
    part = fold("doc_id", 4)
    scored = toxicity.score_toxicity(load(spark, data_dir, "documents").select("doc_id", "text"),
                                     load(spark, data_dir, "labels"), part != 2)
    return scored.select("doc_id", (part == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is good text; a third of the labels is held out."""
    part = fold("doc_id", 3)
    scored = quality.score_quality(load(spark, data_dir, "documents").select("doc_id", "text"),
                                   load(spark, data_dir, "labels"), part != 1)
    return scored.select("doc_id", (part == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document: counts by kind and all spans."""
    found = pii.find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    common = ("email", "ip", "card", "phone")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select("doc_id", *map(count, common),
                        F.sha2(spans(F.filter("findings", lambda f: f["kind"].isin(*common))), 256).alias("base_sha256"),
                        spans(F.col("findings")).alias("spans"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in which items."""
    found = decontaminate.find_passages(load(spark, data_dir, "documents").select("doc_id", "text"),
                                        load(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(load(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to piece numbers and decoded again, as counts and digests."""
    model = pieces.read_model(spark, tokenizer_path())
    encoded = pieces.encode_texts(load(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_ids(encoded.select("doc_id", "ids"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proof of every document against the root of all, and whether a changed text is found out.

    For a third of the documents, the row that is checked has its text in lower case.
    """
    def digest(text: Column) -> Column:
        return manifest.record_digest("doc_id", "source", "lang", "n_chars", text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = load(spark, data_dir, "documents").select(
        "doc_id", "lang", digest(F.col("text")).alias("leaf"),
        F.when(changed, digest(lower_ascii(F.col("text")))).alias("changed_leaf"))
    folder = f"{job_dir(spark, 'manifest')}/documents"
    manifest.store_manifest(rows, folder, "lang", "doc_id")
    found = manifest.extract_proofs(spark, folder).withColumn(
        "folded_root", manifest.folded(F.coalesce("changed_leaf", "leaf")))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ from each other, and by which terms they stand out."""
    return source_audit.audit_sources(load(spark, data_dir, "documents"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to binary token files and read back: its place, length and checksum."""
    path = tokenizer_path(file=BYTE_TOKENIZER_FILE)
    folder = f"{job_dir(spark, 'tokens')}/documents"
    token_files.write_tokens(load(spark, data_dir, "documents"), folder, pieces.read_model(spark, path).decode(), end_id=2)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
