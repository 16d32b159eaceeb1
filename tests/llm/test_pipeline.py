"""The corpus pipeline on a small made-up corpus, and stage by stage on an empty one."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_corpus(spark, folder):
    rnd = random.Random(6)
    syllables = ["ra", "ti", "mon", "del", "sur", "pe", "lo", "han", "vis", "ket"]
    texts = [" ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(80)) for _ in range(300)]
    passage = " ".join(texts[5].split()[:30])
    junk = {i for i in range(300) if i % 4 == 3}
    rows = [(i, t.replace(" ", "## $$ ") if i in junk else t) for i, t in enumerate(texts)]
    rows += [(1_000, texts[0]), (1_000, texts[0]), (1_001, f"{texts[1]} me@mail.example.com"), (1_002, f"{texts[2]} {passage}"),
             (None, texts[4] + " end"), (1_003, None), (1_004, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("bigint")})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk)) for i in range(300)], "doc_id bigint, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, junk


def test_every_stage_takes_effect(spark, tmp_path):
    docs, junk = write_corpus(spark, tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and not junk & set(ids)
    assert not {5, 1_000, 1_002} & set(ids)  # the benchmark's source, copies of the first text, and a text that quotes it
    assert {i for i in range(300) if i not in junk} - {5} <= set(ids)  # clean texts stay
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in rows)


def test_personal_data_is_masked_and_columns_stay(spark, tmp_path):
    docs, _ = write_corpus(spark, tmp_path)
    masked = corpus_pipeline.mask_personal_data(spark, docs, str(tmp_path))
    assert masked.columns == COLUMNS and masked.count() == docs.count()
    row = masked.where("doc_id = 1001").first()
    assert row.text.endswith(" [EMAIL]") and row.n_chars == len(row.text)


def test_empty_tables_pass_through(spark, tmp_path):
    docs, _ = write_corpus(spark, tmp_path)
    none = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, none, str(tmp_path))
        assert found.count() == 0, name
        assert name == "tokens" or found.columns == COLUMNS
