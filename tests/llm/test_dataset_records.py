"""The dataset manifest, the source audit and the token files against plain versions that hold all rows at once."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import byte_pairs, jobs, manifest, source_audit, token_files

from .rows import texts

COLUMNS = "doc_id bigint, source string, lang string, n_chars int, text string, row string, path int, root string"


def made_up(count: int = 700) -> list[tuple]:
    """Documents in shuffled order: one language has most of them, one a single one, and some values are null."""
    rnd, some = random.Random(7), texts(3, 60)
    rows = []
    for i in range(count):
        text = rnd.choice(some[:60]) if i % 50 else rnd.choice(some)
        text = text and i % 2 and text.upper() or text
        lang = "en" if i < 600 else rnd.choice(["de", None, "", "fr"])
        rows.append((i * 3 - 5, rnd.choice(["a", "b", "ü", None, "rare"]) if i else "empty", lang, len(text or ""), text, "x", 1, "y"))
    rows.append((99_999, "a", "zz", None, "Lone TEXT", None, None, None))
    rows.append((99_998, "only", "xx", 0, "123 456", None, None, None))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("data"))
    rows = made_up()
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes, and for each node what stands left and right of it at every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, at in enumerate(places):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            paths[n].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        places = [at // 8 for at in places]
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_every_proof_and_changed_row(spark, stored):
    folder, rows = stored
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row[:5])
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [grow([leaf(*r) for r in groups[g]]) for g in langs]
    root, tops = grow([t[0] for t in trees])
    expected = {}
    for lang, (subroot, paths), top in zip(langs, trees, tops):
        for row, path in zip(groups[lang], paths):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            node = leaf(*row[:4], text)
            for before, after in path + top:
                node = h(before + node + after)
            proof = h("".join(a + b for a, b in path + top))
            expected[row[0]] = (leaf(*row), subroot, root, proof, node, node == root)
    found = {r[0]: tuple(r[1:]) for r in jobs.manifest_report(spark, folder).collect()}
    assert found == expected
    assert {v[-1] for v in found.values()} == {True, False}


def test_manifest_keeps_columns_repeats_and_null_ids(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "x", 5), (1, "a", "x", 5), (None, "a", "y", 6), (2, None, "z", 7)],
                                 "id long, tree string, digest string, size int").repartition(3)
    rows = rows.withColumn("leaf", manifest.record_digest("id", "digest"))
    manifest.store_manifest(rows, str(tmp_path / "m"), "tree", "id")
    found = manifest.extract_proofs(spark, str(tmp_path / "m"))
    assert found.columns == ["id", "tree", "digest", "size", "leaf", "subroot", "root", "path"]
    assert sorted(r["size"] for r in found.collect()) == [5, 5, 6, 7]
    assert found.where(manifest.folded(found["leaf"]) != found["root"]).count() == 0


def test_manifest_of_no_rows(spark, tmp_path):
    manifest.store_manifest(spark.createDataFrame([], "g string, id long, leaf string"), str(tmp_path / "m"), "g", "id")
    assert manifest.dataset_root(spark, str(tmp_path / "m")) is None
    assert manifest.extract_proofs(spark, str(tmp_path / "m")).count() == 0


def differences(rows: list[tuple], least_docs: int) -> set[tuple]:
    """The source audit term by term and pair by pair."""
    docs, counts, found = {}, {}, set()
    for _, source, lang, _, text, *_ in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count: Counter) -> list[int]:
            words = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (words + 2 * len(kept)) for t in kept]

        prices, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))

        def ranked(source: str, part: str, values: list[tuple[int, bytes]], most: int) -> None:
            best = sorted(values, key=lambda v: (-v[0], v[1]))[:most]
            found.update((lang, source, part, item.decode(), value, i + 1) for i, (value, item) in enumerate(best))

        for s, p in prices.items():
            ranked(s, "pair", [(sum((a - b) ** 2 // (a + b) for a, b in zip(p, q)), t.encode())
                               for t, q in prices.items() if t != s], len(prices))
            ranked(s, "term", [((a - b) ** 2 // (a + b), t.encode()) for t, a, b in zip(kept, p, whole)
                               if sources[s][t] and a > b], 10)
    return found


@pytest.mark.parametrize("sources, terms, tile", [(64, 512, 2048), (2, 3, 5)])
def test_source_differences(spark, stored, monkeypatch, sources, terms, tile):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", terms)
    monkeypatch.setattr(source_audit, "TILE", tile)
    folder, rows = stored
    found = [tuple(r) for r in jobs.source_differences(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == differences(rows, 10)


def test_source_differences_of_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(empty).count() == 0


def test_token_files_hold_every_text(spark, stored):
    folder, rows = stored
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for row in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(row[4] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((row[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.token_file_report(spark, folder).collect()) == expected


def test_repeated_and_null_document_ids(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.createDataFrame([(5, "b", 1), (5, "b", 1), (None, "a c", 2), (5, None, 3)], "doc_id long, text string, start int")
    token_files.write_tokens(docs.repartition(3), str(tmp_path / "t"), tokenizer, end_id=2, file_ids=2)
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 5, 5, 5]
    assert [len(r["ids"]) // 4 for r in found] in ([3, 1, 2, 2], [3, 2, 2, 1])
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_any_token_is_read_alone(tmp_path):
    rnd = np.random.default_rng(5)
    ids = rnd.choice([0, 7, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    ends = np.array([0, 10, 2999, 3000])
    path = str(tmp_path / "x.tokens")
    with open(path, "wb") as file:
        file.writelines(token_files.pack(ids, np.array([4, -1, 3, 9]), ends))
    with pa.OSFile(path) as file:
        tokens = token_files.TokenFile(file)
        assert len(tokens) == 3000 and [tokens[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
        for start, stop in [(0, 3000), (511, 513), (512, 1024), (5, 5), (2990, 3000)]:
            assert tokens.run(start, stop).tolist() == ids[start:stop].tolist()
        assert tokens.documents()[1].tolist() == ends.tolist()


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    monkeypatch.setattr(byte_pairs, "WORDS_HELD", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = byte_pairs.BytePairEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rnd = random.Random(3)
    signs = ["a", "it's", "The", "don", "'t", "é", "日本", "42", "x1", "½", "²", "́", "&&&", ".", ",", "_", "<|endoftext|>", "<|", "\x85",
             "\xa0", "᠎", "\x1c", "　", "\0", "😀"]
    some = ["".join(rnd.choice(signs + [" "] * 12 + ["\n", "\t", "  "]) for _ in range(rnd.randint(0, 30))) for _ in range(4000)]
    some += [t for t in texts() if t is not None]
    for s in range(0, len(some), 100):
        ids, sizes = encoder.encode(some[s:s + 100])
        expected = [x.ids for x in library.encode_batch(some[s:s + 100], add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert encoder.encode([])[0].tolist() == []
