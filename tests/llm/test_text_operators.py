"""Operators on texts against plain versions on small rows, odd ones included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, license_scan, pieces, pii, sharding, simhash
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_license_names_are_found_at_every_place(spark):
    docs = documents(spark, texts() + ["MIT License, mit license; mit-license"])
    found = license_scan.find_notices(docs).collect()
    expected = Counter()
    for row in docs.collect():
        words, places = WORD.findall(lower(row.text)), []
        for name in license_scan.NAMES:
            phrase = name.words.split()
            places += [(i, name.label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        expected[row.doc_id, len(words), tuple(sorted(places))] += 1
    assert Counter((r.doc_id, r.n_words, tuple(sorted((m.start, m.label) for m in r.matches if m.exact)))
                   for r in found) == expected


def test_altered_notice_is_one_span_and_half_a_notice_is_none(spark):
    whole = license_scan.NOTICES[3].words.split()
    altered = ["so", *whole[:12], "new", *whole[12:]]
    docs = documents(spark, [" ".join(altered), " ".join(whole[:len(whole) // 2])], extra=False)
    rows = {r.doc_id: r.matches for r in license_scan.find_notices(docs).where("doc_id = 0").collect()}
    assert [(m.label, m.start, m.end) for m in rows[0]] == [("mit-text", 1, len(altered))]
    assert not license_scan.find_notices(docs).where("doc_id = 1").first().matches
    assert license_scan.find_notices(docs.limit(0)).count() == 0


def test_notices_as_their_licences_print_them(spark):
    printed = {
        "mit-text": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                    'documentation files (the "Software"), to deal in the Software without restriction, including',
        "bsd-text": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
                    "that the following conditions are met:",
        "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file',
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy",
        "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                    "granted, provided that",
        "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3",
    }
    docs = documents(spark, [f"the software {t} in the software" for t in printed.values()] + [f"{t} {t}" for t in printed.values()], False)
    found = {r.doc_id: [m.label for m in r.matches if not m.exact] for r in license_scan.find_notices(docs).collect()}
    expected = {i: [label] * (1 + i // 6) for i, label in enumerate([*printed, *printed])}
    assert found == expected | {None: []}  # the row without an id has no notice


@pytest.mark.parametrize("cell_rows", [1_000_000, 7])
def test_shards_are_even_and_slots_gapless_with_hot_rows(spark, cell_rows):
    rows = spark.range(900).selectExpr("if(id < 300, 7, id) AS k", "if(id % 3 = 0, 'x', string(id)) AS v")
    rows = rows.union(spark.range(600).selectExpr("cast(null AS bigint) AS k", "'same' AS v"))
    placed = sharding.assign_shards(rows, "k", 7, cell_rows=cell_rows).collect()
    assert Counter((r.k, r.v) for r in placed) == Counter((r.k, r.v) for r in rows.collect())
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(rows.limit(0), "k", 7).count() == 0


def test_clashing_columns_are_kept_or_replaced(spark):
    rows = documents(spark, ["the river", "the river", "light"]).withColumns(
        {c: F.lit("old") for c in ("shard", "slot", "_n", "_cell", "copies", "root", "fingerprint", "component_id")})
    placed = sharding.assign_shards(rows, "doc_id", 2)
    assert placed.columns == [c for c in rows.columns if c not in ("shard", "slot")] + ["shard", "slot"]
    assert {(r.shard, r._n) for r in placed.collect()} == {(0, "old"), (1, "old")}
    assert {(r.doc_id, r.component_id, r.root) for r in simhash.near_duplicate_groups(rows).collect()} == {
        (0, 0, "old"), (1, 0, "old"), (2, 2, "old"), (None, 0, "old")}
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns and {(r.doc_id, r.copies) for r in kept.collect()} == {(0, "old"), (2, "old")}


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(20_000)
    before = {r.id: r.shard for r in sharding.assign_shards(rows, "id", 10).collect()}
    after = {r.id: r.shard for r in sharding.assign_shards(rows, "id", 11).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)  # dealing anew would move ten elevenths


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark, texts() + ["the river stone light and the café of old " * 9 + w for w in ("a", "b", "c")], False)
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:  # smallest labels spread over links until nothing changes
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    found = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found) == Counter(
        (r.doc_id, p, smallest[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in kept) == Counter(smallest.values())
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_close_fingerprints_always_meet(spark):
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 2 ** 63, 300, dtype=np.uint64)
    pairs = [(int(b), int(b) ^ sum(1 << int(i) for i in rnd.choice(64, rnd.integers(1, 4), replace=False))) for b in base]
    values = [v - 2 ** 64 if v >= 2 ** 63 else v for pair in pairs for v in pair]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 3)
    found = {frozenset((r.a, r.b)) for r in links.collect()}
    assert found == {frozenset(values[i:i + 2]) for i in range(0, len(values), 2)}


def test_chains_and_stars_become_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    found = {r.node: r.root for r in simhash.connect(spark.createDataFrame(chain + star + [(7, 7)], "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(1, 61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1
    assert found[1] != found[100]


@pytest.mark.parametrize("part_bytes", [16_000_000, 300])
def test_benchmark_passages_match_every_window(spark, part_bytes):
    values = texts(5)
    items = [(1, " ".join(values[3].split()[:25])), (2, "café über stone"), (3, values[7]), (3, values[7]), (4, None), (5, "."),
             (10, " ".join(values[-2].split()[500:530]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, values).withColumn("items", F.lit("clash"))
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(len(words) - min(10, len(words)) + 1) if words else ():
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    expected = Counter()
    for row in docs.collect():
        words, hit, which = WORD.findall(lower(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    which |= found
        expected[row.doc_id, len(words), tuple(sorted(hit)), tuple(sorted(which))] += 1
    found = decontaminate.find_passages(docs, benchmark, part_bytes=part_bytes).collect()
    assert Counter((r.doc_id, r.n_words, tuple(w for s in r.hit_spans for w in range(s.start, s.end)), tuple(r["items"]))
                   for r in found) == expected
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_benchmark_parts_stay_small_when_items_share_a_text(spark, monkeypatch):
    text, sizes = "one two three four five six seven eight nine ten eleven twelve", []
    items = spark.createDataFrame([(i, text) for i in range(200)], "item_id bigint, text string")
    read = decontaminate.read_items

    def measured(some, *args):
        sizes.append(some.agg(F.sum(F.length("text"))).first()[0] or 0)
        return read(some, *args)

    monkeypatch.setattr(decontaminate, "read_items", measured)
    docs = documents(spark, [f"so {text} thirteen", "one two three"], extra=False)
    rows = decontaminate.find_passages(docs, items, part_bytes=200 * len(text) // 4).where("doc_id = 0").collect()
    assert [(r["items"], [tuple(s) for s in r.hit_spans]) for r in rows] == [(list(range(200)), [(1, 13)])]
    assert len(sizes) == 4 and sum(sizes) == 200 * len(text) and max(sizes) < sum(sizes) / 2


def test_personal_data_spans_and_masking(spark):
    # Made-up addresses and numbers.
    text = ("Ünal: a.b@mail.example.com, x@@c.d@e.fg 10.0.0.1 300.1.1.1 1.2.3.4.5 card 4111 1111 1111 1111 or 4111111111111112 "
            "call +1 (555) 010-9999; IBAN GB82 WEST 1234 5698 7654 32; social security 123-45-6789")
    found = pii.find(text)
    assert [(f["kind"], text[f["start"]:f["end"]]) for f in found] == [
        ("email", "a.b@mail.example.com"), ("email", "c.d@e.fg"), ("ip", "10.0.0.1"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "123-45-6789")]
    docs = documents(spark, [text, None, "", "plain", "1" * 100_000, "a." * 50_000, "@" * 50_000])
    rows = pii.find_personal_data(docs).withColumn("masked", pii.redacted(F.col("text"), F.col("findings"))).collect()
    masked = {r.doc_id: r.masked for r in rows}
    assert "example.com" not in masked[0] and masked[0].startswith("Ünal: [EMAIL], ") and "[CARD] or 4111111111111112" in masked[0]
    assert masked[1] is None and masked[2] == "" and masked[3] == "plain"
    assert len(rows) == docs.count()


def test_account_numbers_end_with_the_length_of_their_country():
    # Well-known example numbers, not real accounts.
    for text, numbers in {
        "BE68539007547034 EUR": ["BE68539007547034"],
        "to ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": ["ES91 2100 0418 4502 0005 1332"],
        "GB12 BE68 5390 0754 7034 BE68539007547034 2024": ["BE68 5390 0754 7034", "BE68539007547034"],
        "NO93 8601 1117 947 NOK": ["NO93 8601 1117 947"],
        "BE68539007547035 EUR, BE685390075470341": [],
    }.items():
        assert [text[f["start"]:f["end"]] for f in pii.find(text) if f["kind"] == "iban"] == numbers


def test_email_scan_equals_its_pattern():
    import random

    rnd = random.Random(2)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(20_000):
        text = "".join(rnd.choices("ab.@- é", k=rnd.randint(0, 25)))
        assert list(pii.emails(text)) == [m.span() for m in pattern.finditer(text)], text


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, texts() + ["  two  spaces ", "▁ \n x", "\x00<s>😀", " " * 2_000 + "end", "ab" * 3_000])
    model = pieces.read_model(spark, path)
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = library.encode(row.text or "")
        assert row.ids == expected and row.decoded == library.decode(expected)
    assert pieces.encode_texts(docs.limit(0), model).count() == 0
