"""Operators on small hand-made tables with answers worked out by hand or by brute force."""

import random

import pytest

from pyspark.sql import functions as F

from eventlens.functions.text import mask_emails, flag_mobile_numbers, percent_half_even
from eventlens.operators.aggregates import (bitmap_distinct, count_map, fold_all, merge_counts, salted_agg,
                                            share_summary, sliding_window_sums, two_level_agg)
from eventlens.operators.joins import (asof_lookup, bag_subtract, cogroup_lists, interval_join, lookup_first,
                                       validity_ranges)
from eventlens.operators.ordered import global_scan, prior_max, top_k, top_k_per_group
from eventlens.operators.relational import conform, flatten_mixed, hash_sample, keep_typed, route
from eventlens.plans.behavior import visitor_slot
from eventlens.plans.sensors import mean_levels
from eventlens.plans.text import first_occurrences, word_counts


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_two_level_max_then_sum(spark):
    df = spark.createDataFrame([(0, "a", 1), (0, "a", 2), (0, "c", 3), (1, "b", 4), (1, "c", 5), (1, "c", 6)],
                               "bucket int, k string, v int")
    out = two_level_agg(df, ["k"], F.col("bucket"), "v", 10, "buckets", "total")
    assert rows(out, "k", "total") == [("a", 10), ("b", 10), ("c", 20)]


def test_fold_adds_zero_once_more(spark):
    df = spark.createDataFrame([(0, 1), (0, 2), (1, 3), (1, 4)], "bucket int, v int")
    assert fold_all(df, F.col("bucket"), "v", 10).first()["folded"] == 30
    assert fold_all(df, F.col("bucket"), "v", 0).first()["folded"] == 6


def test_bucket_maxima_sum(spark):
    df = spark.createDataFrame([(0, 1), (0, 4), (1, 2), (1, 8)], "bucket int, v int")
    assert fold_all(df, F.col("bucket"), "v", 0).first()["folded"] == 12


def test_integer_mean(spark):
    df = spark.createDataFrame([("a", 1, 88), ("a", 2, 91), ("a", 3, 95), ("b", 1, 95), ("b", 2, 93), ("b", 3, 98)],
                               "id string, ts long, vc int")
    assert rows(mean_levels(df), "id", "int_mean_vc") == [("a", 91), ("b", 95)]


def test_set_operations(spark):
    left = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "v int")
    right = spark.createDataFrame([(i,) for i in [3, 4, 5, 6]], "v int")
    assert left.unionByName(right).count() == 8
    assert rows(left.intersect(right)) == [(3,), (4,)]
    assert rows(bag_subtract(left, right, ["v"])) == [(1,), (2,)]
    dup = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    minus = spark.createDataFrame([(2,), (None,)], "v int")
    assert rows(bag_subtract(dup, minus, ["v"])) == [(1,), (1,)]


def test_weighted_word_count(spark):
    df = spark.createDataFrame([("hello scala", 4), ("hello spark", 2)], "text string, w long")
    assert rows(word_counts(df, "text", "w")) == [("hello", 6), ("scala", 4), ("spark", 2)]


def test_words_split_on_space_and_line_breaks_only(spark):
    df = spark.createDataFrame([(1, "a\tb  c\r\nd "), (2, None), (3, "d a")], "doc_id long, text string")
    assert rows(word_counts(df)) == [("a", 1), ("a\tb", 1), ("c", 1), ("d", 2)]
    assert rows(first_occurrences(df), "word", "doc_id", "position") == [
        ("a", 3, 2), ("a\tb", 1, 1), ("c", 1, 2), ("d", 1, 3)]


def test_first_occurrences_need_no_sort(spark):
    low, high = -(1 << 63), (1 << 63) - 1
    df = spark.createDataFrame([(high, "z y"), (7, "b a b"), (7, "a c b"), (low, "d c"), (-1, "e d"), (0, "e f"), (5, ""), (5, None)],
                               "doc_id long, text string")
    found = first_occurrences(df)
    assert dict(found.dtypes) == {"word": "string", "doc_id": "bigint", "position": "bigint"}
    assert rows(found, "word", "doc_id", "position") == [
        ("a", 7, 1), ("b", 7, 1), ("c", low, 2), ("d", low, 1), ("e", -1, 1), ("f", 0, 2), ("y", high, 2), ("z", high, 1)]
    assert "Sort" not in found._jdf.queryExecution().toString()
    # Documents without a number come first.
    unnumbered = first_occurrences(df.union(spark.createDataFrame([(None, "g z")], df.schema))).where("word IN ('g', 'z')")
    assert rows(unnumbered, "word", "doc_id", "position") == [("g", None, 1), ("z", None, 2)]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (3, 160), (1, 160), (212, 1000), (1, 3), (2, 3), (5, 5)], "n long, d long")
    got = [r[0] for r in df.select(percent_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == ["3.12%", "1.88%", "0.62%", "21.20%", "33.33%", "66.67%", "100.00%"]


def test_share_summary_text(spark):
    counts = spark.createDataFrame([("k", "A", 212), ("k", "B", 132), ("k", "C", 656), ("j", "X", 1)],
                                   "key string, label string, n long")
    out = dict(rows(share_summary(counts, ["key"], "label", "n")))
    assert out == {"k": "C:65.60%,A:21.20%,other:13.20%", "j": "X:100.00%"}


def test_mask_and_mobile(spark):
    df = spark.createDataFrame([("mail a.b+c@x.example.com now",), ("call 13912345678",), ("15412345678",),
                                ("x_y-z@mail.org",), ("short 139",)], "kw string")
    got = df.select(mask_emails(F.col("kw")).alias("m"), flag_mobile_numbers(F.col("kw")).alias("f")).collect()
    assert [(r.m, r.f) for r in got] == [
        ("mail *****@x.example.com now", False), ("call 13912345678", True), ("15412345678", False),
        ("*****@mail.org", False), ("short 139", False)]


def test_visitor_slot_matches_wrapping_hash(spark):
    ids = [0, 7, 10001411, 123456789012, -42, 9_000_000_000_000_000_000 // 1000]

    def slow(uid):
        h = 0
        for ch in str(uid):
            h = (h * 32 + ord(ch)) & 0xFFFFFFFFFFFFFFFF
        return h & ((1 << 30) - 1)
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = [r[0] for r in df.select(visitor_slot(F.col("user_id"))).collect()]
    assert got == [slow(i) for i in ids]


def test_bitmap_distinct_counts_distinct_slots(spark):
    vals = [(k % 3, v) for k, v in enumerate([0, 5, 5, 40000, 70000, 1, 0, 40000, 99999999])]
    df = spark.createDataFrame(vals, "g int, slot long")
    expected = {}
    for g, s in vals:
        expected.setdefault(g, set()).add(s)
    out = dict(rows(bitmap_distinct(df, ["g"], F.col("slot"), "n")))
    assert out == {g: len(s) for g, s in expected.items()}


@pytest.mark.parametrize("size,slide", [(60, 15), (600, 5), (300, 20)])
def test_sliding_window_sums_brute_force(spark, size, slide):
    random.seed(3)
    data = [(random.choice("ab"), random.randint(0, 2000), random.randint(-5, 1500)) for _ in range(300)]
    df = spark.createDataFrame(data, "k string, ts long, first long")
    got = rows(sliding_window_sums(df, ["k"], "ts", size, slide, {"n": F.lit(1).cast("long")},
                                   first_start=F.col("first"), end=None), "k", "window_start", "n")
    expected = {}
    for k, ts, first in data:
        for s in range(ts - ts % slide - size + slide, ts + 1, slide):
            if s <= ts < s + size and s >= first:
                expected[(k, s)] = expected.get((k, s), 0) + 1
    assert [(k, int(w.timestamp()), n) for k, w, n in got] == sorted((k, s, n) for (k, s), n in expected.items())


def test_global_scan_does_not_depend_on_partitions(spark):
    random.seed(5)
    data = [(random.randint(0, 50), i, random.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(data, "t long, id long, v long")
    expected, total = [], 0
    for pos, (t, i, v) in enumerate(sorted(data), start=1):
        total += v
        expected.append((pos, t, i, total))
    for parts in (1, 3, 7):
        out = global_scan(df.repartition(parts), ["t", "id"], "t", "pos", {"run": "v"}, ranges=parts + 2)
        assert rows(out, "pos", "t", "id", "run") == expected


def test_prior_max_is_strictly_earlier(spark):
    random.seed(9)
    data = [(random.randint(0, 40), random.randint(0, 1000)) for _ in range(300)]
    df = spark.createDataFrame(data, "arrival long, ts long")
    out = rows(prior_max(df, "arrival", "ts", "seen", ranges=5), "arrival", "ts", "seen")
    expected = sorted((a, t, max((t2 for a2, t2 in data if a2 < a), default=None)) for a, t in data)
    assert out == expected


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("x", 3, 4), ("x", 4, 1), ("y", 5, 2)],
                               "g string, id int, n int")
    best = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id")], 2)
    assert rows(best, "g", "id", "rank") == [("x", 1, 1), ("x", 2, 2), ("y", 5, 1)]
    tied = top_k_per_group(df, ["g"], [F.col("n").desc()], 2, ties=True)
    assert rows(tied, "g", "id", "rank") == [("x", 1, 1), ("x", 2, 1), ("y", 5, 1)]
    tied3 = top_k_per_group(df, ["g"], [F.col("n").desc()], 3, ties=True)
    assert rows(tied3, "g", "id", "rank") == [("x", 1, 1), ("x", 2, 1), ("x", 3, 3), ("y", 5, 1)]
    assert rows(top_k(df, [F.col("n").desc(), F.col("id")], 1), "id", "rank") == [(1, 1)]


def test_lookup_first_match_and_default(spark):
    clicks = spark.createDataFrame([(" Rome ",), ("PARIS",), ("Oslo",)], "city string")
    cities = spark.createDataFrame([(2, "rome", "South"), (1, "Rome", "Centre"), (3, "Paris", "West")],
                                   "city_id long, city_name string, area string")
    out = lookup_first(clicks, cities, F.lower(F.trim("city")), F.lower(F.col("city_name")), "city_id",
                       {"area": "area"}, {"area": "unknown"})
    assert rows(out, "city", "area") == [(" Rome ", "Centre"), ("Oslo", "unknown"), ("PARIS", "West")]


def test_asof_lookup_broadcast_and_sliced_agree(spark):
    changes = spark.createDataFrame([(1, 100, 5), (2, 100, 7), (3, 250, 9), (4, 400, 1)],
                                    "change_id long, changed_at long, limit_vc int")
    ranges = validity_ranges(changes, "changed_at", ["changed_at", "change_id"], "limit_vc", 30)
    df = spark.createDataFrame([(t,) for t in [50, 99, 100, 101, 249, 250, 399, 400, 10000]], "ts long")
    expected = [(50, 30), (99, 30), (100, 7), (101, 7), (249, 7), (250, 9), (399, 9), (400, 1), (10000, 1)]
    assert rows(asof_lookup(df, "ts", ranges, "limit_vc"), "ts", "limit_vc") == expected
    assert rows(asof_lookup(df, "ts", ranges, "limit_vc", bucket=60, max_rows=1), "ts", "limit_vc") == expected


def test_interval_join_bounds_inclusive(spark):
    pays = spark.createDataFrame([("t1", 100)], "tx string, p long")
    recs = spark.createDataFrame([("t1", 94), ("t1", 95), ("t1", 110), ("t1", 111)], "tx2 string, r long")
    out = interval_join(pays.withColumnRenamed("tx", "k"), recs.withColumnRenamed("tx2", "k"), "k", "p", "r", -5, 10)
    assert sorted(r["r"] for r in out.collect()) == [95, 110]


def test_cogroup_lists_empty_side(spark):
    left = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "k string, v long")
    right = spark.createDataFrame([("a", 9), ("c", 4)], "k string, v long")
    out = rows(cogroup_lists(left, right, "k", "v", "v", "l", "r"))
    assert out == [("a", [1, 3], [9]), ("b", [2], []), ("c", [], [4])]


def test_count_map_and_merge(spark):
    df = spark.createDataFrame([(1, "pv"), (1, "pv"), (1, "buy"), (2, "pv")], "c int, b string")
    out = {r["c"]: (dict(r["counts"]), r["total"]) for r in count_map(df, ["c"], "b").collect()}
    assert out == {1: ({"pv": 2, "buy": 1}, 3), 2: ({"pv": 1}, 1)}
    m = spark.range(1).select(merge_counts(F.create_map(F.lit("a"), F.lit(1), F.lit("b"), F.lit(2)),
                                           F.create_map(F.lit("b"), F.lit(5))).alias("m")).first()["m"]
    assert dict(m) == {"a": 1, "b": 7}


def test_salted_agg_equals_plain(spark):
    df = spark.createDataFrame([("hot", i, 1) for i in range(200)] + [("cold", 1, 3)], "k string, id int, v long")
    assert rows(salted_agg(df, ["k"], ["id"], {"v": F.col("v")}, salts=7)) == [("cold", 3), ("hot", 200)]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("[1, 2]",), ("3",), ("x",), (None,)], "v string")
    assert rows(flatten_mixed(df, "v", out="n"), "n") == [(1,), (2,), (3,)]
    assert rows(keep_typed(df, "v", "int"), "v") == [(3,)]
    routed = route(spark.createDataFrame([(10,), (30,), (40,)], "vc int"), [("main", F.col("vc") >= 30)], "side")
    assert rows(routed) == [(10, "side"), (30, "main"), (40, "main")]
    data = spark.range(2000).withColumn("x", F.col("id") % 7)
    a = {r.id for r in hash_sample(data.repartition(3), 0.1, 1).collect()}
    b = {r.id for r in hash_sample(data.repartition(11), 0.1, 1).collect()}
    assert a == b and 100 < len(a) < 320
    typed = conform(spark.createDataFrame([(1, "a")], "n int, s string"),
                    spark.createDataFrame([], "s string, n long").schema)
    assert typed.columns == ["s", "n"] and dict(typed.dtypes)["n"] == "bigint"


def test_keyed_ranges_split_a_hot_key_and_carry_across_ranges(spark):
    from eventlens.operators.ordered import KeyedRanges, keyed_scan, moving_sums
    random.seed(11)
    data = [("hot", random.randint(0, 300), i, random.randint(0, 50)) for i in range(900)]
    data += [(f"k{j}", random.randint(0, 300), 1000 + j, random.randint(0, 50)) for j in range(30)]
    df = spark.createDataFrame(data, "k string, t long, id long, v long")
    kr = KeyedRanges(df, ["k"], ["t", "id"], "t", ranges=12)
    assert kr.df.where("k = 'hot'").select("_range").distinct().count() >= 6
    out = kr.done(kr.scan(seq="seq", sums={"run": "v"}, maxima={"mx": F.col("v")}, lag=["v"], lead=["t"]))
    out = moving_sums(out, ["k"], "seq", {"last3": "run"}, 3)
    got = sorted((r.k, r.seq, r.run, r.mx, r.prev_v, r.next_t, r.last3) for r in out.collect())
    expected = []
    for key in {d[0] for d in data}:
        rows_k = sorted((t, i, v) for k, t, i, v in data if k == key)
        run, mx = 0, None
        for n, (t, i, v) in enumerate(rows_k):
            run += v
            mx = v if mx is None else max(mx, v)
            prev_v = rows_k[n - 1][2] if n else None
            next_t = rows_k[n + 1][0] if n + 1 < len(rows_k) else None
            last3 = sum(x[2] for x in rows_k[max(0, n - 2):n + 1])
            expected.append((key, n + 1, run, mx, prev_v, next_t, last3))
    assert got == sorted(expected)
    assert keyed_scan(df, ["k"], ["t", "id"], "t", ranges=12, seq="seq").count() == len(data)


def test_keyed_scan_counts_repeats_once_and_summarizes_only_split_keys(spark):
    from eventlens.operators.ordered import KeyedRanges
    rng = random.Random(5)
    # Most rows have one key; some times lie before 1970 or far ahead.
    data = [("hot", rng.randrange(0, 1 << 31), i, i % 7) for i in range(600)] + [("hot", t, 1, 5) for t in (-9, 1 << 31, 1 << 40)]
    data += [(f"k{i % 90}", rng.randrange(0, 1 << 31), i, 3) for i in range(300)]
    rows_with_repeats = data + data[::3] + data[::9] + [(None, 4, 4, 4)]
    df = spark.createDataFrame(rows_with_repeats, "k string, t long, id long, v long")
    kr = KeyedRanges(df, ["k"], ["t", "id"], "t", ranges=12, filled=True)
    assert kr.df.where("k = 'hot'").select("_range").distinct().count() >= 6
    assert kr.df.where(kr._cut).select("k").distinct().count() < 20
    out = kr.done(kr.scan(seq="seq", sums={"run": "v"}, maxima={"mx": F.col("v")}, lag=["v"], lead=["t"], repeats=False))
    expected = []
    for key in {d[0] for d in data}:
        ordered = sorted((t, i, v) for k, t, i, v in data if k == key)
        for n, (t, i, v) in enumerate(ordered):
            values = [x[2] for x in ordered[:n + 1]]
            expected.append((key, t, i, v, n + 1, sum(values), max(values), values[-2] if n else None,
                             ordered[n + 1][0] if n + 1 < len(ordered) else None))
    got = out.select("k", "t", "id", "v", "seq", "run", "mx", "prev_v", "next_t").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_csv_messages_round_trip_and_time_labels(spark):
    from eventlens.functions.codec import decode, encode
    from eventlens.functions.time import hour_of_day, time_label, to_event_time, utc_date
    df = spark.createDataFrame([(1, "a b", 3.5), (2, None, 0.0)], "n int, s string, x double")
    back = decode(encode(df, "csv"), "csv", "n int, s string, x double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    t = 1_772_380_799  # 2026-03-01 15:59:59 UTC
    row = spark.range(1).select(
        time_label(F.lit(t), "day").alias("d"), time_label(F.lit(t), "hour", 8 * 3600).alias("h8"),
        time_label(F.lit(t), "minute").alias("m"), utc_date(F.lit(t), 9 * 3600).alias("d9"),
        hour_of_day(to_event_time(F.lit(t), "seconds")).alias("hr"),
        F.unix_millis(to_event_time(F.lit(t * 1000 + 5), "millis")).alias("ms")).first()
    assert (row.d, row.h8, row.m, str(row.d9), row.hr, row.ms) == (
        "2026-03-01", "2026-03-01 23", "2026-03-01 15:59", "2026-03-02", 15, t * 1000 + 5)


def test_catalog_views_and_semi_join(spark):
    from eventlens.operators.joins import semi_join
    from eventlens.sources import tables
    from tests.compare import data_dir
    tables.register(spark, data_dir("sf0.001"), ["city_info", "product_info"])
    assert {"city_info", "product_info"} <= set(tables.list_tables(spark))
    assert tables.read_table(spark, "city_info").count() == tables.load(spark, data_dir("sf0.001"), "city_info").count()
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (1, "w")], "k long, v string")
    keys = spark.createDataFrame([(1,), (3,), (3,)], "k long")
    assert sorted(map(tuple, semi_join(df, keys, ["k"]).collect())) == [(1, "w"), (1, "x"), (3, "z")]
