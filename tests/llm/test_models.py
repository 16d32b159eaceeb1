"""Classifiers by held-out accuracy, nearest neighbours by recall, and page texts by worked pages."""

import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import main_text, neighbours, quality, toxicity


def labelled_rows(spark, label: str, change):
    """600 made-up texts, every third one changed and labelled 1; plus null, empty and unlabelled ones."""
    rnd = random.Random(4)
    syllables = ["ra", "ti", "mon", "del", "sur", "pe", "lo", "han", "vis", "ket"]
    word = lambda: "".join(rnd.choices(syllables, k=rnd.randint(1, 3)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rnd.randint(30, 120))]
        rows.append((i, " ".join(change(words, rnd) if i % 3 == 0 else words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(900, None), (None, 1)], f"doc_id bigint, {label} int")
    return docs.withColumn("label", F.lit(9)), labels


def held_out_accuracy(scored, labels, label: str) -> float:
    rows = scored.join(labels, "doc_id").where("doc_id % 4 = 1").select("score", label).collect()
    return np.mean([(r.score >= 0.5) == r[label] for r in rows])


def test_toxic_words_are_learned_from_other_texts(spark):
    def insult(words, rnd):  # made-up insults
        return [rnd.choice(["zwagger", "quobbit"]) if rnd.random() < 0.08 else w for w in words] + ["zwagger"]

    docs, labels = labelled_rows(spark, "toxic", insult)
    scored = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 != 1)
    assert held_out_accuracy(scored, labels, "toxic") > 0.95
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).select("score").distinct().count() == 1
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_good_text_is_told_by_compression(spark):
    def prose(words, rnd):
        return [w + "," if rnd.random() < 0.1 else w for w in words]

    docs, labels = labelled_rows(spark, "quality", prose)
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.col("text")).otherwise(F.replace("text", F.lit(" "), F.lit("$$ ## "))))
    scored = quality.score_quality(docs, labels, F.col("doc_id") % 4 != 1)
    assert held_out_accuracy(scored, labels, "quality") > 0.95
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()[0].score == 0.5


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(1_500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one frequent vector
    vectors *= rnd.uniform(0.5, 2, (1_500, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2_000, None), (2_020, [0.0] * 16), (2_040, [float("nan")] * 16), (2_060, [None] * 16), (2_080, []), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    index = neighbours.build_index(table, most=10, shard_rows=500)
    assert index.select("shard").distinct().count() > 1
    found = {}
    for r in neighbours.search_index(index, table.where("vec_id % 20 = 0"), most=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    exact = vectors.astype(np.float64)
    assert set(found) == set(range(0, 1_500, 20))
    hits = 0
    for query, answers in found.items():
        products = exact @ exact[query]
        best = sorted((i for i in range(1_500) if i != query), key=lambda i: (-products[i], i))[:10]
        hits += len({i for i, _ in answers} & set(best))
        assert np.allclose([s for _, s in answers], [products[i] for i, _ in answers], rtol=1e-12, atol=1e-12)
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0])) and len(answers) == 10
    assert hits / (10 * len(found)) >= 0.95


def test_main_text_of_made_up_pages(spark):
    article = "<h1>A &amp; B</h1><p>First  <b>bold</b>\n line.<br>More.</p><p>Second&nbsp;one</p>"
    around = ("<html><head><title>T</title><script>if (a<b) x='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
              "<div class=\"ad-slot\"><div>Buy</div> now</div>%s<footer>&copy; us</footer></body></html>")
    text = "A & B\nFirst bold line. More.\nSecond one"
    pages = {
        1: around % f"<article>{article}</article>",
        2: around % f"<article>{article}<aside>See also</aside><section class='comments'><p>I agree</p></section></article>",
        3: (around % f"<article>{article}")[:-40],
        4: around % f"<div>{article}</div><form>Search <input></form>",
        5: None, 6: "", 7: "<p", 8: around % "", 9: "<!-- <article>x</article> --><p>Only a &lt;tag&gt;</p>",
    }
    table = spark.createDataFrame(list(pages.items()), "page_id bigint, html string").withColumn("text", F.lit("old"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert {k: found[k] for k in (1, 2, 3, 4)} == {1: text, 2: text, 3: text, 4: text}
    assert [found[k] for k in (5, 6, 7, 8, 9)] == ["", "", "", "", "Only a <tag>"]
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_left_out_elements_without_end_tags_end_with_their_place():
    article = "<h1>The river</h1><p>It is long and light"
    for page in (
        "<body><p class=ad>Buy<div>%s</div>",
        "<ul><li class=menu>Home<li>News</ul><main>%s</main>",
        "<div><div class=ad>Buy<p>now</div></div><div>%s</div>",
        "<div><section class=ad>Buy<p>now</div><div>%s</div>",
        "<div><span class=ad>Buy</div><div>%s</div>",
        "<table><tr><td class=menu>Home<td>%s</table>",
        "<head><meta charset=utf-8><body>%s",
    ):
        assert main_text.main_text(page % article, main_text.PLAIN).endswith("The river\nIt is long and light"), page
    open_menu = "<nav><ul><li>Home<li>News<p>Today</ul></nav>"
    assert main_text.main_text(open_menu + article, main_text.PLAIN) == "The river\nIt is long and light"


def test_articles_survive_common_page_shapes():
    article = "<h1>The river</h1><p>It is long and light</p>"
    text = "The river\nIt is long and light"
    for page in (
        "<body><svg class='i'/><article>%s</article>",
        "<body><svg><path d='M0'><article>%s</article>",
        "<body><svg-icon name=x></svg-icon><main>%s</main>",
        "<form id=aspnetForm><div class=menu>Home</div><article>%s</article></form>",
        "<form id=aspnetForm><div>%s</div></form>",
        "<div class='site social'><article>%s</article><div class=social>Like</div></div>",
        "<article>%s<div class=related><h1>More</h1></div></article>",
        "<article data-share='search' class=post>%s</article>",
    ):
        assert main_text.main_text(page % article, main_text.PLAIN) == text, page
    for part, expected in (
        ('<h2 id="related-work">Related work</h2>', "Related work"), ('<h2 id="search">Search</h2>', "Search"),
        ('<p>See <a title="A hidden gem" href="/m">the old mill</a></p>', "See the old mill"),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</p>", "So a=2 holds"),
        ("<p hidden>Not this</p><p>This</p>", "This"), ("<p style='color:red; display: none'>Not this</p><p>This</p>", "This"),
    ):
        assert main_text.main_text(f"<article>{article}{part}</article>", main_text.PLAIN) == f"{text}\n{expected}", part


def test_scan_finds_articles_that_nothing_marks():
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(9))
    menu = f"<div class=x7><ul>{links}</ul></div>"
    article = "<h1>Mill</h1><p>It is long and light and runs by the river</p><ul><li>old</li></ul>"
    text = "Mill\nIt is long and light and runs by the river\nold"
    assert main_text.main_text(f"<body>{menu}<div class=x8>{article}</div>{menu}", main_text.PLAIN) == text
    card = f"<article class=card><ul>{links}</ul></article>"  # a marked element that is not the article
    assert main_text.main_text(f"<body>{card}<article>{article}</article>{card}", main_text.PLAIN) == text
