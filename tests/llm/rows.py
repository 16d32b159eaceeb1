"""Made-up texts for the tests: plain, odd, repeated and very long ones."""

import random

WORDS = "the of and river stone light über café naïve 日本 42 x mit license apache general public".split()


def texts(seed: int = 1, count: int = 40) -> list[str | None]:
    """Random texts, with a null, empty and blank one, repeats, and one of 30,000 words."""
    rnd = random.Random(seed)
    some = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 60))) for _ in range(count)]
    return [*some, None, "", " \n\t ", "!!! ---", some[0], some[0].upper(), " ".join(rnd.choices(WORDS, k=30_000)), "a" * 20_000]


def documents(spark, values, extra: bool = True):
    """A table of texts with ids from 0; the last row stands twice, one id is null, and other columns may clash."""
    rows = [(i, t) for i, t in enumerate(values)]
    rows += [rows[-1], (None, "the river")] if rows else []
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    if not extra:
        return df
    return df.selectExpr("*", "'en' AS lang", "1 AS label", "2 AS score", "3 AS words", "'x' AS id", "5L AS n_chars")
