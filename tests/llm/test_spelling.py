"""Spelling variants against a comparison of every two words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from footreach.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter must be replaced, inserted or deleted to turn one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def made_up() -> Counter:
    rng = random.Random(5)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 12)))
        counts[word] += rng.choice([5, 30, 200])
        for _ in range(rng.randint(0, 6)):
            i, letter = rng.randrange(len(word)), rng.choice("abcé")
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            counts[word] += rng.choice([1, 4, 5, 6, 40])
    return counts


def check(spark, counts: Counter) -> None:
    words = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 9), ("short", 9)], "word string, n int")
    found = spelling.group_variants(words.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word")))
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    expected, forms = {}, {}
    for w, n in known.items():
        others = sorted((v for v in known if near(w, v)), key=lambda v: (-known[v], v))
        forms[w] = others[0] if others and known[others[0]] >= 5 * n else None
        expected[w] = (forms[w], n, len(others), known[forms[w]] if forms[w] else None)
    rows = {r["word"]: r for r in found.collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in rows.items()} == expected
    for word, row in rows.items():
        while forms[word]:
            word = forms[word]
        assert row["root"] == word


def test_variants(spark):
    check(spark, made_up())


def test_blocks(spark, monkeypatch):
    """Groups of words that are cut into several blocks give the same result."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    check(spark, made_up())


def test_words(spark):
    texts = [(None,), ("",), ("Straße ÉCOLEs x-FiveSix shorter5 abcdefg" + "h" * 3000,)]
    rows = spark.createDataFrame(texts, "text string").select(spelling.words_of(F.col("text")).alias("w")).collect()
    assert [r["w"] for r in rows] == [None, [], ["straße", "Écoles", "fivesix", "shorter", "abcdefg" + "h" * 3000]]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
