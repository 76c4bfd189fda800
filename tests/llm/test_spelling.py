"""Spelling variants against a comparison of all words, on made-up words."""

import random
import re
from collections import Counter

from quantbeam.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(counts, ratio=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    """Dense words over few letters, chains of forms, ties, accents, and one very long word with variants."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé×z") for _ in range(rng.randint(1, 7))) for _ in range(1500)}
    counts = {w: rng.choice([1, 2, 5, 5, 25, 25, 130, 700]) for w in words}
    long = "".join(rng.choice("abcdefghij") for _ in range(20_000))
    counts |= {long: 50, long[:777] + long[778:]: 3, long[:-1] + "q": 2, long[:500] + long[-500:]: 9}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(df).collect()]
    assert len(got) == len(counts) and set(got) == plain_variants(counts)

    split = spelling.near_words(df.where("length(word) < 10"))
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)  # the same from many small blocks
    small = spelling.near_words(df.where("length(word) < 10"))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, small.collect()))


def test_word_counts_read_whole_texts(spark):
    texts = ["The theatre, THE Theatre!", None, "", "ÉCOLE école naïve 日本語 x1y", "a" * 1_000_000 + " the", "the\tthe\nthe"]
    rows = [(i, t, "w", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[0], (None, "the", "w", 7)], "doc_id long, text string, word string, n int")
    low = lambda w: w.translate({i: i + 32 for i in range(65, 91)})
    want = Counter(low(w) for r in df.collect() for w in re.findall(r"[A-Za-zÀ-ÿ]+", r.text or ""))
    assert dict(map(tuple, spelling.word_counts(df).collect())) == want


def test_a_change_applies_before_counting(spark):
    def swap(key, words):
        words[b"new"] += words.pop(b"old", 0)
    df = spark.createDataFrame([(1, "old old new"), (2, "old")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_counts(df, swap).where("n > 0").collect()] == [("new", 4)]


def test_no_words_give_no_variants(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).collect() == []
    lone = spark.createDataFrame([("alone", 1)], "word string, n long")
    assert [tuple(r) for r in spelling.spelling_variants(lone).collect()] == [("alone", None, "alone", 1, 0, None)]
