"""Scores from blocks of tokens: equal to those of the explicit model tables, at little disk."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quantbeam.llm import language_model
from quantbeam.session import shared_dir


def test_scores_over_many_blocks_equal_those_of_the_model_tables(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{min(int(rng.paretovariate(0.7)), 90)}" for _ in range(rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", texts[0], "never seen", texts[1].upper()]
    held_out = [i % 4 == 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(f"d{i}" if i else None, t, h) for i, (t, h) in enumerate(zip(texts, held_out))],
                                 "name string, text string, held boolean")
    rows = language_model.score_documents(docs, F.col("held"), id_column="name", block_tokens=100, range_tokens=150).collect()
    got = {r.name: r for r in rows}

    steps = [list(zip(["", *words], [*words, "\n"])) for words in ((t or "").lower().split() for t in texts)]
    seen = spark.createDataFrame([s for s, h in zip(steps, held_out) if not h for s in s], "history string, word string")
    word_table, pair_table, totals = language_model.train(seen)
    words = {r.word: r for r in word_table.collect()}
    pairs = {(r.history, r.word): r.log_pair for r in pair_table.collect()}
    unknown = spark.range(1).select(totals["log_unknown"]).first()[0]

    def score(history, word):
        if (history, word) in pairs:
            return pairs[history, word]
        backoff = words[history].log_backoff if history in words else None
        return (backoff or 0) + (words[word].log_word if word in words else unknown)
    assert len(rows) == len(got) == len(texts)
    for i, text in enumerate(steps):
        row = got[f"d{i}" if i else None]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[i], len(text), totals["tokens"])
        assert row.n_known == sum(w in words and words[w].n > 0 for _, w in text)
        assert row.score == pytest.approx(sum(score(*s) for s in text))


def test_model_takes_few_bytes_a_token(spark):
    """Neither tokens nor pairs are kept as rows, even where all are different."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.getrandbits(40)}" for _ in range(1000))) for i in range(200)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file://").removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size()
    assert language_model.score_documents(docs, F.col("doc_id") % 7 == 2).count() == 200
    assert 0 < size() - before < 40 * 200_000
