"""Document fingerprints against a window-by-window version, on made-up texts."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantbeam.llm import fingerprints as fp


def text_of(rng, words):
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    whole = [text_of(rng, n) for n in (3, 10, 40, 300, 3000)]
    return [None, "", "a", "é" * 30, "x" * 100_000, *whole, whole[3], whole[3][:-20], "short text"]


def plain_levels(data):
    """Entropy of every window, on the scale of levels."""
    share = lambda w: sum(-n / len(w) * math.log(n / len(w), len(w)) for n in Counter(w).values())
    return [share(data[i:i + fp.WINDOW]) * fp.LEVELS for i in range(len(data) - fp.WINDOW + 1)]


def plain_choice(data, ranks):
    """Positions of the rarest window of every run; the last runs end with the text."""
    ranked = [ranks[x] for x in fp.entropy_levels(np.frombuffer(data, np.uint8))]
    runs = [range(i, min(i + fp.RUN, len(ranked))) for i in range(len(ranked))]
    return sorted({min(run, key=lambda j: (ranked[j], j)) for run in runs})


def test_entropy_is_that_of_each_window(texts):
    data = texts[8].encode()[:3000]
    got = fp.entropy_levels(np.frombuffer(data, np.uint8))
    assert np.abs(got - np.array(plain_levels(data))).max() <= 1


def test_digest_holds_the_rarest_windows_of_each_text(texts, monkeypatch):
    ranks = np.random.default_rng(0).permutation(fp.LEVELS + 1)
    together = fp.digest(texts, ranks)
    assert together == [fp.digest([t], ranks)[0] for t in texts]
    monkeypatch.setattr(fp, "BLOCK", 100)  # texts that span many blocks
    assert together == fp.digest(texts, ranks)
    for text, chain in zip(texts, together):
        data = (text or "").encode()
        chosen = plain_choice(data.ljust(fp.WINDOW, b"\0"), ranks) if data else []
        assert len(chain) == -(-len(chosen) // fp.FILTER_WINDOWS) * fp.FILTER_BITS // 8
        if chosen and len(data) >= fp.WINDOW:
            windows = np.array([list(data[i:i + fp.WINDOW]) for i in chosen], dtype=np.uint8)
            bits = np.unpackbits(np.frombuffer(chain, np.uint8)).reshape(-1, fp.FILTER_BITS)
            want = np.zeros_like(bits)
            for k, h in enumerate(fp._hashes(windows).tolist()):
                for i in range(fp.HASHES):
                    want[k // fp.FILTER_WINDOWS, (h >> 12 * i) % fp.FILTER_BITS] = 1
            assert (bits == want).all()


def test_likeness_tells_edited_copies_from_other_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        text, other = text_of(rng, 60 + 20 * i), text_of(rng, 60 + 20 * i)
        rows.append((i, text, text[:len(text) * 3 // 4] + other[:len(text) // 4], other, "z"))
    rows += [(90, None, "", None, "z"), (91, "word", "word", None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, copy string, other string, level string").repartition(2)
    ranks = fp.entropy_ranks(df)
    assert sorted(ranks) == list(range(fp.LEVELS + 1))
    prints = df.select("doc_id", *[fp.fingerprint(F.col(c), ranks).alias(c) for c in ("text", "copy", "other")])
    got = {r.doc_id: r for r in prints.select(
        "doc_id", "text", "copy", fp.likeness(F.col("text"), F.col("copy")).alias("near"),
        fp.likeness(F.col("other"), F.col("text")).alias("far")).collect()}
    assert min(got[i].near for i in range(60)) > 0.5 and max(got[i].far for i in range(60)) < 0.3
    assert (got[90].text, got[90].near, got[90].far) == ("", 1.0, 1.0)
    assert (got[91].near, got[91].far) == (1.0, 0.0) and got[91].text == got[91].copy


def test_likeness_is_symmetric_and_bounded(texts):
    ranks = np.arange(fp.LEVELS + 1)
    chains = fp.digest(texts, ranks)
    for a in chains:
        assert fp.similarity(a, a) == 1.0
        for b in chains:
            assert 0.0 <= fp.similarity(a, b) == fp.similarity(b, a) <= 1.0
    assert fp.similarity(chains[8], chains[11]) > 0.9


def test_empty_table_has_ranks(spark):
    empty = spark.createDataFrame([], "text string")
    assert len(fp.entropy_ranks(empty)) == fp.LEVELS + 1
    assert base64.b64decode("") == fp.digest([None], fp.entropy_ranks(empty))[0]
