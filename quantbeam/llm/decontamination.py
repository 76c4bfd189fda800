"""Find benchmark items in training documents, also edited ones.

A seed is three words of an item that follow each other in the same order, with at
most one other word between them on either side.  Seeds are counted over the whole
corpus first.  A document meets an item where it has a seed that is rare for this item,
or several different ones in one passage, so a common phrase alone starts no search
and a copy with every few words replaced still does.  A Smith-Waterman alignment of
the passage with the item decides; passages that share too few words in order to
reach the wanted score are left out before it.

The benchmark is handled in blocks of bounded size: one block at a time is
sent to the tasks, which read the documents where they lie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.llm.text import word_count
from quantbeam.session import stored

SEED_WORDS = 3
# Places of a seed's second and third word after its first.
SEED_SHAPES = ((1, 2), (1, 3), (2, 3))
MATCH, MISMATCH, GAP = 2, -1, -1
PUNCTUATION = b".,;:!?\"'()[]"


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, min_score: float = 0.4, min_words: int = 6,
                         block_words: int = 1_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``benchmark`` has columns ``item_id`` and ``text``.  The result has the
    document's id, ``text_hash`` (xxhash64 of its text, tells apart rows that
    share an id), ``item_id``, ``score`` (alignment score as a share of that of a
    perfect copy, from ``min_score`` to 1) and ``first_word``, ``n_words`` of the
    passage searched.  The passage must also have ``min_words`` words of the item in
    order, or all words of a shorter item, so that a common phrase does not count as a
    short item.  Words are compared without case and outer
    punctuation.  Null texts and items shorter than a seed match nothing; a
    repeated item or document gives a row for each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter(word_count(F.col("text")) >= SEED_WORDS)
    total = items.agg(F.coalesce(F.sum(word_count(F.col("text"))), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_words))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    types = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, item int, score double, first_word int, n_words int"
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = _index([_words(r["text"]) for r in rows])
        searched = spark.sparkContext.broadcast(index)
        # One count per seed of the block, so its size bounds what the driver gets.
        counts = texts.select("text").mapInPandas(_seed_counter(searched), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        wanted = spark.sparkContext.broadcast((*index, _rare(index, {r["seed"]: r["n"] for r in counts.collect()})))
        names = spark.createDataFrame(list(enumerate(r["item_id"] for r in rows)),
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(texts.mapInPandas(_aligner(wanted, min_score, min_words), types).join(names, "item"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select(F.col("id").alias(id_column), "text_hash", "item_id", "score", "first_word", "n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id",
                      text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found."""
    found = stored(find_benchmark_items(docs, benchmark, id_column=id_column, text_column=text_column, **options),
                   "benchmark-items").select(F.col(id_column).alias("__id"), F.col("text_hash").alias("__hash"))
    same = docs[id_column].eqNullSafe(found["__id"]) & (F.xxhash64(docs[text_column]) == found["__hash"])
    return docs.join(found, same, "left_anti")


def _words(text: str | None) -> list[bytes]:
    words = [w.strip(PUNCTUATION) for w in text.lower().encode().split()] if text else []
    return [w for w in words if w]


def _index(items: list[list[bytes]]) -> tuple[dict[bytes, int], list[list[int]], np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers from 1, the items in these numbers, and all seeds in order with their items and positions."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in items for w in words), 1)}
    numbered = [[numbers[w] for w in words] for words in items]
    found = [_seeds(np.array(words, dtype=np.int64), len(numbers) + 1) for words in numbered]
    none = np.zeros(0, dtype=np.int64)
    seeds = np.concatenate([none, *(keys for keys, _ in found)])
    places = np.concatenate([none, *(at for _, at in found)])
    owners = np.repeat(np.arange(len(items)), [len(keys) for keys, _ in found])
    order = np.argsort(seeds, kind="stable")
    return numbers, numbered, seeds[order], owners[order], places[order]


def _seeds(words: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and positions of all seeds in a text of word numbers; 0 is a word that no item has.

    Keys of over two million different words may wrap around and collide, which only costs an alignment.
    """
    n, keys, places = len(words), [], []
    words = np.concatenate((words, np.zeros(SEED_WORDS, dtype=np.int64)))
    known = words > 0
    for i, j in SEED_SHAPES:
        at = np.flatnonzero(known[:n] & known[i:n + i] & known[j:n + j])
        keys.append((words[at] * base + words[at + i]) * base + words[at + j])
        places.append(at)
    return np.concatenate(keys), np.concatenate(places)


def _rare(index: tuple, counts: dict[int, int]) -> np.ndarray:
    """Which seeds are no more frequent in the corpus than half of their item's seeds."""
    _, items, seeds, owners, _ = index
    n = np.array([counts.get(seed, 0) for seed in seeds.tolist()], dtype=np.int64)
    order = np.lexsort((n, owners))
    first = np.searchsorted(owners[order], np.arange(len(items) + 1))
    middle = np.array([n[order[(a + b - 1) // 2]] if b > a else 0 for a, b in zip(first, first[1:])], dtype=np.int64)
    return n <= middle[owners] if len(n) else n > 0


def _hits(words: np.ndarray, base: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the text and in the sorted ``seeds`` of every seed that both have."""
    keys, at = _seeds(words, base)
    first = np.searchsorted(seeds, keys)
    n = np.searchsorted(seeds, keys, side="right") - first
    return np.repeat(at, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _starts(words: np.ndarray, base: int, seeds: np.ndarray, owners: np.ndarray, places: np.ndarray) -> dict[int, dict[int, set[int]]]:
    """Item -> where it would start in the text -> the seeds that say so."""
    at, hit = _hits(words, base, seeds)
    starts = defaultdict(lambda: defaultdict(set))
    for item, start, seed in zip(owners[hit].tolist(), (at - places[hit]).tolist(), hit.tolist()):
        starts[item][start].add(seed)
    return starts


def _seed_counter(searched):
    """Count the seeds of the benchmark in each task's documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, _, seeds, *_ = searched.value
        different = np.unique(seeds)
        total = np.zeros(len(different), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = np.array([numbers.get(w, 0) for w in _words(text)], dtype=np.int64)
                _, hit = _hits(words, len(numbers) + 1, different)
                np.add.at(total, hit, 1)
        yield pd.DataFrame({"seed": different[total > 0], "n": total[total > 0]})
    return count


def _aligner(wanted, min_score: float, min_words: int):
    """Align the passages around seed hits with their items."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, items, *seeds, rare = wanted.value
        places = lru_cache(maxsize=4096)(lambda item: _word_places(items[item]))
        score = lru_cache(maxsize=4096)(lambda item, passage: alignment_score(items[item], passage))
        for batch in batches:
            out = []
            for row, text in enumerate(batch["text"]):
                words = [numbers.get(w, 0) for w in _words(text)]
                for item, near in _starts(np.array(words, dtype=np.int64), len(numbers) + 1, *seeds).items():
                    length = len(items[item])
                    least = max(min_score * length, min(length, min_words))
                    spans = [(a, b) for a, b in _spans(near, length, len(words), rare)
                             if _words_in_order(places(item), length, words[a:b]) >= least]
                    best = max(((score(item, tuple(words[a:b])), -a, b - a) for a, b in spans), default=None)
                    if best and best[0] >= min_score:
                        out.append((row, item, best[0], -best[1], best[2]))
            hit = pd.DataFrame(out, columns=["row", "item", "score", "first_word", "n_words"])
            ids = batch[["id", "text_hash"]].iloc[hit["row"].astype("int64")].reset_index(drop=True)
            yield pd.concat([ids, hit.drop(columns="row")], axis=1)
    return align


def _word_places(item: list[int]) -> dict[int, int]:
    """Word -> its positions in the item, as bits."""
    places = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    return dict(places)


def _words_in_order(places: dict[int, int], length: int, passage: list[int]) -> int:
    """Longest common subsequence of an item and a passage, all item positions at once in the bits of a number.

    No alignment matches more words, so its share of the item's length bounds the score.
    """
    every = left = (1 << length) - 1
    for word in passage:
        if word in places:
            met = left & places[word]
            left = (left + met | left - met) & every
    return length - left.bit_count()


def _spans(starts: dict[int, set[int]], length: int, n_words: int, rare: np.ndarray) -> Iterator[tuple[int, int]]:
    """Passages to align: starts that lie within an item's length share one, with room for inserted words.

    A passage needs a rare seed or two different ones.
    """
    slack, ordered = length // 4 + 2, sorted(starts)
    first = last = ordered[0]
    seeds = set()
    for start in [*ordered, None]:
        if start is None or start - first > length:
            if len(seeds) > 1 or rare[list(seeds)].any():
                yield max(first - slack, 0), min(last + length + slack, n_words)
            first, seeds = start, set()
        if start is not None:
            last = start
            seeds |= starts[start]


def alignment_score(item: Sequence, passage: Sequence) -> float:
    """Best local alignment (Smith-Waterman, linear gap cost) as a share of the item's perfect score."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(w, -1) for w in passage])
    slope, best = -GAP * np.arange(len(text) + 1), 0
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == codes[word], MATCH, MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))
