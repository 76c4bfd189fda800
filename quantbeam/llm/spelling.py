"""Spelling variants: words of a corpus that differ by one letter from a much more frequent word.

Two words one edit apart have letter counts whose squared distance is at most two.
Words are put in blocks by their length and by how many of their letters fall into
each letter class; an edit leads to the same or an adjacent block.  For every two
such blocks, one matrix product gives all squared distances of their letter counts.
Only pairs at most two apart are compared letter by letter, and only each word's
count of near words and best near word leave the task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.session import stored

# Letters: A-Z, a-z and the Latin-1 code points from U+00C0 on.  In Latin-1 a letter is one byte.
LETTERS = bytes([*range(0x61, 0x7B), *range(0xC0, 0x100)])
TO_WORDS = bytes(b if b in LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
LETTER_CLASSES = [LETTERS[i::4].decode("latin-1") for i in range(4)]
# Letter counts are kept in so many columns; letters that share one can only lower a distance.
COLUMNS = 32
# A block holds at most about so many words and letters; larger ones are split.
BLOCK_WORDS, BLOCK_LETTERS = 4096, 1 << 20
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1_000_000

Change = Callable[[object, Counter], None]


def word_counts(docs: DataFrame, change: Change | None = None, *, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(word, n) rows: letter runs of whole texts with A-Z lower-cased, and how often they occur.

    ``change``, if given, gets a row's id and the counts of its text's words, as
    Latin-1 bytes, and may change them before they are added.  Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(TO_WORDS).split()
                if change is not None:
                    words = Counter(words)
                    change(key, words)
                held.update(words)
                if len(held) >= HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)
    counts = docs.select(id_column, text_column).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) rows of words with a near word, one edit apart.

    ``words`` has distinct words made of ``LETTERS`` and their counts ``n``.  ``best``
    is a struct of the highest count among the near words, negative, and the first
    such word.
    """
    length = F.length("word")
    cell = F.array(*[length - F.length(F.translate("word", letters, "")) for letters in LETTER_CLASSES])
    cells = words.select("word", "n", cell.alias("cell"))
    parts = cells.groupBy("cell").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_WORDS, F.sum(length) / BLOCK_LETTERS)).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    blocks = stored(cells.join(parts, "cell").groupBy("cell", part.alias("part"))
                    .agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("rows"))
                    .select("cell", "part", F.col("rows.word").alias("words"), F.col("rows.n").alias("counts")), "word-blocks")

    # An edit adds a letter to one class, or moves one from a class to another.  Each pair of cells is met once.
    steps = [[0] * 4, *[[int(i == a) for i in range(4)] for a in range(4)],
             *[[int(i == a) - int(i == b) for i in range(4)] for a in range(4) for b in range(a)]]
    moved = F.array(*[F.zip_with("cell", F.array(*map(F.lit, s)), lambda x, y: x + y) for s in steps])
    near = blocks.select("cell", "part", F.explode(moved).alias("near_cell"))
    others = blocks.select(F.col("cell").alias("near_cell"), F.col("part").alias("near_part"))
    pairs = near.join(others, "near_cell").filter("cell <> near_cell or part <= near_part")
    theirs = blocks.toDF("near_cell", "near_part", "near_words", "near_counts")
    # Few bytes mean much work here, so the pairs stay spread over all tasks, however small they are.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (pairs.join(blocks, ["cell", "part"]).repartition(tasks, "near_cell", "near_part")
                .join(theirs, ["near_cell", "near_part"]).select("words", "counts", "near_words", "near_counts")
                .mapInArrow(_compare_blocks, "word string, n_near long, best_n long, best string"))
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                        F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best"))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["word", "n_near", "best_n", "best"]
    for batch in batches:
        for row in range(batch.num_rows):
            words, counts, near, near_counts = (batch.column(i)[row].values for i in range(4))
            a, b = near_pairs(_letters(words), _letters(near))
            if words.equals(near):
                a, b = np.concatenate([a, b]), np.concatenate([b, a])
                a, b = np.unique(np.stack([a, b]), axis=1)
                yield pa.RecordBatch.from_arrays(_best(a, b, words, near, near_counts), names)
            else:
                yield pa.RecordBatch.from_arrays(_best(a, b, words, near, near_counts), names)
                yield pa.RecordBatch.from_arrays(_best(b, a, near, words, counts), names)


def _letters(words: pa.Array) -> np.ndarray:
    """Words of one length as a matrix of Latin-1 bytes."""
    joined = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(joined, dtype=np.uint8).reshape(len(words), -1)


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the words of ``a`` and ``b`` that are exactly one edit apart.

    The words of ``b`` are as long as those of ``a`` or one letter longer.
    """
    # Sums of squares up to the length squared are exact in 24 bits for words of up to 4096 letters.
    kind = np.float32 if b.shape[1] <= 4096 else np.float64
    x, y = _letter_counts(a, kind), _letter_counts(b, kind)
    squares = lambda m: (m * m).sum(axis=1, keepdims=True)
    ones = lambda m: np.ones((len(m), 1), dtype=kind)
    distances = np.hstack([x, squares(x), ones(x)]) @ np.hstack([-2 * y, ones(y), squares(y)]).T
    found = np.flatnonzero(distances.ravel() <= 2)
    i, j = found // len(b), found % len(b)
    close = np.zeros(len(found), dtype=bool)
    step = max(BLOCK_LETTERS // b.shape[1], 1)
    for at in range(0, len(found), step):
        close[at:at + step] = _one_edit(a[i[at:at + step]], b[j[at:at + step]])
    return i[close], j[close]


def _letter_counts(words: np.ndarray, kind: type) -> np.ndarray:
    cells = np.arange(len(words))[:, None] * COLUMNS + words % COLUMNS
    return np.bincount(cells.ravel(), minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(kind)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the same rows are one edit apart."""
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def _best(a: np.ndarray, b: np.ndarray, words: pa.Array, near: pa.Array, near_counts: pa.Array) -> list[pa.Array]:
    """Per word of ``a``: its number of near words, and the most frequent of them."""
    counts = near_counts.to_numpy()
    order = np.lexsort((b, -counts[b], a))  # blocks are sorted, so the row number breaks ties by word
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return [words.take(pa.array(a[first])), pa.array(np.diff(first, append=len(a))), pa.array(counts[b[first]]),
            near.take(pa.array(b[first]))]


def spelling_variants(words: DataFrame, *, ratio: int = 5) -> DataFrame:
    """Group spelling variants under the word that they most likely stand for.

    ``words`` has distinct words of Latin-1 letters (``word``) and how often they
    occur (``n``).  A word's ``form`` is its near word with the highest count, the
    first of them in code-point order, if that count is at least ``ratio`` times
    its own.  ``root`` follows the forms to the last one.  Returns one row per word
    with word, form, root, n, ``n_near`` and ``form_n``; an empty table gives an
    empty result.
    """
    words = stored(words, "words")
    near = near_words(words)
    best = -F.col("best.n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(best >= F.col("n") * ratio, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best >= F.col("n") * ratio, best).alias("form_n")), "word-forms")
    # Counts grow by the ratio with every form, which bounds the length of a chain; each pass halves it.
    most = formed.agg(F.max("form_n")).first()[0] or 1
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, ratio), 1))) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
