"""Document fingerprints that stay alike when a part of a text changes.

A text is read as overlapping windows of bytes.  Windows whose entropy is rare in
the corpus tell texts apart best, so of any run of neighbouring windows the rarest
one is selected, the first of several.  Selected windows are entered into a chain of
Bloom filters, a new one whenever the last is full, and the chain is the fingerprint.
Two fingerprints are compared by the bits that their filters share, beyond those
expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of a window, and windows of a run; a run must not be longer than a window.
WINDOW, RUN = 24, 24
# Entropy is counted in so many levels.
LEVELS = 1000
# Bits of a filter, bits set by a window and windows in a full filter.
FILTER_BITS, HASHES, FILTER_WINDOWS = 2048, 5, 160
# Window positions handled at once; few enough for the processor's cache.
BLOCK = 1 << 15

_SUMS = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
# What one more equal byte adds to the sum of n * log2(n) over a window's byte counts, in whole steps.
_GAIN = np.diff(np.rint(_SUMS * 2 ** 20)).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``data``, from 0 to ``LEVELS``."""
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for gap in range(1, min(WINDOW, len(data))):
        same = data[gap:] == data[:-gap]
        before[gap:] += same
        after[:-gap] += same
    # Sliding by one byte takes out the first byte and adds one; both change the sum by their number of equals.
    sums = np.cumsum(_GAIN[before])[WINDOW - 1:]
    sums[1:] -= np.cumsum(_GAIN[after[:len(sums) - 1]])
    return LEVELS - sums * LEVELS // int(np.rint(_SUMS[WINDOW] * 2 ** 20))


class _Texts:
    """Texts joined to one array of bytes, and the blocks of windows in it."""

    def __init__(self, texts: Sequence[str | None]):
        # A text shorter than a window is filled up with zero bytes; an empty one has no window.
        padded = [t.encode().ljust(WINDOW, b"\0") if t else b"" for t in texts]
        self.data = np.frombuffer(b"".join(padded), dtype=np.uint8)
        self.ends = np.cumsum([len(t) for t in padded], dtype=np.int64)

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first position, entropy levels, bytes up to the end of the text) by block.

        A block reaches so far that the runs starting in its first ``BLOCK`` positions are whole.
        """
        for start in range(0, len(self.data), BLOCK):
            data = self.data[start:start + BLOCK + RUN + WINDOW - 2]
            if len(data) < WINDOW:
                return
            levels = entropy_levels(data)
            texts = slice(np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, start + len(levels)) + 1)
            ends = self.ends[texts] - start
            room = np.repeat(ends, np.diff(np.minimum(ends, len(levels)), prepend=0)) - np.arange(len(levels))
            yield start, levels, room


def entropy_ranks(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Rank of every entropy level by how few windows of the whole corpus have it; 0 is the rarest.

    Keep the ranks with the fingerprints: only those made with the same ranks compare.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for _, levels, room in _Texts(batch.column(0).to_pylist()).blocks():
                totals += np.bincount(levels[:BLOCK][room[:BLOCK] >= WINDOW], minlength=LEVELS + 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], ["level", "n"])
    counted = docs.select(text_column).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    totals = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in counted.collect():
        totals[row.level] = row.n
    ranks = np.empty(LEVELS + 1, dtype=np.int64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def digest(texts: Sequence[str | None], ranks: np.ndarray) -> list[bytes]:
    """The filter chain of each text; empty for a null or empty text."""
    joined, ranks = _Texts(texts), ranks.astype(np.int32) << 17
    positions = [np.zeros(0, dtype=np.int64)]
    for start, levels, room in joined.blocks():
        # The position breaks ties, and windows that cross the end of a text never win.
        keys = ranks[levels] + np.arange(len(levels), dtype=np.int32)
        keys[room < WINDOW] = np.iinfo(np.int32).max
        starts = np.flatnonzero(room[:BLOCK] >= WINDOW)
        span = 1
        while span < RUN:
            step = min(span, RUN - span)
            keys[:-step] = np.minimum(keys[:-step], keys[step:])
            span += step
        positions.append(start + _changes(keys[starts] & 0x1FFFF).astype(np.int64))
    chosen = _changes(np.concatenate(positions))
    text = np.searchsorted(joined.ends, chosen, "right")
    order = np.arange(len(chosen)) - np.searchsorted(text, text)
    filters = -(-np.bincount(text, minlength=len(texts)) // FILTER_WINDOWS)
    first = np.cumsum(filters) - filters
    chain = np.zeros((int(filters.sum()), FILTER_BITS), dtype=bool)
    if len(chosen):
        hashes = _hashes(np.lib.stride_tricks.sliding_window_view(joined.data, WINDOW)[chosen])
        for i in range(HASHES):
            chain[first[text] + order // FILTER_WINDOWS, (hashes >> np.uint64(12 * i)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(chain, axis=1)
    return [packed[a:a + n].tobytes() for a, n in zip(first, filters)]


def _changes(positions: np.ndarray) -> np.ndarray:
    """Distinct positions; a later run never selects an earlier window, so repeats are neighbours."""
    return positions[np.append(True, positions[1:] != positions[:-1])] if len(positions) else positions


def _hashes(windows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    mixed = np.zeros(len(windows), dtype=np.uint64)
    for word in windows.view("<u8").T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def similarity(a: bytes, b: bytes) -> float:
    """Likeness of two filter chains, from 0 to 1.

    Each filter of the shorter chain is compared with its best match in the other
    one.  Two empty chains are equal, an empty and a filled one have nothing in common.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    a, b = sorted((a, b), key=lambda chain: (len(chain), chain))
    words = FILTER_BITS // 64
    left, right = (np.frombuffer(c, dtype=np.uint64).reshape(-1, words) for c in (a, b))
    sizes, others = (np.bitwise_count(c).sum(axis=1, dtype=np.int64) for c in (left, right))
    score = 0.0
    for row, size in zip(left, sizes):
        shared = np.bitwise_count(row & right).sum(axis=1, dtype=np.int64)
        chance = size * others / FILTER_BITS
        most = np.minimum(size, others)
        score += size * max(((shared - chance) / np.maximum(most - chance, 1e-9)).max(), 0.0)
    return float(min(score / sizes.sum(), 1.0))


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text as a Base64 string; equal texts have equal ones, a null or empty text an empty one."""
    return fingerprints([text], ranks)[0]


def fingerprints(texts: Sequence[Column], ranks: np.ndarray) -> Column:
    """The fingerprints of several texts as an array; a text met again nearby is not read twice."""
    @F.pandas_udf("array<string>")
    def mark(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in rows:
            made = dict.fromkeys(t for row in batch for t in row)
            distinct = list(made)
            for at in range(0, len(distinct), 500):
                part = distinct[at:at + 500]
                made.update(zip(part, (base64.b64encode(d).decode() for d in digest(part, ranks))))
            yield pd.Series([[made[t] for t in row] for row in batch], dtype=object)
    return mark(F.array(*texts))


def likeness(a: Column, b: Column) -> Column:
    """How much the texts of two fingerprints have in common, from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        decode = lambda s: base64.b64decode(s or "")
        return pd.Series([similarity(decode(x), decode(y)) for x, y in zip(left, right)], dtype="float64")
    return compare(a, b)
