"""Totals by key over blocks of rows, where one row per key would be too much to move.

Every block sends its distinct keys with a value each, sorted and packed, to the task
that adds up that range of keys.  The totals come back in the same order, so that the
keys themselves need not return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SENT = "block long, kind int, part int, size int, keys binary, amounts binary"
TOTALS = "block long, kind int, part int, size int, totals binary, first binary, types array<long>"


def pack(values: np.ndarray) -> bytes:
    """Compress an array with the bytes of equal place side by side, so that small numbers cost little."""
    places = values.reshape(len(values), -1).view(np.uint8).T if len(values) else values
    return pa.compress(np.ascontiguousarray(places).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, dtype: np.dtype) -> np.ndarray:
    """The array of ``size`` values that was packed; a ``dtype`` with a shape gives a row per value."""
    dtype = np.dtype(dtype)
    raw = np.frombuffer(pa.decompress(data, decompressed_size=size * dtype.itemsize, codec="zstd"), np.uint8)
    flat = np.ascontiguousarray(raw.reshape(dtype.itemsize, size).T).reshape(-1).view(dtype.base)
    return flat.reshape(size, *dtype.shape)


def send(block: int, kind: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[tuple]:
    """Rows of ``SENT`` for a block's distinct unsigned 64-bit keys, dealt to ``parts`` ranges of keys."""
    order = np.argsort(keys)
    keys, amounts = keys[order], amounts[order]
    steps = np.diff(keys, prepend=np.uint64(0))
    width = 2**64 // parts + 1
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, parts)], np.uint64))
    for part, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if start < end:
            steps[start] = keys[start]
            yield block, kind, part, int(end - start), pack(steps[start:end]), pack(amounts[start:end])


def add_up(sent: DataFrame, dtype: str) -> DataFrame:
    """Total of every sent key, as rows of ``TOTALS`` for the blocks that sent it.

    ``first`` marks one of the blocks that sent a key, so that each key can be counted
    once.  ``types`` holds, once per range, the number of keys with a total of 0, 1, ...;
    its last place is for all from 7 on.
    """
    def total(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k.as_py(), n, "u8"), dtype=np.uint64) for k, n in zip(rows["keys"], sizes)])
        amounts = np.concatenate([unpack(a.as_py(), n, dtype) for a, n in zip(rows["amounts"], sizes)])
        known, first, place = np.unique(keys, return_index=True, return_inverse=True)
        columns = amounts.reshape(len(keys), -1).T
        sums = np.stack([np.bincount(place, c, len(known)) for c in columns], axis=1).astype(amounts.dtype)
        types = np.bincount(np.minimum(sums[:, 0], 7).astype(int), minlength=8).tolist()
        marks = np.zeros(len(keys), np.uint8)
        marks[first] = 1
        cuts = np.cumsum(sizes)[:-1]
        return pa.table({
            "block": rows["block"], "kind": rows["kind"], "part": rows["part"], "size": rows["size"],
            "totals": pa.array([pack(t) for t in np.split(sums[place], cuts)], pa.binary()),
            "first": pa.array([pack(m) for m in np.split(marks, cuts)], pa.binary()),
            "types": pa.array([types] + [[]] * (len(sizes) - 1), pa.list_(pa.int64()))})

    return sent.groupBy("kind", "part").applyInArrow(total, TOTALS)


def receive(rows: pa.Table, kind: int, keys: np.ndarray, dtype: str, column: str = "totals") -> np.ndarray:
    """What came back to a block for its keys, in the order of ``keys``."""
    found = sorted((r for r in rows.select(["kind", "part", "size", column]).to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    values = np.concatenate([unpack(r[column], r["size"], dtype) for r in found])
    out = np.empty_like(values)
    out[np.argsort(keys)] = values
    return out
