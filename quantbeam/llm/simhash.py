"""SimHash fingerprints and near-duplicate groups.

Two fingerprints are linked if they differ in few bits.  To find the links
without comparing all pairs, a fingerprint is embedded as the vector of its bit
counts in two-bit segments.  The Manhattan distance of two such vectors never
exceeds the number of differing bits, so it can rule pairs out.  With at most
three differing bits, one half of the fingerprint differs in at most one bit,
hence its vector lies in the same cell of the count grid or in an adjacent one.
The range join looks only there, and the pairs it finds are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.llm.components import connected_components
from quantbeam.session import stored

HASH_SEED = 42
LOW_BITS = 0x5555555555555555


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    A-Z are lower-cased.  Repeated shingles count each time; a shorter text is
    one shingle; a null or blank text has fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_fingerprint(t, shingle_words) for t in batch], dtype="int64")
    return fingerprints(text)


def _fingerprint(text: str | None, n: int, block: int = 65536) -> int:
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    line, digest, last = b" ".join(words), xxhash.xxh64_intdigest, max(len(words) - n + 1, 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, block):
        spans = zip(starts[at:min(at + block, last)], ends[min(n, len(words)) - 1 + at:])
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > last, bitorder="little")
    return int(bits.view("<i8")[0])


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary (00, 01, 11).

    In this form the number of differing bits of two values is the Manhattan
    distance of their count vectors.
    """
    high = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def near_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b) rows: pairs a < b of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the grid covers distances up to 3 bits")
    counts = segment_counts(F.col("fingerprint"))
    halves = F.array(F.shiftrightunsigned(counts, 32), counts.bitwiseAND(F.lit(0xFFFFFFFF)))
    cells = fingerprints.select("fingerprint", F.posexplode(halves).alias("half", "cell"))

    def adjacent(cell: Column) -> Column:
        """The cell and those at Manhattan distance 1: one segment counts one bit more or less."""
        steps = []
        for i in range(0, 32, 2):
            low, high = F.lit(1 << i), F.lit(2 << i)
            steps.append(F.when(cell.bitwiseAND(high) == 0, cell.bitwiseXOR(low)))
            steps.append(F.when(cell.bitwiseAND(low) != 0, cell.bitwiseXOR(high)))
        return F.array_compact(F.array(cell, *steps))

    left = cells.select(F.col("fingerprint").alias("a"), "half", F.explode(adjacent(F.col("cell"))).alias("cell"))
    right = cells.withColumnRenamed("fingerprint", "b")
    bound = F.bit_count(segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b"))))
    exact = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["half", "cell"]).filter(F.col("a") < F.col("b"))
    return pairs.filter((bound <= max_distance) & (exact <= max_distance)).select("a", "b")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs`` with its id, ``text_hash`` (tells apart
    rows that share an id), ``fingerprint``, ``group`` (the smallest linked
    fingerprint) and ``component_id``, the smallest id of the group.  Null ids are
    ignored by that minimum, which is null only in a group without any id.  Equal fingerprints are reduced to one before the
    search, so a large group of copies costs as much as one document.  An empty
    table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                                simhash(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "text_hash", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that share this id are told apart by their text; of fully repeated rows
    one stays.  A group without any id keeps one row.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance,
                            id_column=id_column, text_column=text_column)
    first = F.min(F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), "text_hash"))
    keep = found.groupBy("group").agg(first.alias("first")).select(
        F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    rows = docs.withColumn("__key", F.xxhash64(text_column))
    kept = rows.join(keep, rows[id_column].eqNullSafe(keep["__id"]) & (rows["__key"] == keep["__hash"]), "left_semi")
    return kept.dropDuplicates([id_column, "__key"]).drop("__key")
