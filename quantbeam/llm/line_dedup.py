"""Delete repeated runs of lines across a corpus with a suffix array over line ids.

Every document is a sequence of line ids.  Prefix doubling ranks all suffixes by
their first 1, 2, 4, ... lines: a rank is refined by the rank of the suffix that
starts where the compared lines end.  Suffixes that share a long enough prefix
form an interval of this order; its members are the copies of one repeated run.
The first copy stays and the lines of later copies are deleted, so overlapping
intervals together remove the maximal repeated runs.

A run must hold a minimum number of words, so ranks are needed only to the depth
of the longest shortest run, and lines that occur once in the corpus drop out
before the first ranking.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.llm.text import WORD, word_count
from quantbeam.session import stored

DOC = ["id", "hash"]


def repeated_lines(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Lines to delete: (id, hash, places), one row per document that holds a later copy.

    ``hash`` is the xxhash64 of the text and tells apart rows that share an id;
    ``places`` are the positions, from 0, among the document's non-blank lines.
    A run counts if it has ``min_words`` words or more.  Lines are compared
    without surrounding white space.  Copies are ordered by id (null first), hash
    and position; a copy within the same document counts too.  Null and blank
    texts have no lines, and fully repeated rows count as one document.
    """
    lines = F.filter(F.split(text_column, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"),
                       F.posexplode(lines).alias("place", "text"))
    rows = stored(rows.select("id", "hash", "place", word_count(F.col("text")).cast("int").alias("words"),
                              F.xxhash64(F.btrim("text", F.lit(string.whitespace))).alias("line")), "lines")
    common = rows.groupBy("line").agg(F.count("*").alias("n")).filter("n > 1").select("line")
    rows = stored(rows.join(common, "line").dropDuplicates([*DOC, "place"]), "repeated-lines")

    probes = stored(_shortest_runs(rows, min_words), "runs")
    longest = probes.agg(F.max("length")).first()[0] or 0
    ranks, depth, deleted = rows.select(*DOC, "place", "line", F.lit(0).cast("long").alias("rank")), 1, None
    while depth <= longest:
        found = _later_copies(probes.filter(F.col("length").between(depth, 2 * depth - 1)), ranks, depth)
        deleted = found if deleted is None else deleted.union(found)
        depth *= 2
        if depth <= longest:
            ranks = stored(_doubled(ranks, depth // 2), "ranks")
    if deleted is None:
        deleted = probes.select(*DOC, "start", "length")
    places = deleted.select(*DOC, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
    return places.groupBy(*DOC).agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text.

    A changed text also loses its blank lines; it is empty if every line was a
    later copy.  ``lines_deleted`` (replaced if present) counts the deleted lines.
    """
    gone = repeated_lines(docs, min_words, id_column, text_column).toDF("__id", "__hash", "__places")
    columns = [c for c in docs.columns if c.lower() != "lines_deleted"]
    joined = docs.join(gone, docs[id_column].eqNullSafe(gone["__id"]) & (F.xxhash64(docs[text_column]) == gone["__hash"]), "left")
    lines = F.filter(F.split(text_column, "\n"), lambda line: line.rlike(WORD))
    # The difference of two sets of places takes linear time, however many lines a document has.
    joined = joined.withColumn("__lines", F.when(F.col("__places").isNotNull(), lines))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__places"), lambda i: F.get("__lines", i))
    text = F.when(F.col("__places").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias(c) if c == text_column else F.col(c) for c in columns],
                         F.greatest(F.size("__places"), F.lit(0)).alias("lines_deleted"))


def _shortest_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """(id, hash, start, length): for each line the shortest run of ``min_words`` words that starts or ends there."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_runs_of(line["places"], line["words"], min_words) for line in batch["lines"]]
            counts = [len(f) for f in found]
            out = batch[DOC].loc[batch.index.repeat(counts)].reset_index(drop=True)
            spans = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
            yield out.assign(start=spans[:, 0].astype("int32"), length=spans[:, 1].astype("int32"))

    listed = F.sort_array(F.collect_list(F.struct("place", "words")))
    by_doc = rows.groupBy(*DOC).agg(listed.alias("l")).select(
        *DOC, F.struct(F.col("l.place").alias("places"), F.col("l.words").alias("words")).alias("lines"))
    id_type = rows.schema["id"].dataType.simpleString()
    return by_doc.mapInPandas(runs, f"id {id_type}, hash long, start int, length int")


def _runs_of(places: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    places, words = np.asarray(places, dtype=np.int64), np.asarray(words, dtype=np.int64)
    spans = []
    for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) != 1) + 1):
        upto = np.concatenate(([0], np.cumsum(words[part])))
        end = np.searchsorted(upto, upto[:-1] + min_words)
        start = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
        first, n = places[part[0]], np.arange(len(part))
        spans += [np.stack((first + n, end - n), 1)[end <= len(part)],
                  np.stack((first + start, n + 1 - start), 1)[start >= 0]]
    return np.unique(np.concatenate(spans), axis=0)


def _doubled(ranks: DataFrame, depth: int) -> DataFrame:
    """Ranks by the first ``2 * depth`` lines, from those by the first ``depth``.

    A suffix's place in the order is (first line, rank): ``rank`` counts the
    suffixes with the same first line that come before it.  Equal pairs of ranks
    are counted first, so a frequent run is one row where the order is made.
    """
    later = Window.partitionBy(*DOC).orderBy("place")
    follows = F.lead("place", depth).over(later) == F.col("place") + depth
    paired = ranks.select("*", F.when(follows, F.lead("line", depth).over(later)).alias("line2"),
                          F.when(follows, F.lead("rank", depth).over(later)).alias("rank2"))
    paired = paired.fillna({"line2": 0, "rank2": -1})
    key = ["line", "rank", "line2", "rank2"]
    before = Window.partitionBy("line", "rank").orderBy("line2", "rank2").rowsBetween(Window.unboundedPreceding, -1)
    order = paired.groupBy(*key).agg(F.count("*").alias("n")).select(
        *key, (F.col("rank") + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("finer"))
    return paired.join(order, key).select(*DOC, "place", "line", F.col("finer").alias("rank"))


def _later_copies(probes: DataFrame, ranks: DataFrame, depth: int) -> DataFrame:
    """The probed runs, of ``depth`` to ``2 * depth - 1`` lines, that occur earlier too.

    The ranks of a run's first and of its last ``depth`` lines name the interval
    of suffixes that share the whole run.
    """
    head = ranks.select(*[F.col(c).alias(f"{c}_h") for c in DOC], F.col("place").alias("start_h"),
                        F.col("line").alias("l1"), F.col("rank").alias("r1"))
    tail = head.toDF("id_t", "hash_t", "start_t", "l2", "r2")
    same = lambda side: F.col("id").eqNullSafe(F.col(f"id_{side}")) & (F.col("hash") == F.col(f"hash_{side}"))
    named = (probes.join(head, same("h") & (F.col("start") == F.col("start_h")))
             .join(tail, same("t") & (F.col("start") + F.col("length") - depth == F.col("start_t")))
             .select(*DOC, "start", "length", "l1", "r1", "l2", "r2"))
    interval = ["length", "l1", "r1", "l2", "r2"]
    first = named.groupBy(*interval).agg(F.min(F.struct(*DOC, "start")).alias("first"), F.count("*").alias("n"))
    copies = named.join(first.filter("n > 1"), interval)
    return copies.filter(~F.struct(*DOC, "start").eqNullSafe(F.col("first"))).select(*DOC, "start", "length")
