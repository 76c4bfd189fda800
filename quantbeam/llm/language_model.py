"""Score documents with a bigram language model with Katz backoff.

Counts up to five are discounted by Good-Turing.  The mass that this frees goes
to unseen pairs through backoff weights, which are normalised exactly: for every
history the probabilities of all known words and of one unknown word add up to 1.

``train`` returns the model as two tables, words and pairs.  ``score_documents`` needs
no such tables: documents are put into blocks of a bounded number of tokens, and each
block asks for the totals of its own distinct words, pairs and histories, which are
added up over all blocks.  No task or driver holds the model whole, and neither tokens
nor pairs are moved as rows.  A token's probability is that of its pair and, where the
pair is unseen, that of the word times the history's backoff weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quantbeam.llm.key_totals import SENT, add_up, pack, receive, send, unpack
from quantbeam.llm.text import lower_ascii, word_list
from quantbeam.session import released_shuffles, stored

# Counts above this are taken as they are.
DISCOUNTED = 5
# Tokens of a block, unless one document has more, and of a range of keys that one task adds up.
BLOCK_TOKENS, RANGE_TOKENS = 1 << 21, 1 << 21
# What a block asks totals for.
WORDS, PAIRS, HISTORIES = range(3)


def good_turing(counts: dict[int, int], limit: int = DISCOUNTED) -> dict[int, float]:
    """Discount factors by count, from the number of types with each count.

    Katz's factors need a smooth falling row of counts.  Where a table is too
    small for that, the limit is lowered, and at last half a count is taken off.
    """
    for top in range(limit, 0, -1):
        if not all(counts.get(r) for r in range(1, top + 2)):
            continue
        common = (top + 1) * counts[top + 1] / counts[1]
        found = {r: ((r + 1) * counts[r + 1] / counts[r] / r - common) / (1 - common) if common < 1 else 0.0
                 for r in range(1, top + 1)}
        if all(0 < d < 1 for d in found.values()):
            return found
    return {r: 1 - 0.5 / r for r in range(1, limit + 1)}


def _discounted(n: Column, factors: dict[int, float]) -> Column:
    """Discounted value of a count."""
    return n * F.coalesce(*[F.when(n == r, d) for r, d in factors.items()], F.lit(1.0))


def _count_counts(table: DataFrame) -> dict[int, int]:
    small = table.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("types"))
    return {r["n"]: r["types"] for r in small.collect()}


def _shares(tokens: int, mass: float) -> tuple[float, float]:
    """Factor for the chances of known words, and the chance of an unknown one, from the discounted mass of all tokens."""
    # Without a discounted word nothing is left for unknown ones; they then get the mass of half a token.
    known = mass if mass < tokens else tokens - 0.5
    return known / mass if mass else 1.0, 1 - known / tokens if tokens else 1.0


def train(pairs: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Model tables from (history, word) rows, one per training token.

    Returns words (word, n, log_word, log_backoff), pairs (history, word,
    log_pair) and the totals ``tokens``, ``types`` and ``log_unknown``.  All
    logarithms are to base 10; ``log_backoff`` belongs to the word as a history.
    """
    counted = stored(pairs.groupBy("history", "word").agg(F.count("*").alias("n")), "pair-counts")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    word_factors, pair_factors = good_turing(_count_counts(words)), good_turing(_count_counts(counted))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types"),
                      F.coalesce(F.sum(_discounted(F.col("n"), word_factors)), F.lit(0.0)).alias("mass")).first()
    scale, unknown = _shares(total["tokens"], total["mass"])
    chance = _discounted(F.col("n"), word_factors) * scale / max(total["tokens"], 1)
    words = words.select("word", "n", chance.alias("chance"))

    held = counted.join(words.select("word", "chance"), "word").groupBy("history").agg(
        F.sum("n").alias("total"), F.sum(_discounted(F.col("n"), pair_factors)).alias("kept"), F.sum("chance").alias("lower"))
    # A history without discounted pairs gives up half a count, so that every word stays possible.
    kept = F.when(F.col("kept") < F.col("total"), F.col("kept")).otherwise(F.col("total") - 0.5)
    held = stored(held.select("history", (kept / F.col("kept") / F.col("total")).alias("share"), F.log10(
        (1 - kept / F.col("total")) / (1 - F.col("lower"))).alias("log_backoff")), "histories")
    pair_table = counted.join(held, "history").select(
        "history", "word", F.log10(_discounted(F.col("n"), pair_factors) * F.col("share")).alias("log_pair"))
    word_table = words.join(held.select(F.col("history").alias("word"), "log_backoff"), "word", "full").select(
        "word", F.coalesce("n", F.lit(0)).alias("n"), F.log10("chance").alias("log_word"), "log_backoff")
    totals = {"tokens": total["tokens"], "types": total["types"], "log_unknown": F.log10(F.lit(unknown))}
    return stored(word_table, "model-words"), stored(pair_table, "model-pairs"), totals


def _blocks(batches: Iterator[pa.RecordBatch], end: int, limit: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather documents (id, held_out, hashed words) into blocks of about ``limit`` tokens.

    A block holds its distinct words, the most frequent first, and every token's place
    among them.  Each document ends with the end token.
    """
    number, gathered, size = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        docs = pa.Table.from_batches(gathered).combine_chunks()
        hashes = pa.concat_arrays([c.flatten() for c in docs["words"].chunks]).to_numpy().view(np.uint64)
        lengths = np.array(docs["words"].combine_chunks().value_lengths(), np.int64) + 1
        tokens = np.full(lengths.sum(), end, np.uint64)
        is_word = np.ones(len(tokens), bool)
        is_word[np.cumsum(lengths) - 1] = False
        tokens[is_word] = hashes
        words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words), dtype=np.uint32)
        whole = lambda name: pa.array([docs[name].to_pylist()], schema.field(name).type)
        return pa.record_batch([
            pa.array([number], pa.int64()), whole("id"), whole("held_out"), pa.array([lengths], pa.list_(pa.int64())),
            pa.array([len(words)], pa.int64()), pa.array([pack(words[order])], pa.binary()), pa.array([pack(rank[place])], pa.binary())], schema=schema)

    for batch in batches:
        ends = np.cumsum(np.array(batch["words"].value_lengths(), np.int64) + 1)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + limit - size, "right")), start + (not gathered))
            if stop > start:
                gathered.append(batch.slice(start, stop - start))
                size += ends[stop - 1] - before
            start = stop
            if start < len(ends):
                yield block()
                number, gathered, size = number + 1, [], 0
    if gathered:
        yield block()


class _Block:
    """A block's words, distinct pairs and the training counts of both."""

    def __init__(self, row: dict):
        self.number, self.lengths = row["block"], np.array(row["lengths"])
        self.words = unpack(row["words"], row["n_words"], "u8")
        self.tokens = unpack(row["tokens"], int(self.lengths.sum()), "u4")
        # The end of the text before stands for the start, since nothing else follows an end.
        codes = np.roll(self.tokens, 1).astype(np.int64) * len(self.words) + self.tokens
        codes, self.pair_of = np.unique(codes, return_inverse=True)
        self.history, self.word = np.divmod(codes, len(self.words))
        self.pairs = self.words[self.history] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        self.trains = np.repeat(~np.array(row["held_out"], bool), self.lengths)

    def counts(self, parts: int) -> Iterator[tuple]:
        for kind, keys, place in ((WORDS, self.words, self.tokens), (PAIRS, self.pairs, self.pair_of)):
            yield from send(self.number, kind, keys, np.bincount(place, self.trains, len(keys)).astype(np.int64), parts)

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _sent(rows: Iterator[tuple]) -> pa.Table:
    names = [field.split()[0] for field in SENT.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _value(factors: dict[int, float]) -> Callable[[np.ndarray], np.ndarray]:
    """Discounted value of an array of counts."""
    table = np.array([factors.get(r, 1.0) for r in range(DISCOUNTED + 2)])
    return lambda n: n * table[np.minimum(n, DISCOUNTED + 1)]


def score_documents(docs: DataFrame, held_out: Column, *, id_column: str = "doc_id", text_column: str = "text",
                    block_tokens: int = BLOCK_TOKENS, range_tokens: int = RANGE_TOKENS) -> DataFrame:
    """Score every document with a model of those that are not held out.

    Tokens are the words, with A-Z lower-cased, and one end token; a null text
    counts as empty and has the end token alone.  Returns per row the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``, both
    log10 probabilities of the text.  Words and pairs are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    hashed = F.transform(word_list(lower_ascii(F.col(text_column))), lambda w: F.xxhash64(w))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), hashed.alias("words"))
    # A word holds no line feed, so this cannot be one.
    end = spark.range(1).select(F.xxhash64(F.lit("\n"))).first()[0] % 2**64
    id_type = rows.schema["id"].dataType
    layout = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("id", T.ArrayType(id_type)), T.StructField("held_out", T.ArrayType(T.BooleanType())),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("n_words", T.LongType()),
        T.StructField("words", T.BinaryType()), T.StructField("tokens", T.BinaryType())])
    arrow = to_arrow_schema(layout)
    blocks = stored(rows.mapInArrow(lambda batches: _blocks(batches, end, block_tokens, arrow), layout), "token-blocks")
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = size // range_tokens + 1

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _sent(_Block(batch.slice(i, 1).to_pylist()[0]).counts(parts)).to_batches()

    with released_shuffles(spark):
        counted = stored(add_up(blocks.drop("id").mapInArrow(counts, SENT), "i8"), "count-totals")
    types = {(r["kind"], r["pos"]): r["n"] for r in counted.select("kind", F.posexplode("types")).groupBy("kind", "pos").agg(
        F.sum("col").alias("n")).collect()}
    word_factors, pair_factors = (good_turing({n: types.get((kind, n), 0) for n in range(1, DISCOUNTED + 2)}) for kind in (WORDS, PAIRS))
    total = blocks.select(F.inline(F.arrays_zip("held_out", "lengths"))).agg(
        F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("lengths"))), F.lit(0))).first()[0]
    n_types = sum(types.get((WORDS, n), 0) for n in range(1, 8))
    mass = total - sum((1 - d) * n * types.get((WORDS, n), 0) for n, d in word_factors.items())
    scale, unknown = _shares(total, mass)
    word_value, pair_value = _value(word_factors), _value(pair_factors)

    def histories(block: pa.Table, back: pa.Table) -> pa.Table:
        """Discounted counts and word chances, summed by history over the pairs that this block answers for."""
        b = _Block(block.to_pylist()[0])
        n = receive(back, PAIRS, b.pairs, "i8") * receive(back, PAIRS, b.pairs, "u1", "first")
        chance = word_value(receive(back, WORDS, b.words, "i8")) * scale / max(total, 1)
        sums = [np.bincount(b.history, values, len(b.words)) for values in (pair_value(n), chance[b.word] * (n > 0))]
        return _sent(send(b.number, HISTORIES, b.words, np.stack(sums, axis=1), parts))

    def scores(block: pa.Table, back: pa.Table) -> pa.Table:
        b = _Block(block.drop_columns("id").to_pylist()[0])
        n, seen = receive(back, WORDS, b.words, "i8"), receive(back, PAIRS, b.pairs, "i8")
        held, lower = receive(back, HISTORIES, b.words, "(2,)f8").T
        with np.errstate(divide="ignore", invalid="ignore"):
            # A history without discounted pairs gives up half a count, so that every word stays possible.
            kept = np.where(held < n, held, n - 0.5)
            backoff = np.where(n > 0, np.log10((1 - kept / n) / (1 - lower)), 0.0)
            chance = np.where(n > 0, np.log10(word_value(n) * scale / max(total, 1)), np.log10(unknown))
            pair = np.log10(pair_value(seen) * (kept / held / n)[b.history])
        score = np.where(seen > 0, pair, backoff[b.history] + chance[b.word])
        base = np.log10((n + 1) / (total + n_types + 1))
        return pa.table({
            "id": block["id"].combine_chunks().flatten(), "held_out": block["held_out"].combine_chunks().flatten(),
            "n_tokens": b.lengths, "n_known": b.by_document((n > 0)[b.tokens].astype(np.int64)),
            "base_score": b.by_document(base[b.tokens]), "score": b.by_document(score[b.pair_of])})

    with released_shuffles(spark):
        asked = blocks.drop("id").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(histories, SENT)
        summed = stored(add_up(asked, "(2,)f8"), "history-totals")
    result = T.StructType([T.StructField("id", id_type), T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    scored = blocks.groupBy("block").cogroup(counted.union(summed).groupBy("block")).applyInArrow(scores, result)
    return scored.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
