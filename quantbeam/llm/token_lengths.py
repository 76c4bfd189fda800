"""Exact token counts for every context limit, from one length histogram.

Documents are encoded once and counted by length.  Suffix sums over the lengths
then answer how many documents and tokens exceed a limit, how many tokens remain
if documents are cut there, and any quantile, without reading a text again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space this long is encoded apart: the look-ahead in the split pattern needs memory for every character of it.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _n_tokens(text: str, encoding: tiktoken.Encoding, gaps: tiktoken.Encoding) -> int:
    """Tokens of a text; ``gaps`` has the same ranks and takes white space as one piece.

    The last character of a gap belongs to the word after it, as in the split pattern.
    """
    total = start = 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[start:gap.start()])) + len(gaps.encode_ordinary(text[gap.start():end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_count(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Number of tokens of a text; 0 for a null text.

    ``rank_file`` lists base64 tokens and their ranks.  The vocabulary, which is
    fixed and does not grow with the data, is read once and sent to the tasks.
    """
    with open(rank_file, "rb") as lines:
        vocabulary = spark.sparkContext.broadcast(lines.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = _ranks(vocabulary.value)
        encoding, gaps = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                          for pattern in (SPLIT_PATTERN, r"\s+"))
        for batch in batches:
            yield pd.Series([_n_tokens(t, encoding, gaps) if t else 0 for t in batch], dtype="int64")
    return count(text)


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """One row per document length, with suffix sums.

    * ``length``, ``n_docs``: documents of exactly this many tokens;
    * ``docs_from``, ``tokens_from``: documents of this length or longer, and their tokens;
    * ``tokens_cut``: tokens of the whole corpus if every document is cut to this length;
    * ``share_upto``: share of documents that fit.

    Repeated rows count each time.  An empty table has no lengths.
    """
    counts = docs.select(length.alias("length")).groupBy("length").agg(F.count("*").alias("n_docs"))
    # One row per distinct length: as many as the longest document has tokens at most.
    upto = Window.orderBy("length")
    longer = Window.orderBy(F.desc("length"))
    tokens = F.col("length") * F.col("n_docs")
    sums = counts.select(
        "length", "n_docs", F.sum("n_docs").over(longer).alias("docs_from"), F.sum(tokens).over(longer).alias("tokens_from"),
        F.sum("n_docs").over(upto).alias("docs_upto"), F.sum(tokens).over(upto).alias("tokens_upto"))
    beyond = F.col("docs_from") - F.col("n_docs")
    return sums.select("length", "n_docs", "docs_from", "tokens_from",
                       (F.col("tokens_upto") + beyond * F.col("length")).alias("tokens_cut"),
                       (F.col("docs_upto") / (F.col("docs_upto") + beyond)).alias("share_upto"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, docs_over, tokens_cut) for any limits, whether or not a document has that length."""
    first = lambda column, n: F.coalesce(F.max(F.when(F.col("length") > n, F.col(column))), F.lit(0))
    rows = [F.struct(F.lit(n).cast("long").alias("context_limit"), first("docs_from", n).alias("docs_over"),
                     (first("tokens_from", -1) - first("tokens_from", n) + first("docs_from", n) * n).alias("tokens_cut"))
            for n in limits]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed; None without documents."""
    return histogram.filter(F.col("share_upto") >= share).agg(F.min("length")).first()[0]
