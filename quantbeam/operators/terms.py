"""Words and phrases of earnings calls over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.text import SPACE, TOKEN

# Characters that end a phrase: neither part of a token nor white space.
BREAK = r"[^\p{L}'" + SPACE[1:] + "+"


def terms(text: Column) -> Column:
    """The different words and two-word phrases of a text, lower-cased.

    The words of a phrase have only white space between them.
    """
    parts = F.transform(F.split(text, BREAK), lambda part: F.transform(
        F.regexp_extract_all(part, F.lit(TOKEN), F.lit(0)), lambda word: F.lower(word)))
    pairs = lambda words: F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                     F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.flatten(F.transform(parts, lambda words: F.concat(words, pairs(words)))))


def transcript_term_trends(texts: DataFrame) -> DataFrame:
    """Share of the calls of a quarter that use a term, and its change from the quarter before.

    A term of the quarter before that is not used any more shows once with 0.  A quarter
    without calls gives no rows and no earlier share.  Counts are aggregated before
    they are set against the next quarter.
    """
    calls = texts.where("text IS NOT NULL").select((F.year("date") * 4 + F.quarter("date") - 1).alias("q"), "text")
    used = calls.select("q", F.explode(terms(F.col("text"))).alias("term")).groupBy("term", "q").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    both = F.array(F.struct(F.col("q"), F.col("n").alias("calls"), none.alias("before")),
                   F.struct((F.col("q") + 1).alias("q"), none.alias("calls"), F.col("n").alias("before")))
    counts = used.select("term", F.inline(both)).groupBy("term", "q").agg(F.sum("calls").alias("calls"), F.sum("before").alias("before"))
    # One row per quarter.
    totals = calls.groupBy("q").agg(F.count("*").alias("total"))
    earlier = totals.select((F.col("q") + 1).alias("q"), F.col("total").alias("total_before"))
    quarters = totals.join(earlier, "q", "left")
    share, prev = F.col("calls") / F.col("total"), F.col("before") / F.col("total_before")
    return counts.join(F.broadcast(quarters), "q").select(
        "term", F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter"), "calls",
        share.alias("share"), prev.alias("prev_share"), (share - prev).alias("change"))
