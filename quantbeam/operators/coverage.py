"""Coverage figures of the cleaned datasets, and gaps in the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silver_coverage(prices: DataFrame, long: DataFrame, sentiment: DataFrame) -> DataFrame:
    """One row per figure: price rows, tickers and days; fundamentals rows per
    ticker; total and scored transcripts.  Each figure is one aggregate."""
    none = F.lit(None).cast("string")
    price = prices.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("ticker").alias("t"),
                       F.count_distinct("date").alias("d"))
    price_rows = price.select(F.inline(F.array(
        F.struct(F.lit("price_rows").alias("metric"), none.alias("ticker"), F.col("r").alias("value")),
        F.struct(F.lit("price_tickers").alias("metric"), none.alias("ticker"), F.col("t").alias("value")),
        F.struct(F.lit("price_days").alias("metric"), none.alias("ticker"), F.col("d").alias("value")))))
    fundamentals = long.groupBy("ticker").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("fundamental_rows").alias("metric"), "ticker", "value")
    scored = sentiment.agg(F.count(F.lit(1)).alias("n"), F.count("sentiment_polarity").alias("s"))
    transcripts = scored.select(F.inline(F.array(
        F.struct(F.lit("transcripts_total").alias("metric"), none.alias("ticker"), F.col("n").alias("value")),
        F.struct(F.lit("transcripts_scored").alias("metric"), none.alias("ticker"), F.col("s").alias("value")))))
    return (price_rows.unionByName(fundamentals).unionByName(transcripts)
            .select("metric", "ticker", F.col("value").cast("bigint").alias("value")))


def missing_price_ranges(prices: DataFrame) -> DataFrame:
    """Stretches of market days on which a ticker has no close, between two priced days.

    A market day is a weekday on which some ticker has a close.  Each range has
    its first and last market day, the number of market days, and how many of
    them have a row with a blank close.  The market days are bounded by the
    calendar, so they are numbered in one place and sent to every task; the price
    rows are shuffled by ticker once.
    """
    weekdays = prices.where(F.weekday("date") < 5)
    in_order = Window.orderBy("date")
    market_days = weekdays.where("close IS NOT NULL").select("date").distinct().select(
        "date", F.row_number().over(in_order).alias("day"),
        F.lag("date").over(in_order).alias("day_before"), F.lead("date").over(in_order).alias("day_after"))
    of_ticker = Window.partitionBy("ticker").orderBy("date")
    rows = weekdays.select("ticker", "date", "close").join(F.broadcast(market_days), "date")
    priced = rows.withColumn("blanks", F.count_if(F.col("close").isNull()).over(of_ticker)).where("close IS NOT NULL")
    following = lambda c: F.lead(c).over(of_ticker)
    return (priced.select("ticker", F.col("day_after").alias("gap_start"), following("day_before").alias("gap_end"),
                          (following("day") - F.col("day") - 1).cast("bigint").alias("missing_days"),
                          (following("blanks") - F.col("blanks")).alias("blank_days"))
            .where("missing_days > 0"))


# Reference SQL over price_clean, statement_long and transcript_sentiment.
SILVER_COVERAGE_CTE = """
silver_coverage AS (
  SELECT 'price_rows' AS metric, CAST(NULL AS VARCHAR) AS ticker, CAST(count(*) AS BIGINT) AS value FROM price_clean
  UNION ALL SELECT 'price_tickers', NULL, count(DISTINCT ticker) FROM price_clean
  UNION ALL SELECT 'price_days', NULL, count(DISTINCT date) FROM price_clean
  UNION ALL SELECT 'fundamental_rows', ticker, count(*) FROM statement_long GROUP BY ticker
  UNION ALL SELECT 'transcripts_total', NULL, count(*) FROM transcript_sentiment
  UNION ALL SELECT 'transcripts_scored', NULL, count(sentiment_polarity) FROM transcript_sentiment
)"""
