"""Event study: how prices move around earnings calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.functions.numeric import safe_ratio
from quantbeam.operators.returns import ticker_window
from quantbeam.operators.sentiment import sentiment_bucket


def earnings_event_study(sentiment: DataFrame, fact: DataFrame, before: int = 5, after: int = 20, wait: int = 7) -> DataFrame:
    """Mean return above the market on each price row around the scored calls, per sentiment bucket.

    Day 0 is the ticker's first price row on the call's date or up to ``wait`` days
    later; other days count the ticker's rows from there.  The market is the mean return of
    all tickers on a date.  Only calls, not prices, are multiplied by the days.
    """
    market = fact.groupBy("date").agg(F.avg("daily_return").alias("market"))
    rows = (fact.select("ticker", "date", "daily_return", F.row_number().over(ticker_window()).alias("row")).join(market, "date")
            .select("ticker", "date", "row", (F.col("daily_return") - F.col("market")).alias("abnormal")))
    calls = sentiment.where("sentiment_polarity IS NOT NULL").select(
        "ticker", "event_date", sentiment_bucket(F.col("sentiment_polarity")).alias("sentiment_bucket"),
        F.explode(F.sequence("event_date", F.date_add("event_date", wait))).alias("date"))
    placed = calls.join(rows.select("ticker", "date", "row"), ["ticker", "date"]).groupBy(
        "ticker", "event_date", "sentiment_bucket").agg(F.min("row").alias("start"))
    days = placed.select("ticker", "sentiment_bucket", "start", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("event_day"))
    moves = days.withColumn("row", F.col("start") + F.col("event_day")).join(
        rows.where("abnormal IS NOT NULL").select("ticker", "row", "abnormal"), ["ticker", "row"])
    stats = moves.groupBy("sentiment_bucket", "event_day").agg(
        F.count("*").alias("n_calls"), F.avg("abnormal").alias("mean_abnormal_return"), F.stddev_samp("abnormal").alias("deviation"))
    error = F.col("deviation") / F.sqrt("n_calls")
    upto = Window.partitionBy("sentiment_bucket").orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    return stats.select("sentiment_bucket", "event_day", "n_calls", "mean_abnormal_return",
                        safe_ratio(F.col("mean_abnormal_return"), error).alias("t_stat"),
                        F.sum("mean_abnormal_return").over(upto).alias("cumulative_abnormal_return"))
