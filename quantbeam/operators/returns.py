"""The daily price fact: bars with previous close and forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.functions.numeric import relative_change


def ticker_window():
    """Rows of one ticker in date order; offsets and frames count rows."""
    return Window.partitionBy("ticker").orderBy("date")


# Rows by ticker that one task orders, and the least that is worth a task of its own.
TASK_ROWS, LEAST_ROWS = 250_000, 10_000


def dealt_by_ticker(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, about ``size`` of them, in partitions by ticker, or by other ``keys``, for the windows that follow.

    Their number grows with the rows, so the memory of a task does not.  Left to itself,
    adaptive execution merges partitions by their compressed size, which says little
    about the rows that a task then has to sort.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(-(-size // TASK_ROWS), min(cores, -(-size // LEAST_ROWS)), 1), *(keys or ("ticker",)))


def daily_returns(prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """fact_daily_price: each cleaned bar with prev_close, daily_return,
    next_1d_return and next_5d_return, all from close (never adj_close).

    One shuffle by ticker; the three offsets share one sort.  A NULL operand
    or a zero denominator gives NULL.  ``keep`` names further columns to carry along.
    """
    w = ticker_window()
    close = F.col("close")
    prev = F.lag(close, 1).over(w)
    c1 = F.lead(close, 1).over(w)
    c5 = F.lead(close, 5).over(w)
    return prices.select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
        prev.alias("prev_close"),
        relative_change(close, prev).alias("daily_return"),
        relative_change(c1, close).alias("next_1d_return"),
        relative_change(c5, close).alias("next_5d_return"),
        *keep,
    )


# Reference SQL: the daily price fact over price_clean.
DAILY_RETURNS_CTE = """
daily_returns AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume,
         lag(close) OVER w AS prev_close,
         CASE WHEN lag(close) OVER w <> 0
              THEN CAST(close - lag(close) OVER w AS DOUBLE) / CAST(lag(close) OVER w AS DOUBLE) END AS daily_return,
         CASE WHEN close <> 0
              THEN CAST(lead(close, 1) OVER w - close AS DOUBLE) / CAST(close AS DOUBLE) END AS next_1d_return,
         CASE WHEN close <> 0
              THEN CAST(lead(close, 5) OVER w - close AS DOUBLE) / CAST(close AS DOUBLE) END AS next_5d_return
  FROM price_clean
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)"""


def _fact_ctes() -> list[str]:
    from quantbeam.operators.dedup import PRICE_CLEAN_CTE
    from quantbeam.sources.prices import PRICE_RAW_CTES
    return [*PRICE_RAW_CTES, PRICE_CLEAN_CTE, DAILY_RETURNS_CTE]


# The landing-to-fact chain as common table expressions: price_raw, price_clean, daily_returns.
PRICE_FACT_CTES = _fact_ctes()
