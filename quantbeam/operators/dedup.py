"""Keep-the-latest deduplication of append-only raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (a total order with tiebreak).

    Planned as a shuffle on the keys with a per-group limit of one row, which
    Spark also applies before the shuffle, so repeated deliveries of a key in
    one partition do not cross the network.  NULL keys form groups of their
    own.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def price_dedup_latest(raw: DataFrame) -> DataFrame:
    """Cleaned prices: the latest raw row per (ticker, date).

    Latest is the greatest received_at, then the greatest line_id (the later
    line).  Every column comes from that single row, so a later blank bar
    replaces an earlier full one.  Idempotent.
    """
    cols = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "received_at"]
    order_cols = [F.col("received_at").desc()]
    if "line_id" in raw.columns:
        order_cols.append(F.col("line_id").desc())
    return latest_by(raw, ["ticker", "date"], order_cols).select(*cols)


def statement_index_dedup(index: DataFrame) -> DataFrame:
    """Latest statement landing per (ticker, report_type, freq, fiscal_date)."""
    return latest_by(index, ["ticker", "report_type", "freq", "fiscal_date"],
                     [F.col("received_at").desc(), F.col("file_id").desc()])


def transcript_index_dedup(index: DataFrame) -> DataFrame:
    """Latest transcript landing per (ticker, event_date)."""
    return latest_by(index, ["ticker", "event_date"],
                     [F.col("received_at").desc(), F.col("file_id").desc()])


# Reference SQL: cleaned prices, the latest raw row per (ticker, date).
PRICE_CLEAN_CTE = """
price_clean AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, received_at FROM price_raw
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, line_id DESC) = 1
)"""
