"""Fundamentals: the pivoted quarterly fact, snapshots, point-in-time history
and cutoff lookups over long statement rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.cells import to_double
from quantbeam.operators.asof import asof_join
from quantbeam.operators.dedup import latest_by

# Headline measures of the fundamentals fact and the statement metrics they take.
MEASURES = {
    "revenue": ("TotalRevenue",),
    "net_income": ("NetIncome",),
    "total_assets": ("TotalAssets",),
    "total_liabilities": ("TotalLiabilitiesNetMinorityInterest",),
    "eps": ("BasicEPS", "DilutedEPS"),
    "book_value_per_share": ("BookValuePerShare",),
}

FREQUENCIES = ("annual", "quarterly")


def fundamentals_pivot(long: DataFrame) -> DataFrame:
    """fact_quarterly_fundamentals: one row per (ticker, fiscal_date).

    Each measure is the greatest numeric value of its metric over every row
    of that ticker and period, whatever report, frequency or file (annual and
    quarterly figures merge).  One grouped aggregate with conditional maxima,
    partially aggregated before the shuffle.
    """
    return (long.where(F.col("period_date").isNotNull())
            .groupBy("ticker", F.col("period_date").alias("fiscal_date"))
            .agg(*headline_figures())
            .withColumn("period_date", F.col("fiscal_date")))


def headline_figures() -> list[Column]:
    """Aggregates over long statement rows: report type, frequency and every headline measure."""
    value = to_double(F.col("value"))
    return [F.max("report_type").alias("report_type"), F.max("freq").alias("freq"),
            *[F.max(F.when(F.col("metric").isin(*metrics), value)).alias(name) for name, metrics in MEASURES.items()]]


def fundamental_snapshot(fact: DataFrame) -> DataFrame:
    """Latest-period headline figures per ticker; gaps are not filled."""
    return (latest_by(fact, ["ticker"], [F.col("period_date").desc()])
            .select("ticker", "fiscal_date", F.col("period_date").alias("latest_report_date"),
                    "revenue", "net_income", F.col("total_assets").alias("assets"),
                    F.col("total_liabilities").alias("liabilities")))


HISTORY_COLUMNS = ("fiscal_date", "report_type", "freq", "revenue", "net_income",
                   "total_assets", "total_liabilities")


def fundamental_history(prices: DataFrame, fact: DataFrame) -> DataFrame:
    """Every daily price row with its ticker's latest statement dated on or
    before the price date (a left as-of join; the row count is kept)."""
    left = prices.select("ticker", F.col("date").alias("price_date"))
    right = fact.select("ticker", "period_date", *HISTORY_COLUMNS)
    return asof_join(left, right, by="ticker", left_on="price_date", right_on="period_date",
                     right_cols=list(HISTORY_COLUMNS))


def fundamentals_cutoff(long: DataFrame, ticker: str, freq: str = "quarterly",
                        cutoff: str | None = None) -> DataFrame:
    """Statement rows of one ticker and frequency with period on or before ``cutoff``.

    Raises ValueError for a frequency other than annual or quarterly, a
    cutoff that is not a yyyy-MM-dd date, or a ticker with no statement rows.
    """
    if freq not in FREQUENCIES:
        raise ValueError(f"freq must be one of {FREQUENCIES}, got {freq!r}")
    cut = None
    if cutoff is not None:
        if not isinstance(cutoff, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", cutoff):
            raise ValueError(f"cutoff must be a yyyy-MM-dd date, got {cutoff!r}")
        try:
            cut = dt.date.fromisoformat(cutoff)
        except ValueError as e:
            raise ValueError(f"cutoff must be a valid date, got {cutoff!r}") from e
    mine = long.where(F.col("ticker") == F.lit(ticker))
    if mine.isEmpty():
        raise ValueError(f"unknown ticker {ticker!r}: no statement rows")
    out = mine.where(F.col("freq") == F.lit(freq))
    if cut is not None:
        out = out.where(F.col("period_date") <= F.lit(cut))
    return out.select("ticker", "report_type", "metric", "period_date", "value", "freq", "source_file_path")


def _sql():
    from quantbeam.functions import sqltext as s
    from quantbeam.sources.statements import STATEMENT_CTES
    aggs = ",\n         ".join(
        "max(CASE WHEN metric IN ({}) THEN {} END) AS {}".format(
            ", ".join(f"'{m}'" for m in metrics), s.as_double("value"), name)
        for name, metrics in MEASURES.items())
    pivot = f"""
fundamentals_pivot AS (
  SELECT ticker, period_date AS fiscal_date, max(report_type) AS report_type, max(freq) AS freq,
         {aggs},
         period_date
  FROM statement_long WHERE period_date IS NOT NULL
  GROUP BY ticker, period_date
)"""
    snapshot = """
fundamental_snapshot AS (
  SELECT ticker, fiscal_date, period_date AS latest_report_date, revenue, net_income,
         total_assets AS assets, total_liabilities AS liabilities
  FROM fundamentals_pivot
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_date DESC) = 1
)"""
    return [*STATEMENT_CTES, pivot], [*STATEMENT_CTES, pivot, snapshot]


# Reference SQL as CTEs: the pivoted fact, and the fact plus the latest snapshot.
FUNDAMENTALS_CTES, SNAPSHOT_CTES = _sql()

# Reference SQL for the point-in-time history, as an ASOF join.
HISTORY_CTE = """
fundamental_history AS (
  SELECT p.ticker, p.date AS price_date, f.fiscal_date, f.report_type, f.freq, f.revenue, f.net_income,
         f.total_assets, f.total_liabilities
  FROM daily_returns p ASOF LEFT JOIN fundamentals_pivot f
    ON p.ticker = f.ticker AND p.date >= f.period_date
)"""
