"""Serving queries over the published tables: range slices, lookups and rankings.

Filters are applied after the window-based tables are built, so window
values are those of each ticker's whole history; Catalyst still pushes a
ticker filter below the per-ticker windows, which keeps one-ticker queries
cheap.  Sorting happens only here, in the serving layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.operators.dedup import latest_by

DateLike = dt.date | str


def _d(value: DateLike):
    return F.lit(value).cast("date")


def _between(col: str, start: DateLike, end: DateLike):
    return F.col(col).between(_d(start), _d(end))


def summary_range(summary: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    return summary.where(_between("trade_date", start, end)).orderBy("trade_date")


def market_overview(summary: DataFrame, date: DateLike | None = None) -> DataFrame:
    """The summary of one date, by default the latest one."""
    if date is None:
        return summary.orderBy(F.desc("trade_date")).limit(1)
    return summary.where(F.col("trade_date") == _d(date))


def ticker_price_range(fact: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    return (fact.where((F.col("ticker") == ticker) & _between("date", start, end))
            .select("ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
                    "daily_return", "next_1d_return", "next_5d_return")
            .orderBy("date"))


def _ticker_slice(table: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    return table.where((F.col("ticker") == ticker) & _between("date", start, end)).orderBy("date")


def ticker_volatility(vol: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    return _ticker_slice(vol, ticker, start, end)


def ticker_ar1(ar1: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    return _ticker_slice(ar1, ticker, start, end)


def ticker_momentum(mom: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    return _ticker_slice(mom, ticker, start, end)


def price_lookup(prices: DataFrame, ticker: str, date: DateLike) -> DataFrame:
    """One cleaned bar; none on a day without a row.  Raises ValueError for a
    ticker that has no row on any date."""
    mine = prices.where(F.col("ticker") == ticker)
    if mine.isEmpty():
        raise ValueError(f"unknown ticker {ticker!r}")
    return (mine.where(F.col("date") == _d(date))
            .select("date", "ticker", "open", "high", "low", "close", "adj_close", "volume"))


def latest_quote(fact: DataFrame, start: DateLike, end: DateLike, ticker: str | None = None) -> DataFrame:
    """Each ticker's latest bar within a range: close, volume and daily return
    (computed over the whole history, so the first day in range still has
    its return)."""
    rows = fact.where(_between("date", start, end))
    if ticker is not None:
        rows = rows.where(F.col("ticker") == ticker)
    return (latest_by(rows, ["ticker"], [F.col("date").desc()])
            .select("ticker", "date", "close", "volume", "daily_return"))


def ticker_snapshot(snapshot: DataFrame, ticker: str) -> DataFrame:
    return (snapshot.where(F.col("ticker") == ticker)
            .orderBy(F.col("latest_report_date").desc()).limit(10))


def ticker_history_asof(history: DataFrame, ticker: str, cutoff: DateLike) -> DataFrame:
    return (history.where((F.col("ticker") == ticker) & (F.col("price_date") <= _d(cutoff))
                          & F.col("fiscal_date").isNotNull())
            .orderBy(F.col("price_date").desc(), F.col("fiscal_date").desc()))


def ticker_quarterly(fact: DataFrame, ticker: str, start_year: int = 2018) -> DataFrame:
    return (fact.where((F.col("ticker") == ticker) & (F.year("fiscal_date") >= start_year))
            .select("ticker", "fiscal_date", "report_type", "freq", "revenue", "net_income",
                    "total_assets", "total_liabilities", "eps")
            .orderBy(F.col("fiscal_date").desc()))


def sentiment_price_view(events: DataFrame, ticker: str | None = None) -> DataFrame:
    rows = events if ticker is None else events.where(F.col("ticker") == ticker)
    return (rows.select("ticker", F.col("event_date").alias("transcript_date"),
                        F.col("sentiment_polarity").alias("sentiment_score"),
                        "close_on_event", "next_1d_return", "next_5d_return")
            .orderBy(F.col("transcript_date").desc(), F.col("ticker")))


def sentiment_buckets_sorted(buckets: DataFrame) -> DataFrame:
    return buckets.orderBy("sentiment_bucket")


def sector_ranking(rotation: DataFrame, year: int | None = None, quarter: int | None = None) -> DataFrame:
    rows = rotation
    if year is not None and quarter is not None:
        rows = rows.where((F.col("year") == year) & (F.col("quarter") == quarter))
    return rows.orderBy("year", "quarter", "momentum_rank", F.col("sector").asc_nulls_first())


def latest_quarter_ranking(rotation: DataFrame) -> DataFrame:
    """Rotation rows of the newest (year, quarter), by rank.  The rotation has
    one row per sector and quarter, so ranking its quarters in one window is cheap
    and spares a second pass over the prices."""
    age = F.rank().over(Window.orderBy(F.desc("year"), F.desc("quarter")))
    return (rotation.withColumn("__age", age).where("__age = 1")
            .select(*rotation.columns)
            .orderBy("momentum_rank", F.col("sector").asc_nulls_first()))


def current_tickers(dim: DataFrame, sector: str | None = None) -> DataFrame:
    rows = dim.where(F.col("is_current"))
    if sector is not None:
        rows = rows.where(F.col("sector") == sector)
    return rows.orderBy("ticker")


def transcript_catalog(kept_index: DataFrame, ticker: str | None = None, year: int | None = None) -> DataFrame:
    rows = kept_index
    if ticker is not None:
        rows = rows.where(F.col("ticker") == ticker)
    if year is not None:
        rows = rows.where(F.year("event_date") == year)
    return rows.select("ticker", "event_date", "pdf_path").orderBy("ticker", "event_date")


def transcript_fetch(docs: DataFrame, ticker: str, date: DateLike) -> DataFrame:
    """Bytes of one transcript: the latest landing of
    ``transcripts/<ticker>_<yyyy-MM-dd>.pdf``.  Raises FileNotFoundError when
    there is none."""
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    path = f"transcripts/{ticker}_{day.isoformat()}.pdf"
    rows = docs.where(F.col("file_path") == path)
    if rows.isEmpty():
        raise FileNotFoundError(path)
    return (latest_by(rows, ["file_path"], [F.col("landed_at").desc(), F.col("file_id").desc()])
            .select(F.lit(ticker).alias("ticker"), F.lit(day).alias("event_date"), "content"))
