"""Ticker lists: the raw list, the cleaned universe, transcript selection by
universe, and the wide-to-long reshaping of a price matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.text import strip_space

LETTERS_ONLY = r"^\p{L}+$"
PRICE_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close",
                "Volume": "volume"}


def ticker_list(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL raw ticker values, uncleaned, ascending by code point."""
    return raw.where(F.col("tickers").isNotNull()).select("tickers").distinct().orderBy("tickers")


def ticker_universe_clean(raw: DataFrame) -> DataFrame:
    """Cleaned symbols: white space stripped, upper-cased, letters only, distinct, sorted."""
    sym = F.upper(strip_space(F.col("tickers")))
    return (raw.select(sym.alias("ticker")).where(F.col("ticker").rlike(LETTERS_ONLY))
            .distinct().orderBy("ticker"))


def transcripts_in_universe(calls: DataFrame, universe: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Vendor transcripts (symbol, date text, content) of tickers in the
    cleaned universe that are not stored yet.

    A semi-join keeps universe symbols and an anti-join drops (ticker, date)
    pairs already in ``done``; repeats are kept.  Both are equi-joins, so
    Spark chooses broadcast or shuffled joins by measured size.
    """
    rows = calls.select(F.col("symbol").alias("ticker"),
                        F.to_date(F.substring("date", 1, 10)).alias("date"), "content")
    rows = rows.join(universe.select("ticker"), "ticker", "left_semi")
    if done is not None:
        rows = rows.join(done.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return rows


def price_wide_to_long(wide: DataFrame) -> DataFrame:
    """Stack a date-by-(ticker, field) matrix into one row per date and ticker.

    A row of ``wide`` holds a ``Date`` and in ``cells`` the matrix cells of some
    tickers: structs of Ticker, Open, High, Low, Close, Adj Close and Volume.  A
    date may be split over several rows, so any number of tickers fits.  Each
    row is stacked where it lies; cells whose six values are all NULL are
    dropped, as they stand for a ticker absent that day.
    """
    cells = wide.select(F.col("Date").alias("date"), F.explode("cells").alias("cell"))
    out = cells.select("date", F.col("cell.Ticker").alias("ticker"),
                       *[F.col("cell")[k].alias(v) for k, v in PRICE_FIELDS.items()])
    return out.where(F.coalesce(*[F.col(v).cast("double") for v in PRICE_FIELDS.values()]).isNotNull())


TICKER_LIST_SQL = "SELECT DISTINCT tickers FROM ticker_list_rows WHERE tickers IS NOT NULL ORDER BY tickers"


def _universe_sql():
    from quantbeam.functions.text import SPACE_RE2
    return f"""
SELECT DISTINCT upper(regexp_replace(tickers, '^{SPACE_RE2}+|{SPACE_RE2}+$', '', 'g')) AS ticker
FROM ticker_list_rows
WHERE regexp_full_match(upper(regexp_replace(tickers, '^{SPACE_RE2}+|{SPACE_RE2}+$', '', 'g')), '\\p{{L}}+')
ORDER BY ticker"""


# Reference SQL: the cleaned ticker universe.
TICKER_UNIVERSE_CLEAN_SQL = _universe_sql()
