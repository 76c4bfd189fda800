"""Reference SQL of the serving jobs in ``quantbeam.plans.jobs``, with the same
parameters: ranges in the first half of 2023 and the least present ticker."""

from quantbeam.functions.sqltext import with_ctes
from quantbeam.operators.fundamentals import FUNDAMENTALS_CTES, HISTORY_CTE, SNAPSHOT_CTES
from quantbeam.operators.market import MARKET_SUMMARY_CTES
from quantbeam.operators.returns import PRICE_FACT_CTES
from quantbeam.operators.risk import AR1_CTES
from quantbeam.plans.jobs import (FUNDAMENTALS_CUTOFF, HISTORY_CUTOFF, KPI_END, KPI_START, QUARTERLY_START_YEAR,
                                  RANGE_END, RANGE_START)
from quantbeam.operators.dimensions import DIM_DATE_CTE, DIMENSION_CTES
from quantbeam.operators.sectors import SECTOR_CTES
from quantbeam.operators.sentiment import BUCKETS_CTE, CORRELATION_CTE, EVENTS_CTE, SENTIMENT_CTE
from quantbeam.plans.jobs import CATALOG_YEAR, RANKING_QUARTER, RANKING_YEAR
from quantbeam.sources.profiles import PROFILE_CTE
from quantbeam.sources.transcripts import TRANSCRIPT_CTES
from quantbeam.operators.coverage import SILVER_COVERAGE_CTE
from quantbeam.operators.sentiment import sentiment_cte
from quantbeam.sources.audit import AUDIT_CTE

_RANGE = f"BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'"
_LEAST_PRICED = "(SELECT min(ticker) FROM daily_returns)"

SUMMARY_RANGE_SQL = with_ctes(MARKET_SUMMARY_CTES,
                              f"SELECT * FROM market_daily_summary WHERE trade_date {_RANGE} ORDER BY trade_date")

MARKET_OVERVIEW_SQL = with_ctes(
    MARKET_SUMMARY_CTES,
    "SELECT * FROM market_daily_summary WHERE trade_date = (SELECT max(date) FROM daily_returns)")

MARKET_PERIOD_KPIS_SQL = with_ctes(MARKET_SUMMARY_CTES, f"""
SELECT arg_max_null(avg_close, trade_date) AS latest_avg_close, CAST(count(*) AS BIGINT) AS trading_days,
       CASE WHEN count(*) >= 2 AND arg_min_null(avg_close, trade_date) <> 0
            THEN (arg_max_null(avg_close, trade_date) / arg_min_null(avg_close, trade_date) - 1) * 100 END AS change_pct
FROM market_daily_summary WHERE trade_date BETWEEN DATE '{KPI_START}' AND DATE '{KPI_END}'""")

OBSERVED_TRADING_DATES_SQL = with_ctes(PRICE_FACT_CTES,
                                       f"SELECT DISTINCT date FROM price_clean WHERE date {_RANGE} ORDER BY date")

LATEST_QUOTE_SQL = with_ctes(PRICE_FACT_CTES, f"""
SELECT ticker, date, close, volume, daily_return FROM daily_returns WHERE date {_RANGE}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1""")

PRICE_LOOKUP_SQL = with_ctes(PRICE_FACT_CTES, """
SELECT date, ticker, open, high, low, close, adj_close, volume FROM price_clean
WHERE ticker = (SELECT min(ticker) FROM price_clean)
  AND date = (SELECT max(date) FROM price_clean WHERE ticker = (SELECT min(ticker) FROM price_clean))""")

TICKER_PRICE_RANGE_SQL = with_ctes(PRICE_FACT_CTES, f"""
SELECT ticker, date, open, high, low, close, adj_close, volume, daily_return, next_1d_return, next_5d_return
FROM daily_returns WHERE ticker = {_LEAST_PRICED} AND date {_RANGE} ORDER BY date""")


# Rows of the volatility and momentum tables, for row counts only.
SIGNAL_ROWS_CTE = """
signal_frames AS (
  SELECT count(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS returns,
         lag(close, 5) OVER t + lag(close, 20) OVER t + lag(close, 60) OVER t AS lags
  FROM daily_returns WINDOW t AS (PARTITION BY ticker ORDER BY date)
),
rolling_volatility AS (SELECT returns FROM signal_frames WHERE returns >= 2),
momentum_signals AS (SELECT lags FROM signal_frames WHERE lags IS NOT NULL)"""

TICKER_AR1_SQL = with_ctes(AR1_CTES, f"""
SELECT * FROM rolling_ar1 WHERE ticker = {_LEAST_PRICED} AND date {_RANGE} ORDER BY date""")


STATEMENT_FILE_INDEX_SQL = with_ctes(FUNDAMENTALS_CTES, "SELECT * FROM statement_index")
STATEMENT_INDEX_DEDUP_SQL = with_ctes(FUNDAMENTALS_CTES, "SELECT * FROM statement_kept")
STATEMENT_UNPIVOT_SQL = with_ctes(FUNDAMENTALS_CTES, "SELECT * FROM statement_long")
FUNDAMENTALS_PIVOT_SQL = with_ctes(FUNDAMENTALS_CTES, "SELECT * FROM fundamentals_pivot")
FUNDAMENTAL_SNAPSHOT_SQL = with_ctes(SNAPSHOT_CTES, "SELECT * FROM fundamental_snapshot")
FUNDAMENTAL_HISTORY_SQL = with_ctes([*PRICE_FACT_CTES, *FUNDAMENTALS_CTES, HISTORY_CTE],
                                    "SELECT * FROM fundamental_history")

FUNDAMENTALS_CUTOFF_SQL = with_ctes(FUNDAMENTALS_CTES, f"""
SELECT ticker, report_type, metric, period_date, value, freq, source_file_path FROM statement_long
WHERE ticker = (SELECT min(ticker) FROM statement_long) AND freq = 'quarterly'
  AND period_date <= DATE '{FUNDAMENTALS_CUTOFF}'""")

TICKER_SNAPSHOT_SQL = with_ctes(SNAPSHOT_CTES, """
SELECT * FROM fundamental_snapshot WHERE ticker = (SELECT min(ticker) FROM fundamental_snapshot)""")

TICKER_HISTORY_ASOF_SQL = with_ctes([*PRICE_FACT_CTES, *FUNDAMENTALS_CTES, HISTORY_CTE], f"""
SELECT * FROM fundamental_history
WHERE ticker = {_LEAST_PRICED} AND price_date <= DATE '{HISTORY_CUTOFF}' AND fiscal_date IS NOT NULL
ORDER BY price_date DESC, fiscal_date DESC""")

TICKER_QUARTERLY_SQL = with_ctes(FUNDAMENTALS_CTES, f"""
SELECT ticker, fiscal_date, report_type, freq, revenue, net_income, total_assets, total_liabilities, eps
FROM fundamentals_pivot
WHERE ticker = (SELECT min(ticker) FROM fundamentals_pivot) AND year(fiscal_date) >= {QUARTERLY_START_YEAR}
ORDER BY fiscal_date DESC""")


_DIM = [*FUNDAMENTALS_CTES, PROFILE_CTE, *DIMENSION_CTES]
_SECTORS = [*PRICE_FACT_CTES, *_DIM, *SECTOR_CTES]
_TEXT = [*TRANSCRIPT_CTES]
_EVENTS = [*PRICE_FACT_CTES, *TRANSCRIPT_CTES, SENTIMENT_CTE, EVENTS_CTE]

PROFILE_CSV_SCAN_SQL = with_ctes([PROFILE_CTE], "SELECT * FROM profile_scan")
PROFILE_PIVOT_SQL = with_ctes([PROFILE_CTE, DIMENSION_CTES[0]], "SELECT * FROM profile_pivot")
SCD2_HISTORY_SQL = with_ctes([PROFILE_CTE, *DIMENSION_CTES[:2]], "SELECT * FROM scd2_history")
DIM_TICKER_SQL = with_ctes(_DIM, "SELECT * FROM dim_ticker")
CURRENT_TICKERS_SQL = with_ctes(_DIM, """
SELECT * FROM dim_ticker WHERE is_current ORDER BY ticker""")
SECTOR_QUARTERLY_STATS_SQL = with_ctes(_SECTORS, "SELECT * FROM sector_quarterly_stats")
SECTOR_ROTATION_SQL = with_ctes(_SECTORS, "SELECT * FROM sector_rotation")
SECTOR_RANKING_SQL = with_ctes(_SECTORS, f"""
SELECT * FROM sector_rotation WHERE year = {RANKING_YEAR} AND quarter = {RANKING_QUARTER}
ORDER BY year, quarter, momentum_rank, sector NULLS FIRST""")
LATEST_QUARTER_RANKING_SQL = with_ctes(_SECTORS, """
SELECT * FROM sector_rotation
WHERE (year, quarter) = (SELECT (year, quarter) FROM sector_rotation ORDER BY year DESC, quarter DESC LIMIT 1)
ORDER BY momentum_rank, sector NULLS FIRST""")
TICKER_PROFILE_SQL = with_ctes(_SECTORS, "SELECT * FROM ticker_profile")

TRANSCRIPT_FILE_INDEX_SQL = with_ctes(_TEXT, "SELECT * FROM transcript_index")
TRANSCRIPT_INDEX_DEDUP_SQL = with_ctes(_TEXT, "SELECT * FROM transcript_kept")
TRANSCRIPT_TEXT_EXTRACT_SQL = with_ctes(_TEXT, "SELECT * FROM transcript_text")
TRANSCRIPT_SENTIMENT_SQL = with_ctes([*_TEXT, SENTIMENT_CTE], "SELECT * FROM transcript_sentiment")
EARNINGS_EVENT_RETURNS_SQL = with_ctes(_EVENTS, "SELECT * FROM earnings_event_returns")
SENTIMENT_BINNED_RETURNS_SQL = with_ctes([*_EVENTS, BUCKETS_CTE], "SELECT * FROM sentiment_binned_returns")
SENTIMENT_BUCKETS_SORTED_SQL = with_ctes([*_EVENTS, BUCKETS_CTE],
                                         "SELECT * FROM sentiment_binned_returns ORDER BY sentiment_bucket")
SENTIMENT_RETURN_CORRELATION_SQL = with_ctes([*_EVENTS, CORRELATION_CTE],
                                             "SELECT * FROM sentiment_return_correlation")
SENTIMENT_PRICE_VIEW_SQL = with_ctes(_EVENTS, """
SELECT ticker, event_date AS transcript_date, sentiment_polarity AS sentiment_score, close_on_event,
       next_1d_return, next_5d_return
FROM earnings_event_returns ORDER BY transcript_date DESC, ticker""")
TRANSCRIPT_CATALOG_SQL = with_ctes(_TEXT, f"""
SELECT ticker, event_date, pdf_path FROM transcript_kept WHERE year(event_date) = {CATALOG_YEAR}
ORDER BY ticker, event_date""")
TRANSCRIPT_FETCH_SQL = with_ctes(_TEXT, """
SELECT k.ticker, k.event_date, d.content
FROM (SELECT ticker, event_date FROM transcript_kept ORDER BY ticker, event_date LIMIT 1) k
JOIN transcript_docs d ON d.file_path = 'transcripts/' || k.ticker || '_' || strftime(k.event_date, '%Y-%m-%d') || '.pdf'
QUALIFY row_number() OVER (ORDER BY d.landed_at DESC, d.file_id DESC) = 1""")


_AUDIT = [*PRICE_FACT_CTES, *FUNDAMENTALS_CTES, *TRANSCRIPT_CTES, AUDIT_CTE]

INGEST_AUDIT_SQL = with_ctes(_AUDIT, "SELECT * FROM ingest_audit")
SILVER_COVERAGE_SQL = with_ctes([*PRICE_FACT_CTES, *FUNDAMENTALS_CTES, *TRANSCRIPT_CTES, SENTIMENT_CTE,
                                 SILVER_COVERAGE_CTE], "SELECT * FROM silver_coverage")
LANDING_BACKFILL_SQL = with_ctes(_AUDIT, """
SELECT a.source, CAST(count(*) AS BIGINT) AS files, CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS loaded_files,
       CAST(CASE a.source WHEN 'price' THEN (SELECT count(*) FROM price_raw)
                          WHEN 'fundamental' THEN (SELECT count(*) FROM statement_index)
                          ELSE (SELECT count(*) FROM transcript_index) END AS BIGINT) AS rows
FROM ingest_audit a GROUP BY a.source""")
_STORED = "stored_text AS (SELECT ticker, date, text FROM transcript_text WHERE text IS NOT NULL)"
SILVER_REFRESH_SQL = with_ctes([*PRICE_FACT_CTES, *FUNDAMENTALS_CTES, *TRANSCRIPT_CTES, _STORED], """
SELECT 'price' AS resource, CAST(count(*) AS BIGINT) AS rows FROM price_clean
UNION ALL SELECT 'fundamentals', count(*) FROM statement_long
UNION ALL SELECT 'transcripts', count(*) FROM stored_text
UNION ALL SELECT 'sentiment', count(*) FROM stored_text""")
PARTITIONED_PARQUET_WRITE_SQL = with_ctes(PRICE_FACT_CTES, "SELECT * FROM price_clean")
PARTITIONED_PARQUET_SCAN_SQL = with_ctes(FUNDAMENTALS_CTES,
                                         "SELECT DISTINCT ticker FROM statement_long WHERE ticker IS NOT NULL ORDER BY ticker")
TRANSCRIPT_TEXT_STORE_SQL = with_ctes(_TEXT, "SELECT ticker, date, text FROM transcript_text WHERE text IS NOT NULL")
DAILY_PRICE_EXPORT_SQL = with_ctes(PRICE_FACT_CTES, """
SELECT date, ticker, open, high, low, close, adj_close, volume FROM price_clean""")


def _gold_counts() -> str:
    ctes = [*PRICE_FACT_CTES, *_DIM, *SECTOR_CTES, *TRANSCRIPT_CTES, _STORED, sentiment_cte("stored_text"),
            EVENTS_CTE, BUCKETS_CTE, SIGNAL_ROWS_CTE, *AR1_CTES[-1:],
            DIM_DATE_CTE, MARKET_SUMMARY_CTES[-1], SNAPSHOT_CTES[-1]]
    objects = [("dim_date", "table", "dim_date"), ("dim_ticker", "table", "dim_ticker"),
               ("fact_daily_price", "table", "daily_returns"),
               ("fact_quarterly_fundamentals", "table", "fundamentals_pivot"),
               ("fact_earnings_transcript", "table", "earnings_event_returns"),
               ("fact_rolling_volatility", "table", "rolling_volatility"),
               ("fact_momentum_signals", "table", "momentum_signals"),
               ("fact_ar1_results", "table", "rolling_ar1"),
               ("v_market_daily_summary", "view", "market_daily_summary"),
               ("v_ticker_profile", "view", "ticker_profile"),
               ("v_fundamental_snapshot", "view", "fundamental_snapshot"),
               ("v_fundamental_history", "view", "daily_returns"),
               ("v_sentiment_price_view", "view", "earnings_event_returns"),
               ("v_sentiment_binned_returns", "view", "sentiment_binned_returns"),
               ("v_sector_rotation", "view", "sector_rotation")]
    body = "\nUNION ALL ".join(
        f"SELECT '{o}' AS object, '{k}' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM {src}"
        for o, k, src in objects)
    return with_ctes(ctes + [f"gold_counts AS ({body})"],
                     "SELECT object, kind, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status "
                     "FROM gold_counts")


GOLD_PUBLISH_SQL = _gold_counts()
MARKET_DATA_REFRESH_SQL = GOLD_PUBLISH_SQL
TABLE_HEALTH_SQL = GOLD_PUBLISH_SQL.replace(
    "SELECT object, kind, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM gold_counts",
    "SELECT object, row_count, CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status, "
    "CAST([] AS VARCHAR[]) AS missing_columns FROM gold_counts")
