"""Each job against its reference SQL, run in an embedded engine over the same tables."""

import pytest

from quantbeam.operators import tickers
from quantbeam.functions.sqltext import with_ctes
from tests.compare import diff, duck
SERVING = ["summary_range", "market_overview", "market_period_kpis", "observed_trading_dates", "latest_quote",
           "price_lookup", "ticker_price_range", "ticker_ar1",
           "statement_file_index", "statement_index_dedup", "statement_unpivot", "fundamentals_pivot",
           "fundamental_snapshot", "fundamental_history", "fundamentals_cutoff", "ticker_snapshot",
           "ticker_history_asof", "ticker_quarterly", "profile_csv_scan", "profile_pivot", "scd2_history",
           "dim_ticker", "current_tickers", "sector_quarterly_stats", "sector_rotation", "sector_ranking",
           "latest_quarter_ranking", "ticker_profile", "transcript_file_index", "transcript_index_dedup",
           "transcript_text_extract", "transcript_sentiment", "earnings_event_returns",
           "sentiment_binned_returns", "sentiment_return_correlation", "sentiment_price_view",
           "sentiment_buckets_sorted", "transcript_catalog", "transcript_fetch", "ingest_audit",
           "silver_coverage", "landing_backfill", "silver_refresh", "gold_publish",
           "partitioned_parquet_write", "partitioned_parquet_scan", "transcript_text_store",
           "daily_price_export"]

ODD = ["price_file_ingest", "price_dedup_latest", "daily_returns", "market_daily_summary",
       "rolling_ar1", "price_quality_issues", "statement_unpivot", "fundamentals_pivot",
       "fundamental_history", "profile_csv_scan", "profile_pivot", "dim_ticker", "transcript_text_extract",
       "transcript_sentiment", "sentiment_binned_returns", "ingest_audit", "ticker_universe_clean",
       "sector_rotation", "ticker_profile"]


def test_dim_date_default_range(spark, small_dir):
    from quantbeam.operators.dimensions import DIM_DATE_CTE, dim_date
    assert diff(dim_date(spark), duck(small_dir), with_ctes([DIM_DATE_CTE], "SELECT * FROM dim_date")) == []
