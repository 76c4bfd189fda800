"""One job per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the landing tables as ``<name>.parquet``.
Jobs with parameters pick them from the data itself (documented on each job),
so every job runs over the whole of its input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantbeam.operators import coverage, filings, market, quality, risk
from quantbeam.plans import chain
from quantbeam.session import stored
from quantbeam.sources import prices as price_source
from quantbeam.sources import statements as statement_source
from quantbeam.sources.tables import Landing


def price_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk price history with declared types, never failing on a bad cell."""
    land = Landing(spark, data_dir)
    return price_source.price_csv_scan(land.price_files, land.price_lines)


def price_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows of every loadable landing."""
    return chain.raw_prices(Landing(spark, data_dir))


def price_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prices: the latest row per ticker and date."""
    return chain.clean_prices(Landing(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price fact."""
    return chain.price_fact(Landing(spark, data_dir))


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted market summary per trade date."""
    return market.market_daily_summary(chain.price_fact(Landing(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized 20- and 60-row volatility and 20-row mean return per ticker and date."""
    return risk.rolling_volatility(chain.price_fact(Landing(spark, data_dir)))


def momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """5/20/60-row momentum, distance from moving averages and a trend label."""
    return risk.momentum_signals(chain.price_fact(Landing(spark, data_dir)))


def rolling_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling AR(1) of daily returns over the previous 60 return pairs."""
    return risk.rolling_ar1(chain.price_fact(Landing(spark, data_dir)))


def trend_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, growth and drawdown of one equal-weighted portfolio per trend signal."""
    return risk.trend_signal_backtest(chain.price_fact(Landing(spark, data_dir)))


def missing_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of market days without a price, to request again from the vendor."""
    return coverage.missing_price_ranges(chain.clean_prices(Landing(spark, data_dir)))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement figures that a later delivery changed."""
    land = Landing(spark, data_dir)
    return filings.statement_restatements(chain.statement_index(land), land.statement_files)


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price day with the fundamentals that had arrived by then."""
    land = Landing(spark, data_dir)
    return filings.point_in_time_fundamentals(chain.price_fact(land), chain.statement_index(land), land.statement_files)


def trailing_year_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month revenue, profit and margin rank per company and quarter."""
    land = Landing(spark, data_dir)
    return filings.trailing_year_fundamentals(chain.statement_long(land), chain.ticker_dim(land))


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar with the time in which it was valid."""
    from quantbeam.operators.versions import price_version_history as history
    return history(chain.raw_prices(Landing(spark, data_dir)))


def research_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, fundamentals, sector and sentiment known on every price day, published as a gold table."""
    from quantbeam.operators import research
    from quantbeam.sources.storage import publish_by_ticker
    land, lake = Landing(spark, data_dir), _lake(spark, "research")
    index = chain.transcript_index(land)
    panel = research.research_panel(
        publish_by_ticker(chain.price_fact(land), lake.gold("fact_daily_price")),
        filings.known_fundamentals(chain.statement_index(land), land.statement_files),
        research.known_sectors(chain.profiles(land), land.profile_files), research.known_calls(index, chain.landing_scores(land)))
    return publish_by_ticker(panel, lake.gold("research_panel"))


def factor_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's return of portfolios sorted by value, momentum and volatility."""
    from quantbeam.operators import research
    land = Landing(spark, data_dir)
    known = filings.known_fundamentals(chain.statement_index(land), land.statement_files)
    return research.factor_portfolio_returns(stored(chain.price_fact(land), "price-fact"), known)


def earnings_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return above the market on each day around earnings calls, per sentiment bucket."""
    from quantbeam.operators.events import earnings_event_study as study
    land = Landing(spark, data_dir)
    return study(chain.sentiment(land), stored(chain.price_fact(land), "price-fact"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility of every ticker and day since July 2023."""
    from quantbeam.operators.forecast import volatility_forecast as forecast
    prices = chain.price_fact(Landing(spark, data_dir)).select("ticker", "date", "close", "daily_return")
    return forecast(stored(prices, "price-fact"), FORECAST_START)


def price_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quality-rule violation of the cleaned prices."""
    return quality.price_quality_issues(chain.clean_prices(Landing(spark, data_dir)))


# Parameters of the serving jobs.  Date ranges lie inside the market span
# of the landing data; tickers are picked by narrow reads of the landing tables.
RANGE_START, RANGE_END = "2023-01-01", "2023-06-30"
KPI_START, KPI_END = "2023-01-01", "2023-12-31"
FUNDAMENTALS_CUTOFF = "2022-12-31"
HISTORY_CUTOFF = "2023-06-30"
QUARTERLY_START_YEAR = 2018


def _published_fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The daily price fact, published for reads by ticker, and the least ticker in it."""
    from quantbeam.sources.storage import publish_by_ticker
    fact = publish_by_ticker(chain.price_fact(Landing(spark, data_dir)), _lake(spark, "serving").gold("fact_daily_price"))
    return fact, fact.agg(F.min("ticker")).first()[0]


def _least_reported(land: Landing) -> str:
    """The least ticker with a statement file that has a period and lines below its header."""
    filled = land.statement_files.where(F.col("content").contains("\n"))
    return statement_source.statement_file_index(filled).where("fiscal_date IS NOT NULL").agg(F.min("ticker")).first()[0]


def summary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market summary rows of the first half of 2023, by date."""
    from quantbeam.plans import serving
    summary = market.market_daily_summary(chain.price_fact(Landing(spark, data_dir)))
    return serving.summary_range(summary, RANGE_START, RANGE_END)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market summary of the latest date that has prices."""
    from quantbeam.plans import serving
    return serving.market_overview(market.market_daily_summary(chain.price_fact(Landing(spark, data_dir))))


def market_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline market figures for 2023."""
    summary = market.market_daily_summary(chain.price_fact(Landing(spark, data_dir)))
    return market.market_period_kpis(summary, KPI_START, KPI_END)


def observed_trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with cleaned prices in the first half of 2023."""
    return market.observed_trading_dates(chain.clean_prices(Landing(spark, data_dir)), RANGE_START, RANGE_END)


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's latest quote in the first half of 2023."""
    from quantbeam.plans import serving
    return serving.latest_quote(chain.price_fact(Landing(spark, data_dir)), RANGE_START, RANGE_END)


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least ticker's bar on its latest date."""
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    return serving.price_lookup(fact, ticker, fact.where(F.col("ticker") == ticker).agg(F.max("date")).first()[0])


def ticker_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least ticker's bars and returns in the first half of 2023."""
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    return serving.ticker_price_range(fact, ticker, RANGE_START, RANGE_END)


def ticker_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling volatility of the least priced ticker in the first half of 2023."""
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    return serving.ticker_volatility(risk.rolling_volatility(fact), ticker, RANGE_START, RANGE_END)


def ticker_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling AR(1) results of the least priced ticker in the first half of 2023."""
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    return serving.ticker_ar1(risk.rolling_ar1(fact), ticker, RANGE_START, RANGE_END)


def ticker_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum signals of the least priced ticker in the first half of 2023."""
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    return serving.ticker_momentum(risk.momentum_signals(fact), ticker, RANGE_START, RANGE_END)


def statement_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index row per landed statement file (ticker, report, frequency, first period)."""
    return chain.statement_index(Landing(spark, data_dir))


def statement_index_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest statement landing per ticker, report type, frequency and fiscal date."""
    return chain.statement_kept(Landing(spark, data_dir))


def statement_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (metric, period, value) rows of the kept statement files."""
    return chain.statement_long(Landing(spark, data_dir))


def fundamentals_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per ticker and fiscal date."""
    return chain.fundamentals_fact(Landing(spark, data_dir))


def fundamental_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-period headline figures per ticker."""
    from quantbeam.operators.fundamentals import fundamental_snapshot as snapshot
    return snapshot(chain.fundamentals_fact(Landing(spark, data_dir)))


def fundamental_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily price row with its point-in-time statement."""
    from quantbeam.operators.fundamentals import fundamental_history as history
    land = Landing(spark, data_dir)
    return history(chain.price_fact(land), chain.fundamentals_fact(land))


def fundamentals_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly statement rows of the least ticker up to the end of 2022."""
    from quantbeam.operators.fundamentals import fundamentals_cutoff as cutoff
    land = Landing(spark, data_dir)
    return cutoff(chain.statement_long(land), _least_reported(land), "quarterly", FUNDAMENTALS_CUTOFF)


def ticker_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fundamentals snapshot of the least ticker with fundamentals."""
    from quantbeam.operators.fundamentals import fundamental_snapshot as snapshot
    from quantbeam.plans import serving
    land = Landing(spark, data_dir)
    return serving.ticker_snapshot(snapshot(chain.fundamentals_fact(land)), _least_reported(land))


def ticker_history_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time fundamentals of the least priced ticker up to mid-2023."""
    from quantbeam.operators.fundamentals import fundamental_history as history
    from quantbeam.plans import serving
    fact, ticker = _published_fact(spark, data_dir)
    rows = history(fact.where(F.col("ticker") == ticker), chain.fundamentals_fact(Landing(spark, data_dir)))
    return serving.ticker_history_asof(rows, ticker, HISTORY_CUTOFF)


def ticker_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivoted fundamentals of the least ticker from 2018 on, newest first."""
    from quantbeam.plans import serving
    land = Landing(spark, data_dir)
    return serving.ticker_quarterly(chain.fundamentals_fact(land), _least_reported(land), QUARTERLY_START_YEAR)


FORECAST_START = dt.date(2023, 7, 1)
RANKING_YEAR, RANKING_QUARTER = 2023, 2
CATALOG_YEAR = 2023


def profile_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, metric, value) rows of every profile landing."""
    from quantbeam.sources.profiles import profile_csv_scan as scan
    return scan(Landing(spark, data_dir).profile_files)


def profile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name, sector and industry of each complete profile landing."""
    return chain.profiles(Landing(spark, data_dir))


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 sector/industry versions from every dated profile landing."""
    from quantbeam.operators.dimensions import scd2_history as history
    return history(chain.profiles(Landing(spark, data_dir)))


def dim_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dimension: one current version per ticker."""
    return chain.ticker_dim(Landing(spark, data_dir))


def current_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dimension rows of every sector."""
    from quantbeam.plans import serving
    return serving.current_tickers(chain.ticker_dim(Landing(spark, data_dir)))


def sector_quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector statistics per calendar quarter."""
    return chain.sector_stats(Landing(spark, data_dir))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors ranked within each quarter by quarter-over-quarter change."""
    return chain.rotation(Landing(spark, data_dir))


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector rankings of the second quarter of 2023."""
    from quantbeam.plans import serving
    return serving.sector_ranking(chain.rotation(Landing(spark, data_dir)), RANKING_YEAR, RANKING_QUARTER)


def latest_quarter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector rotation rows of the newest quarter, by rank."""
    from quantbeam.plans import serving
    return serving.latest_quarter_ranking(chain.rotation(Landing(spark, data_dir)))


def sector_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and year against quarter: the change in average close."""
    from quantbeam.operators.sectors import sector_heatmap as heatmap
    return heatmap(chain.rotation(Landing(spark, data_dir)))


def ticker_momentum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by 20-day momentum within their current sector on every date."""
    from quantbeam.operators.sectors import momentum_ranking
    land = Landing(spark, data_dir)
    return momentum_ranking(risk.momentum_signals(chain.price_fact(land)), chain.ticker_dim(land))


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price snapshot per ticker with its current company name and sector."""
    from quantbeam.operators.sectors import ticker_profile as profile
    land = Landing(spark, data_dir)
    return profile(chain.price_fact(land), chain.ticker_dim(land))


def transcript_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index row per landed transcript file, with the MD5 of its bytes."""
    return chain.transcript_index(Landing(spark, data_dir))


def transcript_index_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest transcript landing per ticker and call date."""
    return chain.transcript_kept(Landing(spark, data_dir))


def transcript_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every kept transcript, with an error for unreadable files."""
    return chain.transcript_texts(Landing(spark, data_dir))


def transcript_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every extracted transcript."""
    return chain.sentiment(Landing(spark, data_dir))


def earnings_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored call with the close on its date and the forward returns."""
    return chain.earnings_events(Landing(spark, data_dir))


def sentiment_binned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-return statistics per sentiment bucket."""
    from quantbeam.operators.sentiment import sentiment_binned_returns as buckets
    return buckets(chain.earnings_events(Landing(spark, data_dir)))


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of call polarity with the 1- and 5-day forward returns."""
    from quantbeam.operators.sentiment import sentiment_return_correlation as correlation
    return correlation(chain.earnings_events(Landing(spark, data_dir)))


def sentiment_price_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sentiment/price view, newest first."""
    from quantbeam.plans import serving
    return serving.sentiment_price_view(chain.earnings_events(Landing(spark, data_dir)))


def sentiment_buckets_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment bucket statistics ordered by bucket name."""
    from quantbeam.operators.sentiment import sentiment_binned_returns as buckets
    from quantbeam.plans import serving
    return serving.sentiment_buckets_sorted(buckets(chain.earnings_events(Landing(spark, data_dir))))


def transcript_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each quarter's calls that use a word or two-word phrase, and its change."""
    from quantbeam.operators.terms import transcript_term_trends as trends
    return trends(chain.transcript_texts(Landing(spark, data_dir)))


def transcript_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts of calls held in 2023, every ticker."""
    from quantbeam.plans import serving
    return serving.transcript_catalog(chain.transcript_kept(Landing(spark, data_dir)), year=CATALOG_YEAR)


def transcript_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the least (ticker, call date) transcript."""
    from quantbeam.plans import serving
    land = Landing(spark, data_dir)
    first = chain.transcript_index(land).where("event_date IS NOT NULL").agg(F.min(F.struct("ticker", "event_date")).alias("k")).first()["k"]
    return serving.transcript_fetch(land.transcript_docs, first["ticker"], first["event_date"])


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw ticker values, uncleaned, ascending."""
    from quantbeam.operators.tickers import ticker_list as listing
    return listing(Landing(spark, data_dir).ticker_list_rows)


def ticker_universe_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ticker universe, ascending."""
    from quantbeam.operators.tickers import ticker_universe_clean as universe
    return universe(Landing(spark, data_dir).ticker_list_rows)


# --- jobs that write the raw, silver and gold layers under the shared folder ---

def _lake(spark: SparkSession, name: str):
    from quantbeam.plans.refresh import Lake
    from quantbeam.session import new_run_dir
    return Lake(new_run_dir(spark, name))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of every landing (as the backfill appends them)."""
    from quantbeam.sources.audit import ingest_audit as audit
    land = Landing(spark, data_dir)
    return audit(land.price_files, land.price_lines, land.statement_files, land.transcript_docs)


def ingestion_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed and announced files side by side, with what is wrong about each."""
    from quantbeam.sources import audit
    from quantbeam.streaming.manifest import message_source, named_file
    land = Landing(spark, data_dir)
    messages = land.queue_messages.select(message_source(F.col("msg_type")).alias("source"), named_file(F.col("payload")).alias("file_path"),
                                          "status", "created_at")
    return audit.ingestion_reconciliation(
        messages, audit.landing_states(land.price_files, land.price_lines, land.statement_files, land.transcript_docs))


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage figures of the cleaned price, fundamentals and transcript datasets."""
    land = Landing(spark, data_dir)
    return coverage.silver_coverage(chain.clean_prices(land), chain.statement_long(land), chain.sentiment(land))


def landing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every landing into a fresh raw layer; per-source counts."""
    from quantbeam.plans import refresh
    return refresh.landing_backfill(Landing(spark, data_dir), _lake(spark, "backfill"))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then rebuild every cleaned dataset; rows per dataset."""
    from quantbeam.plans import refresh
    land, lake = Landing(spark, data_dir), _lake(spark, "silver")
    refresh.landing_backfill(land, lake).collect()
    return refresh.silver_refresh(land, lake, "all")


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, silver refresh, then publish gold; one row per gold object."""
    from quantbeam.plans import refresh
    land, lake = Landing(spark, data_dir), _lake(spark, "gold")
    refresh.landing_backfill(land, lake).collect()
    refresh.silver_refresh(land, lake, "all").collect()
    return refresh.gold_publish(land, lake)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the daily price fact after folding in the files landed since July 2023."""
    from quantbeam.plans import incremental
    land, since = Landing(spark, data_dir), dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    return incremental.refresh_since(land.price_files, land.price_lines, _lake(spark, "incremental"), since)


def market_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, silver refresh and gold publish into a fresh lake; gold object rows."""
    from quantbeam.plans import refresh
    return refresh.market_data_refresh(Landing(spark, data_dir), _lake(spark, "refresh"))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the gold objects after a full refresh."""
    from quantbeam.plans import refresh
    lake = _lake(spark, "health")
    refresh.market_data_refresh(Landing(spark, data_dir), lake)
    return refresh.table_health(spark, lake)


def partitioned_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prices written by year to a fresh folder and read back."""
    from quantbeam.sources.storage import partitioned_parquet_write as write
    land, lake = Landing(spark, data_dir), _lake(spark, "write")
    # Deduplication never empties a dataset, so the raw rows tell whether there is anything to write.
    return write(chain.clean_prices(land), lake.silver("price"), ("year",), "price", chain.raw_prices(land).isEmpty(),
                 land.price_lines.count())


def partitioned_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers present in the fundamentals dataset written by the silver refresh."""
    from quantbeam import schemas
    from quantbeam.sources.storage import distinct_tickers, partitioned_parquet_scan as scan
    from quantbeam.sources.storage import partitioned_parquet_write as write
    lake = _lake(spark, "scan")
    write(chain.statement_long(Landing(spark, data_dir)), lake.silver("fundamentals"), ("ticker",), "fundamentals")
    return distinct_tickers(scan(spark, lake.silver("fundamentals"), schemas.FUNDAMENTALS_LONG, ("ticker",)))


def transcript_text_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted transcript texts stored in a fresh text store and read back."""
    from quantbeam.sources.storage import transcript_text_store as store
    lake = _lake(spark, "texts")
    return store(chain.transcript_texts(Landing(spark, data_dir)), lake.silver("transcripts"))


def daily_price_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CSV files of the whole price history into a fresh folder."""
    from quantbeam.sources.storage import daily_price_export as export
    lake = _lake(spark, "export")
    return export(chain.clean_prices(Landing(spark, data_dir)), lake.gold("exports"))


def stream_manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume every PENDING queue message into a fresh raw layer; outcomes."""
    from quantbeam.streaming.manifest import consume_queue
    return consume_queue(Landing(spark, data_dir), _lake(spark, "queue"))
