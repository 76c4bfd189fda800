"""The refresh chain: landing backfill into the raw layer, the cleaned
(silver) rebuild, and the gold publish of star schema, analytics tables and
views.

Every stage writes its outputs and the next stage reads them back, so
lineage stays short and a failed stage can be rerun on its own.  The raw
layer is append-only: each backfill run writes under its own ``run_id``
partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantbeam import schemas
from quantbeam.operators.dedup import price_dedup_latest, statement_index_dedup, transcript_index_dedup
from quantbeam.operators.quality import price_quality_issues
from quantbeam.operators.returns import dealt_by_ticker
from quantbeam.operators.sentiment import transcript_sentiment
from quantbeam.session import exists
from quantbeam.sources import audit as audit_source
from quantbeam.sources.prices import price_file_facts, price_file_ingest
from quantbeam.sources.statements import statement_file_index, statement_unpivot
from quantbeam.sources.storage import (partitioned_parquet_scan, partitioned_parquet_write, publish_by_ticker,
                                       replace_dataset, transcript_text_store)
from quantbeam.sources.tables import Landing
from quantbeam.sources.transcripts import transcript_file_index, transcript_text_extract

QUALITY_ISSUES = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("ticker", T.StringType()), T.StructField("business_date", T.DateType()),
    T.StructField("rule_name", T.StringType()), T.StructField("issue_details", T.StringType()),
    T.StructField("record_payload", T.StringType()),
])


@dataclass(frozen=True)
class Lake:
    """Folder layout of the raw, silver and gold layers under one root."""
    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


RAW_TABLES = {
    "price": schemas.RAW_PRICE,
    "statement_index": schemas.STATEMENT_INDEX,
    "transcript_index": schemas.TRANSCRIPT_INDEX,
    "audit": schemas.AUDIT,
}


def read_raw(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """All runs of a raw table (the run_id partition column is dropped)."""
    path = lake.raw(name)
    schema = RAW_TABLES[name]
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def append_raw(df: DataFrame, path: str, run_id: str) -> None:
    df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)


def landing_backfill(landing: Landing, lake: Lake) -> DataFrame:
    """Ingest every landed price, statement and transcript file into the raw
    layer and append one audit row per landing.  Returns per-source counts
    of this run: audit rows, loaded files and raw rows written.  A failed
    price file writes no row."""
    from quantbeam.plans.chain import lines_by_file
    spark = landing.spark
    run_id = uuid.uuid4().hex
    facts = price_file_facts(landing.price_files, landing.price_lines).persist()
    try:
        append_raw(price_file_ingest(landing.price_files, lines_by_file(landing), facts), lake.raw("price"), run_id)
        append_raw(statement_file_index(landing.statement_files), lake.raw("statement_index"), run_id)
        append_raw(transcript_file_index(landing.transcript_docs), lake.raw("transcript_index"), run_id)
        audit = audit_source.ingest_audit(landing.price_files, landing.price_lines, landing.statement_files,
                                          landing.transcript_docs, facts)
        append_raw(audit, lake.raw("audit"), run_id)
    finally:
        facts.unpersist()
    return run_counts(spark, lake, run_id)


def run_counts(spark: SparkSession, lake: Lake, run_id: str) -> DataFrame:
    """files, loaded_files and rows per source for one backfill run (read
    back from the written raw tables, pruned to the run's partition)."""
    def run_rows(name):
        full = T.StructType([*RAW_TABLES[name].fields, T.StructField("run_id", T.StringType())])
        return spark.read.schema(full).parquet(lake.raw(name)).where(F.col("run_id") == run_id)

    audit = run_rows("audit").groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == audit_source.SUCCESS, 1)).alias("loaded_files"))
    rows = (run_rows("price").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("price").alias("source"), "rows")
            .unionByName(run_rows("statement_index").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("fundamental").alias("source"), "rows"))
            .unionByName(run_rows("transcript_index").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("transcript").alias("source"), "rows")))
    sources = spark.createDataFrame([("price",), ("fundamental",), ("transcript",)], "source string")
    return (sources.join(audit, "source", "left").join(rows, "source", "left")
            .select("source", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    F.coalesce("loaded_files", F.lit(0)).cast("bigint").alias("loaded_files"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


SILVER_RESOURCES = ("price", "fundamentals", "transcripts", "sentiment")

SILVER_LAYOUT = {
    "price": (schemas.CLEAN_PRICE, ("year",)),
    "fundamentals": (schemas.FUNDAMENTALS_LONG, ("ticker",)),
    "transcripts": (schemas.TRANSCRIPT_TEXT, ()),
    "sentiment": (schemas.SENTIMENT, ("year",)),
}


def read_silver(spark: SparkSession, lake: Lake, resource: str) -> DataFrame:
    schema, parts = SILVER_LAYOUT[resource]
    path = lake.silver(resource)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return partitioned_parquet_scan(spark, path, schema, parts)


def silver_refresh(landing: Landing, lake: Lake, resource: str = "all") -> DataFrame:
    """Rebuild the chosen cleaned datasets, in order, from the raw layer.

    price: latest row per (ticker, date), with the price quality issues
    replaced; fundamentals: long rows of the latest statement landings;
    transcripts: extracted text of the latest transcript landings, stored in
    the text store; sentiment: lexicon scores of that text.  Returns one row
    per rebuilt dataset with its row count.  Safe to rerun.
    """
    if resource != "all" and resource not in SILVER_RESOURCES:
        raise ValueError(f"resource must be 'all' or one of {SILVER_RESOURCES}, got {resource!r}")
    spark = landing.spark
    chosen = SILVER_RESOURCES if resource == "all" else (resource,)
    counts = []
    for name in chosen:
        schema, parts = SILVER_LAYOUT[name]
        if name == "price":
            raw = read_raw(spark, lake, "price")
            size = raw.count()
            clean = price_dedup_latest(dealt_by_ticker(raw, size, "ticker", "date"))
            written = partitioned_parquet_write(clean, lake.silver("price"), parts, dataset="price", empty=size == 0, size=size)
            replace_dataset(price_quality_issues(written), lake.silver("quality_issues/price"))
        elif name == "fundamentals":
            kept = statement_index_dedup(read_raw(spark, lake, "statement_index"))
            long = statement_unpivot(kept, landing.statement_files)
            written = partitioned_parquet_write(long, lake.silver("fundamentals"), parts, dataset="fundamentals")
        elif name == "transcripts":
            kept = transcript_index_dedup(read_raw(spark, lake, "transcript_index"))
            texts = transcript_text_extract(kept, landing.transcript_docs)
            written = transcript_text_store(texts, lake.silver("transcripts"))
        else:
            texts = read_silver(spark, lake, "transcripts")
            scores = transcript_sentiment(texts, landing.sentiment_lexicon)
            written = partitioned_parquet_write(scores, lake.silver("sentiment"), parts, dataset="sentiment")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "resource string, rows bigint")


def quality_issues(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(QUALITY_ISSUES).parquet(lake.silver("quality_issues/price"))


# Published objects, their kind and their columns.
GOLD_OBJECTS = {
    "dim_date": ("table", ["date", "year", "quarter", "month", "day", "day_of_week", "is_trading_day",
                           "is_holiday", "holiday_name", "trading_day_offset"]),
    "dim_ticker": ("table", ["ticker", "company_name", "sector", "industry", "valid_from", "valid_to",
                             "is_current"]),
    "fact_daily_price": ("table", ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
                                   "prev_close", "daily_return", "next_1d_return", "next_5d_return"]),
    "fact_quarterly_fundamentals": ("table", ["ticker", "fiscal_date", "report_type", "freq", "revenue",
                                              "net_income", "total_assets", "total_liabilities", "eps",
                                              "book_value_per_share", "period_date"]),
    "fact_earnings_transcript": ("table", ["ticker", "event_date", "sentiment_polarity", "sentiment_subjectivity",
                                           "close_on_event", "next_1d_return", "next_5d_return"]),
    "fact_rolling_volatility": ("table", ["ticker", "date", "close", "annualized_vol_20d", "annualized_vol_60d",
                                          "annualized_return_20d"]),
    "fact_momentum_signals": ("table", ["ticker", "date", "close", "momentum_5d", "momentum_20d", "momentum_60d",
                                        "dist_pct_from_ma20", "dist_pct_from_ma60", "trend_signal"]),
    "fact_ar1_results": ("table", ["ticker", "date", "close", "daily_return", "alpha_ar1", "beta_ar1",
                                   "r_squared_ar1", "n_obs"]),
    "v_market_daily_summary": ("view", ["trade_date", "number_of_tickers", "avg_close", "avg_return",
                                        "total_volume"]),
    "v_ticker_profile": ("view", ["ticker", "company_name", "sector", "latest_close", "latest_volume",
                                  "latest_trade_date"]),
    "v_fundamental_snapshot": ("view", ["ticker", "fiscal_date", "latest_report_date", "revenue", "net_income",
                                        "assets", "liabilities"]),
    "v_fundamental_history": ("view", ["ticker", "price_date", "fiscal_date", "report_type", "freq", "revenue",
                                       "net_income", "total_assets", "total_liabilities"]),
    "v_sentiment_price_view": ("view", ["ticker", "transcript_date", "sentiment_score", "close_on_event",
                                        "next_1d_return", "next_5d_return"]),
    "v_sentiment_binned_returns": ("view", ["sentiment_bucket", "transcript_count", "avg_1d_return",
                                            "avg_5d_return", "std_1d_return", "avg_subjectivity"]),
    "v_sector_rotation": ("view", ["sector", "year", "quarter", "avg_close", "total_volume", "avg_volatility",
                                   "avg_ticker_count", "qoq_return", "momentum_rank"]),
}


class EmptySilverError(RuntimeError):
    """Raised when the cleaned layer holds no price, fundamentals or sentiment rows."""


def gold_base_tables(landing: Landing, lake: Lake) -> dict[str, DataFrame]:
    """The dimensions and the two base facts, as lazy DataFrames over silver."""
    from quantbeam.operators.dimensions import dim_date, dim_ticker, profile_pivot
    from quantbeam.operators.fundamentals import fundamentals_pivot
    from quantbeam.operators.returns import daily_returns
    from quantbeam.operators.tickers import ticker_list
    from quantbeam.sources.profiles import profile_key_values
    from quantbeam.sources.storage import distinct_tickers
    spark = landing.spark
    long, prices = read_silver(spark, lake, "fundamentals"), read_silver(spark, lake, "price")
    tickers = distinct_tickers(long)
    # Any row tells, without gathering the tickers of all files.
    if long.where("ticker IS NOT NULL").isEmpty():
        tickers = ticker_list(landing.ticker_list_rows).select(F.col("tickers").alias("ticker"))
    return {
        "dim_date": dim_date(spark),
        "dim_ticker": dim_ticker(tickers, landing.profile_files, profile_pivot(profile_key_values(landing.profile_files))),
        "fact_daily_price": daily_returns(dealt_by_ticker(prices, prices.count())),
        "fact_quarterly_fundamentals": fundamentals_pivot(long),
    }


def gold_derived_tables(landing: Landing, lake: Lake, fact: DataFrame) -> dict[str, DataFrame]:
    """Tables built on the written daily fact, whose rows are dealt to more tasks as it grows."""
    from quantbeam.operators.risk import momentum_signals, rolling_ar1, rolling_volatility
    from quantbeam.operators.sentiment import earnings_event_returns
    by_ticker = dealt_by_ticker(fact, fact.count())
    return {
        "fact_earnings_transcript": earnings_event_returns(read_silver(landing.spark, lake, "sentiment"), fact),
        "fact_rolling_volatility": rolling_volatility(by_ticker),
        "fact_momentum_signals": momentum_signals(by_ticker),
        "fact_ar1_results": rolling_ar1(by_ticker),
    }


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return spark.read.parquet(lake.gold(name))


def gold_views(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The seven views, defined over the written gold tables."""
    from quantbeam.operators.fundamentals import fundamental_history, fundamental_snapshot
    from quantbeam.operators.market import market_daily_summary
    from quantbeam.operators.sectors import sector_quarterly_stats, sector_rotation, ticker_profile
    from quantbeam.operators.sentiment import sentiment_binned_returns
    from quantbeam.plans.serving import sentiment_price_view
    g = {name: read_gold(spark, lake, name) for name in ("dim_ticker", "fact_daily_price",
                                                         "fact_quarterly_fundamentals", "fact_earnings_transcript")}
    return {
        "v_market_daily_summary": market_daily_summary(g["fact_daily_price"]),
        "v_ticker_profile": ticker_profile(g["fact_daily_price"], g["dim_ticker"]),
        "v_fundamental_snapshot": fundamental_snapshot(g["fact_quarterly_fundamentals"]),
        "v_fundamental_history": fundamental_history(g["fact_daily_price"], g["fact_quarterly_fundamentals"]),
        "v_sentiment_price_view": sentiment_price_view(g["fact_earnings_transcript"]),
        "v_sentiment_binned_returns": sentiment_binned_returns(g["fact_earnings_transcript"]),
        "v_sector_rotation": sector_rotation(sector_quarterly_stats(g["fact_daily_price"], g["dim_ticker"])),
    }


def gold_publish(landing: Landing, lake: Lake) -> DataFrame:
    """Write the eight gold tables (each replacing its previous version),
    register the seven views as temporary views queryable by SQL, and report
    each object's row count.  Refuses, writing nothing, when silver price,
    fundamentals and sentiment are all empty."""
    spark = landing.spark
    if all(read_silver(spark, lake, r).isEmpty() for r in ("price", "fundamentals", "sentiment")):
        raise EmptySilverError("silver price, fundamentals and sentiment are all empty")
    for name, df in gold_base_tables(landing, lake).items():
        _publish(df, lake, name)
    # Each derived table reads only the columns it needs of the written fact, so nothing is held in memory.
    for name, df in gold_derived_tables(landing, lake, read_gold(spark, lake, "fact_daily_price")).items():
        _publish(df, lake, name)
    for name, df in gold_views(spark, lake).items():
        df.createOrReplaceTempView(name)
    return object_counts(spark, lake)


def _publish(df: DataFrame, lake: Lake, name: str) -> None:
    if {"ticker", "date"} <= set(df.columns):
        publish_by_ticker(df, lake.gold(name))
    else:
        replace_dataset(df, lake.gold(name))


def object_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count and status of every published object, counted in one query."""
    rows = []
    for name, (kind, _) in GOLD_OBJECTS.items():
        df = read_gold(spark, lake, name) if kind == "table" else spark.table(name)
        rows.append(df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("object"), F.lit(kind).alias("kind"), "row_count", _status()))
    return reduce(DataFrame.union, rows)


def _status() -> Column:
    return F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status")


HEALTH = "object string, row_count bigint, status string, missing_columns array<string>"


def table_health(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per published object: row count, OK / EMPTY / MISSING and the expected
    columns it lacks (ascending)."""
    rows = []
    for name, (kind, expected) in GOLD_OBJECTS.items():
        if kind == "table":
            df = read_gold(spark, lake, name) if exists(spark, lake.gold(name)) else None
        else:
            df = spark.table(name) if spark.catalog.tableExists(name) else None
        if df is None:
            rows.append(spark.createDataFrame([(name, None, "MISSING", [])], HEALTH))
            continue
        lacking = F.array(*[F.lit(c) for c in sorted(set(expected) - set(df.columns))]).cast("array<string>")
        rows.append(df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("object"), "row_count", _status(), lacking.alias("missing_columns")))
    return reduce(DataFrame.union, rows)


def market_data_refresh(landing: Landing, lake: Lake) -> DataFrame:
    """Landing backfill, silver refresh of everything, then gold publish;
    a failing stage stops the later ones.  Returns the gold object rows."""
    landing_backfill(landing, lake).collect()
    silver_refresh(landing, lake, "all").collect()
    return gold_publish(landing, lake)
