"""Research tables: the panel that return models are fitted on, and portfolios sorted by a factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.functions.cells import utc_date
from quantbeam.functions.numeric import relative_change, safe_ratio
from quantbeam.operators.asof import asof_join
from quantbeam.operators.dedup import latest_by
from quantbeam.operators.ranks import with_lower_counts
from quantbeam.operators.returns import dealt_by_ticker, ticker_window
from quantbeam.operators.risk import momentum_signals, rolling_ar1, rolling_volatility
from quantbeam.session import stored


def with_signals(size: int, fact: DataFrame, *signals: DataFrame) -> DataFrame:
    """``fact`` with the columns of each table of signals for the same ticker and date, NULL without a row.

    A signal table has at most one row per row of ``fact``.  All tables are stacked and
    grouped once instead of joined one by one, so NULL tickers meet too.  ``size`` is about
    the number of rows of ``fact``; a task groups a bounded number of them, by ticker.
    """
    stacked = fact
    for table in signals:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    stacked = dealt_by_ticker(stacked, size * (1 + len(signals)))
    return stacked.groupBy("ticker", "date").agg(*[F.max(c).alias(c) for c in stacked.columns if c not in ("ticker", "date")])


def known_sectors(profiles: DataFrame, profile_files: DataFrame) -> DataFrame:
    """(ticker, since, sector): the sector of the newest complete profile from each arrival day on."""
    landed = profiles.join(profile_files.select("file_id", "landed_at"), "file_id")
    return latest_by(landed.withColumn("since", utc_date(F.col("landed_at"))), ["ticker", "since"],
                     [F.desc("landed_at"), F.desc("file_id")]).select("ticker", "since", "sector")


def known_calls(index: DataFrame, scores: DataFrame) -> DataFrame:
    """(ticker, since, call_date, sentiment_polarity): the newest call that is known from each day on.

    ``index`` holds all transcript landings and ``scores`` the polarity of each by
    ``file_id``.  A landing counts from its arrival day, or from its call's day if that is
    later.  Of several landings of a call the latest one so far counts.
    """
    call = F.struct(F.col("event_date").alias("call_date"), "received_at", "file_id", "sentiment_polarity")
    days = (index.join(scores, "file_id").withColumn("since", F.greatest("event_date", utc_date(F.col("received_at"))))
            .groupBy("ticker", "since").agg(F.max(call).alias("call")))
    upto = Window.partitionBy("ticker").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("call", F.max("call").over(upto)).select(
        "ticker", "since", "call.call_date", "call.sentiment_polarity")


def research_panel(fact: DataFrame, fundamentals: DataFrame, sectors: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per price row: signals, what was known by then, and the later return to predict.

    The last three tables say what is known of a ticker from a day on (``since``), so
    a landing never changes rows dated before its arrival.  ``fact`` is a stored table,
    since it is counted and then read several times.
    """
    size = fact.count()
    fact = dealt_by_ticker(fact, size)
    panel = with_signals(size, fact.select("ticker", "date", "close", "daily_return", "next_5d_return"),
                         momentum_signals(fact).select("ticker", "date", "momentum_20d"),
                         rolling_volatility(fact).select("ticker", "date", "annualized_vol_20d"),
                         rolling_ar1(fact).select("ticker", "date", "beta_ar1"))
    for table, columns in ((fundamentals, ("fiscal_date", "revenue", "net_income", "book_value_per_share")),
                           (sectors, ("sector",)), (calls, ("call_date", "sentiment_polarity"))):
        panel = asof_join(panel, table, by="ticker", left_on="date", right_on="since", right_cols=columns, size=size)
    return panel.select(
        "ticker", "date", "close", "daily_return", "momentum_20d", "annualized_vol_20d", "beta_ar1", "fiscal_date", "revenue",
        "net_income", safe_ratio(F.col("close"), F.col("book_value_per_share")).alias("price_to_book"), "sector", "call_date",
        "sentiment_polarity", "next_5d_return")


def factor_portfolio_returns(fact: DataFrame, fundamentals: DataFrame, portfolios: int = 5) -> DataFrame:
    """Mean return over the next month of portfolios sorted by value, momentum and volatility.

    A ticker enters a month with its last row that has a close above 0.  Portfolio 1
    holds the smallest factor values and equal values share a portfolio.  ``spread`` is the
    return of the last portfolio minus that of the first.  ``fact`` is a stored table.
    """
    size = fact.count()
    fact = dealt_by_ticker(fact, size)
    rows = with_signals(size, fact.select("ticker", "date", "close"), momentum_signals(fact).select("ticker", "date", "momentum_60d"),
                        rolling_volatility(fact).select("ticker", "date", "annualized_vol_60d"))
    rows = rows.where("close > 0").withColumn("month", F.trunc("date", "month"))
    ends = latest_by(rows, ["ticker", "month"], [F.desc("date")])
    following = F.lead(F.struct("month", "close")).over(ticker_window())
    ends = ends.withColumn("next", following).withColumn("month_return", F.when(
        F.col("next.month") == F.add_months("month", 1), relative_change(F.col("next.close"), F.col("close")))).drop("next")
    ends = asof_join(ends, fundamentals, by="ticker", left_on="date", right_on="since", right_cols=("book_value_per_share",),
                     size=size)
    factors = {"value": safe_ratio(F.col("book_value_per_share"), F.col("close")), "momentum": F.col("momentum_60d"),
               "volatility": F.col("annualized_vol_60d")}
    each = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("exposure")) for name, value in factors.items()])
    held = stored(ends.select("month", "month_return", F.inline(each)).where("exposure IS NOT NULL"), "factor-exposures")
    placed = with_lower_counts(held, ["factor", "month"], "exposure")
    portfolio = (F.floor(F.col("lower") * portfolios / F.col("size")) + 1).cast("int")
    returns = placed.groupBy("factor", "month", portfolio.alias("portfolio")).agg(
        F.count("*").alias("holdings"), F.avg("month_return").alias("portfolio_return"))
    end = lambda n: F.max(F.when(F.col("portfolio") == n, F.col("portfolio_return"))).over(Window.partitionBy("factor", "month"))
    return returns.withColumn("spread", end(portfolios) - end(1))
