"""Volatility forecasts by a model that has only seen the past."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.operators.research import with_signals
from quantbeam.operators.returns import dealt_by_ticker, ticker_window
from quantbeam.operators.risk import rolling_volatility
from quantbeam.session import stored

# Added to a volatility before its logarithm is taken, so that flat prices have one.
FLOOR = 0.01


def volatility_forecast(fact: DataFrame, cutoff: dt.date, horizon: int = 20) -> DataFrame:
    """Forecast the volatility of the next ``horizon`` price rows for every row from ``cutoff`` on.

    The logarithm of the later volatility is fitted on that of the present one and on
    its mean over the ticker's history so far, since volatility returns to a ticker's usual level.
    The model is fitted on rows whose later volatility was known before ``cutoff``; without any the
    present volatility is the forecast.  ``realised_vol`` is NULL where the later rows are missing.
    ``fact`` is a stored table, since it is counted and then read twice.
    """
    size = fact.count()
    fact = dealt_by_ticker(fact, size)
    now = f"annualized_vol_{horizon}d"
    rows = with_signals(size, fact.select("ticker", "date"), rolling_volatility(fact, horizon, 3 * horizon).select("ticker", "date", now))
    later, level = ticker_window(), F.log(F.col(now) + FLOOR)
    so_far = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(rows.select("ticker", "date", now, F.lead(now, horizon).over(later).alias("realised_vol"),
                              F.lead("date", horizon).over(later).alias("known_on"), level.alias("recent"),
                              F.avg(level).over(so_far).alias("usual")).where(F.col(now).isNotNull()), "volatility")
    past = rows.where((F.col("known_on") < F.lit(cutoff)) & F.col("realised_vol").isNotNull())
    asked = rows.where(F.col("date") >= F.lit(cutoff))
    forecast = F.col(now)
    if not past.isEmpty():
        features = VectorAssembler(inputCols=["recent", "usual"], outputCol="features")
        regression = LinearRegression(labelCol="label", predictionCol="level", solver="normal")
        model = regression.fit(features.transform(past.withColumn("label", F.log(F.col("realised_vol") + FLOOR))))
        asked = model.transform(features.transform(asked))
        forecast = F.greatest(F.exp("level") - FLOOR, F.lit(0.0))
    return asked.select("ticker", "date", now, forecast.alias("forecast_vol"), "realised_vol")


def forecast_errors(forecasts: DataFrame, horizon: int = 20) -> DataFrame:
    """One row: mean absolute error of the forecast, and of the unchanged volatility in its place."""
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("realised_vol")))
    return forecasts.agg(error("forecast_vol").alias("forecast_error"), error(f"annualized_vol_{horizon}d").alias("unchanged_error"))
