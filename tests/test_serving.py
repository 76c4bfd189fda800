"""Hand-computed cases of the serving queries."""

import datetime as dt
from decimal import Decimal

import pytest
from quantbeam.plans import serving

MONDAY, TUESDAY = dt.date(2023, 1, 2), dt.date(2023, 1, 3)


def test_ranking_of_the_newest_quarter(spark):
    rotation = spark.createDataFrame(
        [("Energy", 2022, 4, 1), ("Energy", 2023, 1, 2), (None, 2023, 1, 2), ("Health", 2023, 1, 1)],
        "sector string, year int, quarter int, momentum_rank int")
    assert [r.sector for r in serving.latest_quarter_ranking(rotation).collect()] == ["Health", None, "Energy"]


def test_current_tickers_of_one_or_all_sectors(spark):
    dim = spark.createDataFrame([("B", "Energy", True), ("A", None, True), ("C", "Energy", False)],
                                "ticker string, sector string, is_current boolean")
    assert [r.ticker for r in serving.current_tickers(dim).collect()] == ["A", "B"]
    assert [r.ticker for r in serving.current_tickers(dim, "Energy").collect()] == ["B"]


def test_lookup_of_a_bar(spark):
    bar = (MONDAY, "A", 1, 2, 1, 2, 2, 10)
    prices = spark.createDataFrame([bar], "date date, ticker string, open int, high int, low int, close int, adj_close int, volume int")
    assert [tuple(r) for r in serving.price_lookup(prices, "A", MONDAY).collect()] == [bar]
    assert serving.price_lookup(prices, "A", TUESDAY).collect() == []
    with pytest.raises(ValueError):
        serving.price_lookup(prices, "Z", MONDAY)
