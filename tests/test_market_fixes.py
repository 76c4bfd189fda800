"""Hand-computed cases of the price, sentiment and sector jobs."""

import datetime as dt
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql import functions as F

from quantbeam.functions.numeric import round_half_up
from quantbeam.operators import  tickers
from quantbeam.operators.sentiment import transcript_sentiment
from quantbeam.sources.prices import price_file_ingest
from quantbeam.sources.storage import daily_price_export


def test_large_values_round_to_themselves(spark):
    row = spark.range(1).select(round_half_up(F.lit(5e13), 6), round_half_up(F.lit(-5e11), 8), round_half_up(F.lit(0.125), 2))
    assert tuple(row.first()) == (5e13, -5e11, 0.13)


def test_tickers_that_look_like_missing_values_stay(spark):
    landed = dt.datetime(2023, 1, 3)
    header = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume"
    files = spark.createDataFrame([(1, "prices/a/price_2023-01-02.csv", landed, header)],
                                  "file_id long, file_path string, landed_at timestamp, header string")
    lines = spark.createDataFrame(
        [(i, 1, i, "2023-01-02", t, "1", "1", "1", "1", "1", "5.0") for i, t in enumerate(["NA", "NAN", None])],
        "line_id long, file_id long, line_no int, date string, ticker string, open string, high string, low string, "
        "close string, adj_close string, volume string")
    assert {r.ticker for r in price_file_ingest(files, lines).collect()} == {"NA", "NAN", None}


def test_letters_are_split_before_lower_casing(spark):
    texts = spark.createDataFrame([("A", dt.date(2023, 1, 2), "İgood Good"), ("B", dt.date(2023, 1, 2), "İgood")],
                                  "ticker string, date date, text string")
    lexicon = spark.createDataFrame([("good", 0.5, 0.25)], "word string, polarity double, subjectivity double")
    got = {r.ticker: r.sentiment_polarity for r in transcript_sentiment(texts, lexicon).collect()}
    assert got == {"A": 0.5, "B": 0.0}


def test_matrix_keeps_null_and_case_variants(spark):
    cell = "struct<Ticker:string,Open:double,High:double,Low:double,Close:double,`Adj Close`:double,Volume:bigint>"
    day = dt.date(2023, 1, 2)
    rows = [(day, [("abc", 1.0, None, None, None, None, None), ("ABC", None, None, None, 2.0, None, None)]),
            (day, [(None, None, None, None, None, None, 7), ("GONE", None, None, None, None, None, None)])]
    got = tickers.price_wide_to_long(spark.createDataFrame(rows, f"Date date, cells array<{cell}>"))
    assert {(r.ticker, r.open, r.close, r.volume) for r in got.collect()} == {
        ("abc", 1.0, None, None), ("ABC", None, 2.0, None), (None, None, None, 7)}


def test_vendor_transcripts_of_the_universe(spark):
    vendor = spark.createDataFrame([("AAA", "2023-01-02 16:30:00", "x"), ("ZZZ", "2023-01-02 16:30:00", "y")],
                                   "symbol string, date string, content string")
    universe = spark.createDataFrame([("AAA",)], "ticker string")
    assert [(r.ticker, r.date) for r in tickers.transcripts_in_universe(vendor, universe).collect()] == [
        ("AAA", dt.date(2023, 1, 2))]


def test_export_writes_every_row_of_a_date(spark, tmp_path):
    days = [dt.date(2023, 1, 2), dt.date(2023, 1, 3)]
    rows = [(t, d, 1.0, 1.0, 1.0, 1.0, 1.0, 5) for d in days for t in "ABC"]
    prices = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, "
                                         "adj_close double, volume long")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        assert daily_price_export(prices, f"{tmp_path}/out", days[0], days[1]).count() == 6
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
