"""Hand-built cases for the exact semantics of each operator."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quantbeam import schemas
from quantbeam.operators.dedup import price_dedup_latest
from quantbeam.operators.returns import daily_returns

D0 = dt.date(2023, 1, 2)


def bars(spark, closes, ticker="AAA"):
    rows = [(ticker, D0 + dt.timedelta(days=i), None, None, None,
             None if c is None else Decimal(str(c)), None, 100, dt.datetime(2023, 1, 1))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schemas.CLEAN_PRICE)


def test_daily_return_nulls_and_zero(spark):
    out = daily_returns(bars(spark, [10, 0, 5, None, 8])).orderBy("date").collect()
    assert [r.daily_return for r in out] == [None, -1.0, None, None, None]
    assert out[0].next_1d_return == -1.0 and out[0].prev_close is None


def test_dedup_latest_wins_and_is_idempotent(spark):
    raw = spark.createDataFrame([
        (1, 10, "AAA", D0, None, None, None, Decimal("1"), None, 5, dt.datetime(2023, 1, 1)),
        (2, 11, "AAA", D0, None, None, None, None, None, None, dt.datetime(2023, 2, 1)),
        (3, 12, None, D0, None, None, None, Decimal("3"), None, 5, dt.datetime(2023, 1, 1)),
        (4, 12, None, D0, None, None, None, Decimal("4"), None, 5, dt.datetime(2023, 1, 1)),
    ], schemas.RAW_PRICE)
    once = price_dedup_latest(raw)
    rows = {r.ticker: r for r in once.collect()}
    assert rows["AAA"].close is None
    assert rows[None].close == Decimal("4")
    twice = price_dedup_latest(once)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_quality_rules(spark):
    from quantbeam.operators.quality import price_quality_issues
    df = spark.createDataFrame([
        ("AAA", D0, Decimal("10"), Decimal("9"), Decimal("10"), Decimal("-1"), None, -5, dt.datetime(2023, 1, 1)),
        ("BBB", D0, None, None, None, None, None, None, dt.datetime(2023, 1, 1)),
    ], schemas.CLEAN_PRICE)
    out = {(r.rule_name, r.issue_details) for r in price_quality_issues(df).collect()}
    assert ("high_gte_low", "high=9.000000 low=10.000000") in out
    assert ("price_positive", "close=-1.000000") in out
    assert ("volume_non_negative", "volume=-5") in out
    assert ("high_gte_open", "high=9.000000 open=10.000000") in out
    assert ("low_lte_close", "low=10.000000 close=-1.000000") in out
    assert all(r.ticker == "AAA" for r in price_quality_issues(df).collect())


def test_asof_join_point_in_time(spark):
    from quantbeam.operators.fundamentals import fundamental_history
    prices = spark.createDataFrame([("AAA", dt.date(2023, 3, 30)), ("AAA", dt.date(2023, 3, 31)),
                                    ("AAA", dt.date(2023, 7, 1))], "ticker string, date date")
    fact = spark.createDataFrame([
        ("AAA", dt.date(2023, 3, 31), "income", "quarterly", 5.0, 1.0, None, None, None, None, dt.date(2023, 3, 31)),
        ("AAA", dt.date(2023, 6, 30), "income", "quarterly", None, 2.0, None, None, None, None, dt.date(2023, 6, 30)),
    ], "ticker string, fiscal_date date, report_type string, freq string, revenue double, net_income double, "
       "total_assets double, total_liabilities double, eps double, book_value_per_share double, period_date date")
    out = {r.price_date: r for r in fundamental_history(prices, fact).collect()}
    assert out[dt.date(2023, 3, 30)].fiscal_date is None
    assert out[dt.date(2023, 3, 31)].revenue == 5.0
    assert out[dt.date(2023, 7, 1)].revenue is None and out[dt.date(2023, 7, 1)].net_income == 2.0


def test_sentiment_buckets_thresholds(spark):
    from quantbeam.operators.sentiment import sentiment_binned_returns
    ev = spark.createDataFrame([("A", D0, 0.2, 0.5, None, 0.01, None), ("B", D0, -0.2, 0.5, None, 0.03, None),
                                ("C", D0, None, None, None, 0.5, None), ("D", D0, 0.9, 1.0, None, None, None)],
                               "ticker string, event_date date, sentiment_polarity double, "
                               "sentiment_subjectivity double, close_on_event decimal(18,6), "
                               "next_1d_return double, next_5d_return double")
    out = {r.sentiment_bucket: r for r in sentiment_binned_returns(ev).collect()}
    assert set(out) == {"NEUTRAL", "POSITIVE"}
    assert out["NEUTRAL"].transcript_count == 2 and out["NEUTRAL"].avg_1d_return == 0.02
    assert out["POSITIVE"].transcript_count == 1 and out["POSITIVE"].avg_1d_return is None


def test_sentiment_blank_and_unmatched(spark):
    from quantbeam.operators.sentiment import transcript_sentiment
    lex = spark.createDataFrame([("strong", 0.5, 0.7), ("weak", -0.4, 0.6)], schemas.SENTIMENT_LEXICON)
    texts = spark.createDataFrame([("A", D0, "Strong quarter, STRONG demand; weak margins."), ("B", D0, " \n "),
                                   ("C", D0, "nothing here"), ("D", D0, None)], schemas.TRANSCRIPT_TEXT)
    out = {r.ticker: r for r in transcript_sentiment(texts, lex).collect()}
    assert out["A"].sentiment_polarity == pytest.approx((0.5 + 0.5 - 0.4) / 3)
    assert out["B"].sentiment_polarity is None and out["D"].sentiment_subjectivity is None
    assert out["C"].sentiment_polarity == 0.0 and out["C"].sentiment_subjectivity == 0.0


def test_calendar_counts(spark):
    from quantbeam.operators.dimensions import dim_date
    cal = dim_date(spark)
    agg = cal.agg(F.count(F.lit(1)), F.sum(F.col("is_trading_day").cast("int")),
                  F.sum(F.col("is_holiday").cast("int"))).first()
    assert tuple(agg) == (36890, 25629, 808)
    assert cal.where((F.col("year") == 2024) & F.col("is_trading_day")).count() == 254
    thanks = cal.where((F.col("year") == 2023) & (F.col("holiday_name") == "Thanksgiving")).first()
    assert thanks.date == dt.date(2023, 11, 30)
    first = cal.where(F.col("trading_day_offset") == 0).first()
    assert first.date == dt.date(2000, 1, 3)
    july4 = cal.where(F.col("date") == dt.date(2024, 7, 4)).first()
    assert july4.is_holiday and not july4.is_trading_day


def test_scd2_versions(spark):
    from quantbeam.operators.dimensions import scd2_history
    obs = spark.createDataFrame([
        (1, "T", "Co", "A", "X", dt.date(2019, 1, 1)), (2, "T", "Co", "A", "X", dt.date(2020, 1, 1)),
        (3, "T", "Co2", "B", "X", dt.date(2021, 1, 1)),
        (4, "U", "U1", "S", "A", dt.date(2019, 1, 1)), (5, "U", "U1", "S", "B", dt.date(2021, 1, 1)),
        (6, "V", "V1", None, None, dt.date(2019, 1, 1)), (7, "V", "V2", None, None, dt.date(2020, 1, 1)),
    ], "file_id long, ticker string, company_name string, sector string, industry string, report_date date")
    rows = sorted((r.ticker, r.sector, r.industry, r.valid_from, r.valid_to, r.is_current)
                  for r in scd2_history(obs).collect())
    assert rows == [
        ("T", "A", "X", dt.date(2020, 1, 1), dt.date(2020, 12, 31), False),
        ("T", "B", "X", dt.date(2021, 1, 1), dt.date(2099, 12, 31), True),
        ("U", "S", "A", dt.date(2019, 1, 1), dt.date(2020, 12, 31), False),
        ("U", "S", "B", dt.date(2021, 1, 1), dt.date(2099, 12, 31), True),
        ("V", None, None, dt.date(2020, 1, 1), dt.date(2099, 12, 31), True),
    ]


def test_profile_parsing_matches_python_csv(spark):
    import csv
    import io

    from quantbeam.sources.profiles import profile_csv_scan
    # Made-up profile text for the test: quoted commas, doubled quotes, a line break and padding.
    content = (',Value\nshortName," Acme, Inc.  "\n sector , Tech  \nindustry,\n'
               'longBusinessSummary,"Line one\nline ""two"", end"\n,blank key\nSector,Other\r\n')
    files = spark.createDataFrame([(1, "profiles/ACME_profile_metadata.csv", dt.datetime(2023, 1, 1), content)],
                                  schemas.TEXT_FILES)
    got = [(r.metric, r.value) for r in profile_csv_scan(files).collect()]
    want = []
    for rec in list(csv.reader(io.StringIO(content)))[1:]:
        key = rec[0].strip() if rec else ""
        val = rec[1].strip() if len(rec) > 1 else ""
        if key:
            want.append((key, val or None))
    assert got == want


def test_statement_unpivot_own_headers(spark):
    from quantbeam.operators.dedup import statement_index_dedup
    from quantbeam.sources.statements import statement_file_index, statement_unpivot
    files = spark.createDataFrame([
        (1, "fundamentals/AAA/income_quarterly.csv", dt.datetime(2023, 1, 1),
         ",2023-12-31,2023-09-30\r\nTotalRevenue,500.0,450.0\r\nNetIncome,,40.0\r\n"),
        (2, "fundamentals/AAA/income_annual.csv", dt.datetime(2023, 1, 1),
         ",2022-12-31,TTM\nTotalRevenue,1800.0\n"),
        (3, "fundamentals/AAA/income.csv", dt.datetime(2023, 1, 1), ",2022-12-31\nTotalRevenue,1\n"),
    ], schemas.TEXT_FILES)
    index = statement_file_index(files)
    assert sorted(r.file_id for r in index.collect()) == [1, 2]
    long = {(r.freq, r.metric, r.period_date, r.value) for r in
            statement_unpivot(statement_index_dedup(index), files).collect()}
    assert long == {
        ("quarterly", "TotalRevenue", dt.date(2023, 12, 31), "500.0"),
        ("quarterly", "TotalRevenue", dt.date(2023, 9, 30), "450.0"),
        ("quarterly", "NetIncome", dt.date(2023, 12, 31), None),
        ("quarterly", "NetIncome", dt.date(2023, 9, 30), "40.0"),
        ("annual", "TotalRevenue", dt.date(2022, 12, 31), "1800.0"),
        ("annual", "TotalRevenue", None, None),
    }


def test_price_ingest_whole_file_or_nothing(spark):
    from quantbeam.sources.prices import price_file_ingest
    files = spark.createDataFrame([
        (1, "prices/f/price_2024-03-04.csv", dt.datetime(2024, 3, 4), "Date,Ticker,Open,High,Low,Close,Volume"),
        (2, "prices/f/price_2024-03-05.csv", dt.datetime(2024, 3, 5), "Date,Ticker,Open,High,Low,Close,Adj Close,Volume"),
        (3, "prices/f/price_20240306.csv", dt.datetime(2024, 3, 6), "Date,Ticker,Open,High,Low,Close,Adj Close,Volume"),
    ], schemas.PRICE_FILES)
    # Made-up price lines for the test; file 2 carries a deliberately unreadable cell.
    lines = spark.createDataFrame([
        (10, 1, 1, "03/01/2024", "AAA", " 10.0 ", "10.6", "9.8", "61.560001373291016", None, "1200.0"),
        (11, 1, 2, "2024-03-04", "BBB", "NaN", "n/a", "", None, None, "-7.9"),
        (12, 2, 1, "2024-03-05", "AAA", "10", "11", "9", "1,234.50", "10", "100"),
        (13, 3, 1, "2024-03-06", "AAA", "10", "11", "9", "10", "10", "100"),
    ], schemas.PRICE_LINES)
    out = {r.line_id: r for r in price_file_ingest(files, lines).collect()}
    assert set(out) == {10, 11}
    assert out[10].date == dt.date(2024, 3, 4) and out[10].volume == 1200
    assert out[10].close == Decimal("61.560001") and out[10].open == Decimal("10.000000")
    assert out[11].open is None and out[11].high is None and out[11].volume == -7


def test_lookups_raise(spark):
    from quantbeam.operators.fundamentals import fundamentals_cutoff
    from quantbeam.plans.serving import price_lookup, transcript_fetch
    prices = bars(spark, [1, 2])
    with pytest.raises(ValueError):
        price_lookup(prices, "ZZZ", D0)
    assert price_lookup(prices, "AAA", D0 + dt.timedelta(days=10)).count() == 0
    long = spark.createDataFrame([], schemas.FUNDAMENTALS_LONG)
    with pytest.raises(ValueError):
        fundamentals_cutoff(long, "AAA", "monthly")
    with pytest.raises(ValueError):
        fundamentals_cutoff(long, "AAA", "annual", "2023-13-01")
    with pytest.raises(ValueError):
        fundamentals_cutoff(long, "AAA", "annual")
    docs = spark.createDataFrame([], schemas.BINARY_FILES)
    with pytest.raises(FileNotFoundError):
        transcript_fetch(docs, "AAA", "2023-01-02")


def test_text_extract_errors(spark):
    from quantbeam.sources.transcripts import transcript_file_index, transcript_text_extract
    # Made-up transcript bytes for the test; BBB is deliberately not valid UTF-8.
    docs = spark.createDataFrame([
        (1, "transcripts/AAA_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray("  Page one — é \f\f page two\n".encode())),
        (2, "transcripts/BBB_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray(b"\xff\xfe bad")),
        (3, "transcripts/CCC_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray(b"")),
        (4, "transcripts/DDD_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray(b" \f \n")),
        (5, "transcripts/EEE_2023-02-30.pdf", dt.datetime(2023, 1, 2), bytearray(b"x")),
    ], schemas.BINARY_FILES)
    index = transcript_file_index(docs)
    assert index.count() == 4
    out = {r.ticker: r for r in transcript_text_extract(index, docs).collect()}
    assert out["AAA"].text == "Page one — é\npage two" and out["AAA"].error is None
    assert all(out[t].text is None and out[t].error for t in ("BBB", "CCC", "DDD"))


def test_universe_clean(spark):
    from quantbeam.operators.tickers import ticker_list, ticker_universe_clean
    raw = spark.createDataFrame([(1, " aapl\t"), (2, "AAPL"), (3, "BRK.B"), (4, "#N/A"), (5, "12345"),
                                 (6, None), (7, "ÉCO"), (8, ""), (9, "A B")], schemas.TICKER_LIST_ROWS)
    assert [r.ticker for r in ticker_universe_clean(raw).collect()] == ["AAPL", "ÉCO"]
    assert [r.tickers for r in ticker_list(raw).collect()] == ["", " aapl\t", "#N/A", "12345", "A B", "AAPL",
                                                                "BRK.B", "ÉCO"]


def test_no_python_udf_and_no_nested_loop(spark, small_dir):
    from quantbeam.plans import jobs
    for job in (jobs.fundamental_history, jobs.transcript_sentiment, jobs.market_daily_summary,
                jobs.profile_csv_scan, jobs.sector_rotation):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_report_date_ignores_session_time_zone(spark):
    from quantbeam.operators.dimensions import profile_pivot
    kv = spark.createDataFrame([(1, "T", 1, "shortName", "Co", dt.datetime(2022, 1, 5, 3, 0)),
                                (1, "T", 2, "sector", "S", dt.datetime(2022, 1, 5, 3, 0)),
                                (1, "T", 3, "industry", "I", dt.datetime(2022, 1, 5, 3, 0))],
                               "file_id long, ticker string, line_no long, metric string, value string, "
                               "received_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert profile_pivot(kv).first().report_date == dt.date(2022, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
