"""Revisions, point-in-time fundamentals, price gaps and the signal backtest against plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from quantbeam.operators import coverage, filings, fundamentals
from quantbeam.operators.dedup import statement_index_dedup
from quantbeam.sources.statements import statement_file_index, statement_unpivot

FILES = "file_id long, file_path string, landed_at timestamp, content string"
DAY = dt.date(2023, 1, 2)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour, tzinfo=dt.timezone.utc)


def test_restatements_skip_blanks_and_identical_redeliveries(spark):
    path = "fundamentals/A/income_annual.csv"
    texts = [",2022-12-31,TTM\nTotalRevenue,100,7\nNetIncome,0,1", ",2022-12-31\nTotalRevenue,1e2\nNetIncome,",
             ",2022-12-31\nTotalRevenue,\nNetIncome,n/a", ",2022-12-31\nTotalRevenue,90\nTotalRevenue,110\nNetIncome,5"]
    files = spark.createDataFrame([(n, path, at(n + 1), t) for n, t in enumerate(texts)], FILES)
    got = filings.statement_restatements(statement_file_index(files), files).collect()
    assert {(r.metric, r.file_id, r.old_value, r.new_value, r.relative_change) for r in got} == {
        ("TotalRevenue", 3, 100.0, 110.0, 0.1), ("NetIncome", 3, 0.0, 5.0, None)}


def test_fundamentals_equal_a_rebuild_from_the_files_of_each_day(spark):
    """Made-up deliveries: late periods, revisions, and a revision that drops a period."""
    rng = random.Random(4)
    periods = ["2022-12-31", "2023-01-05", "2022-09-30", "2023-01-11"]
    rows = []
    for n in range(24):
        listed = rng.sample(periods, rng.randint(1, 3))
        cells = lambda: ",".join(rng.choice(["", "1", "2.5", "40"]) for _ in listed)
        text = f",{','.join(listed)}\nBookValuePerShare,{cells()}\nNetIncome,{cells()}\nBasicEPS,{cells()}"
        name = f"fundamentals/{rng.choice('AB')}/{rng.choice(['income', 'balance'])}_{rng.choice(['annual', 'quarterly'])}.csv"
        rows.append((n, name, at(rng.randint(1, 14), rng.randint(0, 23)), text))
    files = spark.createDataFrame(rows, FILES)
    days = [dt.date(2023, 1, d) for d in range(1, 17)]
    fact = spark.createDataFrame([(t, d, Decimal(10)) for t in ("A", "B", None) for d in days],
                                 "ticker string, date date, close decimal(18,6)")
    got = filings.point_in_time_fundamentals(fact, statement_file_index(files), files).collect()
    assert len(got) == 48
    columns = ["fiscal_date", "report_type", "freq", "net_income", "eps", "book_value_per_share"]
    for day in (1, 4, 7, 10, 14, 16):
        there = spark.createDataFrame([r for r in rows if r[2].day <= day], FILES)
        known = fundamentals.fundamentals_pivot(statement_unpivot(statement_index_dedup(statement_file_index(there)), there))
        best = {}
        for r in known.where(f"period_date <= '2023-01-{day:02}'").orderBy("period_date").collect():
            best[r.ticker] = tuple(r[c] for c in columns)
        for r in (r for r in got if r.price_date.day == day):
            assert tuple(r[c] for c in columns) == best.get(r.ticker, (None,) * 6), (day, r.ticker)
            assert r.price_to_book == (10 / r.book_value_per_share if r.book_value_per_share else None)


def test_gaps_match_plain_python(spark):
    rng = random.Random(5)
    days = [DAY + dt.timedelta(n) for n in range(40)]
    rows = [(t, d, rng.choice([None, Decimal(0), Decimal(5)])) for t in ("A", "B", "C", None) for d in days
            if rng.random() < 0.5 and d.day % 9]
    got = coverage.missing_price_ranges(spark.createDataFrame(rows, "ticker string, date date, close decimal(18,6)")).collect()
    closes = {(t, d): c for t, d, c in rows}
    market = sorted({d for _, d, c in rows if c is not None and d.weekday() < 5})
    want = set()
    for t in ("A", "B", "C", None):
        priced = [i for i, d in enumerate(market) if closes.get((t, d)) is not None]
        for i, j in zip(priced, priced[1:]):
            gap = market[i + 1:j]
            if gap:
                want.add((t, gap[0], gap[-1], len(gap), sum((t, d) in closes for d in gap)))
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
