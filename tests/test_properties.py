"""Properties of deduplication and the point-in-time join on generated rows."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from quantbeam import schemas
from quantbeam.operators.dedup import price_dedup_latest

D0 = dt.date(2023, 1, 2)
T0 = dt.datetime(2023, 1, 1)

raw_rows = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 4), st.integers(0, 3),
                              st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(raw_rows)
def test_dedup_is_idempotent_and_keeps_latest(spark, rows):
    data = [(i, 1, t, D0 + dt.timedelta(days=d), None, None, None,
             None if c is None else Decimal(c), None, None, T0 + dt.timedelta(hours=h))
            for i, (t, d, h, c) in enumerate(rows)]
    raw = spark.createDataFrame(data, schemas.RAW_PRICE)
    once = price_dedup_latest(raw)
    got = {(r.ticker, r.date): r.close for r in once.collect()}
    want = {}
    for row in data:
        line_id, ticker, day, close, landed = row[0], row[2], row[3], row[7], row[10]
        key = (ticker, day)
        if key not in want or (landed, line_id) > want[key][0]:
            want[key] = ((landed, line_id), close)
    assert got == {k: v[1] for k, v in want.items()}
    assert sorted(map(tuple, price_dedup_latest(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
