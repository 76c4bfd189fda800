"""Research tables, price versions, reconciliation and term trends against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from quantbeam.operators import dedup, events, forecast, research, terms, versions
from quantbeam.operators.returns import TASK_ROWS
from quantbeam.plans import chain, jobs
from quantbeam.session import stored
from quantbeam.sources import audit
from quantbeam.sources.tables import Landing

UTC = dt.timezone.utc


class Until:
    """The landing tables as they were at the end of a day."""

    def __init__(self, landing: Landing, day: dt.date):
        self.landing, self.end = landing, dt.datetime.combine(day, dt.time.max, UTC)

    def __getattr__(self, name):
        table = getattr(self.landing, name)
        return table.where(F.col("landed_at") <= F.lit(self.end)) if "landed_at" in table.columns else table


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    return stored(chain.price_fact(Landing(spark, small_dir)), "test-fact")


def same(a, b):
    return a == b if a is None or b is None or not isinstance(a, float) else a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_versions_rebuild_any_past_state(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        raw = stored(chain.raw_prices(Landing(spark, folder)), "test-raw")
        history = stored(versions.price_version_history(raw), "test-versions")
        times = [r[0] for r in raw.select("received_at").distinct().orderBy("received_at").collect()]
        for at in times[::max(1, len(times) // 3)] + times[-1:]:
            then = history.where((F.col("known_from") <= F.lit(at)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(at))))
            columns = ["ticker", "date", *versions.BAR]
            want = dedup.price_dedup_latest(raw.where(F.col("received_at") <= F.lit(at))).select(columns)
            assert Counter(then.select(columns).collect()) == Counter(want.collect())


def test_a_version_needs_a_change_and_may_return(spark):
    at = lambda hour: dt.datetime(2023, 1, 2, hour, tzinfo=UTC)
    closes = [1.0, 1.0, None, None, 1.0]
    rows = [(n, n, None, dt.date(2023, 1, 2), None, None, None, c, None, None, at(n)) for n, c in enumerate(closes)]
    raw = spark.createDataFrame(rows, "line_id long, file_id long, ticker string, date date, open double, high double, low double, "
                                      "close double, adj_close double, volume long, received_at timestamp")
    got = versions.price_version_history(raw).orderBy("version").collect()
    assert [(r.version, r.close, r.file_id) for r in got] == [(1, 1.0, 0), (2, None, 2), (3, 1.0, 4)]
    assert [r.known_to for r in got] == [got[1].known_from, got[2].known_from, None]


def test_event_study_matches_plain_python(spark, small_dir, fact):
    prices = defaultdict(list)
    market = defaultdict(list)
    for r in fact.orderBy("date").collect():
        prices[r.ticker].append((r.date, r.daily_return))
        if r.daily_return is not None:
            market[r.date].append(r.daily_return)
    moves = defaultdict(list)
    scored = chain.sentiment(Landing(spark, small_dir))
    for call in scored.where("sentiment_polarity IS NOT NULL").collect():
        bucket = "POSITIVE" if call.sentiment_polarity > 0.2 else "NEGATIVE" if call.sentiment_polarity < -0.2 else "NEUTRAL"
        rows = prices[call.ticker]
        start = next((i for i, (d, _) in enumerate(rows) if 0 <= (d - call.event_date).days <= 7), None)
        for day in range(-5, 21) if start is not None else ():
            if 0 <= start + day < len(rows) and rows[start + day][1] is not None:
                date, change = rows[start + day]
                moves[bucket, day].append(change - fmean(market[date]))
    got = events.earnings_event_study(scored, fact).collect()
    assert {(r.sentiment_bucket, r.event_day) for r in got} == moves.keys()
    for r in got:
        found = moves[r.sentiment_bucket, r.event_day]
        spread = stdev(found) if len(found) > 1 else 0
        assert r.n_calls == len(found) and same(r.mean_abnormal_return, fmean(found))
        assert (r.t_stat == pytest.approx(fmean(found) / (spread / len(found) ** 0.5))) if spread else r.t_stat is None
        assert r.cumulative_abnormal_return == pytest.approx(
            sum(fmean(v) for (b, day), v in moves.items() if b == r.sentiment_bucket and day <= r.event_day), abs=1e-12)


def test_forecast_beats_unchanged_volatility_and_ignores_the_future(spark, data_root):
    fact = stored(chain.price_fact(Landing(spark, f"{data_root}/sf0.01")), "test-fact")
    cutoff, later = dt.date(2023, 7, 1), dt.date(2023, 9, 1)
    got = stored(forecast.volatility_forecast(fact, cutoff), "test-forecast")
    errors = forecast.forecast_errors(got).first()
    assert errors.forecast_error <= 0.95 * errors.unchanged_error
    assert got.where("forecast_vol IS NULL OR isnan(forecast_vol) OR forecast_vol < 0").isEmpty()
    changed = fact.withColumn("daily_return", F.when(F.col("date") < F.lit(later), F.col("daily_return")).otherwise(F.lit(0.5)))
    other = {(r.ticker, r.date): r.forecast_vol for r in forecast.volatility_forecast(changed, cutoff).collect()}
    for r in got.where(F.col("date") < F.lit(later)).collect():
        assert other[r.ticker, r.date] == pytest.approx(r.forecast_vol)
    early = forecast.volatility_forecast(fact, dt.date(2000, 1, 1))
    assert early.where("forecast_vol <> annualized_vol_20d").isEmpty()


def test_terms_need_white_space_between_words(spark):
    """Made-up sentences with odd white space and letters outside ASCII."""
    texts = ["Net debt fell. Debt  fell again, it's DEBT", None, "Étude net-debt", "", "net debt"]
    dates = [dt.date(2022, 12, 30), dt.date(2022, 12, 30), dt.date(2023, 1, 2), dt.date(2023, 1, 2), dt.date(2023, 8, 1)]
    rows = spark.createDataFrame(list(zip(texts, dates)), "text string, date date")
    used, totals = defaultdict(Counter), Counter()
    for text, date in zip(texts, dates):
        if text is None:
            continue
        quarter = date.year * 4 + (date.month - 1) // 3
        tokens = [(m.start(), m.end(), m.group().lower()) for m in re.finditer(r"(?:[^\W\d_]|')+", text)]
        pairs = {f"{a[2]} {b[2]}" for a, b in zip(tokens, tokens[1:]) if not text[a[1]:b[0]].strip()}
        totals[quarter] += 1
        used[quarter].update(pairs | {t[2] for t in tokens})
    want = {}
    for q in totals:
        for term in used[q].keys() | used.get(q - 1, {}).keys():
            share = used[q][term] / totals[q]
            before = used[q - 1][term] / totals[q - 1] if q - 1 in totals else None
            want[term, q // 4, q % 4 + 1] = (used[q][term], share, before, None if before is None else share - before)
    got = terms.transcript_term_trends(rows).collect()
    assert {(r.term, r.year, r.quarter): (r.calls, r.share, r.prev_share, r.change) for r in got} == want
    assert len(got) == len(want) and ("debt fell", 2022, 4) in want and ("net debt", 2023, 1) in want


def test_reconciliation_names_what_is_wrong(spark, small_dir, odd_dir):
    at = lambda day: dt.datetime(2023, 1, day, tzinfo=UTC)
    landings = spark.createDataFrame(
        [("price", p, n, s, at(d)) for n, (p, s, d) in enumerate([
            ("ok", "FAILED", 1), ("ok", "SUCCESS", 3), ("bad", "SUCCESS", 1), ("bad", "FAILED", 2), ("quiet", "SUCCESS", 5), ("open", "SUCCESS", 5)])],
        "source string, file_path string, file_id long, status string, received_at timestamp")
    messages = spark.createDataFrame(
        [("price", "ok", "DONE", at(3)), ("price", "ok", "FAILED", at(9)), ("price", "quiet", "DONE", at(4)), ("price", "open", "DONE", at(4)),
         ("price", "open", "PENDING", at(6)), ("price", "gone", "DONE", at(1)), (None, "ok", "DONE", at(1)), ("price", None, "DONE", at(1)),
         ("price", None, "PENDING", at(1))], "source string, file_path string, status string, created_at timestamp")
    got = {tuple(r) for r in audit.ingestion_reconciliation(messages, landings).collect()}
    assert got == {
        ("price", "ok", 2, 1, 2, 1, "OK"), ("price", "bad", 2, 1, 0, 0, "LOAD_FAILED"), ("price", "quiet", 1, 0, 1, 1, "NOT_ANNOUNCED"),
        ("price", "open", 1, 0, 2, 1, "NOT_DONE"), ("price", "gone", 0, 0, 1, 1, "NOT_LANDED"), (None, "ok", 0, 0, 1, 1, "BAD_MESSAGE"),
        ("price", None, 0, 0, 2, 1, "BAD_MESSAGE")}
    for folder in (small_dir, odd_dir):
        sums = jobs.ingestion_reconciliation(spark, folder).agg(F.sum("messages"), F.sum("landings"), F.sum("failed_landings")).first()
        audited = jobs.ingest_audit(spark, folder)
        assert tuple(sums) == (Landing(spark, folder).queue_messages.count(), audited.count(), audited.where("status = 'FAILED'").count())


def test_trailing_years_match_plain_python(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        land = Landing(spark, folder)
        figures = {}
        for r in chain.statement_long(land).where("freq = 'quarterly' AND period_date IS NOT NULL").collect():
            if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", r.value or ""):
                key = r.metric, r.ticker, r.period_date.year * 12 + r.period_date.month
                figures[key] = max(figures.get(key, (r.received_at, float(r.value))), (r.received_at, float(r.value)))
        value = lambda *key: figures.get(key, (None, None))[1]
        sectors = {r.ticker: r.sector for r in chain.ticker_dim(land).collect()}
        year = lambda metric, t, m: sum(v) if None not in (v := [value(metric, t, m - k) for k in (0, 3, 6, 9)]) else None
        want = {}
        for metric, t, m in figures:
            if metric == "TotalRevenue":
                sales, profit = year("TotalRevenue", t, m), year("NetIncome", t, m)
                want[t, m] = (sectors.get(t), sales, profit, profit / sales if sales and profit is not None else None)
        got = jobs.trailing_year_fundamentals(spark, folder).collect()
        assert got and len(got) == len(want)
        for r in got:
            t, m = r.ticker, r.quarter_end.year * 12 + r.quarter_end.month
            assert all(map(same, (r.sector, r.revenue_ttm, r.net_income_ttm, r.net_margin_ttm), want[t, m]))
            now, before = value("TotalRevenue", t, m), value("TotalRevenue", t, m - 12)
            assert r.revenue == now and same(r.revenue_growth, (now - before) / before if before else None)
            margins = [w[3] for (_, n), w in want.items() if n == m and w[0] == r.sector and w[3] is not None]
            assert r.margin_rank == 1 + sum(x > want[t, m][3] if want[t, m][3] is not None else True for x in margins)


def _tasks(table):
    return table.select(F.spark_partition_id()).distinct().count()


def test_signals_are_grouped_by_more_tasks_as_the_history_grows(spark):
    fact = spark.range(2000).selectExpr("concat('T', id) AS ticker", "DATE'2023-01-02' AS date")
    signal = fact.selectExpr("*", "1 AS value")
    assert _tasks(research.with_signals(10 * TASK_ROWS, fact, signal)) == 20
    assert research.with_signals(10 * TASK_ROWS, fact, signal).where("value = 1").count() == 2000
