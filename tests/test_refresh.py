"""The refresh chain: reruns, refusal on empty input, table health and the extractor hook."""

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from quantbeam import schemas
from quantbeam.operators import returns
from quantbeam.plans import chain, refresh
from quantbeam.session import stored
from quantbeam.sources.prices import price_file_facts, price_file_hash
from quantbeam.sources.storage import partitioned_parquet_write
from quantbeam.sources.tables import Landing


def _lake():
    return refresh.Lake(tempfile.mkdtemp(prefix="qb-lake-"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rerun_appends_raw_but_keeps_silver_and_gold(spark, small_dir):
    land, lake = Landing(spark, small_dir), _lake()
    first = _rows(refresh.market_data_refresh(land, lake))
    price1 = _rows(refresh.read_silver(spark, lake, "price"))
    vol1 = _rows(refresh.read_gold(spark, lake, "fact_rolling_volatility"))
    raw1 = refresh.read_raw(spark, lake, "price").count()
    second = _rows(refresh.market_data_refresh(land, lake))
    assert refresh.read_raw(spark, lake, "price").count() == 2 * raw1
    assert second == first
    assert _rows(refresh.read_silver(spark, lake, "price")) == price1
    assert _rows(refresh.read_gold(spark, lake, "fact_rolling_volatility")) == vol1
    health = {r.object: r for r in refresh.table_health(spark, lake).collect()}
    assert len(health) == 15 and all(r.missing_columns == [] for r in health.values())
    assert spark.sql("SELECT count(*) FROM v_market_daily_summary").first()[0] > 0


def test_gold_refuses_empty_silver(spark, small_dir):
    lake = _lake()
    with pytest.raises(refresh.EmptySilverError):
        refresh.gold_publish(Landing(spark, small_dir), lake)
    health = {r.object: r for r in refresh.table_health(spark, lake).collect()}
    assert all(health[name].status == "MISSING" and health[name].row_count is None
               for name, (kind, _) in refresh.GOLD_OBJECTS.items() if kind == "table")


def test_silver_refresh_one_resource(spark, small_dir):
    land, lake = Landing(spark, small_dir), _lake()
    refresh.landing_backfill(land, lake).collect()
    out = refresh.silver_refresh(land, lake, "price").collect()
    assert [r.resource for r in out] == ["price"] and out[0].rows > 0
    with pytest.raises(ValueError):
        refresh.silver_refresh(land, lake, "dividends")


def test_python_extractor_hook(spark):
    from quantbeam.sources.transcripts import transcript_file_index, transcript_text_extract
    # Made-up transcript bytes for the test; BBB is deliberately not valid UTF-8.
    docs = spark.createDataFrame([
        (1, "transcripts/AAA_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray(b" one \f two ")),
        (2, "transcripts/BBB_2023-01-02.pdf", dt.datetime(2023, 1, 2), bytearray(b"\xff")),
    ], schemas.BINARY_FILES)

    def pages(content: bytes) -> list[str]:
        return content.decode("utf-8").split("\f")

    out = {r.ticker: r for r in transcript_text_extract(transcript_file_index(docs), docs, pages).collect()}
    assert out["AAA"].text == "one\ntwo" and out["AAA"].error is None
    assert out["BBB"].text is None and "UnicodeDecodeError" in out["BBB"].error


def test_rolling_tables_are_built_by_more_tasks_as_the_fact_grows(spark, small_dir, monkeypatch):
    land = Landing(spark, small_dir)
    fact = stored(chain.price_fact(land), "test-fact")
    monkeypatch.setattr(returns, "TASK_ROWS", fact.count() // 12)
    tables = refresh.gold_derived_tables(land, _lake(), fact)
    for name in ("fact_rolling_volatility", "fact_momentum_signals", "fact_ar1_results"):
        assert tables[name].select(F.spark_partition_id()).distinct().count() > 4


def test_prices_are_cleaned_by_more_tasks_as_the_history_grows(spark, small_dir, monkeypatch):
    land = Landing(spark, small_dir)
    want = _rows(chain.clean_prices(land))
    monkeypatch.setattr(returns, "TASK_ROWS", land.price_lines.count() // 40)
    assert chain.lines_by_file(land).rdd.getNumPartitions() >= 40
    clean = chain.clean_prices(land)
    assert clean.select(F.spark_partition_id()).distinct().count() >= 40
    assert _rows(clean) == want


def test_a_dataset_of_known_size_is_written_by_more_tasks_as_it_grows(spark, tmp_path):
    rows = spark.range(2000).selectExpr("concat('T', id) AS ticker", "DATE'2023-01-02' AS date")
    back = partitioned_parquet_write(rows, str(tmp_path / "price"), size=20 * returns.TASK_ROWS)
    assert back.select(F.input_file_name()).distinct().count() == 20
    assert _rows(back) == _rows(rows)


def test_price_files_are_checked_and_hashed_without_sorting_all_lines(spark):
    # Made-up files: one under the full header, one under a shorter one in another order.
    full, short = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume", "Ticker,Date,Close"
    files = spark.createDataFrame([(n, f"prices/a/price_2023-01-0{n}.csv", dt.datetime(2023, 1, n), h)
                                   for n, h in ((1, full), (2, short), (3, full))], schemas.PRICE_FILES)
    lines = spark.createDataFrame([
        (12, 1, 2, "2023-01-01", "BBB", " nan ", "", None, "x1", "5", "1e3"),
        (11, 1, 1, "2023-01-01", "AAA", "1", "2", "0.5", "1.5", "1.5", "7.0"),
        (21, 2, 1, "2023-01-02", "CCC", None, None, None, "N/A", None, None)], schemas.PRICE_LINES)
    facts = price_file_facts(files, lines)
    assert "SortAggregate" not in facts._jdf.queryExecution().executedPlan().toString()
    assert {r.file_id: (r.n_lines, r.bad_cells) for r in facts.collect()} == {1: (2, 1), 2: (1, 0), 3: (0, 0)}
    texts = {1: (f"{full}\n2023-01-01,AAA,1,2,0.5,1.5,1.5,7.0\n2023-01-01,BBB, nan ,,,x1,5,1e3\n", "AAA"),
             2: (f"{short}\nCCC,2023-01-02,N/A\n", "CCC"), 3: (f"{full}\n", None)}
    assert {r.file_id: (r.file_hash, r.first_ticker) for r in price_file_hash(files, lines).collect()} == {
        n: (hashlib.md5(text.encode()).hexdigest(), ticker) for n, (text, ticker) in texts.items()}
