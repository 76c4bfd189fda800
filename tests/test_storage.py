"""File-based operators: partitioned datasets, the text store and the daily export."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from quantbeam import schemas
from quantbeam.sources.lines import lines_of, write_line_store
from quantbeam.sources.storage import (daily_price_export, partitioned_parquet_scan, partitioned_parquet_write,
                                       publish_by_ticker, replace_dataset, transcript_text_store)


def _prices(spark, tickers=("0012", "AAA"), days=3):
    rows = [(t, dt.date(2023, 1, 2) + dt.timedelta(days=d), Decimal("1"), Decimal("2"), Decimal("0.5"),
             Decimal("1.5"), None, 10, dt.datetime(2023, 1, 1)) for t in tickers for d in range(days)]
    return spark.createDataFrame(rows, schemas.CLEAN_PRICE)


def test_partitioned_write_round_trip_and_keep_on_empty(spark):
    out = tempfile.mkdtemp(prefix="qb-test-") + "/price"
    df = _prices(spark)
    back = partitioned_parquet_write(df, out, ("ticker",), "price")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.where(F.col("ticker") == "0012").count() == 3
    kept = partitioned_parquet_write(spark.createDataFrame([], schemas.CLEAN_PRICE), out, ("ticker",), "price")
    assert kept.count() == 6
    by_year = partitioned_parquet_write(df, out, ("year",), "price")
    assert by_year.columns == df.columns and by_year.count() == 6


def test_text_store_replaces(spark):
    out = tempfile.mkdtemp(prefix="qb-test-") + "/texts"
    first = spark.createDataFrame([("A", dt.date(2023, 1, 2), "old"), ("B", dt.date(2023, 1, 2), None)],
                                  schemas.TRANSCRIPT_TEXT)
    assert transcript_text_store(first, out).count() == 1
    # Made-up transcript text for the test, with characters outside ASCII and line breaks.
    text = "Résumé — line\nnext 中文 " * 500
    second = spark.createDataFrame([("C", dt.date(2023, 1, 3), text)], schemas.TRANSCRIPT_TEXT)
    rows = transcript_text_store(second, out).collect()
    assert [(r.ticker, r.text) for r in rows] == [("C", text)]


def test_daily_export_resumes(spark):
    out = tempfile.mkdtemp(prefix="qb-test-") + "/exports"
    df = _prices(spark, days=5)
    first = daily_price_export(df, out, "2023-01-02", "2023-01-04")
    assert first.count() == 6
    names = sorted(n for n in os.listdir(out) if n.endswith(".csv"))
    assert names == ["price_2023-01-02.csv", "price_2023-01-03.csv", "price_2023-01-04.csv"]
    with open(os.path.join(out, names[0])) as fh:
        assert fh.readline().strip() == "Date,Ticker,Open,High,Low,Close,Adj Close,Volume"
    second = daily_price_export(df, out, "2023-01-02", "2023-01-06")
    assert sorted({r.date for r in second.collect()}) == [dt.date(2023, 1, 5), dt.date(2023, 1, 6)]
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]


def test_scan_declared_types(spark):
    out = tempfile.mkdtemp(prefix="qb-test-") + "/fund"
    long = spark.createDataFrame([("0012", "income", "TotalRevenue", dt.date(2023, 3, 31), "1.0", "quarterly",
                                   "p", dt.datetime(2023, 1, 1))], schemas.FUNDAMENTALS_LONG)
    partitioned_parquet_write(long, out, ("ticker",), "fundamentals")
    back = partitioned_parquet_scan(spark, out, schemas.FUNDAMENTALS_LONG, ("ticker",))
    assert back.first().ticker == "0012"


def test_a_stopped_write_leaves_the_old_rows(spark, tmp_path):
    path = f"{tmp_path}/data"
    read = lambda: sorted(r.id for r in spark.read.parquet(path).collect())
    replace_dataset(spark.range(3), path)
    with pytest.raises(Exception, match="stop here"):
        replace_dataset(spark.range(100).repartition(4).select(
            F.when(F.col("id") == 77, F.raise_error(F.lit("stop here")).cast("long")).otherwise(F.col("id")).alias("id")), path)
    assert read() == [0, 1, 2]
    replace_dataset(spark.read.parquet(path).where("id > 0"), path)  # from its own rows
    assert read() == [1, 2]
    os.rename(path, f"{path}.leaving")  # a run that stopped between the renames
    replace_dataset(spark.range(5), path)
    assert read() == [0, 1, 2, 3, 4]
    assert sorted(os.listdir(tmp_path)) == ["data", "data.standby"]


def test_a_batch_reads_the_lines_of_its_own_days(spark, tmp_path):
    """The folders of all other days are unreadable."""
    files = spark.createDataFrame([(i, f"f{i}", dt.datetime(2023, 1, 1 + i // 2, 23), "Date") for i in range(8)], schemas.PRICE_FILES)
    lines = spark.range(40).selectExpr("id AS line_id", "id % 8 AS file_id", "int(id) AS line_no", *[
        f"'x' AS {c}" for c in ("date", "ticker", "open", "high", "low", "close", "adj_close", "volume")])
    store = f"{tmp_path}/lines"
    write_line_store(files, lines, store)
    for day in os.listdir(store):
        if day.startswith("landed_day=") and not day.endswith("02"):
            for part in os.listdir(f"{store}/{day}"):
                with open(f"{store}/{day}/{part}", "wb") as f:
                    f.write(b"unreadable")
    got = lines_of(files.where("file_id = 3"), store)
    assert got.columns == schemas.PRICE_LINES.fieldNames()
    assert sorted(r.line_id for r in got.collect()) == [3, 11, 19, 27, 35]


def test_one_ticker_reads_few_pages(spark, tmp_path):
    """Of 400 tickers in several files, a lookup decodes a small part of the rows."""
    rows = spark.range(200_000).selectExpr("concat('T', id % 400) AS ticker", "date_add(DATE '2020-01-01', int(id / 400)) AS date", "id")
    table = publish_by_ticker(rows.repartition(3, "ticker"), f"{tmp_path}/fact").where("ticker = 'T77'")
    assert sorted(r.id for r in table.collect()) == list(range(77, 200_000, 400))
    read = table._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 500 <= read < 60_000


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(60).selectExpr("concat('T', id) AS ticker", "id AS value")
    rows.write.partitionBy("ticker").parquet(str(tmp_path / "by_ticker"))
    context = spark.sparkContext
    context.setJobGroup("listing", "list the folders of a dataset")
    try:
        back = partitioned_parquet_scan(spark, str(tmp_path / "by_ticker"), rows.schema, ("ticker",))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism < 60
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
