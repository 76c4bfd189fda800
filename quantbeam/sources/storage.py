"""Dataset storage: partitioned Parquet datasets, the transcript text store and
the per-date CSV export.

Paths are URIs of the cluster's shared file system (``spark.checkpoint.dir``
is the default root of job outputs, see :mod:`quantbeam.session`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantbeam import schemas
from quantbeam.operators.returns import dealt_by_ticker
from quantbeam.session import exists, setting

# Datasets whose old output is kept when a rebuild comes out empty.
KEEP_ON_EMPTY = ("price", "fundamentals")


def _derived(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add a ``year`` partition column from the dataset's date column when asked for."""
    if "year" in partition_by and "year" not in df.columns:
        date_col = next(c for c in ("date", "event_date", "period_date") if c in df.columns)
        df = df.withColumn("year", F.year(date_col))
    return df


def _read_schema(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    fields = list(schema.fields)
    if "year" in partition_by and "year" not in schema.fieldNames():
        fields.append(T.StructField("year", T.IntegerType()))
    return T.StructType(fields)


def partitioned_parquet_scan(spark: SparkSession, path: str, schema: T.StructType,
                             partition_by: Sequence[str] = ()) -> DataFrame:
    """Read a dataset back with its declared schema (partition columns keep
    their declared types, so a ticker ``0012`` stays text).

    A few tasks for each core list its folders.  By default every folder, such as
    that of a ticker, gets a task of its own, which takes far longer than to list it.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        df = spark.read.schema(_read_schema(schema, partition_by)).parquet(path)
    return df.select(*schema.fieldNames())


def replace_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Write ``df`` as the dataset at ``path``; the old rows stay readable until all new ones are written.

    The new rows are written to a standby folder beside the dataset, then both trade
    places, so the previous version is kept until the next run overwrites it.  A run
    that was stopped between the renames is put right by the next one.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    fs, current = _fs(spark, path)
    standby, leaving = (_fs(spark, f"{path}.{name}")[1] for name in ("standby", "leaving"))
    if fs.exists(leaving):
        _rename(fs, leaving, standby if fs.exists(current) else current)
    df.write.mode("overwrite").options(**(options or {})).partitionBy(*partition_by).parquet(standby.toString())
    if fs.exists(current):
        _rename(fs, current, leaving)
    _rename(fs, standby, current)
    if fs.exists(leaving):
        _rename(fs, leaving, standby)
    spark.catalog.refreshByPath(path)


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


# Tables that are read by ticker carry a Bloom filter of it in every row group, sized for so many tickers.
BY_TICKER = {"parquet.bloom.filter.enabled#ticker": "true", "parquet.bloom.filter.expected.ndv#ticker": "10000"}


def publish_by_ticker(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by one in which a ticker's rows lie together, and read it back.

    Each file is sorted by ticker and date, so one ticker costs a few pages of the row
    groups that may hold it.  Rows that come out of a window by ticker are in this order
    already and are neither moved nor sorted again.
    """
    replace_dataset(df.sortWithinPartitions("ticker", "date"), path, options=BY_TICKER)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_parquet_write(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",),
                              dataset: str = "price", empty: bool | None = None,
                              size: int | None = None) -> DataFrame:
    """Replace the dataset at ``path`` with ``df``, partitioned by ``partition_by``.

    Rows are shuffled by the partition columns and by ticker, so a whole year is
    written by many tasks in parallel while each task still writes few folders.
    A ticker's own folder, bounded by its dates, gets one file.  Within a task rows are sorted by the key columns for tight
    row-group statistics.  An empty price or fundamentals input leaves the
    old output in place; a caller that knows from a cheaper read whether ``df``
    is ``empty`` says so, which spares computing it once more.  One that knows
    about how many rows there are gives ``size``, which bounds the rows that a task sorts.  Returns the dataset read back with the input's
    schema.
    """
    spark = df.sparkSession
    schema = df.schema
    if dataset in KEEP_ON_EMPTY and (df.isEmpty() if empty is None else empty):
        if exists(spark, path):
            return partitioned_parquet_scan(spark, path, schema, partition_by)
        return spark.createDataFrame([], schema)
    out = _derived(df, partition_by)
    keys = [c for c in ("ticker", "date", "event_date", "period_date") if c in out.columns and c not in partition_by]
    if partition_by:
        dealt = [*partition_by, *([] if "ticker" in partition_by else keys[:1])]
        out = out.repartition(*dealt) if size is None else dealt_by_ticker(out, size, *dealt)
    if keys:
        out = out.sortWithinPartitions(*keys)
    replace_dataset(out, path, partition_by)
    return partitioned_parquet_scan(spark, path, schema, partition_by)


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Tickers present in a dataset, ascending."""
    return df.select("ticker").where(F.col("ticker").isNotNull()).distinct().orderBy("ticker")


def transcript_text_store(texts: DataFrame, path: str) -> DataFrame:
    """Replace the text store with one row per (ticker, date) that has text and read it back."""
    rows = texts.where(F.col("text").isNotNull()).select("ticker", "date", "text")
    replace_dataset(rows, path)
    return rows.sparkSession.read.schema(schemas.TRANSCRIPT_TEXT).parquet(path)


# CSV header of an exported daily price file, and the columns it holds.
EXPORT_HEADER = ("Date", "Ticker", "Open", "High", "Low", "Close", "Adj Close", "Volume")
EXPORT_COLUMNS = ("date", "ticker", "open", "high", "low", "close", "adj_close", "volume")
EXPORT_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("Ticker", T.StringType()),
    *[T.StructField(h, schemas.PRICE) for h in ("Open", "High", "Low", "Close", "Adj Close")],
    T.StructField("Volume", T.LongType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exported_dates(spark: SparkSession, out: str) -> list[dt.date]:
    """Dates of the ``price_YYYY-MM-DD.csv`` files already in ``out``."""
    fs, p = _fs(spark, out)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("price_") and name.endswith(".csv"):
            try:
                found.append(dt.date.fromisoformat(name[len("price_"):-len(".csv")]))
            except ValueError:
                continue
    return sorted(found)


def daily_price_export(prices: DataFrame, out: str, start=None, end=None,
                       exported: Iterable[dt.date] | None = None) -> DataFrame:
    """Write cleaned prices as one ``price_YYYY-MM-DD.csv`` per market date.

    Dates in [start, end], each open if not given, later than the latest already-exported date (the
    resume mark) and not exported yet are written; ``exported`` defaults to
    the files already in ``out``, so a stopped run resumes where it left.
    Rows of one date are shuffled into one task so that each date is one
    file; the files are then renamed into place.  Returns the rows written by
    this run, read back from the CSV files.
    """
    spark = prices.sparkSession
    done = sorted(set(exported)) if exported is not None else exported_dates(spark, out)
    rows = prices
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    if done:
        rows = rows.where(F.col("date") > F.lit(done[-1]))
        rows = rows.where(~F.col("date").isin(*done))
    staging = f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (rows.select(F.col("date").alias("__day"), *[F.col(c).alias(h) for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
     .repartition("__day").sortWithinPartitions("Ticker")
     .write.mode("overwrite").partitionBy("__day").option("header", True).option("maxRecordsPerFile", 0)
     .csv(staging))
    fs, stage_path = _fs(spark, staging)
    written = []
    jvm = spark.sparkContext._jvm
    # In date order, so that a stopped run leaves no earlier date behind its resume mark.
    for day_dir in sorted(fs.listStatus(stage_path), key=lambda s: s.getPath().getName()):
        name = day_dir.getPath().getName()
        if not name.startswith("__day="):
            continue
        day = name[len("__day="):]
        parts = [s.getPath() for s in fs.listStatus(day_dir.getPath()) if s.getPath().getName().endswith(".csv")]
        target = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/price_{day}.csv")
        fs.rename(parts[0], target)
        written.append(target.toString())
    fs.delete(stage_path, True)
    if not written:
        return spark.createDataFrame([], EXPORT_SCHEMA).select(
            *[F.col(f"`{h}`").alias(c) for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
    back = spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(written)
    return back.select(*[F.col(f"`{h}`").alias(c) for c, h in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
