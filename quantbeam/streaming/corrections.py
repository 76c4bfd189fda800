"""Late price corrections applied as a stream.

Every micro-batch of price file arrivals is ingested into the raw layer
(partitioned by batch and market date), then the cleaned prices of the
market dates the batch touched are rebuilt from all raw rows of those dates
and written with dynamic partition overwrite, so untouched dates are left
alone.  There is no lateness limit: a correction landing months later
rebuilds its date and wins by its later landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantbeam import schemas
from quantbeam.operators.dedup import price_dedup_latest
from quantbeam.sources.lines import lines_of
from quantbeam.sources.prices import price_file_ingest
from quantbeam.streaming.files import feed_stream

RAW_BY_DATE = T.StructType([*(f for f in schemas.RAW_PRICE.fields if f.name != "date"),
                            T.StructField("batch", T.LongType()), T.StructField("date", T.DateType())])


BATCH_SCHEMA = T.StructType([*(f for f in schemas.RAW_PRICE.fields if f.name != "date"),
                             T.StructField("date", T.DateType())])


def _by_date(df: DataFrame) -> DataFrame:
    """Bring a date's rows together, so that its folder gets one file and not one of every task; large dates are split."""
    return df.hint("rebalance", "date")


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_BY_DATE).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_PRICE).parquet(path).select(*schemas.CLEAN_PRICE.fieldNames())


def stream_price_corrections(spark: SparkSession, arrivals: str, line_store: str, raw_path: str,
                             clean_path: str, checkpoint: str, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Run the correction stream over all arrivals and return the cleaned prices."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        lines = lines_of(files, line_store)
        raw = price_file_ingest(files, lines)
        batch_dir = f"{raw_path}/batch={batch_id}"
        _by_date(raw).write.mode("overwrite").partitionBy("date").parquet(batch_dir)
        # Market dates touched by the batch: bounded by the calendar span.
        touched = [r["date"] for r in
                   spark.read.schema(BATCH_SCHEMA).parquet(batch_dir).select("date").distinct().collect()]
        files.unpersist()
        if not touched:
            return
        rebuilt = price_dedup_latest(_read_raw(spark, raw_path).where(F.col("date").isin(*touched)))
        (_by_date(rebuilt).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(clean_path))

    query = (feed_stream(spark, arrivals, "price_files", max_files_per_trigger).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_clean(spark, clean_path)
