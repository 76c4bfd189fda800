"""Store of price lines by arrival day, so that a batch of new files reads only its own days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantbeam import schemas

LANDED_DAY = "landed_day"


def write_line_store(files: DataFrame, lines: DataFrame, path: str) -> None:
    """Add the lines of ``files`` to the store at ``path``, one folder per day on which files landed.

    Adding files again replaces the days on which they landed, so the caller passes
    all files of a day.  A task writes whole days; only a large day is split among tasks.
    """
    dated = lines.join(files.select("file_id", F.to_date("landed_at").alias(LANDED_DAY)), "file_id")
    (dated.hint("rebalance", LANDED_DAY).sortWithinPartitions(LANDED_DAY, "file_id", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDED_DAY).parquet(path))


def lines_of(files: DataFrame, path: str) -> DataFrame:
    """The lines of some files.  Only the folders of the days on which these files landed are read."""
    spark = files.sparkSession
    days = [r[0] for r in files.select(F.to_date("landed_at")).distinct().collect()]
    schema = T.StructType([*schemas.PRICE_LINES, T.StructField(LANDED_DAY, T.DateType())])
    lines = spark.read.schema(schema).parquet(path).where(F.col(LANDED_DAY).isin(days))
    return lines.join(files.select("file_id"), "file_id", "left_semi").select(*schemas.PRICE_LINES.fieldNames())
