"""Landing tables: one Parquet dataset per feed, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantbeam.schemas import LANDING


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.schema(LANDING[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landing:
    """Lazy accessors for every landing table of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING:
            return read_landing(self.spark, self.root, name)
        raise AttributeError(name)
