"""The history of corrections: every version of a daily bar and when it was the valid one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.operators.dedup import latest_by

BAR = ("open", "high", "low", "close", "adj_close", "volume")


def price_version_history(raw: DataFrame) -> DataFrame:
    """One row per version of a (ticker, date) bar, valid from ``known_from`` until ``known_to``.

    The versions valid at any time are the rows that deduplication would keep of
    the landings up to then.  Landings that repeat the bar open no version, a
    return to old values does.  ``known_to`` is NULL for the newest version.
    """
    seen = latest_by(raw, ["ticker", "date", "received_at"], [F.desc("line_id")])
    arrivals = Window.partitionBy("ticker", "date").orderBy("received_at")
    bar = F.struct(*BAR)
    changed = seen.withColumn("__same", bar.eqNullSafe(F.lag(bar).over(arrivals))).where("NOT __same")
    return changed.select("ticker", "date", F.row_number().over(arrivals).alias("version"), F.col("received_at").alias("known_from"),
                          F.lead("received_at").over(arrivals).alias("known_to"), *BAR, "file_id")
