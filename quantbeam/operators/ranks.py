"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges that the values of a group are cut into.
RANGES = 64


def with_lower_counts(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``lower``, the rows of the same group with a smaller ``value``, and ``size``, all rows of the group.

    NULL groups are groups of their own; ``value`` has no NULLs.  A group is cut at
    approximate quantiles, so many tasks order it, and equal values share a range.  The
    cuts and range totals are broadcast: a few kilobytes per group, for groups
    that are few by nature, such as months or sectors.  ``rows`` is read three times.
    """
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = rows.groupBy(*by).agg(F.percentile_approx(value, shares).alias("__cuts"))
    ranged = _joined(rows, cuts, by).withColumn("__range", F.size(F.filter("__cuts", lambda c: c < F.col(value)))).drop("__cuts")
    group = Window.partitionBy(*by)
    totals = ranged.groupBy(*by, "__range").agg(F.count("*").alias("n")).select(
        *by, "__range", F.sum("n").over(group).alias("size"),
        (F.sum("n").over(group.orderBy("__range")) - F.col("n")).alias("__before"))
    within = F.rank().over(Window.partitionBy(*by, "__range").orderBy(value)) - 1
    return (_joined(ranged, totals, [*by, "__range"]).withColumn("lower", F.col("__before") + within)
            .drop("__range", "__before"))


def _joined(rows: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of a small table; NULL keys meet."""
    few = few.withColumnsRenamed({k: f"__{k}_" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}_")) for k in keys])
    return rows.join(F.broadcast(few), same).drop(*[f"__{k}_" for k in keys])
