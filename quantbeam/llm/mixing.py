"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a reproducible shuffled order,
repeated for as many passes as the caller allows.  An entry's virtual finish
time is the number of tokens its queue has served up to and including it,
divided by the source's weight.  Serving all queues in order of finish time
shares the budget by weight at every moment; a source that has used up its
passes simply drops out, and its share goes to the others by weight.

Running totals are computed in two levels (blocks of a queue, then rows of a
block), so a source that holds most of the rows is still served by many tasks.
Only one row of figures, the point where the budget ends, passes the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.session import stored

# Number of slots that the virtual time line is divided into when the end of
# the budget is located; only the documents of one slot are ordered exactly.
TIME_SLOTS = 8192


def cyclic_weights(docs: DataFrame, weights: list[float], source_column: str = "source") -> DataFrame:
    """(source, weight) rows: sources by code point, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.groupBy(F.col(source_column).alias("source")).agg(F.lit(1).alias("one"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(cycle, place % len(weights)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, *, share: float = 1.0,
                max_passes: int = 3, source_column: str = "source",
                shuffle_by: tuple[str, ...] = ("doc_id", "text"), seed: int = 42) -> DataFrame:
    """Decide how often each document enters the mix.

    ``weights`` holds one (source, weight) row per source, ``size`` is a
    document's number of tokens, and the budget is ``share`` of all tokens.
    Returns the rows of ``docs`` with these columns added (they replace columns
    of the same names):

    * ``size``, ``source_size``: tokens of the document and of its source;
    * ``target``: tokens that the mix owes the source: its share by weight, at
      most ``max_passes`` times its size, the excess shared among the others;
    * ``copies``, ``taken``: passes in which the document is taken, and the
      tokens that it gives;
    * ``mix_time``: virtual finish time of its first pass, the order of the mix;
    * ``pass_times``: the same of every pass in which it is taken.

    Documents without tokens, and those of a source without a positive weight,
    are never taken.  Sources may be null; repeated rows are separate entries.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    outputs = ["size", "source_size", "target", "copies", "taken", "mix_time", "pass_times"]
    columns = [c for c in docs.columns if c.lower() not in outputs]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *shuffle_by), 1)
    queue = docs.select(
        *columns, F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.col(source_column).alias("__source"),
        place.alias("__place"))
    queue = queue.withColumn("__block", F.expr(f"__place div {2**63 // blocks + 1}"))

    narrow = stored(queue.select("__source", "__block", "__place", "size"), "mix-sizes")
    before = Window.partitionBy("__source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (narrow.groupBy("__source", "__block").agg(F.sum("size").alias("block_size"))
               .withColumn("__served", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
               .withColumn("source_size", F.sum("block_size").over(Window.partitionBy("__source"))))
    sources = offsets.groupBy("__source").agg(F.max("source_size").alias("source_size"))
    sources = (sources.join(weights, F.col("__source").eqNullSafe(weights["source"]), "left")
               .select("__source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("__weight"))
               .withColumn("__limit", F.col("source_size") * F.when(F.col("__weight") > 0, max_passes).otherwise(0)))
    budget, level = _fluid_level(sources, share)
    sources = sources.withColumn("target", F.least(F.col("__limit").cast("double"), F.col("__weight") * level))
    plan = (offsets.drop("source_size", "block_size").withColumnRenamed("__source", "s").withColumnRenamed("__block", "b")
            .join(sources, F.col("s").eqNullSafe(F.col("__source"))).drop("__source"))
    plan = stored(plan, "mix-plan")

    def served(rows: DataFrame) -> DataFrame:
        """Add each pass's finish time, as an array by pass."""
        upto = Window.partitionBy("__source", "__block").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("__upto", F.sum("size").over(upto))
        rows = rows.join(plan, F.col("__source").eqNullSafe(F.col("s")) & (F.col("__block") == F.col("b")))
        finish = [(F.col("source_size") * p + F.col("__served") + F.col("__upto")) / F.col("__weight")
                  for p in range(max_passes)]
        return rows.withColumn("__finish", F.when((F.col("size") > 0) & (F.col("__weight") > 0), F.array(*finish))
                               .otherwise(F.array().cast("array<double>")))

    slot = lambda finish: F.floor(finish / (finish + F.lit(level)) * TIME_SLOTS)
    last = _end_of_budget(served(narrow), slot, budget)
    inside = lambda finish: (slot(finish) < last[0]) | (
        (slot(finish) == last[0]) & (F.struct(finish, F.col("__place")) <= F.struct(F.lit(last[1]), F.lit(last[2]).cast("long"))))
    mixed = served(queue).withColumn("copies", F.size(F.filter("__finish", inside)))
    return mixed.select(
        *columns, "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"), F.get("__finish", F.lit(0)).alias("mix_time"),
        F.slice("__finish", F.lit(1), F.col("copies")).alias("pass_times"))


def mixture(decided: DataFrame) -> DataFrame:
    """The mix itself: one row per taken pass (``pass`` counts from 0), in the order of its ``mix_time``.

    Every part of the mix then holds the sources by weight, until one has used up its passes.
    """
    columns = [c for c in decided.columns if c.lower() not in ("pass", "mix_time", "pass_times")]
    return decided.select(*columns, F.posexplode("pass_times").alias("pass", "mix_time")).orderBy("mix_time")


def _fluid_level(sources: DataFrame, share: float) -> tuple[float, float]:
    """Budget in tokens, and the virtual time at which the queues have served it.

    A source is used up at the time limit / weight.  Sources are few, so one
    ordered pass over them finds the time between two such events.
    """
    active = sources.filter("__weight > 0 and source_size > 0")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("total")).first()["total"]
    budget = float(total) * share
    order = Window.orderBy("used_up", "__source")
    steps = (active.withColumn("used_up", F.col("__limit") / F.col("__weight"))
             .withColumn("gone", F.coalesce(F.sum("__limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("left", F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("level", (F.lit(budget) - F.col("gone")) / F.col("left")))
    row = steps.agg(F.min(F.when(F.col("level") <= F.col("used_up"), F.struct("used_up", "level"))).alias("at"),
                    F.max("used_up").alias("end")).first()
    if row["end"] is None:
        return budget, 1.0
    return budget, float(row["at"]["level"] if row["at"] else row["end"])


def _end_of_budget(entries: DataFrame, slot, budget: float) -> tuple[int, float, int]:
    """(slot, finish time, place) of the last entry that the budget pays for."""
    passes = entries.select("size", "__place", F.explode("__finish").alias("finish")).withColumn("slot", slot(F.col("finish")))
    slots = passes.groupBy("slot").agg(F.sum("size").alias("n"))
    full = (slots.withColumn("upto", F.sum("n").over(Window.orderBy("slot")))
            .filter(F.col("upto") > budget).agg(F.min(F.struct("slot", (F.col("upto") - F.col("n")).alias("paid"))).alias("at"))
            .first()["at"])
    if full is None:
        return TIME_SLOTS + 1, 0.0, 0
    order = Window.partitionBy("slot").orderBy("finish", "__place").rowsBetween(Window.unboundedPreceding, 0)
    paid = (passes.filter(F.col("slot") == full["slot"]).withColumn("upto", F.sum("size").over(order) + full["paid"])
            .filter(F.col("upto") <= budget).agg(F.max(F.struct("finish", "__place")).alias("at")).first()["at"])
    return (full["slot"], paid["finish"], paid["__place"]) if paid else (full["slot"], -1.0, 0)
