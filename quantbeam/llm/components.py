"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) rows for every linked node; ``root`` is the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``, one row per undirected link, in
    any direction.  Each pass hangs a node's larger neighbours, then its smaller
    ones, onto the smallest neighbour.  The number of links never grows, and a
    node with very many neighbours is reduced by partial aggregation and a
    join, so it is never gathered in one task.  The passes end when the links
    form stars; a long chain takes a logarithmic number of them.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        edges = stored(small.select("node", F.col("low").alias("root"))
                       .union(small.filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root")))
                       .distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == seen:
            return edges
        seen = state
