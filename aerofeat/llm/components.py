"""Connected components of a graph given as edges, by alternating star steps.

In a large-star step every node links its larger neighbours to its smallest one; in a
small-star step it links its smaller neighbours and itself to the smallest.  Repeated,
the edges of each component become a star around its smallest node.  All steps are
groupings and joins; nothing is gathered on one machine, and each step is written, so
no step runs twice after a loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every node that has an edge to another: columns ``node`` and ``root``.

    ``edges`` has two columns of one ordered type.  The root is the component's smallest
    node.  Loops and repeated edges change nothing; an edge with a null end is ignored.
    """
    a, b = edges.columns
    stars = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct(), "edges")
    before = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = saved(large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least).distinct(), "stars")
        after = _state(stars)
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
