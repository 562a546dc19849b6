"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insight_engine.session import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the links (``a``, ``b``).

    Large-star and small-star steps alternate: every node links its larger neighbours, then its smaller ones, to
    the smallest node it knows, until each node points straight at its component's smallest.  The
    number of rounds grows with the logarithm of the longest path.  Each round is stored.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                   "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = saved(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .distinct(), "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = saved(large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                                      .alias("a"), F.col("low").alias("b")).distinct(), "small-star")
        if small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and not _several(small):
            break
        edges = small
    roots = small.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return small.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _several(edges: DataFrame) -> bool:
    """Whether a node still points at more than one other."""
    return not edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
