"""Exact quantiles of large groups, selected from running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.session import saved


def group_quantiles(df: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """``group``, ``n`` and ``quantiles`` (one per share, interpolated between neighbouring values) of the values not null.

    Equal values are counted first and then spread over range partitions in order, so a large group
    lies in many of them.  Counts per partition tell where the wanted ranks fall, and only those partitions are
    counted value by value.  No task holds a whole group.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
               .agg(F.count(F.lit(1)).alias("times")))
    ranged = saved(counted.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()), "ranked-values")
    in_group = Window.partitionBy("g").orderBy("part")
    parts = (ranged.groupBy("g", "part").agg(F.sum("times").alias("size"))
             .withColumn("before", F.sum("size").over(in_group) - F.col("size"))
             .withColumn("n", F.sum("size").over(Window.partitionBy("g"))))

    def rank(share: float) -> Column:
        """The exact place of a quantile among the ascending values, from 0."""
        return (F.col("n") - 1) * F.lit(float(share))

    wanted = [f(rank(share)) for share in shares for f in (F.floor, F.ceil)]

    def any_within(start: Column, end: Column) -> Column:
        return F.exists(F.array(*wanted), lambda r: (r >= start) & (r < end))

    hit = parts.where(any_within(F.col("before"), F.col("before") + F.col("size"))).select(
        F.col("g").alias("h"), F.col("part").alias("hit_part"), "before", "n")
    rows = ranged.join(hit, F.col("g").eqNullSafe(F.col("h")) & (F.col("part") == F.col("hit_part")))
    end = F.col("before") + F.sum("times").over(Window.partitionBy("g", "part").orderBy("v"))
    reached = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("times"))
    at = [F.max(F.when((r >= F.col("start")) & (r < F.col("end")), F.col("v"))).alias(f"at{i}") for i, r in enumerate(wanted)]
    found = reached.groupBy("g", "n").agg(*at)
    between = [F.col(f"at{2 * i}") + (F.col(f"at{2 * i + 1}") - F.col(f"at{2 * i}")) * (rank(share) - F.floor(rank(share)))
               for i, share in enumerate(shares)]
    return found.select(F.col("g").alias(group), F.col("n").cast("long"), F.array(*between).alias("quantiles"))
