"""Counting how often two items meet in one group, such as an order or a customer's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 64


def pair_counts(held: DataFrame, group: str, item: str) -> DataFrame:
    """``item_a``, ``item_b`` (the larger) and ``groups``, the number of groups that hold both.

    ``held`` has one row per group and item.  The items of a group are dealt into parts of about ``PART``, and parts
    are paired with each other, so that a very large group is worked on in many places.
    """
    parts = (held.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).drop("n"))
    dealt = held.join(parts, group).withColumn("part", F.pmod(F.xxhash64(item), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = dealt.select(group, F.col(item).alias("item_a"), F.col("part").alias("part_a"), other.alias("part_b"))
    right = dealt.select(group, F.col(item).alias("item_b"), other.alias("part_a"), F.col("part").alias("part_b"))
    return (left.join(right, [group, "part_a", "part_b"]).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups")))
