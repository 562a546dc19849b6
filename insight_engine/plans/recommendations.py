"""Products to offer a customer, from what buyers of the same products bought."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insight_engine.operators.pairs import pair_counts
from insight_engine.session import saved
from insight_engine.sources.tables import read_table

BUYERS = 50_000
"""Customers that are scored in one task."""

PAIRS = 2_000_000
"""Similar products that a task looks at together; where there are more, candidates are split over several tasks."""

UNITS = 10 ** 12
"""Similarities are added up as whole numbers of this fraction, so that scores do not depend on the order of rows."""

HELD = -2 ** 62
"""Stands for the similarity of a product to itself, so that no customer is offered what they have."""


def product_similarities(bought: DataFrame) -> DataFrame:
    """``product``, ``other`` and ``units``: their common buyers by the root of the product of their buyers, in ``UNITS``."""
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    both = pair_counts(bought, "customer_id", "product")
    alike = F.col("groups") / F.sqrt(F.col("buyers_a") * F.col("buyers_b"))
    pairs = (both.join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
             .select("item_a", "item_b", F.round(alike * UNITS).cast("long").alias("units")))
    ends = F.explode(F.array(F.struct(F.col("item_a").alias("product"), F.col("item_b").alias("other")),
                             F.struct(F.col("item_b").alias("product"), F.col("item_a").alias("other"))))
    return pairs.select(ends.alias("pair"), "units").select("pair.*", "units")


def best_candidates(bought: DataFrame, similar: DataFrame, n: int) -> DataFrame:
    """``customer_id``, ``product`` and ``millionths``, the summed similarity: the best ``n`` products for each customer, and perhaps more.

    Customers are dealt into parts and candidates into blocks.  A task adds up the scores of one part and block, and hands
    on the best ``n`` of each customer only.
    """
    parts = F.lit(-(-bought.agg(F.count_distinct("customer_id")).first()[0] // BUYERS) or 1).cast("long")
    blocks = F.lit(-(-similar.count() // PAIRS) or 1).cast("long")

    def best(have: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        have = have.sort_values("customer_id")
        met = have["product"].map(near["product"].value_counts()).fillna(0).cumsum()
        turn = met.groupby(have["customer_id"]).transform("first") // PAIRS
        found = [pd.DataFrame({"customer_id": [], "product": [], "millionths": []}, dtype="int64")]
        for _, some in have.groupby(turn):
            units = some.merge(near, on="product").groupby(["customer_id", "other"], as_index=False)["units"].sum()
            units["millionths"] = (units["units"] + UNITS // 2_000_000) // (UNITS // 1_000_000)
            ranked = units[units["millionths"] > 0].sort_values(["customer_id", "millionths", "other"], ascending=[True, False, True])
            found.append(ranked.groupby("customer_id").head(n).rename(columns={"other": "product"})[list(found[0])])
        return pd.concat(found)

    own = bought.select("product", F.col("product").alias("other"), F.lit(HELD).alias("units")).distinct()
    have = bought.select("customer_id", "product", F.pmod(F.xxhash64("customer_id"), parts).alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    near = similar.union(own).select("product", "other", "units", F.pmod(F.xxhash64("other"), blocks).alias("block"),
                                     F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return (have.groupBy("part", "block").cogroup(near.groupBy("part", "block"))
            .applyInPandas(best, "customer_id long, product long, millionths long"))


def product_recommendations(shipments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best products that each customer has not bought, by summed similarity to those they have.

    Scores are rounded to 6 decimals; ties go to the smaller product number.
    """
    lines = shipments.select(F.col("order_customer_id").alias("customer_id"), F.col("product_card_id").alias("product"), "product_name")
    bought = saved(lines.select("customer_id", "product").dropna().distinct(), "bought-products")
    similar = saved(product_similarities(bought), "similar-products")
    best = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("millionths").desc(), "product"))
    names = lines.groupBy("product").agg(F.min("product_name").alias("product_name"))
    return (best_candidates(bought, similar, n).withColumn("rank", best.cast("long")).where(F.col("rank") <= n).join(names, "product")
            .select("customer_id", "rank", F.col("product").alias("product_card_id"), "product_name", (F.col("millionths") / 1e6).alias("score")))


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "shipments"))
