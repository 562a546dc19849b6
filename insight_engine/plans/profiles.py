"""Profiles of the raw tables, as run before the analyses: the shape of the
order-line table, missing values of the player table, the share of unrated
restaurants, the share of numeric rating texts and the shipping-mode mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insight_engine.operators import profiling
from insight_engine.sources.tables import read_table


def run_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_table(read_table(spark, data_dir, "shipments"))


def run_profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_null_counts(read_table(spark, data_dir, "players"))


def run_profile_sentinel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_sentinel_share(read_table(spark, data_dir, "restaurants"), "aggregate_rating", 0)


def run_profile_numeric_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_numeric_share(read_table(spark, data_dir, "listings"), "product_rating")


def run_profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_value_counts(read_table(spark, data_dir, "shipments"), "shipping_mode")
