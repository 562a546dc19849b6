"""Restaurant analyses: counts, ratings and cost by country, city, cuisine,
price tier and service options.

A rating of 0 means *not rated*: such rows count as restaurants but are left
out of every rating average.  Costs are compared as given, in local currency.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.functions.expressions import list_tokens, pearson, round_half_away
from insight_engine.operators.neighbours import nearest_neighbours
from insight_engine.operators.ranking import global_positions, top_n, where_if
from insight_engine.sources.tables import read_table


def rated(c: str = "aggregate_rating") -> Column:
    return F.col(c) > 0


def _restaurant_measures(df: DataFrame, key: Column | str, cost_name: str = "avg_cost_for_two") -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("restaurant_count"),
        round_half_away(F.avg(F.when(rated(), F.col("aggregate_rating"))), 2).alias("avg_rating"),
        round_half_away(F.avg("average_cost_for_two"), 2).alias(cost_name),
    )


def cuisine_tokens(restaurants: DataFrame) -> DataFrame:
    """One row per cuisine token of each restaurant with a cuisine list.

    Tokens are trimmed of white space; empty and repeated tokens are kept.
    """
    return (restaurants.where(F.col("cuisines").isNotNull())
            .select("aggregate_rating", F.explode(list_tokens("cuisines")).alias("cuisine")))


def restaurants_per_country(restaurants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Restaurants, mean rating and mean cost per country; unknown codes drop out.

    The country lookup is tiny and fixed, so Spark broadcasts it by size.
    """
    joined = restaurants.join(country_codes, "country_code")
    return _restaurant_measures(joined, "country") \
        .orderBy(F.col("restaurant_count").desc(), F.col("country").asc_nulls_last())


def top_cities_by_count(restaurants: DataFrame, n: int = 20) -> DataFrame:
    """The n cities with the most restaurants; city names compare exactly."""
    measured = _restaurant_measures(restaurants, "city")
    return top_n(measured, [F.col("restaurant_count").desc(), F.col("city").asc_nulls_last()], n)


def top_cuisines_by_count(restaurants: DataFrame, n: int = 20) -> DataFrame:
    """The n most listed cuisine tokens."""
    counted = cuisine_tokens(restaurants).groupBy("cuisine").agg(
        F.count(F.lit(1)).cast("bigint").alias("restaurant_count"))
    return top_n(counted, [F.col("restaurant_count").desc(), F.col("cuisine").asc_nulls_last()], n)


def top_cuisines_by_rating(restaurants: DataFrame, min_count: int = 20, n: int = 20) -> DataFrame:
    """The n best-rated cuisines among those listed by at least ``min_count`` rated restaurants."""
    tokens = cuisine_tokens(restaurants.where(rated()))
    measured = tokens.groupBy("cuisine").agg(
        F.count(F.lit(1)).cast("bigint").alias("restaurant_count"),
        round_half_away(F.avg("aggregate_rating"), 2).alias("avg_rating"),
    ).where(F.col("restaurant_count") >= min_count)
    return top_n(measured, [F.col("avg_rating").desc(), F.col("cuisine").asc_nulls_last()], n)


def cost_rating_correlation(restaurants: DataFrame) -> DataFrame:
    """Pearson r of rating with cost for two and with price tier, over rated restaurants."""
    return restaurants.where(rated()).agg(
        round_half_away(pearson("average_cost_for_two", "aggregate_rating"), 3).alias("cost_vs_rating"),
        round_half_away(pearson("price_range", "aggregate_rating"), 3).alias("price_range_vs_rating"),
    )


def rating_by_price_range(restaurants: DataFrame) -> DataFrame:
    return _restaurant_measures(restaurants, "price_range").orderBy(F.col("price_range").asc_nulls_last())


def rating_distribution(restaurants: DataFrame) -> DataFrame:
    """Rated restaurants and their mean rating per rating label."""
    measured = restaurants.where(rated()).groupBy("rating_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("restaurant_count"),
        round_half_away(F.avg("aggregate_rating"), 2).alias("avg_rating"),
    )
    return measured.orderBy(F.col("avg_rating").desc(), F.col("rating_text").asc_nulls_last())


def best_value_restaurants(restaurants: DataFrame, min_rating: float = 4.0, n: int = 20) -> DataFrame:
    """Highly rated restaurants with the most rating per unit of cost (rating / cost × 1000)."""
    eligible = restaurants.where((F.col("aggregate_rating") >= min_rating) & (F.col("average_cost_for_two") > 0))
    scored = eligible.select(
        "restaurant_id", "restaurant_name", "city", "cuisines",
        F.col("average_cost_for_two").alias("cost_for_two"),
        F.col("aggregate_rating").alias("rating"),
        round_half_away(F.col("aggregate_rating") / F.col("average_cost_for_two") * F.lit(1000.0), 3)
        .alias("value_score"),
    )
    return top_n(scored, [F.col("value_score").desc(), F.col("restaurant_id").asc_nulls_last()], n)


def online_delivery_impact(restaurants: DataFrame) -> DataFrame:
    return restaurants.groupBy("has_online_delivery").agg(
        F.count(F.lit(1)).cast("bigint").alias("restaurant_count"),
        round_half_away(F.avg(F.when(rated(), F.col("aggregate_rating"))), 2).alias("avg_rating"),
        round_half_away(F.avg("votes"), 1).alias("avg_votes"),
    )


def table_booking_impact(restaurants: DataFrame) -> DataFrame:
    return _restaurant_measures(restaurants, "has_table_booking")


def city_options(restaurants: DataFrame) -> DataFrame:
    return restaurants.select("city").distinct().orderBy(F.col("city").asc_nulls_last())


def filtered_restaurants(restaurants: DataFrame, city: str | None = None, min_rating: float | None = None,
                         n: int = 200) -> DataFrame:
    """Restaurants, optionally in one city and above a rating floor; best rated, most voted first."""
    df = where_if(restaurants, city, F.col("city") == F.lit(city))
    df = where_if(df, min_rating, F.col("aggregate_rating") >= F.lit(min_rating))
    picked = df.select(
        "restaurant_id", "restaurant_name", "city", "cuisines",
        F.col("average_cost_for_two").alias("cost_for_two"), "price_range",
        F.col("aggregate_rating").alias("rating"), "votes",
    )
    return top_n(picked, [F.col("rating").desc(), F.col("votes").desc(),
                          F.col("restaurant_id").asc_nulls_last()], n)


EARTH_RADIUS_KM = 6371.0


def great_circle_km(chord: np.ndarray) -> np.ndarray:
    """Kilometres over the ground between places whose straight line through the earth is ``chord``, to 3 decimals.

    Longer lines than the earth's diameter come from places that are not compared; they are infinite.
    """
    half = chord / (2 * EARTH_RADIUS_KM)
    ground = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half, 1)), 3)
    return np.where(half > 1.001, np.inf, ground)


def nearest_by_cuisine(restaurants: DataFrame) -> DataFrame:
    """For every restaurant with a known place and each of its cuisines, the nearest other restaurant that serves it.

    Each cuisine gets a layer of its own, further from the next than the earth is wide, so that one search in space
    serves all cuisines, rare or common.  Ties go to the smaller restaurant id.
    """
    known = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    served = (restaurants.where(known).select(
        "restaurant_id", (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"), F.explode(F.array_distinct(list_tokens("cuisines"))).alias("cuisine")).where("cuisine != ''"))
    layers = global_positions(served.select("cuisine").distinct(), [F.col("cuisine")], "layer")
    placed = global_positions(served.join(layers.withColumn("layer", F.col("layer") * 10 * EARTH_RADIUS_KM), "cuisine"),
                              [F.col("restaurant_id"), F.col("cuisine")], "place")
    found = nearest_neighbours(placed, "place", ["x", "y", "z", "layer"], 1, measure=great_circle_km)
    other = placed.select(F.col("place").alias("neighbour"), F.col("restaurant_id").alias("nearest_restaurant_id"))
    return (placed.select("place", "restaurant_id", "cuisine").join(found.join(other, "neighbour"), "place", "left")
            .select("restaurant_id", "cuisine", "nearest_restaurant_id", F.col("distance").alias("distance_km")))


# ---------------------------------------------------------------- jobs over a data folder

def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurants")


def run_restaurants_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurants_per_country(_r(spark, data_dir), read_table(spark, data_dir, "country_codes"))


def run_top_cities_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_by_count(_r(spark, data_dir))


def run_top_cuisines_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cuisines_by_count(_r(spark, data_dir))


def run_top_cuisines_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cuisines_by_rating(_r(spark, data_dir))


def run_cost_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_rating_correlation(_r(spark, data_dir))


def run_rating_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_price_range(_r(spark, data_dir))


def run_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution(_r(spark, data_dir))


def run_best_value_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_value_restaurants(_r(spark, data_dir))


def run_online_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_delivery_impact(_r(spark, data_dir))


def run_table_booking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_booking_impact(_r(spark, data_dir))


def run_city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_options(_r(spark, data_dir))


def run_filtered_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_restaurants(_r(spark, data_dir))


def run_nearest_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_by_cuisine(read_table(spark, data_dir, "restaurants"))
