"""Product-catalog pricing analyses: categories, price quartiles, tiers,
discounts, brands and outliers.

``category`` is the top level of the listing's category path (see
``top_level_category``).  ``discount`` is (retail − discounted) / retail × 100,
NULL unless retail is above 0; some analyses round it per row first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.functions.expressions import (
    discount_pct, finite_number, pearson, percent, price_tier, round_half_away, top_level_category,
)
from insight_engine.operators.quantiles import group_quantiles
from insight_engine.operators.ranking import rank_at_most, top_n, where_if
from insight_engine.operators.reshape import melt, whole_table
from insight_engine.session import fresh_dir, saved
from insight_engine.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)


def with_category(listings: DataFrame) -> DataFrame:
    return listings.withColumn("category", top_level_category("product_category_tree"))


def category_overview(listings: DataFrame, n: int = 20) -> DataFrame:
    """Listings, mean prices and mean per-row-rounded discount for the n largest categories."""
    priced = with_category(listings).where(F.col("retail_price").isNotNull()
                                           & F.col("discounted_price").isNotNull())
    measured = priced.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        round_half_away(F.avg("retail_price"), 2).alias("avg_retail_price"),
        round_half_away(F.avg("discounted_price"), 2).alias("avg_discounted_price"),
        round_half_away(F.avg(round_half_away(discount_pct("retail_price", "discounted_price"), 1)), 2)
        .alias("avg_discount_pct"),
    )
    return top_n(measured, [F.col("product_count").desc(), F.col("category").asc_nulls_last()], n)


def _positive_retail(listings: DataFrame) -> DataFrame:
    return with_category(listings).where(F.col("retail_price") > 0)


def category_price_percentiles(listings: DataFrame, min_count: int = 50, n: int = 15) -> DataFrame:
    """Exact interpolated quartiles, mean and spread of retail price for the n largest categories."""
    priced = _positive_retail(listings)
    stats = priced.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        F.avg("retail_price").alias("_avg"),
        (F.max("retail_price") - F.min("retail_price")).alias("_range"),
    ).where(F.col("product_count") >= min_count)
    ranked = top_n(stats, [F.col("product_count").desc(), F.col("category").asc_nulls_last()], n)
    quartiles = group_quantiles(priced, "category", "retail_price", QUARTILES).drop("n")
    return ranked.join(quartiles, "category").select(
        "category", "product_count",
        round_half_away("_avg", 2).alias("avg_price"),
        round_half_away(F.col("quantiles")[1], 2).alias("median_price"),
        round_half_away(F.col("quantiles")[0], 2).alias("q1"),
        round_half_away(F.col("quantiles")[2], 2).alias("q3"),
        round_half_away("_range", 2).alias("price_range"),
    ).orderBy(F.col("product_count").desc(), F.col("category").asc_nulls_last())


def category_price_percentiles_approx(listings: DataFrame, min_count: int = 50,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of retail price for every category with at least ``min_count`` listings.

    ``percentile_approx`` keeps a fixed-size sketch per group (relative rank
    error 1 / ``accuracy``), so memory stays bounded however large a category is.
    """
    stats = _positive_retail(listings).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        F.percentile_approx("retail_price", list(QUARTILES), accuracy).alias("_q"),
    ).where(F.col("product_count") >= min_count)
    return stats.select(
        "category", "product_count",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("q3"),
    ).orderBy(F.col("product_count").desc(), F.col("category").asc_nulls_last())


def price_quartiles_long(listings: DataFrame) -> DataFrame:
    """The category quartiles as rows of (category, stat, price), for plotting."""
    wide = category_price_percentiles(listings).select("category", "q1", "median_price", "q3")
    return melt(wide, ["category"], ["q1", "median_price", "q3"], "stat", "price")


def _binned(listings: DataFrame) -> DataFrame:
    return (listings.where(F.col("retail_price").isNotNull() & F.col("discounted_price").isNotNull())
            .withColumn("price_tier", price_tier("retail_price")))


def price_tier_binning(listings: DataFrame) -> DataFrame:
    """Listings, mean retail price and mean discount per retail price tier."""
    measured = _binned(listings).groupBy("price_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        round_half_away(F.avg("retail_price"), 2).alias("avg_retail_price"),
        round_half_away(F.avg(discount_pct("retail_price", "discounted_price")), 2).alias("avg_discount_pct"),
    )
    return measured.orderBy("price_tier")


def price_tier_share(listings: DataFrame) -> DataFrame:
    """Each retail price tier's share of priced listings, in %."""
    counted = _binned(listings).groupBy("price_tier").agg(F.count(F.lit(1)).alias("product_count"))
    total = whole_table(counted, F.sum("product_count"))
    return counted.select(
        "price_tier", F.col("product_count").cast("bigint"),
        round_half_away(percent("product_count", total), 2).alias("share_pct"),
    ).orderBy("price_tier")


def top_discounted_products(listings: DataFrame, k: int = 3) -> DataFrame:
    """Listings ranked k or better on rounded discount within their category; ties are kept."""
    eligible = with_category(listings).where((F.col("retail_price") > 0) & F.col("discounted_price").isNotNull())
    eligible = eligible.withColumn("discount_pct",
                                   round_half_away(discount_pct("retail_price", "discounted_price"), 1))
    ranked = rank_at_most(eligible, ["category"], [F.col("discount_pct").desc()], k)
    return ranked.select("uniq_id", "category", "product_name", "brand", "retail_price", "discounted_price",
                         "discount_pct") \
        .orderBy(F.col("category").asc_nulls_last(), F.col("discount_pct").desc(),
                 F.col("uniq_id").asc_nulls_last())


def brand_pricing(listings: DataFrame, min_count: int = 30, n: int = 20) -> DataFrame:
    """Listings and mean prices for the n largest brands with at least ``min_count`` listings."""
    measured = listings.where(F.col("brand").isNotNull() & F.col("retail_price").isNotNull()) \
        .groupBy("brand").agg(
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            round_half_away(F.avg("retail_price"), 2).alias("avg_retail_price"),
            round_half_away(F.avg("discounted_price"), 2).alias("avg_discounted_price"),
        ).where(F.col("product_count") >= min_count)
    return top_n(measured, [F.col("product_count").desc(), F.col("brand").asc_nulls_last()], n)


def brand_discount_depth(listings: DataFrame, min_count: int = 30, deep_pct: float = 50.0) -> DataFrame:
    """How often each brand sells at a deep discount.

    Over listings with a brand, a retail price above 0 and a discounted
    price: per brand with at least ``min_count`` such listings, the listings
    discounted by more than ``deep_pct`` % of retail and their share.  Brands
    with the largest deep-discount share first.
    """
    priced = listings.where(F.col("brand").isNotNull() & (F.col("retail_price") > 0)
                            & F.col("discounted_price").isNotNull())
    return priced.groupBy("brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("product_count"),
        F.count_if(discount_pct("retail_price", "discounted_price") > F.lit(deep_pct)).cast("bigint")
        .alias("deep_discount_count"),
    ).where(F.col("product_count") >= min_count).select(
        "brand", "product_count", "deep_discount_count",
        round_half_away(percent("deep_discount_count", "product_count"), 1).alias("deep_discount_pct"),
    ).orderBy(F.col("deep_discount_pct").desc(), F.col("brand").asc_nulls_last())


def discount_vs_rating_correlation(listings: DataFrame) -> DataFrame:
    """Pearson r of unrounded discount with the numeric rating, over rated listings."""
    rated = listings.withColumn("_rating", finite_number("product_rating")) \
        .where(F.col("_rating").isNotNull() & (F.col("retail_price") > 0))
    return rated.agg(
        round_half_away(pearson(discount_pct("retail_price", "discounted_price"), "_rating"), 3)
        .alias("discount_vs_rating_corr"),
        F.count(F.lit(1)).cast("bigint").alias("rated_product_count"),
    )


def category_medians(priced: DataFrame, min_count: int) -> DataFrame:
    """``category`` and ``median_price`` of every category with at least ``min_count`` of the given listings."""
    return (group_quantiles(priced, "category", "retail_price", [0.5]).where(F.col("n") >= min_count)
            .select("category", F.col("quantiles")[0].alias("median_price")))


def price_outliers(listings: DataFrame, factor: float = 10.0, min_count: int = 20, n: int = 20) -> DataFrame:
    """Listings priced strictly above ``factor`` × their category's median; the n most extreme.

    Medians are one row per category; joining them back lets Spark broadcast
    them when small and split a dominant category with adaptive skew handling.
    """
    priced = _positive_retail(listings)
    outliers = priced.join(category_medians(priced, min_count), "category") \
        .where(F.col("retail_price") > F.lit(factor) * F.col("median_price")) \
        .withColumn("x_median", round_half_away(F.col("retail_price") / F.col("median_price"), 1))
    picked = outliers.select("uniq_id", "category", "product_name", "brand", "retail_price", "median_price",
                             "x_median")
    return top_n(picked, [F.col("x_median").desc(), F.col("uniq_id").asc_nulls_last()], n)


def category_options(listings: DataFrame, min_count: int = 20) -> DataFrame:
    """Non-empty categories with at least ``min_count`` listings, largest first."""
    counted = with_category(listings).where(F.col("category").isNotNull() & (F.col("category") != "")) \
        .groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("product_count")) \
        .where(F.col("product_count") >= min_count)
    return counted.orderBy(F.col("product_count").desc(), F.col("category").asc_nulls_last())


def filtered_products(listings: DataFrame, category: str | None = None, max_price: float | None = None,
                      n: int = 200) -> DataFrame:
    """Listings with a retail price, optionally in one category and under a price cap; deepest discount first."""
    df = with_category(listings).where(F.col("retail_price").isNotNull())
    df = where_if(df, category, F.col("category") == F.lit(category))
    df = where_if(df, max_price, F.col("retail_price") <= F.lit(max_price))
    df = df.withColumn("discount_pct", round_half_away(
        F.when(F.col("discounted_price").isNotNull(), discount_pct("retail_price", "discounted_price")), 1))
    picked = df.select("uniq_id", "product_name", "brand", "category", "retail_price", "discounted_price",
                       "discount_pct")
    return top_n(picked, [F.col("discount_pct").desc_nulls_last(), F.col("uniq_id").asc_nulls_last()], n)


OUTLIER_FACTOR, OUTLIER_MIN_COUNT = 10.0, 20


def listing_issues(listings: DataFrame) -> DataFrame:
    """All listings with ``issues``, the faults found in each (an empty list for a clean one), and ``category``.

    - ``missing_price``          one of the two prices is absent or not a number
    - ``non_positive_price``     one of them is 0 or less
    - ``discount_above_retail``  the discounted price is the higher one
    - ``price_outlier``          retail price above ten times the median of a category with 20 or more priced listings
    - ``superseded``             the same product id was listed again later
    """
    retail, discounted = (F.when(~F.isnan(c), F.col(c)) for c in ("retail_price", "discounted_price"))
    known = with_category(listings).withColumn("_retail", retail).withColumn("_discounted", discounted)
    priced = known.where(F.col("_retail") > 0).select("category", F.col("_retail").alias("retail_price"))
    medians = category_medians(priced, OUTLIER_MIN_COUNT).withColumnRenamed("category", "_category")
    latest = listings.groupBy(F.col("pid").alias("_pid")).agg(F.max(F.struct("crawl_timestamp", "uniq_id")).alias("_latest"))
    checked = (known.join(medians, F.col("category") == F.col("_category"), "left")
               .join(latest, F.col("pid") == F.col("_pid"), "left"))
    faults = {
        "missing_price": F.col("_retail").isNull() | F.col("_discounted").isNull(),
        "non_positive_price": (F.col("_retail") <= 0) | (F.col("_discounted") <= 0),
        "discount_above_retail": F.col("_discounted") > F.col("_retail"),
        "price_outlier": F.col("_retail") > OUTLIER_FACTOR * F.col("median_price"),
        "superseded": F.col("_latest") > F.struct("crawl_timestamp", "uniq_id"),
    }
    issues = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return checked.select(*[known[c] for c in listings.columns], "category", issues.alias("issues"))


def listing_quality_audit(listings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One row per listing and issue.

    Writes every listing, with all its columns, to one of two tables under ``out_dir`` (a new folder below the checkpoint
    folder when not given): ``clean``, or ``quarantine`` if it has an issue.  Existing tables are never replaced.
    """
    spark, out = listings.sparkSession, out_dir or fresh_dir(listings.sparkSession, "listing-audit")
    checked = saved(listing_issues(listings), "checked-listings")
    faulty = F.size("issues") > 0
    checked.where(~faulty).select(listings.columns).write.mode("errorifexists").parquet(f"{out}/clean")
    checked.where(faulty).select(listings.columns).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked.select("uniq_id", F.explode("issues").alias("issue"), "pid", "category", "retail_price", "discounted_price")


# ---------------------------------------------------------------- jobs over a data folder

def _l(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def run_category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_overview(_l(spark, data_dir))


def run_category_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_percentiles(_l(spark, data_dir))


def run_category_price_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_percentiles_approx(_l(spark, data_dir))


def run_price_quartiles_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quartiles_long(_l(spark, data_dir))


def run_price_tier_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_tier_binning(_l(spark, data_dir))


def run_price_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_tier_share(_l(spark, data_dir))


def run_top_discounted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_discounted_products(_l(spark, data_dir))


def run_brand_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_pricing(_l(spark, data_dir))


def run_brand_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_discount_depth(_l(spark, data_dir))


def run_discount_vs_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_vs_rating_correlation(_l(spark, data_dir))


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outliers(_l(spark, data_dir))


def run_category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options(_l(spark, data_dir))


def run_filtered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_products(_l(spark, data_dir))


def run_listing_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_quality_audit(_l(spark, data_dir))
