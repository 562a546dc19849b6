"""Listings that offer the same product, and the lowest price among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.operators.components import components
from insight_engine.session import saved
from insight_engine.sources.tables import read_table


def name_words(name: str) -> Column:
    """The different words of a name in lower case, sorted: runs of letters, marks and decimal digits."""
    words = F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different word sets (``id``, ``words``) that share at least 80 % of their words.

    Words are ordered by the number of sets that hold them, rarest first.  Two such sets share one of their first
    words in this order (a fifth of each set, and one more), so only sets with a common rare word are compared.
    """
    held = sets.select("id", F.explode("words").alias("word"))
    ranked = held.join(held.groupBy("word").agg(F.count(F.lit(1)).alias("sets")), "word")
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("sets", "word"))), lambda w: w["word"])
    n = F.size("words")
    first = F.posexplode(F.slice("words", F.lit(1), n - F.ceil(n * 4 / 5).cast("int") + 1))
    starts = saved(ranked.groupBy("id").agg(rarest.alias("words")).select("id", "words", n.alias("n"), first.alias("at", "word")), "rare-words")
    a, b = starts.alias("a"), starts.alias("b")
    together = F.col("a.n") + F.col("b.n")
    still = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))  # words that can still be shared
    shared = F.size(F.array_intersect("a.words", "b.words"))
    near = (F.col("a.id") < F.col("b.id")) & (9 * still >= 4 * together)
    return (a.join(b, (F.col("a.word") == F.col("b.word")) & near).where(9 * shared >= 4 * together)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def same_product_prices(listings: DataFrame) -> DataFrame:
    """Every listing with its product (named by the smallest listing id), the number of offers and their lowest price.

    Listings are one product if they have the same ``pid`` or names that share at least 80 % of their words, directly or
    through other listings.  Equal names are compared with others once, however many listings have them.
    """
    named = saved(listings.select("uniq_id", "pid", "discounted_price", name_words("product_name").alias("words")), "listing-names")
    sets = saved(named.where(F.size("words") > 0).groupBy("words").agg(F.min("uniq_id").alias("id")), "name-words")
    by_name = named.join(sets, "words").select(F.col("uniq_id").alias("a"), F.col("id").alias("b"))
    by_pid = (named.join(named.groupBy("pid").agg(F.min("uniq_id").alias("b")), "pid")
              .select(F.col("uniq_id").alias("a"), "b"))
    products = components(by_name.unionByName(by_pid).unionByName(similar_sets(sets)))
    keyed = saved(named.join(products.withColumnRenamed("id", "uniq_id"), "uniq_id", "left")
                  .select("uniq_id", F.coalesce("component", "uniq_id").alias("product_key"), "discounted_price"), "product-offers")
    price = F.when(~F.isnan("discounted_price"), F.col("discounted_price"))
    offers = keyed.groupBy("product_key").agg(F.count(F.lit(1)).alias("offers"), F.min(price).alias("lowest_price"))
    return keyed.join(offers, "product_key").select("uniq_id", "product_key", "offers", "discounted_price", "lowest_price")


def run_same_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_product_prices(read_table(spark, data_dir, "listings"))
