"""Marketplace orders as buyers see them: the order table, complaints in reviews, and delivery promises.

Inputs are the raw marketplace tables described in ``plans.commerce``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insight_engine.functions.expressions import day_gap, exact_sum, round_half_away
from insight_engine.operators.reshape import whole_table
from insight_engine.session import fresh_dir, saved
from insight_engine.sources.ingest import open_warehouse, write_snapshot
from insight_engine.sources.tables import read_tables

POOR_SCORE = 2

PROMISE_DAYS, PROMISE_PERCENT, PROMISE_ORDERS = 90, 95, 30
"""A promise is learned from the deliveries of this many days, keeps this share of them and needs this many."""


def order_table(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its buyer, totals of items and payments, mean review score and delivery.

    Each table is reduced to one row per order before it is joined, so nothing counts twice.  Totals are 0 and the
    other columns null where an order has no such rows.
    """
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    sold = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), exact_sum("price").alias("item_revenue"),
                                         exact_sum("freight_value").alias("freight_total"))
    paid = payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid_total"))
    scores = reviews.dropDuplicates(["review_id", "order_id"]).groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    joined = (orders.join(buyers, "customer_id", "left").join(sold, "order_id", "left").join(paid, "order_id", "left")
              .join(scores, "order_id", "left"))
    delivered = F.col("order_delivered_customer_date")
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
        F.coalesce("items", F.lit(0)).alias("items"),
        *[F.coalesce(total, F.lit(0.0)).alias(total) for total in ("item_revenue", "freight_total", "paid_total")],
        "review_score", day_gap(delivered, "order_purchase_timestamp").alias("delivery_days"),
        (delivered > F.col("order_estimated_delivery_date")).alias("delivered_late"))


def order_mart(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               out_dir: str | None = None) -> DataFrame:
    """The stored ``order_table``, which takes the place of the one written to ``out_dir`` before.

    ``orphans``, stored with it, tells how many rows of items, payments and reviews belong to no order.  ``open_warehouse``
    reads both; ``out_dir`` is a new folder below the checkpoint folder when not given.
    """
    spark, out = orders.sparkSession, out_dir or fresh_dir(orders.sparkSession, "order-mart")
    known = orders.select("order_id")
    counts = [child.join(known, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
              for name, child in (("order_items", items), ("order_payments", payments), ("order_reviews", reviews))]
    write_snapshot(spark, {"order_mart": order_table(orders, customers, items, payments, reviews),
                           "orphans": counts[0].unionByName(counts[1]).unionByName(counts[2])}, out)
    return open_warehouse(spark, out)["order_mart"]


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Words of review comments with the z-score of their share in poor reviews against that in others, highest first.

    A review counts once per word and copies of a review count once.  Words are runs of letters and marks, in lower case.
    """
    commented = (reviews.where("review_comment_title is not null or review_comment_message is not null")
                 .dropDuplicates(["review_id", "order_id"]))
    found = [F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
             for text in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    poor = F.coalesce(F.col("review_score") <= POOR_SCORE, F.lit(False))
    judged = saved(commented.select(poor.alias("poor"), words.alias("words")), "review-words")
    counted = (judged.select("poor", F.explode("words").alias("word")).groupBy("word")
               .agg(F.count_if("poor").alias("poor_reviews"), F.count_if(~F.col("poor")).alias("other_reviews")))
    a, b = F.col("poor_reviews").cast("double"), F.col("other_reviews").cast("double")
    all_poor, all_other = (whole_table(judged, F.count_if(c)).cast("double") for c in (F.col("poor"), ~F.col("poor")))
    share = (a + b) / (all_poor + all_other)
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), all_poor) + F.try_divide(F.lit(1.0), all_other)))
    z = F.try_divide(F.try_divide(a, all_poor) - F.try_divide(b, all_other), spread)
    return (counted.select("word", "poor_reviews", "other_reviews", round_half_away(z, 6).alias("z_score"))
            .orderBy(F.col("z_score").desc_nulls_last(), "word"))


def delivery_promises(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days that each delivered order took, was promised, and would have been promised from recent deliveries to its state.

    The learned promise is the fewest days that 95 % of the state's deliveries of the 90 days before the purchase date
    kept to; it is null if there were fewer than 30.  Deliveries are counted per state, date and duration first, so the
    work on past windows grows with the calendar, not with the orders.
    """
    delivered = orders.where("order_status = 'delivered' and order_delivered_customer_date is not null")
    days = saved(delivered.join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id").select(
        "order_id", "state", F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_delivered_customer_date").alias("arrived"),
        day_gap("order_delivered_customer_date", "order_purchase_timestamp").alias("actual_days"),
        day_gap("order_estimated_delivery_date", "order_purchase_timestamp").alias("shown_days")), "delivery-days")
    arrivals = days.groupBy("state", "arrived", "actual_days").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence(F.date_add("arrived", 1), F.date_add("arrived", PROMISE_DAYS)))
    known = (arrivals.select("state", later.alias("bought"), "actual_days", "n")
             .join(days.select("state", "bought").distinct(), ["state", "bought"], "left_semi")
             .groupBy("state", "bought", "actual_days").agg(F.sum("n").alias("n")))
    purchase = Window.partitionBy("state", "bought")
    kept = F.sum("n").over(purchase.orderBy("actual_days"))
    learned = (known.select("state", "bought", "actual_days", kept.alias("kept"), F.sum("n").over(purchase).alias("n"))
               .where((F.col("n") >= PROMISE_ORDERS) & (100 * F.col("kept") >= PROMISE_PERCENT * F.col("n")))
               .groupBy("state", "bought").agg(F.min("actual_days").alias("learned_days")))
    return days.join(learned, ["state", "bought"], "left").select("order_id", "state", "actual_days", "shown_days", "learned_days")


def delivery_promise_backtest(orders: DataFrame, customers: DataFrame, out_dir: str | None = None) -> DataFrame:
    """``delivery_promises``, after writing how both promises compare in each state.

    The table ``promises_by_state`` covers orders with a learned promise.  It goes to ``out_dir`` (a new folder below the
    checkpoint folder when not given) and is never replaced.
    """
    tested = saved(delivery_promises(orders, customers), "delivery-promises")
    measures = [m for name in ("shown", "learned") for m in (
        F.avg(f"{name}_days").alias(f"mean_{name}_days"),
        F.avg((F.col("actual_days") <= F.col(f"{name}_days")).cast("int")).alias(f"{name}_kept_share"))]
    (tested.where("learned_days is not null").groupBy("state").agg(F.count(F.lit(1)).alias("orders"), *measures)
     .write.mode("errorifexists").parquet(f"{out_dir or fresh_dir(orders.sparkSession, 'promise-backtest')}/promises_by_state"))
    return tested


# ---------------------------------------------------------------- jobs over a data folder

def run_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_mart(*read_tables(spark, data_dir, "shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews"))


def run_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_words(*read_tables(spark, data_dir, "order_reviews"))


def run_delivery_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_promise_backtest(*read_tables(spark, data_dir, "shop_orders", "shop_customers"))
