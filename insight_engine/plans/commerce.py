"""Marketplace analyses: headline KPIs, monthly growth, categories, delivery
performance, repeat buying, cohorts and payment mix.

Inputs are the raw marketplace tables: ``shop_orders`` (one row per order,
``order_id`` unique), ``shop_customers`` (one per-order customer record,
``customer_id`` unique; ``customer_unique_id`` is the person),
``order_items``, ``order_payments``, ``order_reviews``, ``products`` and
``category_translation``.

Child tables are reduced to one row per order *before* they are joined
(payments summed, reviews counted), so no join multiplies rows and a busy
order never becomes a hot key in a shuffle.  Money is summed exactly as a
decimal (see ``exact_sum``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.functions.expressions import (
    MONEY_SUM_TYPE, day_gap, month_start, percent, round_half_away, safe_ratio,
)
from insight_engine.operators import customers as cust
from insight_engine.operators.pairs import pair_counts
from insight_engine.operators.ranking import top_n, where_if
from insight_engine.operators.reshape import whole_table
from insight_engine.session import saved
from insight_engine.sources.tables import read_table, read_tables

DELIVERED = "delivered"


# ---------------------------------------------------------------- building blocks

def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == DELIVERED)


def payments_per_order(payments: DataFrame) -> DataFrame:
    """One row per order with its exact payment total (a decimal)."""
    return payments.groupBy("order_id").agg(F.sum(F.col("payment_value").cast(MONEY_SUM_TYPE)).alias("paid"))


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """One row per order: review rows, sum of scores and number of scores."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_count"),
    )


def mean_score_per_order(reviews: DataFrame) -> DataFrame:
    """One row per order with the mean score over all its review rows."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))


def english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``category``: the English name where translated, else the raw name.

    The translation table is a small fixed lookup; Spark broadcasts it by its
    file size, so the product side is never shuffled for this join.
    """
    return (products.join(translation, "product_category_name", "left")
            .withColumn("category", F.coalesce("product_category_name_english", "product_category_name")))


def items_with_review_weight(items: DataFrame, products: DataFrame, translation: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Items with their category and review aggregates of their order.

    Joining items to raw review rows repeats each item once per review row of
    its order (once if there is none).  That repetition is kept as the
    ``weight`` of the item instead of materialising the copies.
    """
    cats = english_category(products, translation).select("product_id", "category")
    return (items.join(cats, "product_id")
            .join(reviews_per_order(reviews), "order_id", "left")
            .withColumn("weight", F.coalesce(F.col("review_rows"), F.lit(1)).cast("bigint")))


def _category_measures(weighted: DataFrame, group_cols: list[str]) -> DataFrame:
    w = F.col("weight")
    price = F.col("price").cast(MONEY_SUM_TYPE)
    revenue = F.sum(price * w).cast("double")
    priced = F.sum(F.when(F.col("price").isNotNull(), w))
    return weighted.groupBy(*group_cols).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(F.col("order_item_id").isNotNull(), w)).cast("bigint").alias("items_sold"),
        revenue.alias("_revenue"),
        F.try_divide(revenue, priced).alias("_avg_price"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_count")).alias("_avg_rating"),
    )


def category_revenue(items: DataFrame, products: DataFrame, translation: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """Per category (``unknown`` when there is none): orders, items, unrounded revenue, mean price and rating."""
    weighted = items_with_review_weight(items, products, translation, reviews)
    weighted = weighted.withColumn("category", F.coalesce("category", F.lit("unknown")))
    return _category_measures(weighted, ["category"])


def monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month, unrounded, with orders and per-order customer ids."""
    paid = delivered_orders(orders).join(payments_per_order(payments), "order_id")
    # order_id is unique in shop_orders and payments are reduced per order, so
    # each joined row is one distinct order.
    return (paid.withColumn("month", month_start("order_purchase_timestamp"))
            .groupBy("month")
            .agg(F.sum("paid").cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def delivered_person_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(person, month) of every delivered order whose customer record exists."""
    return (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .select("order_id", "customer_unique_id",
                    month_start("order_purchase_timestamp").alias("month")))


def timely_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time, their delivery days, slack and late flag."""
    return (delivered_orders(orders)
            .where(F.col("order_delivered_customer_date").isNotNull())
            .withColumn("delivery_days", day_gap("order_delivered_customer_date", "order_purchase_timestamp"))
            .withColumn("days_before_estimate",
                        day_gap("order_estimated_delivery_date", "order_delivered_customer_date"))
            .withColumn("is_late",
                        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")))


# Bands of a delivery's calendar days late against the promised date
# (negative = early), as (inclusive upper bound, label); later deliveries fall
# in the last band.
DELAY_BANDS = ((-15, "1. 15+ days early"), (-8, "2. 8-14 days early"), (-1, "3. 1-7 days early"),
               (0, "4. on the promised day"), (7, "5. 1-7 days late"), (14, "6. 8-14 days late"))
LAST_DELAY_BAND = "7. 15+ days late"


def delay_band(days_late: Column) -> Column:
    band = F.lit(LAST_DELAY_BAND)
    for upper, label in reversed(DELAY_BANDS):
        band = F.when(days_late <= upper, F.lit(label)).otherwise(band)
    return band


# ---------------------------------------------------------------- analyses

def kpi_summary(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with a payment: orders, distinct persons, revenue and revenue per order."""
    paid = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .join(payments_per_order(payments), "order_id"))
    totals = paid.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.sum("paid").cast("double").alias("_revenue"),
    )
    return totals.select(
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        round_half_away("_revenue", 2).alias("total_revenue"),
        round_half_away(safe_ratio("_revenue", "total_orders"), 2).alias("avg_order_value"),
    )


def monthly_revenue_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month and growth against the previous month present."""
    monthly = monthly_revenue(orders, payments)
    grown = cust.with_previous_period(monthly, "month", "revenue", "prev_month_revenue", "mom_growth_pct", 1)
    return grown.select(
        "month", "revenue",
        F.col("order_count").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        "prev_month_revenue", "mom_growth_pct",
    ).orderBy("month")


def revenue_trend(orders: DataFrame, payments: DataFrame, start: dt.date | str | None = dt.date(2022, 1, 1),
                  end: dt.date | str | None = None) -> DataFrame:
    """Monthly growth kept to ``start <= month < end``; the cut comes after the growth
    is computed, so the first kept month keeps its growth against the month before."""
    grown = monthly_revenue_growth(orders, payments)
    grown = where_if(grown, start, F.col("month") >= F.lit(start).cast("date"))
    grown = where_if(grown, end, F.col("month") < F.lit(end).cast("date"))
    return grown.orderBy("month")


def top_categories(items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame,
                   n: int = 20) -> DataFrame:
    """The n categories with the most item revenue.

    Items count once per review row of their order, as a join to raw reviews
    would give; ``top_categories_dedup_reviews`` counts each item once.
    """
    measured = category_revenue(items, products, translation, reviews) \
        .withColumn("revenue", round_half_away("_revenue", 2))
    ranked = top_n(measured, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], n)
    return ranked.select(
        "category",
        F.col("orders").cast("bigint"),
        "items_sold",
        "revenue",
        round_half_away("_avg_price", 2).alias("avg_item_price"),
        round_half_away("_avg_rating", 2).alias("avg_rating"),
    )


def top_categories_dedup_reviews(items: DataFrame, products: DataFrame, translation: DataFrame,
                                 reviews: DataFrame, n: int = 20) -> DataFrame:
    """Top categories where each order's reviews are first averaged, so items count once."""
    cats = english_category(products, translation).select("product_id", "category")
    rows = (items.join(cats, "product_id")
            .join(mean_score_per_order(reviews), "order_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown"))))
    revenue = F.sum(F.col("price").cast(MONEY_SUM_TYPE)).cast("double")
    measured = rows.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("items_sold"),
        revenue.alias("_revenue"),
        F.avg("price").alias("_avg_price"),
        F.avg("order_score").alias("_avg_rating"),
    )
    measured = measured.withColumn("revenue", round_half_away("_revenue", 2))
    ranked = top_n(measured, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], n)
    return ranked.select(
        "category",
        F.col("orders").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        "revenue",
        round_half_away("_avg_price", 2).alias("avg_item_price"),
        round_half_away("_avg_rating", 2).alias("avg_rating"),
    )


def category_revenue_share(items: DataFrame, products: DataFrame, translation: DataFrame,
                           reviews: DataFrame, n: int = 20) -> DataFrame:
    """Revenue of the n largest categories and their share of revenue over all categories."""
    measured = category_revenue(items, products, translation, reviews).select("category", "_revenue") \
        .withColumn("revenue", round_half_away("_revenue", 2))
    total = whole_table(measured, F.sum("_revenue"))
    ranked = top_n(measured, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], n)
    return ranked.select(
        "category",
        "revenue",
        round_half_away(percent("_revenue", total), 2).alias("share_pct"),
    )


def order_fulfillment_summary(orders: DataFrame) -> DataFrame:
    """Mean delivery days, mean days delivered ahead of the estimate, and the late share."""
    rows = timely_deliveries(orders)
    agg = rows.agg(
        F.avg("delivery_days").alias("_days"),
        F.avg("days_before_estimate").alias("_slack"),
        F.count_if("is_late").alias("_late"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        round_half_away("_days", 2).alias("avg_delivery_days"),
        round_half_away("_slack", 2).alias("avg_days_before_estimate"),
        round_half_away(percent("_late", "_n"), 2).alias("late_pct"),
    )


def regional_fulfillment(orders: DataFrame, customers: DataFrame, min_count: int = 30) -> DataFrame:
    """Delivery days and late share per customer state with at least ``min_count`` orders."""
    rows = timely_deliveries(orders).join(customers.select("customer_id", "customer_state"), "customer_id")
    agg = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("delivery_days").alias("_days"),
        F.count_if("is_late").alias("_late"),
    ).where(F.col("order_count") >= min_count)
    return agg.select(
        "state",
        F.col("order_count").cast("bigint"),
        round_half_away("_days", 2).alias("avg_delivery_days"),
        round_half_away(percent("_late", "order_count"), 2).alias("late_pct"),
    ).orderBy(F.col("late_pct").desc(), F.col("state").asc_nulls_last())


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a share of item price per customer state, over orders of every status; highest first.

    The share is a ratio of sums, and NULL where the prices sum to 0.
    """
    joined = items.select("order_id", "price", "freight_value").join(orders.select("order_id", "customer_id"), "order_id") \
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    return joined.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum(F.col("price").cast(MONEY_SUM_TYPE)).cast("double").alias("item_revenue"),
        F.sum(F.col("freight_value").cast(MONEY_SUM_TYPE)).cast("double").alias("freight_total"),
    ).withColumn("freight_share_pct", F.try_divide(F.lit(100.0) * F.col("freight_total"), F.col("item_revenue"))) \
        .orderBy(F.col("freight_share_pct").desc_nulls_last(), F.col("state").asc_nulls_last())


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of persons with more than one delivered order."""
    return cust.repeat_rate(delivered_person_months(orders, customers), "customer_unique_id", "order_id")


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per (first-purchase month, months since), from delivered orders."""
    cells = cust.cohort_cells(delivered_person_months(orders, customers), "customer_unique_id", "month")
    return cells.select("cohort_month", "month_index", F.col("active_customers").cast("bigint")) \
        .orderBy("cohort_month", "month_index")


def cohort_retention_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort cells with the cohort's size and the retained percentage."""
    cells = cust.cohort_cells(delivered_person_months(orders, customers), "customer_unique_id", "month")
    return cust.with_retention(cells).select(
        "cohort_month", "month_index", F.col("active_customers").cast("bigint"), "cohort_size", "retention_pct",
    ).orderBy("cohort_month", "month_index")


def retention_matrix(orders: DataFrame, customers: DataFrame, max_index: int = 12) -> DataFrame:
    """Retention as a grid: a row per cohort, a column per month index up to ``max_index``."""
    cells = cust.cohort_cells(delivered_person_months(orders, customers), "customer_unique_id", "month")
    return cust.retention_grid(cust.with_retention(cells), max_index).orderBy("cohort_month")


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review scores of delivered orders by how early or late they arrived against the promised date.

    Per delay band: delivered orders, orders with a review, their mean score
    (each order's reviews averaged first, re-sent review copies collapsed) and
    the share of reviewed orders scoring 2 or less.  Orders without a review
    count toward ``order_count`` only.
    """
    scores = (reviews.dropDuplicates(["order_id", "review_id"])
              .groupBy("order_id").agg(F.avg("review_score").alias("order_score")))
    delivered = timely_deliveries(orders).select(
        "order_id", day_gap("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"))
    return delivered.join(scores, "order_id", "left").groupBy(delay_band(F.col("days_late")).alias("delay_band")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"),
             F.count("order_score").cast("bigint").alias("reviewed_orders"),
             round_half_away(F.avg("order_score"), 2).alias("avg_review_score"),
             round_half_away(percent(F.count_if(F.col("order_score") <= 2), F.count("order_score")), 1)
             .alias("low_score_pct")) \
        .orderBy("delay_band")


def seller_fulfillment(orders: DataFrame, items: DataFrame, min_items: int = 30) -> DataFrame:
    """How reliably each seller hands delivered orders' items to the carrier by the shipping limit.

    Per seller with at least ``min_items`` items of delivered orders that
    have a carrier hand-off time: items, the share handed over after the
    item's shipping limit, and the mean calendar days of slack (limit minus
    hand-off, negative when late).  Copies of an item row are counted once.
    Least reliable sellers first.
    """
    handed = delivered_orders(orders).where(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    lines = items.dropDuplicates(["order_id", "order_item_id"]) \
        .select("order_id", "seller_id", "shipping_limit_date").join(handed, "order_id")
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("_late"),
        F.avg(day_gap("shipping_limit_date", "order_delivered_carrier_date")).alias("_slack"),
    ).where(F.col("item_count") >= min_items).select(
        "seller_id", "item_count",
        round_half_away(percent("_late", "item_count"), 1).alias("late_handoff_pct"),
        round_half_away("_slack", 2).alias("avg_slack_days"),
    ).orderBy(F.col("late_handoff_pct").desc(), F.col("seller_id").asc_nulls_last())


def top_customers_by_ltv(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                         n: int = 20) -> DataFrame:
    """The n (person, state) pairs with the highest payments on delivered orders."""
    paid = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
            .join(payments_per_order(payments), "order_id"))
    per_person = paid.groupBy("customer_unique_id", "customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("paid").cast("double").alias("_ltv"),
    )
    per_person = per_person.withColumn("lifetime_value", round_half_away("_ltv", 2))
    ranked = top_n(per_person, [F.col("lifetime_value").desc(), F.col("customer_unique_id").asc_nulls_last(),
                                F.col("customer_state").asc_nulls_last()], n)
    return ranked.select("customer_unique_id", "customer_state", F.col("order_count").cast("bigint"),
                         "lifetime_value")


def payment_type_breakdown(payments: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean installments per payment type, any order status."""
    agg = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("payment_value").cast(MONEY_SUM_TYPE)).cast("double").alias("_revenue"),
        F.avg("payment_installments").alias("_inst"),
    )
    return agg.select(
        "payment_type",
        F.col("order_count").cast("bigint"),
        round_half_away("_revenue", 2).alias("total_revenue"),
        round_half_away("_inst", 2).alias("avg_installments"),
    ).orderBy(F.col("total_revenue").desc(), F.col("payment_type").asc_nulls_last())


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Each payment type's revenue and its share of all payment revenue."""
    per_type = payments.groupBy("payment_type").agg(
        F.sum(F.col("payment_value").cast(MONEY_SUM_TYPE)).alias("_revenue"))
    total = whole_table(per_type, F.sum("_revenue"))
    return per_type.select(
        "payment_type",
        round_half_away(F.col("_revenue").cast("double"), 2).alias("total_revenue"),
        round_half_away(percent(F.col("_revenue").cast("double"), total.cast("double")), 2)
        .alias("share_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("payment_type").asc_nulls_last())


def category_options(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct category names of products that have one, English where translated."""
    named = products.where(F.col("product_category_name").isNotNull())
    return (english_category(named, translation).select("category").distinct()
            .orderBy(F.col("category").asc_nulls_last()))


def filtered_products(items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame,
                      category: str | None = None, n: int = 200) -> DataFrame:
    """Per product: items sold, revenue and review score, optionally for one category; top n by revenue."""
    weighted = items_with_review_weight(items, products, translation, reviews)
    weighted = where_if(weighted, category, F.col("category") == F.lit(category))
    measured = _category_measures(weighted, ["product_id", "category"]) \
        .withColumn("revenue", round_half_away("_revenue", 2))
    ranked = top_n(measured, [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()], n)
    return ranked.select(
        "product_id", "category", "items_sold", "revenue",
        round_half_away("_avg_rating", 2).alias("avg_rating"),
    )


def categories_bought_together(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Pairs of categories found in one order, with their lift: how much more often than chance they meet.

    An order counts once for each category and pair.
    """
    category = F.coalesce("category", F.lit("unknown"))
    held = saved(items.join(english_category(products, translation).select("product_id", "category"), "product_id")
                 .select("order_id", category.alias("category")).distinct(), "order-categories")
    together = pair_counts(held, "order_id", "category").toDF("category_a", "category_b", "orders_together")
    alone = held.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
    orders = held.agg(F.count_distinct("order_id")).scalar()
    return (together.join(alone.select(F.col("category").alias("category_a"), F.col("orders").alias("orders_a")), "category_a")
            .join(alone.select(F.col("category").alias("category_b"), F.col("orders").alias("orders_b")), "category_b")
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
            .orderBy(F.col("lift").desc(), "category_a", "category_b"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items, with both totals and the difference.

    Items and payments are summed per order before they meet.  Orders found in only one of the tables take part; a missing
    total counts as 0 in the difference.
    """
    due = items.groupBy("order_id").agg(F.sum(F.col("price").cast(MONEY_SUM_TYPE) + F.col("freight_value").cast(MONEY_SUM_TYPE)).alias("due"))
    both = due.join(payments_per_order(payments), "order_id", "full_outer").join(orders.select("order_id", "order_status"), "order_id", "left")
    items_total, paid_total = round_half_away("due", 2), round_half_away("paid", 2)
    difference = round_half_away(F.coalesce(paid_total, F.lit(0.0)) - F.coalesce(items_total, F.lit(0.0)), 2)
    return both.select("order_id", "order_status", items_total.alias("items_total"), paid_total.alias("paid_total"),
                       difference.alias("difference")).where(F.col("difference") != 0)


# ---------------------------------------------------------------- jobs over a data folder

def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_summary(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"),
                       _t(spark, data_dir, "order_payments"))


def run_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_growth(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_payments"))


def run_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_payments"))


def _catalog_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return tuple(_t(spark, data_dir, n) for n in ("order_items", "products", "category_translation",
                                                  "order_reviews"))


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories(*_catalog_inputs(spark, data_dir))


def run_top_categories_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_dedup_reviews(*_catalog_inputs(spark, data_dir))


def run_category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_share(*_catalog_inputs(spark, data_dir))


def run_filtered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_products(*_catalog_inputs(spark, data_dir))


def run_order_fulfillment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_fulfillment_summary(_t(spark, data_dir, "shop_orders"))


def run_regional_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_fulfillment(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def run_freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_share_by_state(*[_t(spark, data_dir, t) for t in ("order_items", "shop_orders", "shop_customers")])


def run_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_rate(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def run_monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cohort_retention(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def run_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_matrix(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"))


def run_review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_score_by_delay(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_reviews"))


def run_seller_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_fulfillment(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_items"))


def run_top_customers_by_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_ltv(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_customers"),
                                _t(spark, data_dir, "order_payments"))


def run_payment_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_breakdown(_t(spark, data_dir, "order_payments"))


def run_payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_share(_t(spark, data_dir, "order_payments"))


def run_category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options(_t(spark, data_dir, "products"), _t(spark, data_dir, "category_translation"))


def run_cohort_retention_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cohort retention from the persisted warehouse; fails clearly if it was never loaded."""
    from insight_engine.sources.ingest import open_warehouse

    tables = open_warehouse(spark, warehouse_dir)
    return cohort_retention_report(tables["shop_orders"], tables["shop_customers"])


def run_categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories_bought_together(*read_tables(spark, data_dir, "order_items", "products", "category_translation"))


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_reconciliation(*read_tables(spark, data_dir, "shop_orders", "order_items", "order_payments"))
