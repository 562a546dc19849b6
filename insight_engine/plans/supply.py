"""Supply-chain analyses over order lines: late delivery by mode, region and
market, replenishment burden per product, and RFM customer segments.

Every row is one order line and counts, exact repeats included.  *Late*
means ``late_delivery_risk = 1``; a NULL flag is not late.  *Delay* is real
minus scheduled shipping days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insight_engine.functions.expressions import MONEY_SUM_TYPE, percent, round_half_away
from insight_engine.operators import customers as cust
from insight_engine.operators.ranking import bucket_of_position, top_n, where_if
from insight_engine.operators.reshape import spread, whole_table
from insight_engine.session import fresh_dir, saved
from insight_engine.sources.tables import read_table

# Text layout of the order date, with unpadded month, day and hour.
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"


def is_late() -> Column:
    return F.coalesce(F.col("late_delivery_risk") == 1, F.lit(False))


def delay_days() -> Column:
    return F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")


def order_date() -> Column:
    return F.to_date(F.try_to_timestamp(F.col("order_date_dateorders"), F.lit(ORDER_DATE_FORMAT)))


def late_shipment_by_mode(shipments: DataFrame) -> DataFrame:
    """Lines, late lines, late share and mean signed delay per shipping mode."""
    measured = shipments.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("late_orders"),
        F.avg(delay_days()).alias("_delay"),
    )
    return measured.select(
        "shipping_mode", F.col("total_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
        round_half_away(percent("late_orders", "total_orders"), 1).alias("late_pct"),
        round_half_away("_delay", 2).alias("avg_delay_days"),
    ).orderBy(F.col("late_pct").desc(), F.col("shipping_mode").asc_nulls_last())


def late_shipment_by_region(shipments: DataFrame, min_count: int = 50) -> DataFrame:
    """Late share per (order region, shipping mode) cell of at least ``min_count`` lines."""
    measured = shipments.groupBy(F.col("order_region").alias("region"), "shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("_late"),
    ).where(F.col("total_orders") >= min_count)
    return measured.select(
        "region", "shipping_mode", F.col("total_orders").cast("bigint"),
        round_half_away(percent("_late", "total_orders"), 1).alias("late_pct"),
    ).orderBy(F.col("late_pct").desc(), F.col("region").asc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def late_heatmap(shipments: DataFrame, modes: list[str] | None = None, min_count: int = 50) -> DataFrame:
    """Late share as a grid: one row per region, one column per shipping mode.

    Cells below ``min_count`` lines are NULL.  Give ``modes`` to fix the
    columns; otherwise they are discovered from the data.
    """
    cells = late_shipment_by_region(shipments, min_count)
    return spread(cells, "region", "shipping_mode", "late_pct", modes).orderBy(F.col("region").asc_nulls_last())


def reorder_risk_by_product(shipments: DataFrame, min_count: int = 30, n: int = 25) -> DataFrame:
    """Products whose demand × lead time weighs most; quartile among all products, top n.

    The quartile needs only the number of kept products and the positions of
    the n rows returned, so no window ever spans all products: the top n are
    cut by ``TakeOrderedAndProject`` and numbered among themselves.
    """
    groups = shipments.groupBy("product_name", "category_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("order_item_quantity").alias("_qty"),
        F.avg("days_for_shipping_real").alias("_days"),
    ).where(F.col("order_count") >= min_count) \
        .withColumn("replenishment_burden", round_half_away(F.col("_qty") * F.col("_days"), 2))
    order = [F.col("replenishment_burden").desc(), F.col("product_name").asc_nulls_last(),
             F.col("category_name").asc_nulls_last()]
    # The n kept rows are few, so numbering them needs no partitioned window.
    total = whole_table(groups, F.count(F.lit(1)))
    top = top_n(groups, order, n)
    numbered = top.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(
        "product_name", "category_name", F.col("order_count").cast("bigint"),
        round_half_away("_qty", 2).alias("avg_order_quantity"),
        round_half_away("_days", 2).alias("avg_lead_time_days"),
        "replenishment_burden",
        bucket_of_position(F.col("_position"), total, 4).alias("risk_quartile"),
    ).orderBy(*order)


def market_reliability(shipments: DataFrame) -> DataFrame:
    """On-time share, mean profit ratio and regions served per market."""
    measured = shipments.groupBy("market").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("_late"),
        F.avg("order_item_profit_ratio").alias("_profit"),
        F.count_distinct("order_region").alias("regions_served"),
    )
    return measured.select(
        "market", F.col("total_orders").cast("bigint"),
        round_half_away(F.lit(100.0) - percent("_late", "total_orders"), 1).alias("on_time_pct"),
        round_half_away("_profit", 3).alias("avg_profit_ratio"),
        F.col("regions_served").cast("bigint"),
    ).orderBy(F.col("on_time_pct").desc(), F.col("market").asc_nulls_last())


def customer_rfm_inputs(shipments: DataFrame) -> DataFrame:
    """Per ordering customer: days since last order (to the table's last order), distinct order dates, spend."""
    per_customer = shipments.groupBy(F.col("order_customer_id").alias("customer_id"), order_date().alias("_date")).agg(
        F.sum(F.col("order_item_total").cast(MONEY_SUM_TYPE)).alias("_paid"),
    ).groupBy("customer_id").agg(
        F.max("_date").alias("_last"),
        F.count("_date").alias("frequency"),
        F.sum("_paid").cast("double").alias("_spend"),
    )
    # The latest order date of the whole table, taken from the per-customer rows.
    latest = whole_table(per_customer, F.max("_last"))
    return per_customer.select(
        "customer_id",
        F.datediff(latest, F.col("_last")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        round_half_away("_spend", 2).alias("monetary"),
    )


def rfm_analysis(shipments: DataFrame, partitions: int | None = None) -> DataFrame:
    """Recency, frequency and monetary quartile scores (4 is best) and a segment per customer."""
    scored = cust.rfm_scores(customer_rfm_inputs(shipments), "customer_id", partitions)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "recency_score",
                         "frequency_score", "monetary_score", "rfm_score", "segment") \
        .orderBy(F.col("rfm_score").desc(), F.col("customer_id").asc_nulls_last())


def _segment_totals(shipments: DataFrame) -> DataFrame:
    return rfm_analysis(shipments).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(F.col("monetary").cast(MONEY_SUM_TYPE)).cast("double").alias("_revenue"),
    )


def rfm_segment_summary(shipments: DataFrame) -> DataFrame:
    """Customers, revenue and revenue per customer for each RFM segment."""
    return _segment_totals(shipments).select(
        "segment", F.col("customer_count").cast("bigint"),
        round_half_away("_revenue", 2).alias("total_revenue"),
        round_half_away(F.col("_revenue") / F.col("customer_count"), 2).alias("avg_revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc(), F.col("segment").asc_nulls_last())


def rfm_segment_share(shipments: DataFrame) -> DataFrame:
    """Each RFM segment's share of customers and of revenue, in %."""
    seg = _segment_totals(shipments)
    # Customers and revenue over all segments, as one value carrying both.
    total = whole_table(seg, F.struct(F.sum("customer_count").alias("customers"),
                                      F.sum("_revenue").alias("revenue")))
    return seg.select(
        "segment", F.col("customer_count").cast("bigint"),
        round_half_away("_revenue", 2).alias("total_revenue"),
        round_half_away(percent("customer_count", total["customers"]), 2).alias("customer_share_pct"),
        round_half_away(percent("_revenue", total["revenue"]), 2).alias("revenue_share_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("segment").asc_nulls_last())


def category_options(shipments: DataFrame) -> DataFrame:
    return shipments.select(F.col("category_name").alias("category")).distinct() \
        .orderBy(F.col("category").asc_nulls_last())


def filtered_late_shipments(shipments: DataFrame, category: str | None = None, n: int = 200) -> DataFrame:
    """The n most delayed late lines, optionally in one category."""
    df = shipments.where(is_late())
    df = where_if(df, category, F.col("category_name") == F.lit(category))
    top = top_n(df.withColumn("_delay", delay_days()),
                [F.col("_delay").desc(), F.col("order_item_id").asc_nulls_last()], n)
    return top.select(
        "order_item_id", "order_id", F.col("category_name").alias("category"),
        F.col("order_region").alias("region"), "shipping_mode",
        F.col("days_for_shipping_real").alias("days_actual"),
        F.col("days_for_shipment_scheduled").alias("days_scheduled"),
        "late_delivery_risk", "sales",
    )


def profit_by_department(shipments: DataFrame) -> DataFrame:
    """Order lines, sales, profit and mean profit ratio per department and market, most profitable first.

    Copies of an order line (same ``order_item_id``) are counted once.
    """
    lines = shipments.dropDuplicates(["order_item_id"])
    return lines.groupBy("department_name", "market").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        round_half_away(F.sum(F.col("sales").cast(MONEY_SUM_TYPE)).cast("double"), 2).alias("total_sales"),
        round_half_away(F.sum(F.col("order_profit_per_order").cast(MONEY_SUM_TYPE)).cast("double"), 2)
        .alias("total_profit"),
        # An exact sum, so the mean does not depend on the order rows are added in.
        round_half_away(F.try_divide(F.sum(F.col("order_item_profit_ratio").cast(MONEY_SUM_TYPE)).cast("double"),
                                     F.count("order_item_profit_ratio")), 3).alias("avg_profit_ratio"),
    ).orderBy(F.col("total_profit").desc_nulls_last(), F.col("department_name").asc_nulls_last(),
              F.col("market").asc_nulls_last())


def fraud_share_by_region(shipments: DataFrame) -> DataFrame:
    """Share of order lines suspected of fraud per order region and payment type, highest first.

    Lines without a payment type form a group of their own.
    """
    return shipments.groupBy(F.col("order_region").alias("region"), F.col("type").alias("payment_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count_if(F.col("order_status") == "SUSPECTED_FRAUD").cast("bigint").alias("fraud_lines"),
    ).withColumn("fraud_pct", percent("fraud_lines", "total_lines")).orderBy(
        F.col("fraud_pct").desc(), F.col("region").asc_nulls_last(), F.col("payment_type").asc_nulls_last())


def overall_late_rate(shipments: DataFrame) -> DataFrame:
    """Lines, late lines and late share over the whole table, and the number of shipping modes."""
    measured = shipments.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("late_orders"),
        F.count_distinct("shipping_mode").alias("shipping_modes"),
    )
    return measured.select(
        F.col("total_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
        round_half_away(percent("late_orders", "total_orders"), 1).alias("late_pct"),
        F.col("shipping_modes").cast("bigint"),
    )


def weekly_demand(shipments: DataFrame) -> DataFrame:
    """Units ordered per product and week (named by its Monday), quiet weeks included, with a forecast for each week.

    Every product has rows from its first week to the week after the table's latest, whose units are still unknown.  The
    forecast is the mean of the four weeks before, absent in a product's first four rows.  Copies of a line count once.
    """
    lines = shipments.dropDuplicates(["order_item_id"]).withColumn("week", F.to_date(F.date_trunc("week", order_date())))
    sold = saved(lines.groupBy("product_card_id", "week").agg(F.sum("order_item_quantity").alias("units")), "weekly-units")
    latest = whole_table(sold, F.max("week"))
    calendar = (sold.groupBy("product_card_id").agg(F.min("week").alias("first"))
                .select("product_card_id", F.explode(F.sequence("first", F.date_add(latest, 7), F.expr("interval 7 days"))).alias("week")))
    past = Window.partitionBy("product_card_id").orderBy("week").rowsBetween(-4, -1)
    units = F.when(F.col("week") <= latest, F.coalesce("units", F.lit(0)))
    return (calendar.join(sold, ["product_card_id", "week"], "left").withColumn("units", units)
            .select("product_card_id", "week", "units",
                    F.when(F.count("units").over(past) == 4, F.avg("units").over(past)).alias("forecast_units")))


def weekly_demand_forecast(shipments: DataFrame, out_dir: str | None = None) -> DataFrame:
    """``weekly_demand``, after writing how far each product's forecasts were off on average.

    The table ``forecast_error`` goes to ``out_dir`` (a new folder below the checkpoint folder when not given) and is never replaced.
    """
    demand = saved(weekly_demand(shipments), "weekly-demand")
    error = F.avg(F.abs(F.col("units") - F.col("forecast_units"))).alias("mean_absolute_error")
    (demand.groupBy("product_card_id").agg(error).write.mode("errorifexists")
     .parquet(f"{out_dir or fresh_dir(shipments.sparkSession, 'demand-forecast')}/forecast_error"))
    return demand


# ---------------------------------------------------------------- jobs over a data folder

def _s(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def run_late_shipment_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_shipment_by_mode(_s(spark, data_dir))


def run_late_shipment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_shipment_by_region(_s(spark, data_dir))


def run_late_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_heatmap(_s(spark, data_dir))


def run_reorder_risk_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_risk_by_product(_s(spark, data_dir))


def run_market_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_reliability(_s(spark, data_dir))


def run_rfm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_analysis(_s(spark, data_dir))


def run_rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segment_summary(_s(spark, data_dir))


def run_rfm_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segment_share(_s(spark, data_dir))


def run_category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_options(_s(spark, data_dir))


def run_filtered_late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_late_shipments(_s(spark, data_dir))


def run_profit_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_department(_s(spark, data_dir))


def run_fraud_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_share_by_region(_s(spark, data_dir))


def run_overall_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_late_rate(_s(spark, data_dir))


def run_weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_demand_forecast(_s(spark, data_dir))
