"""Customer-behaviour operators over any entity, period and amount columns:
period-over-period growth, first-purchase cohorts, retention, repeat rate and
RFM scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.functions.expressions import month_index, percent, round_half_away, round_half_even
from insight_engine.operators.ranking import equal_buckets


def with_previous_period(df: DataFrame, period_col: str, value_col: str, prev_col: str,
                         growth_col: str, growth_digits: int = 1) -> DataFrame:
    """Add the value of the nearest earlier period present and the % change from it.

    ``df`` holds one row per period, so the unpartitioned window runs over as
    many rows as there are periods (months), not over the underlying data.
    Gaps are skipped: growth compares with the previous row, not the previous
    calendar period.  Growth is NULL when the previous value is NULL or 0.
    """
    w = Window.orderBy(period_col)
    prev = F.lag(value_col).over(w)
    return (df.withColumn(prev_col, prev)
            .withColumn(growth_col, round_half_away(
                percent(F.col(value_col) - F.col(prev_col), F.col(prev_col)), growth_digits)))


def cohort_cells(activity: DataFrame, person_col: str, month_col: str) -> DataFrame:
    """Active persons per (cohort month, month index).

    ``activity`` has one row per purchase with a person and a month.  A
    person's cohort is their earliest month; the index is whole months since.
    Rows are first reduced to distinct (person, month) pairs, so a person
    never has more rows than there are months and the per-person window stays
    small even for the most active buyer.  Empty cells have no row.
    """
    pairs = activity.select(person_col, month_col).distinct()
    first = Window.partitionBy(person_col)
    return (pairs
            .withColumn("cohort_month", F.min(month_col).over(first))
            .withColumn("month_index", month_index(F.col(month_col), F.col("cohort_month")))
            .groupBy("cohort_month", "month_index")
            .agg(F.count(F.lit(1)).alias("active_customers")))


def with_retention(cells: DataFrame) -> DataFrame:
    """Add each cohort's size (persons at index 0) and the retained percentage.

    The share is rounded to 3 places with halves to even before it is scaled
    to a percentage, so index 0 is exactly 100.
    """
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(per_cohort)
    return (cells.withColumn("cohort_size", size.cast("bigint"))
            .withColumn("retention_pct",
                        round_half_even(F.col("active_customers") / F.col("cohort_size"), 3) * F.lit(100.0)))


def retention_grid(cells_with_retention: DataFrame, max_index: int) -> DataFrame:
    """One row per cohort, one column per month index ``'0'..str(max_index)``.

    The pivot values are given explicitly, so the schema is fixed and no job is
    spent discovering them.  A cell with nobody active is NULL.
    """
    indexes = list(range(max_index + 1))
    wide = (cells_with_retention
            .where(F.col("month_index") <= max_index)
            .groupBy("cohort_month")
            .pivot("month_index", indexes)
            .agg(F.first("retention_pct")))
    return wide.select("cohort_month", *[F.col(str(i)).cast("double").alias(str(i)) for i in indexes])


def repeat_rate(purchases: DataFrame, person_col: str, order_col: str) -> DataFrame:
    """Persons, persons with more than one distinct order, and the repeat share in %."""
    per_person = purchases.groupBy(person_col).agg(F.count_distinct(order_col).alias("_orders"))
    return per_person.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("_orders") > 1).alias("repeat_customers"),
    ).select(
        F.col("total_customers").cast("bigint"),
        F.col("repeat_customers").cast("bigint"),
        round_half_away(percent("repeat_customers", "total_customers"), 2).alias("repeat_purchase_rate_pct"),
    )


# RFM segment names and the lowest total score of each, best first.
RFM_SEGMENTS = (("Champions", 10), ("Loyal", 7), ("At Risk", 4))
RFM_FALLBACK_SEGMENT = "Lost"


def rfm_segment(score: Column) -> Column:
    expr = None
    for name, floor in RFM_SEGMENTS:
        expr = F.when(score >= floor, name) if expr is None else expr.when(score >= floor, name)
    return expr.otherwise(RFM_FALLBACK_SEGMENT)


def rfm_scores(per_customer: DataFrame, id_col: str, partitions: int | None = None) -> DataFrame:
    """Quartile scores and segment for rows of (id, recency_days, frequency, monetary).

    Each score is an exact ``NTILE(4)`` over all customers with the id as a
    tie-break: recency descending, frequency ascending, monetary ascending, so
    4 is best.  The quartiles are computed with range partitioning rather
    than a single-task window (see ``equal_buckets``).
    """
    tie = F.col(id_col).asc_nulls_last()
    scored = equal_buckets(per_customer, [F.col("recency_days").desc_nulls_last(), tie], 4,
                           "recency_score", partitions)
    scored = equal_buckets(scored, [F.col("frequency").asc_nulls_last(), tie], 4,
                           "frequency_score", partitions)
    scored = equal_buckets(scored, [F.col("monetary").asc_nulls_last(), tie], 4,
                           "monetary_score", partitions)
    total = (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("bigint")
    return scored.withColumn("rfm_score", total).withColumn("segment", rfm_segment(F.col("rfm_score")))
