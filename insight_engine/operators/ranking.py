"""Ordering operators: optional filters, deterministic top n, rank per group,
and exact equal-size buckets over a whole table.

Every top-n here ends its sort with a unique key so that the rows kept at a
cut are always the same ones.  ``orderBy(...).limit(n)`` plans as
``TakeOrderedAndProject``: each task keeps only its own n best rows, so the
cut never gathers a table in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.session import checkpoint_root


def where_if(df: DataFrame, value, condition: Column) -> DataFrame:
    """Apply ``condition`` only when the filter's parameter ``value`` is set (not None)."""
    return df if value is None else df.where(condition)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; the order must end in a unique key."""
    return df.orderBy(*order).limit(n)


def rank_at_most(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], k: int,
                 rank_col: str = "_rank") -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k``; ties are all kept.

    Filtering directly on the rank lets Spark insert ``WindowGroupLimit`` before
    the shuffle, so each task sends on only its best rows per group and a
    very large group does not travel whole.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def bucket_of_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket number (1..buckets) of 1-based ``position`` among ``total`` ordered rows.

    The first ``total mod buckets`` buckets hold one row more than the others,
    exactly as SQL's ``NTILE`` assigns them, including when there are fewer
    rows than buckets.
    """
    q = F.floor(total / F.lit(buckets))
    m = total - q * F.lit(buckets)
    big = m * (q + 1)
    first = F.ceil(position / (q + 1))
    rest = m + F.ceil(F.try_divide(position - big, q))
    return F.when(position <= big, first).otherwise(rest).cast("bigint")


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "_position",
                     total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in the total ``order`` over the whole table.

    ``order`` must end in a unique key.  The table is range-partitioned on the
    order (Spark samples the bounds, so a heavily repeated value is still
    spread by the unique key), each partition is sorted locally, and the row's
    offset inside its partition is taken from ``monotonically_increasing_id``.
    The result is written to the checkpoint folder, which fixes the sampled
    bounds and ids and survives lost executors.  A per-partition count, small
    as the number of partitions, is prefix-summed and broadcast back.  No step
    holds more than one partition of rows in a task, unlike an unpartitioned
    window.  ``total_col``, if given, receives the table's row count.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_gp_rows"),
                                           F.min("_row_id").alias("_gp_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = (per_part
               .withColumn("_gp_offset", F.coalesce(F.sum("_gp_rows").over(before), F.lit(0)))
               .withColumn("_gp_total", F.sum("_gp_rows").over(everything))
               .drop("_gp_rows"))
    out = (ranged.join(F.broadcast(offsets), "_part")
           .withColumn(position_col, (F.col("_gp_offset") + F.col("_row_id") - F.col("_gp_first") + 1)
                       .cast("bigint")))
    if total_col:
        out = out.withColumn(total_col, F.col("_gp_total").cast("bigint"))
    return out.drop("_part", "_row_id", "_gp_offset", "_gp_first", "_gp_total")


def equal_buckets(df: DataFrame, order: Sequence[Column], buckets: int, bucket_col: str,
                  partitions: int | None = None) -> DataFrame:
    """``NTILE(buckets)`` over the whole table in ``order``, computed without one big task."""
    positioned = global_positions(df, order, "_position", "_total", partitions)
    return (positioned
            .withColumn(bucket_col, bucket_of_position(F.col("_position"), F.col("_total"), buckets))
            .drop("_position", "_total"))
