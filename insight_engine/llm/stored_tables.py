"""Intermediate tables on the shared checkpoint folder, and global row order.

Writing a table once cuts its lineage: a lost executor costs a re-read, not a
recomputation, and values that depend on sampling or partition numbers stay fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.session import fresh_dir

ROW_BITS = 33
"""``monotonically_increasing_id`` keeps the row number of a partition in its low 33 bits."""


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as Parquet below the shared checkpoint folder and read back."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_order(rows: DataFrame, order: Sequence[Column], purpose: str, **also: Column) -> DataFrame:
    """``rows`` sorted over the whole table: columns ``row`` (a struct of all input columns),
    ``part`` (number of the sorted partition), ``place`` (row number in it, from 0) and
    those in ``also``.

    The order should end in a unique key, so that a value held by many rows is
    still spread over partitions.  Input columns may have any names.
    """
    keys = [f"key{i}" for i in range(len(order))]
    keyed = rows.select(F.struct("*").alias("row"), *[c.alias(k) for c, k in zip(order, keys)],
                        *[c.alias(name) for name, c in also.items()])
    ranged = (keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .select("row", *also, F.monotonically_increasing_id().alias("at")))
    at = F.col("at")
    return stored(ranged, purpose).select("row", *also, F.shiftright(at, ROW_BITS).alias("part"),
                                          at.bitwiseAND((1 << ROW_BITS) - 1).alias("place"))


def part_bases(placed: DataFrame, **totals: Column) -> DataFrame:
    """One row per partition: each total (an aggregate) of the partition under its name, and
    that of all earlier partitions as ``<name>_before``.

    The window has no partition key, but sees only one row per partition of the table.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.groupBy("part").agg(*[c.alias(name) for name, c in totals.items()])
            .select("*", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before")
                           for name in totals]))
