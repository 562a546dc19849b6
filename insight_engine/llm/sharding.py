"""Contiguous shards of nearly equal size, cut from global prefix sums.

Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.llm.stored_tables import in_order, part_bases


def _first_rows(placed: DataFrame, parts: DataFrame, shards: int) -> list[tuple[int, int]]:
    """(shard, global number of its first row) for every shard that has rows, in order.

    Only the few partitions in which a cut falls are summed row by row.
    """
    total = parts.agg(F.sum("bytes")).scalar()

    def shard_at(running: Column) -> Column:
        return F.floor(F.greatest(running - 1, F.lit(0)) * F.lit(shards) / total)

    cut = parts.where(shard_at(F.col("bytes_before")) < shard_at(F.col("bytes_before") + F.col("bytes")))
    running = F.col("bytes_before") + F.sum("size").over(Window.partitionBy("part").orderBy("place"))
    firsts = (placed.select("part", "place", "size").join(F.broadcast(cut), "part")
              .select(shard_at(running).alias("shard"), (F.col("rows_before") + F.col("place")).alias("row"))
              .groupBy("shard").agg(F.min("row")).where("shard > 0"))
    return [(0, 0), *sorted(map(tuple, firsts.collect()))]


def shard_by_size(docs: DataFrame, order: Sequence[Column], size: Column, shards: int = 16) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (int, 0 to ``shards - 1``) and ``slot`` (row number in it, from 0).

    Rows are laid out in ``order``, which should end in a unique key, and cut where the
    running total of ``size`` passes each multiple of the target.  So a shard
    misses the target by less than the largest row, and a row larger than the target may
    leave a shard empty.  Null sizes count as 0.  Columns named shard or slot are
    replaced.  An empty table gives an empty result.
    """
    placed = in_order(docs.drop("shard", "slot"), order, "shard-order", size=F.coalesce(size.cast("long"), F.lit(0)))
    parts = part_bases(placed, bytes=F.sum("size"), rows=F.count(F.lit(1)))
    first_rows = _first_rows(placed, parts, shards)
    row = F.col("rows_before") + F.col("place")
    shard, first = F.lit(0), F.lit(0)
    for number, start in first_rows:
        shard = F.when(row >= start, number).otherwise(shard) if number else shard
        first = F.greatest(first, F.when(row >= start, F.lit(start)))
    return (placed.join(F.broadcast(parts.select("part", "rows_before")), "part")
            .select("row.*", shard.cast("int").alias("shard"), (row - first).cast("long").alias("slot")))
