"""Interleaving sources in proportion to target weights, with proportionate-fair scheduling.

The output is a sequence of slots, each filled with one block of rows from one source.  Block k
of a source with share w of all weights may not start before slot floor(k / w) and must end by slot
ceil((k + 1) / w).  Serving the ready block with the earliest deadline meets all of these
windows, so at any slot each source is less than one block away from its exact share.

The windows come from the exact weights in whole-number arithmetic, so no error adds up over a long table.
Spark's driver plans one slot per block, as each choice depends on those before, and writes the plan piece by
piece; it holds a few numbers per source.  Spark's built-in functions place every row.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.llm.stored_tables import in_order, part_bases, stored
from insight_engine.session import fresh_dir

REST = "(rest)"
"""Stream of all rows whose source is null or has no weight of its own."""

PLAN_PIECE = 1 << 18
"""Blocks of the plan that Spark's driver holds at a time."""


def plan_blocks(streams: Iterable[tuple[int, int, float]], block_rows: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, release, deadline, slot) of every block, earliest deadline first.

    A stream is given as the number of its first row, its row count and its weight; ``start`` is the number of
    a block's first row.
    """
    streams = [(first, first + rows, Fraction(str(weight))) for first, rows, weight in streams]  # 0.15 is 3 / 20
    if any(weight <= 0 for *_, weight in streams):
        raise ValueError("weights must be positive")
    scale = math.lcm(*{weight.denominator for *_, weight in streams})
    parts = [int(weight * scale) for *_, weight in streams]
    total = sum(parts)
    ready = [(-(-total // part), first, 0, 0, end, part) for (first, end, _), part in zip(streams, parts)]
    heapq.heapify(ready)
    coming: list[tuple[int, int, int, int, int, int]] = []
    slot = 0
    while ready or coming:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            release, deadline, start, block, end, part = heapq.heappop(coming)
            heapq.heappush(ready, (deadline, start, release, block, end, part))
        deadline, start, release, block, end, part = heapq.heappop(ready)
        yield start, release, deadline, slot
        start, block, slot = start + block_rows, block + 1, slot + 1
        if start < end:
            heapq.heappush(coming, (block * total // part, -(-(block + 1) * total // part), start, block, end, part))


def _stored_plan(spark: SparkSession, blocks: Iterator[tuple[int, int, int, int]]) -> DataFrame:
    names, path = ("start", "release", "deadline", "slot"), fresh_dir(spark, "mix-plan")
    schema = ", ".join(f"{name} long" for name in names)
    spark.createDataFrame([], schema).write.parquet(path)
    for piece in batched(blocks, PLAN_PIECE):
        columns = [pa.array(column, pa.int64()) for column in zip(*piece)]
        spark.createDataFrame(pa.table(columns, list(names))).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def smoothed_weights(docs: DataFrame, source: str, exponent: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: the row count of every source raised to ``exponent``, which favours small
    sources.  Null sources together get one weight, under ``(rest)``."""
    name = F.coalesce(F.col(source).cast("string"), F.lit(REST))
    return docs.groupBy(name.alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def interleave(docs: DataFrame, source: str, weights: DataFrame | Mapping[str, float], order: Sequence[Column],
               block_rows: int = 16) -> DataFrame:
    """All rows of ``docs``, each with its position in the mix.

    ``weights`` has one row per source with the columns ``source`` and ``weight``, or maps one to the other.
    Adds ``stream``, ``block`` (number within the stream), ``release``, ``deadline`` and ``slot``
    (all counted in slots) and ``place`` (within the block): sorting by slot and place gives the mix.
    Rows of one source keep ``order``, which should end in a unique key.  Nothing is dropped or repeated:
    when a source runs out its slots stay empty and the others keep their proportions.  A source without a
    weight and null sources share the stream ``(rest)``, by default with the smallest weight.  Weights of sources
    without rows do not count.  Columns with the added names are replaced.
    """
    added = ("stream", "block", "release", "deadline", "slot", "place")
    if isinstance(weights, Mapping):
        weights = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    weights = stored(weights.select("source", "weight"), "mix-weights")
    known = max(docs.columns, key=len) + "_known"  # longer than any column of the documents
    named = docs.join(weights.select(F.col("source").alias(known)), F.col(source).cast("string") == F.col(known), "left")
    stream = F.coalesce(F.col(known), F.lit(REST))
    placed = in_order(named, [stream, *order], "mix-order", stream=stream)
    parts = part_bases(placed, rows=F.count(F.lit(1))).select("part", "rows_before")
    numbered = placed.join(F.broadcast(parts), "part").withColumn("number", F.col("rows_before") + F.col("place"))
    streams = stored(numbered.groupBy("stream").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows")), "mix-streams")
    least = weights.agg(F.min("weight")).first()[0] or 1.0
    weighted = streams.join(weights.withColumnRenamed("source", "stream"), "stream", "left")
    plan = _stored_plan(docs.sparkSession, plan_blocks(
        weighted.select("first", "rows", F.coalesce("weight", F.lit(least))).collect(), block_rows))
    nth = F.col("number") - F.col("first")
    return (numbered.join(streams, "stream")
            .select("row", "stream", F.floor(nth / block_rows).alias("block"), (nth % block_rows).alias("place"),
                    (F.col("number") - nth % block_rows).alias("start"))
            .join(plan, "start")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], "stream", "block", "release", "deadline", "slot", "place"))
