"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same input.  Every write here is keyed by that id: a batch's
rows go to the ``batch_id=<id>`` partition of the target, written with
dynamic partition overwrite, so a replay replaces exactly what the failed
attempt may have left and never adds a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"

# Spark's error conditions for a folder that does not exist, or holds no data files yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: Sequence[str] = ()) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, replacing an earlier attempt."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*extra_partitions, BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path`` with its ``batch_id`` column, or None if nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def insert_new_keys(batch: DataFrame, batch_id: int, target: str, keys: Sequence[str]) -> None:
    """Append the batch's rows whose key the target does not hold from an earlier batch.

    Copies inside the batch collapse to one row per key.  Keys are compared
    against batches before this one only, so replaying the batch gives the
    same rows.  The anti-join reads just the key columns of the target.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    existing = read_batches(spark, target)
    if existing is not None:
        earlier = existing.where(F.col(BATCH_COL) < batch_id).select(*keys)
        fresh = fresh.join(earlier, list(keys), "left_anti")
    write_batch(fresh, target, batch_id)


def read_table_without_batches(spark: SparkSession, path: str) -> DataFrame | None:
    df = read_batches(spark, path)
    return None if df is None else df.drop(BATCH_COL)
