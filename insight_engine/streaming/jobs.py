"""Streaming jobs that keep persisted tables and figures current as files arrive.

Each job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress in a checkpoint folder, and writes through idempotent
``foreachBatch`` sinks (see ``sinks``), so stopping and restarting at any
point neither loses nor duplicates rows.  ``run_available`` processes
everything that has arrived and returns (``Trigger.AvailableNow``); the same
query started with a processing-time trigger runs continuously.

No job drops a row for arriving late: none sets a watermark, and upserts and
recomputations key on the data's own identifiers and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from insight_engine.functions.expressions import MONEY_SUM_TYPE, month_start, percent, round_half_away
from insight_engine.plans.supply import delay_days, is_late
from insight_engine.sources.schemas import ORDER_PAYMENTS, ORDER_REVIEWS, SHIPMENTS, SHOP_ORDERS
from insight_engine.streaming import sinks

ORDER_KEY = ("order_id",)
REVIEW_KEY = ("review_id", "order_id")


def _file_stream(spark: SparkSession, source_dir: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(df: DataFrame, handler, checkpoint: str, once: bool, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_available(query: StreamingQuery) -> None:
    """Block until an ``AvailableNow`` query has processed everything present when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- orders ingest

def start_orders_ingest(spark: SparkSession, source_dir: str, target: str, quarantine: str, checkpoint: str,
                        once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Ingest arriving order files into ``target`` with one row per ``order_id``.

    Rows without an order id or purchase time go to ``quarantine`` instead, once
    each, with a digest of the row as their key.  A file delivered again, or a
    batch replayed after a restart, adds nothing to either.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("order_id").isNull() | F.col("order_purchase_timestamp").isNull()
        refused = batch.where(bad).withColumn("row_digest", F.sha2(F.to_json(F.struct("*")), 256))
        sinks.insert_new_keys(refused, batch_id, quarantine, ("row_digest",))
        sinks.insert_new_keys(batch.where(~bad), batch_id, target, ORDER_KEY)

    return _start(_file_stream(spark, source_dir, SHOP_ORDERS, max_files), handle, checkpoint, once)


# ---------------------------------------------------------------- reviews upsert

def start_reviews_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                         once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Merge arriving review rows into ``target`` keyed by (review_id, order_id).

    Re-sent copies collapse to one row; stragglers months late are accepted
    like any other row.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.insert_new_keys(batch, batch_id, target, REVIEW_KEY)

    return _start(_file_stream(spark, source_dir, ORDER_REVIEWS, max_files), handle, checkpoint, once)


# ---------------------------------------------------------------- late shipments by mode

def start_late_by_mode(spark: SparkSession, source_dir: str, result: str, checkpoint: str,
                       once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep line, late-line and delay totals per shipping mode in Spark's state store.

    Each micro-batch emits the complete (small) table of totals, written as
    that batch's snapshot; ``late_by_mode_result`` reads the newest one.
    """
    lines = _file_stream(spark, source_dir, SHIPMENTS, max_files)
    totals = lines.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_late()).alias("late_orders"),
        F.sum(delay_days()).alias("delay_sum"),
        F.count(delay_days()).alias("delay_count"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, result, batch_id)

    return _start(totals, handle, checkpoint, once, output_mode="complete")


def late_by_mode_result(spark: SparkSession, result: str) -> DataFrame:
    """Late-delivery figures per shipping mode from the newest snapshot of the streamed totals."""
    snapshots = sinks.read_batches(spark, result)
    latest = snapshots.agg(F.max(sinks.BATCH_COL).alias("_latest"))
    current = snapshots.join(F.broadcast(latest), F.col(sinks.BATCH_COL) == F.col("_latest"))
    return current.select(
        "shipping_mode", F.col("total_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
        round_half_away(percent("late_orders", "total_orders"), 1).alias("late_pct"),
        round_half_away(F.col("delay_sum") / F.col("delay_count"), 2).alias("avg_delay_days"),
    ).orderBy(F.col("late_pct").desc(), F.col("shipping_mode").asc_nulls_last())


# ---------------------------------------------------------------- monthly revenue

def start_monthly_revenue(spark: SparkSession, orders_dir: str, payments_dir: str, pairs: str, result: str,
                          checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain delivered revenue and distinct orders per purchase month.

    Delivered orders and payments are joined as streams; Spark keeps both
    sides in its state store, so a payment that arrives before its order, or
    an order that arrives after newer months, still meets its partner.  Each
    matched pair is stored once under its month; then only the months that
    received pairs in this batch are recomputed from the stored pairs and
    replace their rows of ``result``.
    """
    orders = _file_stream(spark, orders_dir, SHOP_ORDERS, max_files) \
        .where(F.col("order_status") == "delivered") \
        .select(F.col("order_id").alias("o_id"), month_start("order_purchase_timestamp").alias("month"))
    payments = _file_stream(spark, payments_dir, ORDER_PAYMENTS, max_files) \
        .select("order_id", "payment_sequential", "payment_value")
    matched = orders.join(payments, F.col("o_id") == F.col("order_id")).drop("o_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Persisted, so that the stream's join runs once for both actions.
        stamped = batch.withColumn("month", F.date_format("month", "yyyy-MM-dd")).persist()
        try:
            sinks.write_batch(stamped, pairs, batch_id, extra_partitions=("month",))
            touched = [r["month"] for r in stamped.select("month").distinct().collect()]
        finally:
            stamped.unpersist()
        if not touched:
            return
        stored = spark.read.parquet(pairs).where(F.col("month").cast("string").isin(touched))
        monthly = stored.groupBy(F.col("month").cast("string").alias("month")).agg(
            F.sum(F.col("payment_value").cast(MONEY_SUM_TYPE)).cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
        (monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(result))

    return _start(matched, handle, checkpoint, once)


def monthly_revenue_result(spark: SparkSession, result: str) -> DataFrame:
    """The maintained monthly figures: month, revenue (rounded to 2) and distinct orders."""
    return spark.read.parquet(result).select(
        F.col("month").cast("date").alias("month"),
        round_half_away("revenue", 2).alias("revenue"),
        F.col("order_count").cast("bigint"),
    ).orderBy("month")
