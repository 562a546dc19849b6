"""Loads and streams with awkward input: quoted empty texts, line breaks, and files that arrive twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from insight_engine.sources import ingest
from insight_engine.sources.schemas import SHOP_ORDERS
from insight_engine.streaming import jobs


def test_warehouse_keeps_line_breaks_and_tells_empty_texts_from_missing_ones(spark, tmp_path):
    # A made-up review file.
    (tmp_path / "reviews.csv").write_text('review_id,order_id,review_comment_message\nr1,o1,"two\nlines"\nr2,o2,""\nr3,o3,\n')
    ingest.refresh_warehouse(spark, {"order_reviews": str(tmp_path / "reviews.csv")}, str(tmp_path / "warehouse"))
    rows = ingest.open_warehouse(spark, str(tmp_path / "warehouse"))["order_reviews"]
    assert {r["review_id"]: r["review_comment_message"] for r in rows.collect()} == {"r1": "two\nlines", "r2": "", "r3": None}


def test_refused_orders_are_kept_once_however_often_they_arrive(spark, tmp_path):
    source, target, quarantine, progress = (str(tmp_path / name) for name in ("in", "orders", "quarantine", "progress"))
    blank = spark.range(3).select(F.from_json(F.concat(F.lit('{"customer_id": "c'), "id", F.lit('"}')), SHOP_ORDERS).alias("o"))
    for _ in range(2):
        blank.select("o.*").coalesce(1).write.mode("append").parquet(source)
        jobs.run_available(jobs.start_orders_ingest(spark, source, target, quarantine, progress))
    assert sorted(r["customer_id"] for r in spark.read.parquet(quarantine).collect()) == ["c0", "c1", "c2"]
