"""Shared column expressions checked against plain Python: rounding, NTILE
buckets and whole-table positions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from insight_engine.functions.expressions import round_half_away, round_half_even
from insight_engine.operators.ranking import bucket_of_position, equal_buckets


def _ntile(total: int, buckets: int) -> list[int]:
    """SQL NTILE by definition: the first total mod buckets groups hold one row more."""
    size, extra = divmod(total, buckets)
    out = []
    for b in range(buckets):
        out += [b + 1] * (size + (1 if b < extra else 0))
    return out


def test_bucket_of_position_is_ntile_for_every_small_table(spark):
    cases = [(t, b, p) for b in (1, 2, 3, 4, 5) for t in range(1, 23) for p in range(1, t + 1)]
    df = spark.createDataFrame(cases, "total long, buckets int, position long")
    got = {}
    for b in (1, 2, 3, 4, 5):
        part = df.where(F.col("buckets") == b).select(
            "total", "position", bucket_of_position(F.col("position"), F.col("total"), b).alias("bucket"))
        for r in part.collect():
            got[(r["total"], b, r["position"])] = r["bucket"]
    for t, b, p in cases:
        assert got[(t, b, p)] == _ntile(t, b)[p - 1]


def test_equal_buckets_over_a_table_with_repeated_values(spark):
    # Many equal scores, so buckets are decided by the unique tie-breaking key.
    rows = [(i, i % 3) for i in range(1, 103)]
    df = spark.createDataFrame(rows, "id long, score long")
    out = equal_buckets(df, [F.col("score").asc(), F.col("id").asc()], 4, "quartile", partitions=5)
    got = {r["id"]: r["quartile"] for r in out.collect()}
    ordered = [i for _, i in sorted((s, i) for i, s in rows)]
    expected = dict(zip(ordered, _ntile(len(rows), 4)))
    assert got == expected


def test_rounding_matches_numpy_on_binary_values(spark):
    values = [1.005, 2.675, -1.005, 0.125, 0.375, -0.125, 2.5, 3.5, -2.5, 1e-12, -0.0004, 123.4565]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_away("x", 2).alias("away"), round_half_even("x", 2).alias("even"),
                     round_half_even("x", 0).alias("even0")).collect()
    for r in rows:
        scaled = r["x"] * 100
        away = np.sign(scaled) * np.floor(abs(scaled) + 0.5) / 100 + 0.0
        assert r["away"] == pytest.approx(away, abs=0)
        assert r["even"] == pytest.approx(np.round(r["x"], 2) + 0.0, abs=1e-15)
        assert r["even0"] == pytest.approx(np.round(r["x"]) + 0.0, abs=0)
        assert str(r["away"]) != "-0.0" and str(r["even"]) != "-0.0"
