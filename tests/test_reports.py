"""Reports without reference SQL, checked by round trip or brute force: the
late-delivery grid, the retention grid and report, the long-form quartiles,
approximate quartiles and the table profiles."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from insight_engine.operators import profiling
from insight_engine.plans import catalog, commerce, supply
from insight_engine.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_heatmap_is_the_regional_table_spread(spark, folder):
    shipments = read_table(spark, data_dir(folder), "shipments")
    cells = {(r["region"], r["shipping_mode"]): r["late_pct"]
             for r in supply.late_shipment_by_region(shipments).collect()}
    grid = supply.late_heatmap(shipments).collect()
    spread = {(row["region"], mode): row[mode] for row in grid for mode in row.asDict() if mode != "region"
              if row[mode] is not None}
    assert spread == cells
    assert len({r["region"] for r in grid}) == len(grid)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_report_and_grid_agree_with_the_cohort_cells(spark, folder):
    orders = read_table(spark, data_dir(folder), "shop_orders")
    customers = read_table(spark, data_dir(folder), "shop_customers")
    cells = {(r["cohort_month"], r["month_index"]): r["active_customers"]
             for r in commerce.monthly_cohort_retention(orders, customers).collect()}
    report = commerce.cohort_retention_report(orders, customers).collect()
    assert {(r["cohort_month"], r["month_index"]): r["active_customers"] for r in report} == cells
    for r in report:
        size = cells[(r["cohort_month"], 0)]
        assert r["cohort_size"] == size
        share = r["active_customers"] / size
        assert r["retention_pct"] == pytest.approx(round(share, 3) * 100, abs=1e-9)
    pct = {(r["cohort_month"], r["month_index"]): r["retention_pct"] for r in report}
    for row in commerce.retention_matrix(orders, customers, max_index=12).collect():
        for i in range(13):
            assert row[str(i)] == pct.get((row["cohort_month"], i))


@pytest.mark.parametrize("folder", FOLDERS)
def test_long_quartiles_round_trip_to_the_wide_table(spark, folder):
    listings = read_table(spark, data_dir(folder), "listings")
    wide = {r["category"]: (r["q1"], r["median_price"], r["q3"])
            for r in catalog.category_price_percentiles(listings).collect()}
    long = catalog.price_quartiles_long(listings).collect()
    assert len(long) == 3 * len(wide)
    back = {}
    for r in long:
        back.setdefault(r["category"], {})[r["stat"]] = r["price"]
    assert {c: (v["q1"], v["median_price"], v["q3"]) for c, v in back.items()} == wide


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quartiles_are_within_their_rank_error(spark, folder):
    listings = read_table(spark, data_dir(folder), "listings")
    prices = {}
    for r in catalog.with_category(listings).where(F.col("retail_price") > 0).select("category", "retail_price") \
            .collect():
        prices.setdefault(r["category"], []).append(r["retail_price"])
    got = catalog.category_price_percentiles_approx(listings, min_count=5).collect()
    assert {r["category"] for r in got} == {c for c, v in prices.items() if len(v) >= 5}
    for r in got:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["product_count"] == n
        for q, v in ((0.25, r["q1"]), (0.5, r["median_price"]), (0.75, r["q3"])):
            assert v in values
            low, high = values.index(v), n - 1 - values[::-1].index(v)
            slack = 1 + n / 10000
            assert low - slack <= q * n <= high + 1 + slack


def _number_or_none(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_numeric_share_counts_plain_numbers_only(spark):
    # Made-up rating texts covering words, blanks, signs and exponents.
    texts = ["4.2", " 3 ", "No rating available", "", None, "NaN", "Infinity", "4d", "-1e3", ".5", "1e999", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    row = profiling.profile_numeric_share(df, "r").first()
    expected = sum(_number_or_none(t) is not None for t in texts)
    assert (row["numeric_count"], row["row_count"]) == (expected, len(texts))
    assert row["share"] == pytest.approx(expected / len(texts))


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_table_matches_arrow_null_counts(spark, folder):
    # Arrow counts only NULLs as missing, as the profile does (NaN is a value).
    arrow = pq.read_table(os.path.join(data_dir(folder), "shipments.parquet"))
    shipments = read_table(spark, data_dir(folder), "shipments")
    rows = profiling.profile_table(shipments).collect()
    assert [r["column_name"] for r in rows] == arrow.column_names
    for r in rows:
        column = arrow.column(r["column_name"])
        assert (r["row_count"], r["column_count"]) == (arrow.num_rows, arrow.num_columns)
        assert r["non_null_count"] == arrow.num_rows - column.null_count


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_counts_match_pandas(spark, folder):
    players = read_table(spark, data_dir(folder), "players")
    pdf = players.toPandas()
    expected = {c: int(n) for c, n in pdf.isna().sum().items() if n > 0}
    got = {r["column_name"]: r["null_count"] for r in profiling.profile_null_counts(players).collect()}
    assert got == expected
