"""Neighbours, quantiles, baskets, audits and risk scores on small rows made for the test, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from insight_engine.operators import ml, neighbours, pairs, quantiles
from insight_engine.plans import catalog, commerce, supply, supply_models


@pytest.mark.parametrize("cell_rows", [4000, 40])
def test_neighbours_equal_a_search_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "VISITORS", 100)
    x = np.random.default_rng(3).integers(0, 9, (900, 3)).astype(float)
    x[:300] = x[0]
    x[-1] = 500
    points = spark.createDataFrame([(i, *row) for i, row in enumerate(x.tolist())], "id long, a double, b double, c double")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(points, "id", ["a", "b", "c"], 5, cell_rows).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["neighbour"], r["distance"]))
    for i, row in enumerate(x):
        apart = np.round(np.sqrt(((x - row) ** 2).sum(axis=1)), 6)
        near = [j for j in np.lexsort((np.arange(len(x)), apart)) if j != i][:5]
        assert got[i] == [(j, apart[j]) for j in near]


def test_few_points_have_fewer_neighbours(spark):
    points = spark.createDataFrame([(1, 0.0), (2, -0.0), (3, 4.0)], "id long, a double")
    got = sorted(tuple(r) for r in neighbours.nearest_neighbours(points, "id", ["a"], 10).collect())
    assert got == [(1, 1, 2, 0.0), (1, 2, 3, 4.0), (2, 1, 1, 0.0), (2, 2, 3, 4.0), (3, 1, 1, 4.0), (3, 2, 2, 4.0)]
    assert neighbours.nearest_neighbours(points.where("false"), "id", ["a"], 10).count() == 0


def test_quantiles_equal_numpy(spark):
    draw = random.Random(6)
    groups = {"hot": [float(draw.randint(0, 400)) for _ in range(3000)] + [7.0] * 2000, "one": [3.5], None: [1.0, 2.0], "tie": [5.0] * 9}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("empty", None), ("one", None)]
    got = quantiles.group_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), "g", "v", [0, 0.25, 0.5, 0.9, 1])
    got = {r["g"]: (r["n"], r["quantiles"]) for r in got.collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g][0] == len(values)
        assert got[g][1] == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.9, 1]).tolist())


def test_a_small_distant_group_gets_its_own_centre(spark):
    draw = np.random.default_rng(5)
    x = np.vstack([draw.standard_normal((15_000, 2)), draw.standard_normal((6, 2)) * 0.1 + 900])
    points = spark.createDataFrame([(i, *row) for i, row in enumerate(x.tolist())], "id long, a double, b double")
    clustered, _ = ml.kmeans_fixed_point(points, ["a", "b"], 2, n_init=3)
    sizes = sorted(r["count"] for r in clustered.groupBy("cluster").count().collect())
    assert sizes == [6, 15_000]


def test_large_orders_are_split_and_count_once_per_pair(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PART", 3)
    names = [f"c{i:02}" for i in range(20)]
    products = spark.createDataFrame([(n, n) for n in names] + [("x", None)], "product_id string, product_category_name string")
    translation = spark.createDataFrame([("c00", "a shelf")], "product_category_name string, product_category_name_english string")
    rows = [("big", n) for n in names] * 2 + [("small", "c01"), ("small", "c02"), ("single", "c01"), ("other", "x"), ("lost", "gone")]
    got = commerce.categories_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), products, translation)
    got = {(r["category_a"], r["category_b"]): tuple(r)[2:] for r in got.collect()}
    assert len(got) == 190 and got["c01", "c02"] == (2, 3, 2, 2 * 4 / 6) and got["a shelf", "c19"] == (1, 1, 1, 4.0)


def test_every_listing_is_in_one_audit_table(spark, scratch):
    rows = [(f"u{i:02}", "p" if i in (3, 4) else f"p{i}", "2016-01-01", '["Toys >> Cars"]', 10.0, 9.0) for i in range(25)]
    rows += [("v1", "q1", "2016-01-01", "Toys", 1000.0, None), ("v2", "q2", "2016-01-01", "Toys", float("nan"), 3.0),
             ("v3", "q3", "2016-01-01", "Rare", 0.0, 5.0)]
    listings = spark.createDataFrame(rows, "uniq_id string, pid string, crawl_timestamp string, product_category_tree string, "
                                           "retail_price double, discounted_price double")
    issues = {(r["uniq_id"], r["issue"]) for r in catalog.listing_quality_audit(listings, scratch).collect()}
    assert issues == {("u03", "superseded"), ("v1", "missing_price"), ("v1", "price_outlier"), ("v2", "missing_price"),
                      ("v3", "non_positive_price"), ("v3", "discount_above_retail")}
    clean, quarantine = (spark.read.parquet(f"{scratch}/{name}") for name in ("clean", "quarantine"))
    assert clean.columns == quarantine.columns == listings.columns
    assert {r["uniq_id"] for r in quarantine.collect()} == {u for u, _ in issues} and clean.count() == len(rows) - 4


def test_payments_and_items_do_not_multiply_each_other(spark):
    orders = spark.createDataFrame([("a", "delivered"), ("b", "created"), ("even", "delivered"), ("none", "created")],
                                   "order_id string, order_status string")
    items = spark.createDataFrame([("a", 10.0, 1.0), ("a", 5.0, 0.5), ("even", 0.1, 0.2), ("only items", 2.0, 0.0)],
                                  "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("a", 10.0), ("a", 7.0), ("b", 3.0), ("even", 0.3)], "order_id string, payment_value double")
    got = {r["order_id"]: tuple(r)[1:] for r in commerce.payment_reconciliation(orders, items, payments).collect()}
    assert got == {"a": ("delivered", 16.5, 17.0, 0.5), "b": ("created", None, 3.0, 3.0), "only items": (None, 2.0, None, -2.0)}


def test_quiet_weeks_and_the_coming_week_are_present(spark, scratch):
    rows = [(1, 7, "1/4/2016 0:05", 4), (1, 7, "1/4/2016 0:05", 4), (2, 7, "2/3/2016 10:00", 6), (3, 8, "2/8/2016 9:00", 2)]
    shipments = spark.createDataFrame(rows, "order_item_id long, product_card_id long, order_date_dateorders string, order_item_quantity long")
    got = supply.weekly_demand_forecast(shipments, scratch).orderBy("product_card_id", "week").collect()
    monday = dt.date(2016, 1, 4)
    assert [tuple(r) for r in got] == [
        *[(7, monday + dt.timedelta(7 * i), units, forecast) for i, (units, forecast) in enumerate(
            [(4, None), (0, None), (0, None), (0, None), (6, 1.0), (0, 1.5), (None, 1.5)])],
        (8, dt.date(2016, 2, 8), 2, None), (8, dt.date(2016, 2, 15), None, None)]
    errors = {r["product_card_id"]: r["mean_absolute_error"] for r in spark.read.parquet(f"{scratch}/forecast_error").collect()}
    assert errors == {7: 3.25, 8: None}


SHIPMENT = ("order_item_id long, order_date_dateorders string, shipping_mode string, order_region string, category_name string, "
            "late_delivery_risk long")


def _lines() -> list[tuple]:
    draw = random.Random(8)
    rows = [(i, f"{1 + i % 6}/{1 + i % 28}/2017 {i % 24}:05", draw.choice("AB"), draw.choice("xyz"), draw.choice("pq"),
             int(draw.random() < 0.5)) for i in range(600)]
    return rows + [(600, "6/2/2017 1:00", "new", "x", "p", None), (601, "2/2/2017 1:00", "A", "x", "p", None)]


def test_late_risk_reaches_the_optimum(spark, scratch):
    rows = _lines()
    got = {r["order_item_id"]: r["late_probability"]
           for r in supply_models.late_risk_model(spark.createDataFrame(rows + rows[:9], SHIPMENT), scratch).collect()}
    past = [r for r in rows if r[1][0] != "6" and r[5] is not None]
    values = [(c, v) for c in (2, 3, 4) for v in sorted({r[c] for r in past})]

    def design(lines):
        return np.array([[1.0, *[float(r[c] == v) for c, v in values]] for r in lines])

    x, y, w = design(past), np.array([r[5] for r in past], float), np.zeros(len(values) + 1)
    penalty = np.array([0.0, *[2 * supply_models.PENALTY] * len(values)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(penalty), slope)
    newest = [r for r in rows if r[1][0] == "6"]
    assert got == pytest.approx(dict(zip([r[0] for r in newest], 1 / (1 + np.exp(-design(newest) @ w)))), abs=1e-5)
    report = spark.read.parquet(f"{scratch}/evaluation").first()
    assert report["lines"] == len(newest) - 1 and 0 < report["log_loss"] < 2 and 0 < report["share_log_loss"] < 2
    assert spark.read.parquet(f"{scratch}/model").count() == len(values) + 1


def test_scored_months_do_not_influence_the_risk(spark):
    lines = spark.createDataFrame(_lines(), SHIPMENT)
    turned = lines.withColumn("late_delivery_risk", F.when(F.col("order_date_dateorders").startswith("6/"), 1)
                              .otherwise(F.col("late_delivery_risk")))
    first, second = ({r["order_item_id"]: r["late_probability"] for r in supply_models.late_risk_model(x).collect()} for x in (lines, turned))
    assert first == pytest.approx(second, abs=1e-9)


@pytest.mark.parametrize("outcome, chance", [(0, 0.0), (1, 1.0), (None, None)])
def test_risk_with_one_outcome_or_none(spark, outcome, chance):
    rows = [(1, "1/2/2017 1:00", "A", "x", "p", outcome), (2, "2/2/2017 1:00", "A", "x", "p", 1)]
    got = supply_models.late_risk_model(spark.createDataFrame(rows, SHIPMENT)).collect()
    assert [tuple(r) for r in got] == [(2, 1, chance)]
