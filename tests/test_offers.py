"""Same products, nearest restaurants, recommendations, promises and the order table on rows made for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from insight_engine.operators import pairs
from insight_engine.plans import dining, marketplace_orders, product_offers, recommendations
from insight_engine.sources.ingest import open_warehouse


def test_same_products_equal_a_comparison_of_all_names(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(14)]
    rows = [(f"u{i:03}", f"p{i if i % 9 else 0}", " ".join(draw.sample(words, draw.randint(1, 9))), draw.choice([None, math.nan, 5.0, float(i)]))
            for i in range(160)]
    rows += [("v1", "q1", "Tänd-Ljus 20", 3.0), ("v2", "q2", "20 LJUS, tänd tänd", 2.0), ("v3", "q3", "!!", 1.0), ("v4", "q4", "--", None)]
    sets = [set("".join(c if c.isalnum() else " " for c in r[2]).lower().split()) for r in rows]
    product = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j in range(i):
            if a[1] == rows[j][1] or sets[i] and sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                old, new = product[i], product[j]
                product = [new if p == old else p for p in product]
    want = {}
    for i, row in enumerate(rows):
        offers = [r for r, p in zip(rows, product) if p == product[i]]
        prices = [r[3] for r in offers if r[3] is not None and r[3] == r[3]]
        want[row[0]] = (min(r[0] for r in offers), len(offers), min(prices, default=None))
    listings = spark.createDataFrame(rows, "uniq_id string, pid string, product_name string, discounted_price double").repartition(5)
    got = product_offers.same_product_prices(listings).collect()
    assert {r["uniq_id"]: (r["product_key"], r["offers"], r["lowest_price"]) for r in got} == want and len(got) == len(rows)
    assert want["v1"] == ("v1", 2, 2.0) and 5 < len({key for key, *_ in want.values()}) < 150
    assert product_offers.same_product_prices(listings.where("false")).count() == 0


def test_nearest_restaurant_across_the_date_line_and_at_the_pole(spark):
    rows = [(1, 0.5, 179.9, "Thai, Thai ,Grill"), (2, 0.5, -179.9, "Thai"), (3, 0.5, 170.0, " Thai, ,thai"), (4, 90.0, 0.0, "Ice"),
            (5, 89.9, 180.0, "Ice"), (6, 89.9, 180.0, "Ice"), (7, 0.0, 0.0, "Thai"), (8, math.nan, 1.0, "Thai"), (9, 91.0, 1.0, "Thai"),
            (10, 5.0, None, "Ice"), (11, 1.0, 1.0, None)]
    found = dining.nearest_by_cuisine(spark.createDataFrame(rows, "restaurant_id long, latitude double, longitude double, cuisines string"))
    got = {(r["restaurant_id"], r["cuisine"]): (r["nearest_restaurant_id"], r["distance_km"]) for r in found.collect()}
    assert got == {(1, "Thai"): (2, 22.238), (1, "Grill"): (None, None), (2, "Thai"): (1, 22.238), (3, "Thai"): (1, 1100.788),
                   (3, "thai"): (None, None), (4, "Ice"): (5, 11.119), (5, "Ice"): (6, 0.0), (6, "Ice"): (5, 0.0)}


def test_recommendations_split_popular_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BUYERS", 2)
    monkeypatch.setattr(pairs, "PART", 2)
    bought = {1: "abc", 2: "abc", 3: "ab", 4: "a", 5: "d", 6: "abde", 7: "e"}
    rows = [(customer, ord(p), p) for customer, held in bought.items() for p in held] * 2 + [(4, None, "x"), (None, ord("a"), "A")]
    lines = spark.createDataFrame(rows, "order_customer_id long, product_card_id long, product_name string")
    got = {}
    for r in recommendations.product_recommendations(lines, 2).orderBy("customer_id", "rank").collect():
        got.setdefault(r["customer_id"], []).append((r["rank"], r["product_name"], r["score"]))
    buyers = {p: {c for c, held in bought.items() if p in held} for p in "abcde"}
    want = {}
    for customer, held in bought.items():
        scores = [(-round(sum(len(buyers[p] & buyers[q]) / math.sqrt(len(buyers[p]) * len(buyers[q])) for q in held), 6), p)
                  for p in "abcde" if p not in held]
        best = sorted(s for s in scores if s[0] < 0)[:2]
        if best:
            want[customer] = [(i + 1, "A" if p == "a" else p, -score) for i, (score, p) in enumerate(best)]
    assert got == want


def test_only_the_best_candidates_of_each_block_are_handed_on(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BUYERS", 7)
    monkeypatch.setattr(recommendations, "PAIRS", 60)
    draw = random.Random(5)
    held = {c: draw.sample(range(20), draw.randint(1, 6)) for c in range(40)}
    units = {(p, q): draw.randint(1, 9) * 10 ** 11 for p in range(20) for q in range(20) if p != q}
    bought = spark.createDataFrame([(c, p) for c, products in held.items() for p in products], "customer_id long, product long")
    similar = spark.createDataFrame([(p, q, u) for (p, q), u in units.items()], "product long, other long, units long")
    got = {}
    for r in recommendations.best_candidates(bought, similar, 2).collect():
        got.setdefault(r["customer_id"], []).append((-r["millionths"], r["product"]))
    for c, products in held.items():
        want = sorted((-sum(units[p, q] for p in products) // 10 ** 6, q) for q in range(20) if q not in products)
        assert sorted(got[c])[:2] == want[:2] and len(got[c]) <= 2 * 7


def test_promises_learn_from_earlier_deliveries_only(spark, scratch):
    day = dt.datetime(2020, 1, 1, 23)
    rows = [(f"o{i:02}", f"c{i:02}", "delivered", day, day + dt.timedelta(i % 20 + 1), day + dt.timedelta(30)) for i in range(40)]
    for name, after in (("early", 10), ("same day", 20), ("next day", 21), ("last", 91), ("too late", 130)):
        bought = day + dt.timedelta(after)
        rows.append((name, f"c{name}", "delivered", bought, bought + dt.timedelta(200), bought + dt.timedelta(9)))
    rows.append(("open", "c00", "shipped", day, None, day))
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                         "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([(r[1], "SP") for r in rows[:-1]], "customer_id string, customer_state string")
    got = {r["order_id"]: r["learned_days"] for r in marketplace_orders.delivery_promise_backtest(orders, customers, scratch).collect()}
    assert len(got) == 45 and got["o00"] is None
    # Two orders arrive on each of the days 1 to 20: 38 of them before day 20, 40 before day 21.
    assert [got[n] for n in ("early", "same day", "next day", "last", "too late")] == [None, 19, 19, 19, None]
    report = spark.read.parquet(f"{scratch}/promises_by_state").collect()
    assert [tuple(r) for r in report] == [("SP", 3, 9.0, 0.0, 19.0, 0.0)]


def test_the_order_table_is_replaced_and_counts_nothing_twice(spark, scratch):
    at = dt.datetime(2020, 1, 1, 23)
    orders = spark.createDataFrame([("a", "c", "delivered", at, at + dt.timedelta(hours=2), at), ("b", "gone", "created", at, None, at)],
                                   "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                   "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([("c", "u", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    items = spark.createDataFrame([("a", 1.1, 0.5), ("a", 2.2, 0.5), ("lost", 9.0, 9.0)], "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("a", 3.0), ("a", 1.3)], "order_id string, payment_value double")
    reviews = spark.createDataFrame([("r", "a", 5), ("r", "a", 5), ("s", "a", 2)], "review_id string, order_id string, review_score long")
    marketplace_orders.order_mart(orders.limit(0), customers, items, payments, reviews, scratch)
    got = marketplace_orders.order_mart(orders, customers, items, payments, reviews, scratch).orderBy("order_id").collect()
    assert [tuple(r)[3:] for r in got] == [("u", "SP", 2, pytest.approx(3.3), 1.0, pytest.approx(4.3), 3.5, 1, True),
                                           (None, None, 0, 0.0, 0.0, 0.0, None, None, None)]
    stored = open_warehouse(spark, scratch)
    assert stored["order_mart"].count() == 2
    assert {tuple(r) for r in stored["orphans"].collect()} == {("order_items", 1), ("order_payments", 0), ("order_reviews", 0)}


def test_complaint_words(spark):
    # Reviews made up for the test.
    rows = [("1", "a", 1, "Não", "não CHEGOU, chegou"), ("1", "a", 1, "Não", "não CHEGOU, chegou"), ("2", "b", 5, None, "chegou bem"),
            ("3", "c", 4, "bem", ""), ("4", "d", 1, None, None)]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score long, review_comment_title string, "
                                          "review_comment_message string")
    assert [tuple(r) for r in marketplace_orders.complaint_words(reviews).collect()] == [
        ("não", 1, 0, 1.732051), ("chegou", 1, 1, 0.866025), ("bem", 0, 2, -1.732051)]
    assert [r["z_score"] for r in marketplace_orders.complaint_words(reviews.where("review_score = 1")).collect()] == [None, None]
