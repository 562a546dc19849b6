"""Reference SQL (DuckDB) for the marketplace analyses, over the raw marketplace tables.
Tests compare each analysis with its statement."""

from insight_engine.plans.sql_text import money, pct, r

_PAID = f"SELECT order_id, sum({money('payment_value')}) AS paid FROM order_payments GROUP BY order_id"
_MONTH = "CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)"
_DELIVERED = "o.order_status = 'delivered'"

FREIGHT_SHARE_BY_STATE = f"""
SELECT c.customer_state AS state, count(*)::BIGINT AS items, CAST(sum({money('i.price')}) AS DOUBLE) AS item_revenue,
       CAST(sum({money('i.freight_value')}) AS DOUBLE) AS freight_total,
       100.0::DOUBLE * CAST(sum({money('i.freight_value')}) AS DOUBLE)
       / nullif(CAST(sum({money('i.price')}) AS DOUBLE), 0) AS freight_share_pct
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state ORDER BY freight_share_pct DESC NULLS LAST, state
"""

KPI_SUMMARY = f"""
WITH j AS (SELECT o.order_id, c.customer_unique_id, p.paid
           FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
           JOIN ({_PAID}) p ON o.order_id = p.order_id WHERE {_DELIVERED})
SELECT count(DISTINCT order_id)::BIGINT AS total_orders, count(DISTINCT customer_unique_id)::BIGINT AS total_customers,
       {r('CAST(sum(paid) AS DOUBLE)', 2)} AS total_revenue,
       {r('CAST(sum(paid) AS DOUBLE) / nullif(count(DISTINCT order_id), 0)', 2)} AS avg_order_value
FROM j
"""

_MONTHLY = f"""
WITH m AS (SELECT {_MONTH} AS month, CAST(sum(p.paid) AS DOUBLE) AS revenue,
                  count(DISTINCT o.order_id)::BIGINT AS order_count,
                  count(DISTINCT o.customer_id)::BIGINT AS unique_customers
           FROM shop_orders o JOIN ({_PAID}) p ON o.order_id = p.order_id WHERE {_DELIVERED} GROUP BY 1),
     g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM m)
SELECT month, revenue, order_count, unique_customers, prev_month_revenue,
       {r(pct('revenue - prev_month_revenue', 'prev_month_revenue'), 1)} AS mom_growth_pct
FROM g
"""

MONTHLY_REVENUE_GROWTH = _MONTHLY + " ORDER BY month"

REVENUE_TREND = f"SELECT * FROM ({_MONTHLY}) WHERE month >= DATE '2022-01-01' ORDER BY month"

_ITEMS = """
SELECT i.order_id, i.order_item_id, i.product_id, i.price,
       coalesce(t.product_category_name_english, p.product_category_name) AS category
FROM order_items i JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

_WITH_REVIEWS = f"SELECT x.*, rv.review_score FROM ({_ITEMS}) x LEFT JOIN order_reviews rv ON x.order_id = rv.order_id"

_CATEGORY_MEASURES = f"""
SELECT coalesce(category, 'unknown') AS category, count(DISTINCT order_id)::BIGINT AS orders,
       count(order_item_id)::BIGINT AS items_sold, {r(f"CAST(sum({money('price')}) AS DOUBLE)", 2)} AS revenue,
       {r(f"CAST(sum({money('price')}) AS DOUBLE) / count(price)", 2)} AS avg_item_price,
       {r('avg(review_score)', 2)} AS avg_rating,
       CAST(sum({money('price')}) AS DOUBLE) AS raw_revenue
FROM ({{rows}}) GROUP BY 1
"""

TOP_CATEGORIES = f"""
SELECT category, orders, items_sold, revenue, avg_item_price, avg_rating
FROM ({_CATEGORY_MEASURES.format(rows=_WITH_REVIEWS)}) ORDER BY revenue DESC, category LIMIT 20
"""

TOP_CATEGORIES_DEDUP_REVIEWS = f"""
WITH rv AS (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY order_id),
     x AS (SELECT i.*, rv.score FROM ({_ITEMS}) i LEFT JOIN rv ON i.order_id = rv.order_id)
SELECT coalesce(category, 'unknown') AS category, count(DISTINCT order_id)::BIGINT AS orders,
       count(order_item_id)::BIGINT AS items_sold, {r(f"CAST(sum({money('price')}) AS DOUBLE)", 2)} AS revenue,
       {r('avg(price)', 2)} AS avg_item_price, {r('avg(score)', 2)} AS avg_rating
FROM x GROUP BY 1 ORDER BY revenue DESC, category LIMIT 20
"""

CATEGORY_REVENUE_SHARE = f"""
WITH c AS ({_CATEGORY_MEASURES.format(rows=_WITH_REVIEWS)}),
     s AS (SELECT category, revenue, {r(pct('raw_revenue', 'sum(raw_revenue) OVER ()'), 2)} AS share_pct FROM c)
SELECT * FROM s ORDER BY revenue DESC, category LIMIT 20
"""

_TIMELY = f"""
SELECT o.*, CAST(datediff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS BIGINT) AS days,
       CAST(datediff('day', CAST(o.order_delivered_customer_date AS DATE),
                     CAST(o.order_estimated_delivery_date AS DATE)) AS BIGINT) AS slack,
       o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
FROM shop_orders o WHERE {_DELIVERED} AND o.order_delivered_customer_date IS NOT NULL
"""

ORDER_FULFILLMENT_SUMMARY = f"""
SELECT {r('avg(days)', 2)} AS avg_delivery_days, {r('avg(slack)', 2)} AS avg_days_before_estimate,
       {r(pct('count(*) FILTER (WHERE late)', 'count(*)'), 2)} AS late_pct
FROM ({_TIMELY})
"""

REGIONAL_FULFILLMENT = f"""
SELECT c.customer_state AS state, count(*)::BIGINT AS order_count, {r('avg(days)', 2)} AS avg_delivery_days,
       {r(pct('count(*) FILTER (WHERE late)', 'count(*)'), 2)} AS late_pct
FROM ({_TIMELY}) t JOIN shop_customers c ON t.customer_id = c.customer_id
GROUP BY c.customer_state HAVING count(*) >= 30 ORDER BY late_pct DESC, state
"""

_PERSON_ORDERS = f"""
SELECT o.order_id, c.customer_unique_id, {_MONTH} AS month
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id WHERE {_DELIVERED}
"""

REPEAT_PURCHASE_RATE = f"""
WITH p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM ({_PERSON_ORDERS}) GROUP BY 1)
SELECT count(*)::BIGINT AS total_customers, count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
       {r(pct('count(*) FILTER (WHERE n > 1)', 'count(*)'), 2)} AS repeat_purchase_rate_pct
FROM p
"""

MONTHLY_COHORT_RETENTION = f"""
WITH a AS (SELECT DISTINCT customer_unique_id, month FROM ({_PERSON_ORDERS})),
     f AS (SELECT customer_unique_id, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT cohort_month, CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS BIGINT)
       AS month_index, count(*)::BIGINT AS active_customers
FROM a JOIN f USING (customer_unique_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_CUSTOMERS_BY_LTV = f"""
WITH j AS (SELECT c.customer_unique_id, c.customer_state, o.order_id, p.paid
           FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
           JOIN ({_PAID}) p ON o.order_id = p.order_id WHERE {_DELIVERED})
SELECT customer_unique_id, customer_state, count(DISTINCT order_id)::BIGINT AS order_count,
       {r('CAST(sum(paid) AS DOUBLE)', 2)} AS lifetime_value
FROM j GROUP BY 1, 2 ORDER BY lifetime_value DESC, customer_unique_id, customer_state LIMIT 20
"""

PAYMENT_TYPE_BREAKDOWN = f"""
SELECT payment_type, count(DISTINCT order_id)::BIGINT AS order_count,
       {r(f"CAST(sum({money('payment_value')}) AS DOUBLE)", 2)} AS total_revenue,
       {r('avg(payment_installments)', 2)} AS avg_installments
FROM order_payments GROUP BY payment_type ORDER BY total_revenue DESC, payment_type
"""

PAYMENT_TYPE_SHARE = f"""
WITH t AS (SELECT payment_type, CAST(sum({money('payment_value')}) AS DOUBLE) AS rev FROM order_payments
           GROUP BY payment_type)
SELECT payment_type, {r('rev', 2)} AS total_revenue, {r(pct('rev', 'sum(rev) OVER ()'), 2)} AS share_pct
FROM t ORDER BY total_revenue DESC, payment_type
"""

CATEGORY_OPTIONS = """
SELECT DISTINCT coalesce(t.product_category_name_english, p.product_category_name) AS category
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE p.product_category_name IS NOT NULL ORDER BY category
"""

FILTERED_PRODUCTS = f"""
SELECT product_id, category, count(order_item_id)::BIGINT AS items_sold,
       {r(f"CAST(sum({money('price')}) AS DOUBLE)", 2)} AS revenue, {r('avg(review_score)', 2)} AS avg_rating
FROM ({_WITH_REVIEWS}) GROUP BY product_id, category ORDER BY revenue DESC, product_id LIMIT 200
"""

COHORT_RETENTION_REPORT = f"""
WITH c AS (SELECT * FROM ({MONTHLY_COHORT_RETENTION})),
     s AS (SELECT *, max(CASE WHEN month_index = 0 THEN active_customers END)
                     OVER (PARTITION BY cohort_month)::BIGINT AS cohort_size FROM c)
SELECT cohort_month, month_index, active_customers, cohort_size,
       round_even(CAST(active_customers AS DOUBLE) / cohort_size, 3) * 100.0 AS retention_pct
FROM s ORDER BY cohort_month, month_index
"""

# Month indexes 0 to 12 as columns; an index nobody reached is NULL.
RETENTION_MATRIX = ("SELECT cohort_month, "
                    + ", ".join(f'max(CASE WHEN month_index = {i} THEN retention_pct END) AS "{i}"'
                                for i in range(13))
                    + f" FROM ({COHORT_RETENTION_REPORT}) GROUP BY cohort_month ORDER BY cohort_month")

REVIEW_SCORE_BY_DELAY = f"""
WITH s AS (SELECT order_id, avg(review_score) AS order_score
           FROM (SELECT DISTINCT ON (order_id, review_id) order_id, review_id, review_score FROM order_reviews)
           GROUP BY order_id),
     d AS (SELECT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                      CAST(order_delivered_customer_date AS DATE)) AS days_late
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT CASE WHEN days_late <= -15 THEN '1. 15+ days early' WHEN days_late <= -8 THEN '2. 8-14 days early'
            WHEN days_late <= -1 THEN '3. 1-7 days early' WHEN days_late <= 0 THEN '4. on the promised day'
            WHEN days_late <= 7 THEN '5. 1-7 days late' WHEN days_late <= 14 THEN '6. 8-14 days late'
            ELSE '7. 15+ days late' END AS delay_band,
       count(*)::BIGINT AS order_count, count(order_score)::BIGINT AS reviewed_orders,
       {r('avg(order_score)', 2)} AS avg_review_score,
       {r(pct('count(*) FILTER (WHERE order_score <= 2)', 'count(order_score)'), 1)} AS low_score_pct
FROM d LEFT JOIN s USING (order_id) GROUP BY 1 ORDER BY 1
"""

SELLER_FULFILLMENT = f"""
WITH i AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, seller_id, shipping_limit_date FROM order_items),
     j AS (SELECT i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date AS handed
           FROM i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE {_DELIVERED} AND o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*)::BIGINT AS item_count,
       {r(pct('count(*) FILTER (WHERE handed > shipping_limit_date)', 'count(*)'), 1)} AS late_handoff_pct,
       {r("avg(date_diff('day', CAST(handed AS DATE), CAST(shipping_limit_date AS DATE)))", 2)} AS avg_slack_days
FROM j GROUP BY seller_id HAVING count(*) >= 30 ORDER BY late_handoff_pct DESC, seller_id
"""

CATEGORIES_BOUGHT_TOGETHER = """
WITH held AS (SELECT DISTINCT order_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category
  FROM order_items JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)),
alone AS (SELECT category, count(*) AS orders FROM held GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together, any_value(x.orders) AS orders_a,
  any_value(y.orders) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
JOIN alone x ON x.category = a.category JOIN alone y ON y.category = b.category
GROUP BY ALL ORDER BY lift DESC, category_a, category_b
"""

PAYMENT_RECONCILIATION = """
WITH i AS (SELECT order_id, round(sum(price::DECIMAL(28, 8) + freight_value::DECIMAL(28, 8)), 2) AS due FROM order_items GROUP BY order_id),
p AS (SELECT order_id, round(sum(payment_value::DECIMAL(28, 8)), 2) AS paid FROM order_payments GROUP BY order_id)
SELECT order_id, order_status, due::DOUBLE AS items_total, paid::DOUBLE AS paid_total,
  (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference
FROM i FULL JOIN p USING (order_id) LEFT JOIN shop_orders USING (order_id)
WHERE coalesce(paid, 0) != coalesce(due, 0)
"""

ORDER_MART = """
WITH i AS (SELECT order_id, count(*) AS items, sum(price::DECIMAL(28, 8)) AS revenue, sum(freight_value::DECIMAL(28, 8)) AS freight
           FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value::DECIMAL(28, 8)) AS paid FROM order_payments GROUP BY 1),
r AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews) GROUP BY 1)
SELECT o.order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state, coalesce(items, 0) AS items,
       coalesce(revenue, 0)::DOUBLE AS item_revenue, coalesce(freight, 0)::DOUBLE AS freight_total, coalesce(paid, 0)::DOUBLE AS paid_total,
       score AS review_score, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
       order_delivered_customer_date > order_estimated_delivery_date AS delivered_late
FROM shop_orders o LEFT JOIN shop_customers USING (customer_id) LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
LEFT JOIN r USING (order_id)
"""

COMPLAINT_WORDS = r"""
WITH reviews AS (
    SELECT DISTINCT review_id, order_id, review_score <= 2 AS poor, review_comment_title AS title, review_comment_message AS message
    FROM order_reviews WHERE review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL),
totals AS (SELECT count(*) FILTER (poor) AS all_poor, count(*) FILTER (NOT poor) AS all_other FROM reviews),
words AS (
    SELECT DISTINCT review_id, order_id, poor, lower(unnest(regexp_extract_all(concat(title, '|', message), '[\p{L}\p{M}]+'))) AS word FROM reviews),
counts AS (SELECT word, count(*) FILTER (poor) AS a, count(*) FILTER (NOT poor) AS b FROM words GROUP BY 1),
spreads AS (
    SELECT *, (a + b) / (all_poor + all_other) AS p FROM counts, totals)
SELECT word, a AS poor_reviews, b AS other_reviews,
       round((a / nullif(all_poor, 0) - b / nullif(all_other, 0))
             / nullif(sqrt(p * (1 - p) * (1 / nullif(all_poor, 0) + 1 / nullif(all_other, 0))), 0), 6) AS z_score
FROM spreads ORDER BY z_score DESC NULLS LAST, word
"""

DELIVERY_PROMISE_BACKTEST = """
WITH days AS (
    SELECT order_id, customer_state AS state, order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
past AS (
    SELECT p.state, p.bought, list_sort(list(d.arrived - d.bought)) AS taken
    FROM (SELECT DISTINCT state, bought FROM days) p JOIN days d
    ON d.state = p.state AND d.arrived BETWEEN p.bought - 90 AND p.bought - 1 GROUP BY 1, 2)
SELECT order_id, state, arrived - bought AS actual_days, promised - bought AS shown_days,
       CASE WHEN len(taken) >= 30 THEN taken[(95 * len(taken) + 99) // 100] END AS learned_days
FROM days LEFT JOIN past USING (state, bought)
"""
