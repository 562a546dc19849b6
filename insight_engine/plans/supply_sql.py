"""Reference SQL (DuckDB) for the supply-chain analyses, over the raw ``shipments`` table.
Tests compare each analysis with its statement."""

from insight_engine.plans.sql_text import money, pct, r

LATE = "count(*) FILTER (WHERE late_delivery_risk = 1)"
DELAY = "(days_for_shipping_real - days_for_shipment_scheduled)"

LATE_SHIPMENT_BY_MODE = f"""
SELECT shipping_mode, count(*)::BIGINT AS total_orders, {LATE}::BIGINT AS late_orders,
       {r(pct(LATE, 'count(*)'), 1)} AS late_pct, {r(f'avg({DELAY})', 2)} AS avg_delay_days
FROM shipments GROUP BY shipping_mode ORDER BY late_pct DESC, shipping_mode
"""

LATE_SHIPMENT_BY_REGION = f"""
SELECT order_region AS region, shipping_mode, count(*)::BIGINT AS total_orders,
       {r(pct(LATE, 'count(*)'), 1)} AS late_pct
FROM shipments GROUP BY order_region, shipping_mode HAVING count(*) >= 50
ORDER BY late_pct DESC, region, shipping_mode
"""

REORDER_RISK_BY_PRODUCT = f"""
WITH g AS (SELECT product_name, category_name, count(*) AS n, avg(order_item_quantity) AS q,
                  avg(days_for_shipping_real) AS d
           FROM shipments GROUP BY product_name, category_name HAVING count(*) >= 30),
     b AS (SELECT *, {r('q * d', 2)} AS burden FROM g),
     k AS (SELECT *, ntile(4) OVER (ORDER BY burden DESC, product_name, category_name) AS quartile FROM b)
SELECT product_name, category_name, n::BIGINT AS order_count, {r('q', 2)} AS avg_order_quantity,
       {r('d', 2)} AS avg_lead_time_days, burden AS replenishment_burden, quartile::BIGINT AS risk_quartile
FROM k ORDER BY burden DESC, product_name, category_name LIMIT 25
"""

MARKET_RELIABILITY = f"""
SELECT market, count(*)::BIGINT AS total_orders,
       {r(f"100.0::DOUBLE - {pct(LATE, 'count(*)')}", 1)} AS on_time_pct,
       {r('avg(order_item_profit_ratio)', 3)} AS avg_profit_ratio,
       count(DISTINCT order_region)::BIGINT AS regions_served
FROM shipments GROUP BY market ORDER BY on_time_pct DESC, market
"""

_RFM = f"""
WITH c AS (SELECT customer_id, max(d) AS last_d, count(DISTINCT d) AS freq,
                  {r(f"CAST(sum({money('order_item_total')}) AS DOUBLE)", 2)} AS monetary
           FROM (SELECT order_customer_id AS customer_id, order_item_total,
                        CAST(strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS DATE) AS d FROM shipments)
           GROUP BY customer_id),
     m AS (SELECT max(last_d) AS mx FROM c),
     s AS (SELECT customer_id, CAST(datediff('day', last_d, mx) AS BIGINT) AS recency_days,
                  CAST(freq AS BIGINT) AS frequency, monetary FROM c, m),
     q AS (SELECT *, ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS rs,
                  ntile(4) OVER (ORDER BY frequency, customer_id) AS fs,
                  ntile(4) OVER (ORDER BY monetary, customer_id) AS ms FROM s),
     rfm AS (SELECT customer_id, recency_days, frequency, monetary, rs::BIGINT AS recency_score,
                    fs::BIGINT AS frequency_score, ms::BIGINT AS monetary_score,
                    (rs + fs + ms)::BIGINT AS rfm_score,
                    CASE WHEN rs + fs + ms >= 10 THEN 'Champions' WHEN rs + fs + ms >= 7 THEN 'Loyal'
                         WHEN rs + fs + ms >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment FROM q)
"""

RFM_ANALYSIS = _RFM + "SELECT * FROM rfm ORDER BY rfm_score DESC, customer_id"

RFM_SEGMENT_SUMMARY = _RFM + f"""
, seg AS (SELECT segment, count(*) AS n, CAST(sum({money('monetary')}) AS DOUBLE) AS rev FROM rfm GROUP BY segment)
SELECT segment, n::BIGINT AS customer_count, {r('rev', 2)} AS total_revenue,
       {r('rev / n', 2)} AS avg_revenue_per_customer
FROM seg ORDER BY total_revenue DESC, segment
"""

RFM_SEGMENT_SHARE = _RFM + f"""
, seg AS (SELECT segment, count(*) AS n, CAST(sum({money('monetary')}) AS DOUBLE) AS rev FROM rfm GROUP BY segment)
SELECT segment, n::BIGINT AS customer_count, {r('rev', 2)} AS total_revenue,
       {r(pct('n', 'sum(n) OVER ()'), 2)} AS customer_share_pct,
       {r(pct('rev', 'sum(rev) OVER ()'), 2)} AS revenue_share_pct
FROM seg ORDER BY total_revenue DESC, segment
"""

CATEGORY_OPTIONS = "SELECT DISTINCT category_name AS category FROM shipments ORDER BY category NULLS LAST"

FILTERED_LATE_SHIPMENTS = f"""
SELECT order_item_id, order_id, category_name AS category, order_region AS region, shipping_mode,
       days_for_shipping_real AS days_actual, days_for_shipment_scheduled AS days_scheduled,
       late_delivery_risk, sales
FROM shipments WHERE late_delivery_risk = 1 ORDER BY {DELAY} DESC, order_item_id LIMIT 200
"""

OVERALL_LATE_RATE = f"""
SELECT count(*)::BIGINT AS total_orders, {LATE}::BIGINT AS late_orders,
       {r(pct(LATE, 'count(*)'), 1)} AS late_pct, count(DISTINCT shipping_mode)::BIGINT AS shipping_modes
FROM shipments
"""

FRAUD_SHARE_BY_REGION = """
SELECT order_region AS region, type AS payment_type, count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')::BIGINT AS fraud_lines,
       100.0::DOUBLE * count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') / count(*) AS fraud_pct
FROM shipments GROUP BY order_region, type ORDER BY fraud_pct DESC, region NULLS LAST, payment_type NULLS LAST
"""

PROFIT_BY_DEPARTMENT = f"""
SELECT department_name, market, count(*)::BIGINT AS line_count,
       {r(f"CAST(sum({money('sales')}) AS DOUBLE)", 2)} AS total_sales,
       {r(f"CAST(sum({money('order_profit_per_order')}) AS DOUBLE)", 2)} AS total_profit,
       {r(f"CAST(sum({money('order_item_profit_ratio')}) AS DOUBLE) / count(order_item_profit_ratio)", 3)}
       AS avg_profit_ratio
FROM (SELECT DISTINCT ON (order_item_id) * FROM shipments)
GROUP BY department_name, market ORDER BY total_profit DESC NULLS LAST, department_name, market
"""

WEEKLY_DEMAND_FORECAST = """
WITH lines AS (SELECT DISTINCT ON (order_item_id) product_card_id, order_item_quantity,
  date_trunc('week', strptime(order_date_dateorders, '%m/%d/%Y %H:%M'))::DATE AS week FROM shipments),
sold AS (SELECT product_card_id, week, sum(order_item_quantity)::BIGINT AS units FROM lines GROUP BY ALL),
calendar AS (SELECT product_card_id, unnest(generate_series(min(week), (SELECT max(week) FROM lines) + 7, INTERVAL 7 DAY))::DATE AS week
  FROM lines GROUP BY product_card_id),
filled AS (SELECT product_card_id, week, CASE WHEN week <= (SELECT max(week) FROM lines) THEN coalesce(units, 0) END AS units
  FROM calendar LEFT JOIN sold USING (product_card_id, week))
SELECT product_card_id, week, units, CASE WHEN row_number() OVER w > 4 THEN avg(units) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END
  AS forecast_units FROM filled WINDOW w AS (PARTITION BY product_card_id ORDER BY week)
"""

PRODUCT_RECOMMENDATIONS = """
WITH bought AS (
    SELECT DISTINCT order_customer_id AS customer_id, product_card_id AS product FROM shipments
    WHERE order_customer_id IS NOT NULL AND product_card_id IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY 1),
similar_products AS (
    SELECT a.product, b.product AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product
    JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product GROUP BY 1, 2),
scores AS (
    SELECT customer_id, other AS product, round(sum(similarity), 6) AS score FROM bought JOIN similar_products USING (product) GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS rank
    FROM scores ANTI JOIN bought USING (customer_id, product) WHERE score > 0)
SELECT customer_id, rank, product AS product_card_id, product_name, score
FROM ranked JOIN (SELECT product_card_id AS product, min(product_name) AS product_name FROM shipments GROUP BY 1) USING (product)
WHERE rank <= 10
"""
