"""Reference SQL (DuckDB) for the catalog analyses, over the raw ``listings`` table.
Tests compare each analysis with its statement."""

from insight_engine.plans.sql_text import corr, pct, r

CATEGORY = "trim(split_part(trim(product_category_tree, '[\"]'), '>>', 1), ' ')"
DISCOUNT = "(CASE WHEN retail_price > 0 THEN (retail_price - discounted_price) / retail_price * 100.0::DOUBLE END)"
NUMERIC_RATING = (
    "(CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(product_rating) AS DOUBLE)) THEN TRY_CAST(trim(product_rating) AS DOUBLE) END)")
TIER = ("(CASE WHEN retail_price < 500 THEN '1. Budget (<500)' WHEN retail_price < 2000 THEN '2. Mid (500-2000)' "
        "WHEN retail_price < 10000 THEN '3. Premium (2000-10000)' ELSE '4. Luxury (10000+)' END)")

CATEGORY_OVERVIEW = f"""
WITH l AS (SELECT {CATEGORY} AS category, retail_price, discounted_price, {r(DISCOUNT, 1)} AS d
           FROM listings WHERE retail_price IS NOT NULL AND discounted_price IS NOT NULL)
SELECT category, count(*)::BIGINT AS product_count, {r('avg(retail_price)', 2)} AS avg_retail_price,
       {r('avg(discounted_price)', 2)} AS avg_discounted_price, {r('avg(d)', 2)} AS avg_discount_pct
FROM l GROUP BY category ORDER BY product_count DESC, category LIMIT 20
"""

_PERCENTILES = f"""
WITH l AS (SELECT {CATEGORY} AS category, retail_price FROM listings WHERE retail_price > 0)
SELECT category, count(*)::BIGINT AS product_count, {r('avg(retail_price)', 2)} AS avg_price,
       {r('quantile_cont(retail_price, 0.5)', 2)} AS median_price,
       {r('quantile_cont(retail_price, 0.25)', 2)} AS q1, {r('quantile_cont(retail_price, 0.75)', 2)} AS q3,
       {r('max(retail_price) - min(retail_price)', 2)} AS price_range
FROM l GROUP BY category HAVING count(*) >= 50 ORDER BY product_count DESC, category LIMIT 15
"""
CATEGORY_PRICE_PERCENTILES = _PERCENTILES

PRICE_QUARTILES_LONG = f"""
WITH p AS ({_PERCENTILES})
SELECT category, 'q1' AS stat, q1 AS price FROM p
UNION ALL SELECT category, 'median_price', median_price FROM p
UNION ALL SELECT category, 'q3', q3 FROM p
"""

PRICE_TIER_BINNING = f"""
SELECT {TIER} AS price_tier, count(*)::BIGINT AS product_count, {r('avg(retail_price)', 2)} AS avg_retail_price,
       {r(f'avg({DISCOUNT})', 2)} AS avg_discount_pct
FROM listings WHERE retail_price IS NOT NULL AND discounted_price IS NOT NULL
GROUP BY price_tier ORDER BY price_tier
"""

PRICE_TIER_SHARE = f"""
WITH t AS (SELECT {TIER} AS price_tier, count(*) AS n FROM listings
           WHERE retail_price IS NOT NULL AND discounted_price IS NOT NULL GROUP BY price_tier)
SELECT price_tier, n::BIGINT AS product_count, {r(pct('n', 'sum(n) OVER ()'), 2)} AS share_pct
FROM t ORDER BY price_tier
"""

TOP_DISCOUNTED_PRODUCTS = f"""
WITH l AS (SELECT uniq_id, {CATEGORY} AS category, product_name, brand, retail_price, discounted_price,
                  {r(DISCOUNT, 1)} AS discount_pct
           FROM listings WHERE retail_price > 0 AND discounted_price IS NOT NULL),
     k AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY discount_pct DESC) AS rk FROM l)
SELECT uniq_id, category, product_name, brand, retail_price, discounted_price, discount_pct
FROM k WHERE rk <= 3 ORDER BY category, discount_pct DESC, uniq_id
"""

BRAND_PRICING = f"""
SELECT brand, count(*)::BIGINT AS product_count, {r('avg(retail_price)', 2)} AS avg_retail_price,
       {r('avg(discounted_price)', 2)} AS avg_discounted_price
FROM listings WHERE brand IS NOT NULL AND retail_price IS NOT NULL
GROUP BY brand HAVING count(*) >= 30 ORDER BY product_count DESC, brand LIMIT 20
"""

DISCOUNT_VS_RATING_CORRELATION = f"""
WITH l AS (SELECT {DISCOUNT} AS d, {NUMERIC_RATING} AS rating FROM listings WHERE retail_price > 0)
SELECT {r(corr('d', 'rating'), 3)} AS discount_vs_rating_corr, count(*)::BIGINT AS rated_product_count
FROM l WHERE rating IS NOT NULL
"""

PRICE_OUTLIERS = f"""
WITH l AS (SELECT uniq_id, {CATEGORY} AS category, product_name, brand, retail_price
           FROM listings WHERE retail_price > 0),
     m AS (SELECT category, quantile_cont(retail_price, 0.5) AS median_price FROM l
           GROUP BY category HAVING count(*) >= 20)
SELECT uniq_id, category, product_name, brand, retail_price, median_price,
       {r('retail_price / median_price', 1)} AS x_median
FROM l JOIN m USING (category) WHERE retail_price > 10 * median_price
ORDER BY x_median DESC, uniq_id LIMIT 20
"""

CATEGORY_OPTIONS = f"""
WITH l AS (SELECT {CATEGORY} AS category FROM listings)
SELECT category, count(*)::BIGINT AS product_count FROM l WHERE category IS NOT NULL AND category <> ''
GROUP BY category HAVING count(*) >= 20 ORDER BY product_count DESC, category
"""

FILTERED_PRODUCTS = f"""
SELECT uniq_id, product_name, brand, {CATEGORY} AS category, retail_price, discounted_price,
       {r(DISCOUNT, 1)} AS discount_pct
FROM listings WHERE retail_price IS NOT NULL
ORDER BY discount_pct DESC NULLS LAST, uniq_id LIMIT 200
"""

BRAND_DISCOUNT_DEPTH = f"""
WITH l AS (SELECT brand, (retail_price - discounted_price) / retail_price * 100.0 AS d FROM listings
           WHERE brand IS NOT NULL AND retail_price > 0 AND discounted_price IS NOT NULL)
SELECT brand, count(*)::BIGINT AS product_count, count(*) FILTER (WHERE d > 50)::BIGINT AS deep_discount_count,
       {r(pct('count(*) FILTER (WHERE d > 50)', 'count(*)'), 1)} AS deep_discount_pct
FROM l GROUP BY brand HAVING count(*) >= 30 ORDER BY deep_discount_pct DESC, brand
"""

LISTING_QUALITY_AUDIT = f"""
WITH l AS (SELECT uniq_id, pid, crawl_timestamp, {CATEGORY} AS category, retail_price, discounted_price,
  CASE WHEN NOT isnan(retail_price) THEN retail_price END AS r,
  CASE WHEN NOT isnan(discounted_price) THEN discounted_price END AS d FROM listings),
m AS (SELECT category, median(r) AS median_price FROM l WHERE r > 0 GROUP BY category HAVING count(*) >= 20),
issues AS (
  SELECT uniq_id, 'missing_price' AS issue FROM l WHERE r IS NULL OR d IS NULL
  UNION ALL SELECT uniq_id, 'non_positive_price' FROM l WHERE r <= 0 OR d <= 0
  UNION ALL SELECT uniq_id, 'discount_above_retail' FROM l WHERE d > r
  UNION ALL SELECT uniq_id, 'price_outlier' FROM l JOIN m USING (category) WHERE r > 10 * median_price
  UNION ALL SELECT uniq_id, 'superseded' FROM l WHERE EXISTS (SELECT 1 FROM l o WHERE o.pid = l.pid
    AND (o.crawl_timestamp > l.crawl_timestamp OR o.crawl_timestamp = l.crawl_timestamp AND o.uniq_id > l.uniq_id)))
SELECT uniq_id, issue, pid, category, retail_price, discounted_price FROM issues JOIN l USING (uniq_id)
"""
