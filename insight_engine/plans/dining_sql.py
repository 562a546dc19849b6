"""Reference SQL (DuckDB) for the dining analyses, over the raw ``restaurants`` and
``country_codes`` tables.  Tests compare each analysis with its statement."""

from insight_engine.plans.sql_text import WHITE_SPACE_SQL, corr, r

_RATED_AVG = "avg(aggregate_rating) FILTER (WHERE aggregate_rating > 0)"

RESTAURANTS_PER_COUNTRY = f"""
SELECT c.country, count(*)::BIGINT AS restaurant_count,
       {r(_RATED_AVG, 2)} AS avg_rating, {r('avg(average_cost_for_two)', 2)} AS avg_cost_for_two
FROM restaurants JOIN country_codes c USING (country_code)
GROUP BY c.country ORDER BY restaurant_count DESC, c.country
"""

TOP_CITIES_BY_COUNT = f"""
SELECT city, count(*)::BIGINT AS restaurant_count,
       {r(_RATED_AVG, 2)} AS avg_rating, {r('avg(average_cost_for_two)', 2)} AS avg_cost_for_two
FROM restaurants GROUP BY city ORDER BY restaurant_count DESC, city LIMIT 20
"""

_TOKENS = f"""
SELECT trim(tok, {WHITE_SPACE_SQL}) AS cuisine, aggregate_rating
FROM (SELECT unnest(string_split(cuisines, ',')) AS tok, aggregate_rating FROM restaurants
      WHERE cuisines IS NOT NULL {{extra}})
"""

TOP_CUISINES_BY_COUNT = f"""
SELECT cuisine, count(*)::BIGINT AS restaurant_count FROM ({_TOKENS.format(extra='')})
GROUP BY cuisine ORDER BY restaurant_count DESC, cuisine LIMIT 20
"""

TOP_CUISINES_BY_RATING = f"""
SELECT cuisine, count(*)::BIGINT AS restaurant_count, {r('avg(aggregate_rating)', 2)} AS avg_rating
FROM ({_TOKENS.format(extra='AND aggregate_rating > 0')})
GROUP BY cuisine HAVING count(*) >= 20 ORDER BY avg_rating DESC, cuisine LIMIT 20
"""

COST_RATING_CORRELATION = f"""
SELECT {r(corr('average_cost_for_two', 'aggregate_rating'), 3)} AS cost_vs_rating,
       {r(corr('price_range', 'aggregate_rating'), 3)} AS price_range_vs_rating
FROM restaurants WHERE aggregate_rating > 0
"""

RATING_BY_PRICE_RANGE = f"""
SELECT price_range, count(*)::BIGINT AS restaurant_count,
       {r(_RATED_AVG, 2)} AS avg_rating, {r('avg(average_cost_for_two)', 2)} AS avg_cost_for_two
FROM restaurants GROUP BY price_range ORDER BY price_range
"""

RATING_DISTRIBUTION = f"""
SELECT rating_text, count(*)::BIGINT AS restaurant_count, {r('avg(aggregate_rating)', 2)} AS avg_rating
FROM restaurants WHERE aggregate_rating > 0
GROUP BY rating_text ORDER BY avg_rating DESC, rating_text
"""

BEST_VALUE_RESTAURANTS = f"""
SELECT restaurant_id, restaurant_name, city, cuisines, average_cost_for_two AS cost_for_two,
       aggregate_rating AS rating,
       {r('aggregate_rating / average_cost_for_two * 1000.0::DOUBLE', 3)} AS value_score
FROM restaurants WHERE aggregate_rating >= 4.0 AND average_cost_for_two > 0
ORDER BY value_score DESC, restaurant_id LIMIT 20
"""

ONLINE_DELIVERY_IMPACT = f"""
SELECT has_online_delivery, count(*)::BIGINT AS restaurant_count, {r(_RATED_AVG, 2)} AS avg_rating,
       {r('avg(votes)', 1)} AS avg_votes
FROM restaurants GROUP BY has_online_delivery
"""

TABLE_BOOKING_IMPACT = f"""
SELECT has_table_booking, count(*)::BIGINT AS restaurant_count, {r(_RATED_AVG, 2)} AS avg_rating,
       {r('avg(average_cost_for_two)', 2)} AS avg_cost_for_two
FROM restaurants GROUP BY has_table_booking
"""

CITY_OPTIONS = "SELECT DISTINCT city FROM restaurants ORDER BY city NULLS LAST"

FILTERED_RESTAURANTS = """
SELECT restaurant_id, restaurant_name, city, cuisines, average_cost_for_two AS cost_for_two, price_range,
       aggregate_rating AS rating, votes
FROM restaurants ORDER BY rating DESC, votes DESC, restaurant_id LIMIT 200
"""

NEAREST_BY_CUISINE = f"""
WITH places AS (
    SELECT DISTINCT restaurant_id, radians(latitude) AS lat, radians(longitude) AS lon,
           trim(unnest(string_split(cuisines, ',')), {WHITE_SPACE_SQL}) AS cuisine
    FROM restaurants WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
pairs AS (
    SELECT a.restaurant_id, a.cuisine, b.restaurant_id AS other,
           round(2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS km
    FROM places a LEFT JOIN places b ON a.cuisine = b.cuisine AND a.restaurant_id <> b.restaurant_id WHERE a.cuisine <> '')
SELECT restaurant_id, cuisine, other AS nearest_restaurant_id, km AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY restaurant_id, cuisine ORDER BY km, other) = 1
"""
