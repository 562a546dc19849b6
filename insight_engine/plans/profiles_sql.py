"""Reference SQL (DuckDB) for the table profiles.  Tests compare each profile with its statement."""

from insight_engine.plans.sql_text import WHITE_SPACE_SQL
from insight_engine.sources.schemas import TABLE_SCHEMAS


def _columns(table: str) -> list[tuple[str, str]]:
    return [tuple(part.split()[:2]) for part in TABLE_SCHEMAS[table].split(",")]


def _null_counts(table: str) -> str:
    parts = []
    for name, kind in _columns(table):
        cond = f'"{name}" IS NULL'
        if kind in ("double", "float"):
            cond += f' OR isnan("{name}")'
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond})::BIGINT AS null_count "
                     f"FROM {table}")
    return ("SELECT * FROM (" + " UNION ALL ".join(parts)
            + ") WHERE null_count > 0 ORDER BY null_count DESC, column_name")


NULL_COUNTS = _null_counts("players")

SENTINEL_SHARE = """
SELECT count(*) FILTER (WHERE aggregate_rating = 0)::BIGINT AS sentinel_count, count(*)::BIGINT AS row_count,
       CAST(count(*) FILTER (WHERE aggregate_rating = 0) AS DOUBLE) / nullif(count(*), 0) AS share
FROM restaurants
"""

VALUE_COUNTS = """
SELECT shipping_mode AS value, count(*)::BIGINT AS count FROM shipments WHERE shipping_mode IS NOT NULL
GROUP BY shipping_mode ORDER BY count DESC, value
"""


def _profile(table: str) -> str:
    columns = _columns(table)
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(\"{name}\")::BIGINT AS non_null_count, "
        f"count(*)::BIGINT AS row_count, {len(columns)}::BIGINT AS column_count FROM {table}"
        for name, kind in columns)


PROFILE_TABLE = _profile("shipments")

# A plain decimal number after trimming white space: optional sign, digits with
# an optional fraction, optional exponent; infinities and NaN do not count.
NUMERIC_SHARE = f"""
WITH t AS (SELECT trim(product_rating, {WHITE_SPACE_SQL}) AS s FROM listings),
     v AS (SELECT CASE WHEN regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(s AS DOUBLE) END AS x FROM t)
SELECT count(*) FILTER (WHERE isfinite(x))::BIGINT AS numeric_count, count(*)::BIGINT AS row_count,
       CAST(count(*) FILTER (WHERE isfinite(x)) AS DOUBLE) / nullif(count(*), 0) AS share
FROM v
"""
