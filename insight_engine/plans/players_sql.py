"""Reference SQL (DuckDB) for the player analyses, over the raw ``players`` table.
Tests compare each analysis with its statement."""

from insight_engine.plans.sql_text import WHITE_SPACE_SQL, corr, r

DRIVERS = ("pace", "shooting", "passing", "dribbling", "defending", "physic", "overall", "potential", "age")
STYLE = ("pace", "shooting", "passing", "dribbling", "defending", "physic")

ATTRIBUTE_VALUE_CORRELATIONS = "SELECT " + ", ".join(
    f"{r(corr(a, 'value_eur'), 3)} AS {a}_corr" for a in DRIVERS) + " FROM players WHERE pace IS NOT NULL"

CORRELATION_RANKING = f"""
WITH c AS ({ATTRIBUTE_VALUE_CORRELATIONS})
""" + " UNION ALL ".join(f"SELECT '{a}' AS attribute, {a}_corr AS correlation FROM c" for a in DRIVERS)

CORRELATION_RANKING = f"SELECT * FROM ({CORRELATION_RANKING}) ORDER BY correlation DESC NULLS LAST, attribute"

_TOKENS = f"""
SELECT trim(tok, {WHITE_SPACE_SQL}) AS position, overall, value_eur, wage_eur
FROM (SELECT unnest(string_split(player_positions, ',')) AS tok, overall, value_eur, wage_eur FROM players
      WHERE {{where}})
"""

VALUE_BY_POSITION = f"""
SELECT position, count(*)::BIGINT AS player_count, {r('avg(overall)', 1)} AS avg_overall,
       {r('avg(value_eur)', 0)} AS avg_value_eur, {r('avg(wage_eur)', 0)} AS avg_wage_eur
FROM ({_TOKENS.format(where='value_eur IS NOT NULL')})
GROUP BY position ORDER BY avg_value_eur DESC, position
"""

ROI_BY_POSITION = f"""
SELECT position, count(*)::BIGINT AS player_count,
       {r('avg(CAST(value_eur AS DOUBLE) / overall)', 0)} AS avg_value_per_overall_point
FROM ({_TOKENS.format(where='value_eur IS NOT NULL AND overall > 0')})
GROUP BY position HAVING count(*) >= 30 ORDER BY avg_value_per_overall_point DESC, position
"""

LEAGUE_PAY_VS_PERFORMANCE = f"""
SELECT league_name, count(*)::BIGINT AS player_count, {r('avg(overall)', 1)} AS avg_overall,
       {r('avg(wage_eur)', 0)} AS avg_wage_eur,
       {r('avg(wage_eur) / nullif(avg(overall), 0)', 0)} AS wage_per_overall_point
FROM players WHERE league_name IS NOT NULL AND wage_eur IS NOT NULL
GROUP BY league_name HAVING count(*) >= 100
ORDER BY wage_per_overall_point DESC NULLS LAST, league_name LIMIT 20
"""

AGE_CURVE = f"""
SELECT age, count(*)::BIGINT AS player_count, {r('avg(overall)', 1)} AS avg_overall,
       {r('avg(potential)', 1)} AS avg_potential, {r('avg(value_eur)', 0)} AS avg_value_eur
FROM players WHERE age BETWEEN 16 AND 40 GROUP BY age ORDER BY age
"""

TOP_VALUABLE_BY_POSITION = """
SELECT player_id, short_name, age, club_name, league_name, overall, potential, value_eur, wage_eur
FROM players WHERE team_position = 'ST' ORDER BY value_eur DESC NULLS LAST, player_id LIMIT 20
"""

POSITION_OPTIONS = """
SELECT DISTINCT team_position AS position FROM players
WHERE team_position IS NOT NULL AND team_position <> '' ORDER BY position
"""

FILTERED_SCOUTING = """
SELECT player_id, short_name, age, club_name, league_name, team_position, overall, potential, value_eur, wage_eur
FROM players ORDER BY potential DESC, value_eur ASC NULLS LAST, player_id LIMIT 200
"""

STANDARDIZE = ("WITH o AS (SELECT * FROM players WHERE pace IS NOT NULL), s AS (SELECT "
               + ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in STYLE)
               + " FROM o) SELECT player_id, "
               + ", ".join(f"CASE WHEN {f} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0::DOUBLE "
                           f"ELSE ({f} - m_{f}) / s_{f} END AS {f}_z" for f in STYLE)
               + " FROM o, s")

VALUE_BY_NATIONALITY = f"""
SELECT nationality, count(*)::BIGINT AS player_count, {r('avg(overall)', 1)} AS avg_overall,
       {r('avg(value_eur)', 0)} AS avg_value_eur
FROM players WHERE value_eur IS NOT NULL AND nationality IS NOT NULL
GROUP BY nationality HAVING count(*) >= 50 ORDER BY avg_value_eur DESC, nationality
"""

SIMILAR_PLAYERS = """
WITH complete AS (
  SELECT * FROM players WHERE pace + shooting + passing + dribbling + defending + physic IS NOT NULL),
z AS (SELECT player_id, short_name, value_eur,
  [coalesce((pace - avg(pace) OVER ()) / nullif(stddev_pop(pace) OVER (), 0), 0),
   coalesce((shooting - avg(shooting) OVER ()) / nullif(stddev_pop(shooting) OVER (), 0), 0),
   coalesce((passing - avg(passing) OVER ()) / nullif(stddev_pop(passing) OVER (), 0), 0),
   coalesce((dribbling - avg(dribbling) OVER ()) / nullif(stddev_pop(dribbling) OVER (), 0), 0),
   coalesce((defending - avg(defending) OVER ()) / nullif(stddev_pop(defending) OVER (), 0), 0),
   coalesce((physic - avg(physic) OVER ()) / nullif(stddev_pop(physic) OVER (), 0), 0)] AS v FROM complete),
pairs AS (SELECT a.player_id, b.player_id AS similar_player_id, b.short_name AS similar_short_name,
  b.value_eur AS similar_value_eur, round(list_distance(a.v, b.v), 6) AS distance
  FROM z a JOIN z b ON a.player_id != b.player_id)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY distance, similar_player_id) AS rank,
  similar_player_id, similar_short_name, similar_value_eur, distance
FROM pairs QUALIFY rank <= 10
"""
