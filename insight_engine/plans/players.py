"""Football player valuation analyses: value correlations, value and return
by position, league pay, age curve and scouting lists.

``player_positions`` is a comma list (a player counts once per listed
position); ``team_position`` is a single position.  Goalkeepers have NULL
outfield attributes (``pace`` and the other five).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.functions.expressions import list_tokens, pearson, round_half_away, safe_ratio
from insight_engine.operators.ranking import top_n, where_if
from insight_engine.operators.reshape import melt
from insight_engine.sources.tables import read_table

# Attributes correlated with market value, in report order.
VALUE_DRIVERS = ("pace", "shooting", "passing", "dribbling", "defending", "physic", "overall", "potential", "age")


def outfield(players: DataFrame) -> DataFrame:
    return players.where(F.col("pace").isNotNull())


def position_tokens(players: DataFrame) -> DataFrame:
    return players.withColumn("position", F.explode(list_tokens("player_positions")))


def attribute_value_correlations(players: DataFrame) -> DataFrame:
    """Pearson r of market value with each driver, over outfield players, in one pass."""
    return outfield(players).agg(*[
        round_half_away(pearson(a, "value_eur"), 3).alias(f"{a}_corr") for a in VALUE_DRIVERS])


def correlation_ranking(players: DataFrame) -> DataFrame:
    """The value correlations as rows of (attribute, correlation), strongest first."""
    wide = attribute_value_correlations(players)
    renamed = wide.select(*[F.col(f"{a}_corr").alias(a) for a in VALUE_DRIVERS])
    long = melt(renamed, [], list(VALUE_DRIVERS), "attribute", "correlation")
    return long.orderBy(F.col("correlation").desc_nulls_last(), F.col("attribute").asc_nulls_last())


def value_by_position(players: DataFrame) -> DataFrame:
    """Players, mean rating, value and wage for every listed position."""
    measured = position_tokens(players.where(F.col("value_eur").isNotNull())).groupBy("position").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_count"),
        round_half_away(F.avg("overall"), 1).alias("avg_overall"),
        round_half_away(F.avg("value_eur"), 0).alias("avg_value_eur"),
        round_half_away(F.avg("wage_eur"), 0).alias("avg_wage_eur"),
    )
    return measured.orderBy(F.col("avg_value_eur").desc(), F.col("position").asc_nulls_last())


def value_by_nationality(players: DataFrame, min_count: int = 50) -> DataFrame:
    """Players, mean rating and mean market value per nationality with at least ``min_count`` valued players."""
    measured = players.where(F.col("value_eur").isNotNull() & F.col("nationality").isNotNull()) \
        .groupBy("nationality").agg(
            F.count(F.lit(1)).cast("bigint").alias("player_count"),
            round_half_away(F.avg("overall"), 1).alias("avg_overall"),
            round_half_away(F.avg("value_eur"), 0).alias("avg_value_eur"),
        ).where(F.col("player_count") >= min_count)
    return measured.orderBy(F.col("avg_value_eur").desc(), F.col("nationality").asc_nulls_last())


def roi_by_position(players: DataFrame, min_count: int = 30) -> DataFrame:
    """Mean of value ÷ overall per listed position with at least ``min_count`` players."""
    eligible = players.where(F.col("value_eur").isNotNull() & (F.col("overall") > 0))
    measured = position_tokens(eligible).groupBy("position").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_count"),
        round_half_away(F.avg(F.col("value_eur") / F.col("overall")), 0).alias("avg_value_per_overall_point"),
    ).where(F.col("player_count") >= min_count)
    return measured.orderBy(F.col("avg_value_per_overall_point").desc(), F.col("position").asc_nulls_last())


def league_pay_vs_performance(players: DataFrame, min_count: int = 100, n: int = 20) -> DataFrame:
    """Mean wage ÷ mean overall (a ratio of means) for leagues of at least ``min_count`` players; top n."""
    measured = players.where(F.col("league_name").isNotNull() & F.col("wage_eur").isNotNull()) \
        .groupBy("league_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("player_count"),
            F.avg("overall").alias("_overall"),
            F.avg("wage_eur").alias("_wage"),
        ).where(F.col("player_count") >= min_count)
    scored = measured.select(
        "league_name", "player_count",
        round_half_away("_overall", 1).alias("avg_overall"),
        round_half_away("_wage", 0).alias("avg_wage_eur"),
        round_half_away(safe_ratio("_wage", "_overall"), 0).alias("wage_per_overall_point"),
    )
    return top_n(scored, [F.col("wage_per_overall_point").desc_nulls_last(),
                          F.col("league_name").asc_nulls_last()], n)


def age_curve(players: DataFrame, min_age: int = 16, max_age: int = 40) -> DataFrame:
    """Mean rating, potential and value per age within inclusive bounds."""
    measured = players.where(F.col("age").between(min_age, max_age)).groupBy("age").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_count"),
        round_half_away(F.avg("overall"), 1).alias("avg_overall"),
        round_half_away(F.avg("potential"), 1).alias("avg_potential"),
        round_half_away(F.avg("value_eur"), 0).alias("avg_value_eur"),
    )
    return measured.orderBy("age")


def top_valuable_by_position(players: DataFrame, position: str | None = "ST", n: int = 20) -> DataFrame:
    """The n most valuable players of one team position; a NULL position matches nothing."""
    picked = players.where(F.col("team_position") == F.lit(position)).select(
        "player_id", "short_name", "age", "club_name", "league_name", "overall", "potential", "value_eur",
        "wage_eur")
    return top_n(picked, [F.col("value_eur").desc_nulls_last(), F.col("player_id").asc_nulls_last()], n)


def position_options(players: DataFrame) -> DataFrame:
    return players.where(F.col("team_position").isNotNull() & (F.col("team_position") != "")) \
        .select(F.col("team_position").alias("position")).distinct().orderBy("position")


def filtered_scouting(players: DataFrame, position: str | None = None, min_potential: int | None = None,
                      max_value: int | None = None, n: int = 200) -> DataFrame:
    """Highest-potential players, cheapest first among equals, with optional filters."""
    df = where_if(players, position, F.col("team_position") == F.lit(position))
    df = where_if(df, min_potential, F.col("potential") >= F.lit(min_potential))
    df = where_if(df, max_value, F.col("value_eur") <= F.lit(max_value))
    picked = df.select("player_id", "short_name", "age", "club_name", "league_name", "team_position",
                       "overall", "potential", "value_eur", "wage_eur")
    return top_n(picked, [F.col("potential").desc(), F.col("value_eur").asc_nulls_last(),
                          F.col("player_id").asc_nulls_last()], n)


# ---------------------------------------------------------------- jobs over a data folder

def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def run_attribute_value_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_value_correlations(_p(spark, data_dir))


def run_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_ranking(_p(spark, data_dir))


def run_value_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_by_position(_p(spark, data_dir))


def run_value_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_by_nationality(_p(spark, data_dir))


def run_roi_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return roi_by_position(_p(spark, data_dir))


def run_league_pay_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_pay_vs_performance(_p(spark, data_dir))


def run_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_curve(_p(spark, data_dir))


def run_top_valuable_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_valuable_by_position(_p(spark, data_dir), "ST")


def run_position_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_options(_p(spark, data_dir))


def run_filtered_scouting(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_scouting(_p(spark, data_dir))
