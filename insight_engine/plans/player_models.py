"""Player models: playing-style archetypes by k-means on standardised
attributes, and a log-value regression that flags under- and over-valued
players.

Outfield players are rows with ``pace`` present.  Training rows of the
valuation model have name, team position, club, overall, potential, age and
value all present and value above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insight_engine.operators import ml
from insight_engine.operators.neighbours import CELL_ROWS, nearest_neighbours
from insight_engine.plans.players import outfield
from insight_engine.session import fresh_dir
from insight_engine.sources.tables import read_table

# Outfield attributes used as clustering features, in report order.
STYLE_FEATURES = ("pace", "shooting", "passing", "dribbling", "defending", "physic")
Z_FEATURES = tuple(f"{f}_z" for f in STYLE_FEATURES)
PROFILE_COLUMNS = STYLE_FEATURES + ("overall", "value_eur")

VALUE_FEATURES = ("overall", "potential", "age")
TRAINING_COLUMNS = ("short_name", "team_position", "club_name", "overall", "potential", "age", "value_eur")


def standardized_attributes(players: DataFrame) -> DataFrame:
    """player_id and the six z-scored outfield attributes of every outfield player."""
    z = ml.standardize(outfield(players), STYLE_FEATURES)
    return z.select("player_id", *Z_FEATURES)


def style_features(players: DataFrame) -> DataFrame:
    """Outfield players with their z-scored attributes; a missing attribute is taken at the mean (z = 0)."""
    z = ml.standardize(outfield(players), STYLE_FEATURES)
    return z.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in Z_FEATURES})


def archetype_runs(players: DataFrame, ks=range(2, 9), seed: int = 42,
                   n_init: int = 10) -> dict[int, tuple[DataFrame, float]]:
    """For each k: (outfield players with ``cluster`` numbered by ascending mean pace_z, cost)."""
    runs = ml.kmeans_for_each_k(style_features(players), Z_FEATURES, ks, seed, n_init)
    return {k: (ml.number_clusters_by(c, "cluster", "pace_z"), cost) for k, (c, cost) in runs.items()}


def archetypes(players: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> tuple[DataFrame, float]:
    """(outfield players with ``cluster`` 0..k−1, within-cluster sum of squares)."""
    return archetype_runs(players, [k], seed, n_init)[k]


def elbow_table(spark: SparkSession, runs: dict[int, tuple[DataFrame, float]]) -> DataFrame:
    return spark.createDataFrame([(int(k), float(cost)) for k, (_, cost) in sorted(runs.items())],
                                 "k bigint, inertia double")


def kmeans_assign(players: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    clustered, _ = archetypes(players, k, seed, n_init)
    return clustered.select("player_id", "cluster")


def kmeans_elbow(players: DataFrame, ks=range(2, 9), seed: int = 42, n_init: int = 10) -> DataFrame:
    """Within-cluster sum of squares for each k, to choose the number of archetypes."""
    return elbow_table(players.sparkSession, archetype_runs(players, ks, seed, n_init))


def cluster_profile(players: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """Per archetype: players and mean raw attributes, overall and value, rounded half to even."""
    clustered, _ = archetypes(players, k, seed, n_init)
    counts = clustered.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("player_count"))
    return ml.cluster_profile(clustered, "cluster", PROFILE_COLUMNS, 1).join(counts, "cluster") \
        .select("cluster", "player_count", *PROFILE_COLUMNS).orderBy("cluster")


def training_rows(players: DataFrame) -> DataFrame:
    complete = players.dropna(subset=list(TRAINING_COLUMNS)).where(F.col("value_eur") > 0)
    return complete.select("player_id", *TRAINING_COLUMNS).withColumn("_log_value", F.log(F.col("value_eur")))


def value_model(players: DataFrame) -> tuple[DataFrame, ml.LeastSquaresFit]:
    train = training_rows(players)
    return train, ml.fit_least_squares(train, VALUE_FEATURES, "_log_value")


def value_regression(players: DataFrame) -> DataFrame:
    """One row: in-sample R² and the slopes of ln(value) on overall, potential and age, rounded to 3."""
    spark = players.sparkSession
    _, fit = value_model(players)
    coefs = fit.coefficients or [None] * len(VALUE_FEATURES)
    r = (lambda v: None if v is None else round(v, 3))
    return spark.createDataFrame([(r(fit.r2), *[r(c) for c in coefs])],
                                 "r2 double, coef_overall double, coef_potential double, coef_age double")


def value_residuals(players: DataFrame) -> DataFrame:
    """Every training row with its predicted log value and residual (actual − predicted)."""
    train, fit = value_model(players)
    if fit.coefficients is None:
        return train.select("player_id", *TRAINING_COLUMNS,
                            F.lit(None).cast("double").alias("predicted_log_value"),
                            F.lit(None).cast("double").alias("residual")).limit(0)
    return train.withColumn("predicted_log_value", fit.predict()) \
        .withColumn("residual", F.col("_log_value") - F.col("predicted_log_value")) \
        .select("player_id", *TRAINING_COLUMNS, "predicted_log_value", "residual")


MISPRICED_COLUMNS = ("player_id", "short_name", "team_position", "club_name", "overall", "potential", "age",
                     "value_eur", "residual")


def mispriced_players(players: DataFrame, side: str = "under", n: int = 10) -> DataFrame:
    """The n players furthest below (``under``) or above (``over``) their predicted value."""
    residual = F.col("residual").asc() if side == "under" else F.col("residual").desc()
    return value_residuals(players).orderBy(residual, F.col("player_id").asc()).limit(n) \
        .select(*MISPRICED_COLUMNS)


def valuation_extremes(residuals: DataFrame, n: int = 10) -> DataFrame:
    """Rows (side, rank, player...) for the n lowest and n highest residuals."""
    parts = []
    for side, order in (("under", F.col("residual").asc()), ("over", F.col("residual").desc())):
        top = residuals.orderBy(order, F.col("player_id").asc()).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("player_id").asc()))
                                .cast("bigint"))
        parts.append(ranked.select(F.lit(side).alias("side"), "rank", *MISPRICED_COLUMNS))
    return parts[0].unionByName(parts[1])


def similar_players(players: DataFrame, k: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For every outfield player the ``k`` players most alike in the six standardised attributes, with their values.

    Players with a missing attribute take no part.  Any other player can be listed, whatever the position, club or value.
    """
    complete = players.dropna(subset=list(STYLE_FEATURES))
    found = nearest_neighbours(ml.standardize(complete, STYLE_FEATURES), "player_id", Z_FEATURES, k, cell_rows)
    named = complete.select(F.col("player_id").alias("neighbour"), F.col("short_name").alias("similar_short_name"),
                            F.col("value_eur").alias("similar_value_eur"))
    return found.join(named, "neighbour").select("player_id", "rank", F.col("neighbour").alias("similar_player_id"),
                                                 "similar_short_name", "similar_value_eur", "distance")


# ---------------------------------------------------------------- jobs over a data folder

def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def run_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_attributes(_p(spark, data_dir))


def run_kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_assign(_p(spark, data_dir))


def run_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_elbow(_p(spark, data_dir))


def run_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_profile(_p(spark, data_dir))


def run_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_regression(_p(spark, data_dir))


def run_value_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_residuals(_p(spark, data_dir))


def run_mispriced_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return mispriced_players(_p(spark, data_dir))


def archetype_clustering(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4,
                         n_init: int = 10) -> DataFrame:
    """Assign outfield players to k archetypes and persist the profile and elbow tables.

    Writes ``profile`` (means per archetype) and ``elbow`` (cost for k = 2..8)
    under ``out_dir`` (a new folder below the checkpoint folder when not
    given) and returns (player_id, cluster) read back from ``assignments``.
    Existing outputs in ``out_dir`` are never replaced: the write fails instead.
    """
    out = out_dir or fresh_dir(spark, "archetypes")
    players = _p(spark, data_dir)
    runs = archetype_runs(players, sorted(set(range(2, 9)) | {k}), n_init=n_init)
    clustered, _ = runs[k]
    clustered.select("player_id", "cluster").write.mode("errorifexists").parquet(f"{out}/assignments")
    assigned = spark.read.parquet(f"{out}/assignments")
    profile = ml.cluster_profile(
        assigned.join(outfield(players), "player_id"), "cluster", PROFILE_COLUMNS, 1)
    profile.write.mode("errorifexists").parquet(f"{out}/profile")
    elbow_table(spark, {kk: v for kk, v in runs.items() if 2 <= kk <= 8}) \
        .write.mode("errorifexists").parquet(f"{out}/elbow")
    return assigned


def valuation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """Fit the value model, persist every residual and the model summary, return the extremes.

    Writes ``residuals`` and ``model`` under ``out_dir`` (a new folder below
    the checkpoint folder when not given); existing outputs there are never
    replaced.
    """
    out = out_dir or fresh_dir(spark, "valuation")
    players = _p(spark, data_dir)
    value_residuals(players).write.mode("errorifexists").parquet(f"{out}/residuals")
    value_regression(players).write.mode("errorifexists").parquet(f"{out}/model")
    return valuation_extremes(spark.read.parquet(f"{out}/residuals"), n)


def run_archetype_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return archetype_clustering(spark, data_dir)


def run_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation_report(spark, data_dir)


def run_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_players(_p(spark, data_dir))
