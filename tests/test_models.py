"""Player models checked against brute force and numpy: standardisation,
k-means (global optimum on tiny inputs, fixed point on the player table) and
least-squares valuation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from insight_engine.operators import ml
from insight_engine.plans import player_models
from insight_engine.sources.tables import read_table
from tests.conftest import data_dir


def test_standardize_matches_population_z_scores(spark):
    rows = [(1, 1.0, 5.0, None), (2, 2.0, 5.0, None), (3, 4.0, 5.0, None), (4, None, 5.0, None), (5, 8.0, 5.0, None)]
    df = spark.createDataFrame(rows, "id int, x double, flat double, empty double")
    got = {r["id"]: r for r in ml.standardize(df, ["x", "flat", "empty"]).collect()}
    xs = np.array([1.0, 2.0, 4.0, 8.0])
    z = (xs - xs.mean()) / xs.std()
    for i, expected in zip([1, 2, 3, 5], z):
        assert got[i]["x_z"] == pytest.approx(expected, abs=1e-12)
    assert got[4]["x_z"] is None
    assert all(got[i]["flat_z"] == 0.0 for i in got)
    assert all(got[i]["empty_z"] is None for i in got)


def _best_partition_cost(points: np.ndarray, k: int) -> float:
    best = np.inf
    for labels in itertools.product(range(k), repeat=len(points) - 1):
        labels = (0,) + labels
        if len(set(labels)) < k:
            continue
        lab = np.array(labels)
        cost = sum(((points[lab == c] - points[lab == c].mean(axis=0)) ** 2).sum() for c in range(k))
        best = min(best, cost)
    return best


@pytest.mark.parametrize("k", [2, 3])
def test_kmeans_reaches_the_exhaustive_optimum_on_a_tiny_input(spark, k):
    # Three loose groups, one repeated point and one point between groups.
    pts = np.array([[0.0, 0.0], [0.5, 0.2], [0.1, 0.9], [0.1, 0.9], [6.0, 6.0], [6.5, 5.5],
                    [5.8, 6.4], [3.0, 3.1], [12.0, 0.0]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id int, a double, b double")
    clustered, cost = ml.kmeans_fixed_point(df, ["a", "b"], k, seed=7, n_init=10)
    assert cost == pytest.approx(_best_partition_cost(pts, k), rel=1e-9)
    labels = dict(clustered.select("id", "cluster").collect())
    assert sorted(set(labels.values())) == list(range(k))
    # The two copies of the repeated point always share a cluster.
    assert labels[2] == labels[3]


def _features(spark):
    players = read_table(spark, data_dir("sf0.01"), "players")
    return players, player_models.style_features(players).toPandas()


def test_archetypes_are_a_lloyd_fixed_point_and_cost_is_exact(spark):
    players, feats = _features(spark)
    clustered, cost = player_models.archetypes(players, k=4)
    labels = clustered.select("player_id", "cluster").toPandas()
    frame = feats.merge(labels, on="player_id")
    assert len(frame) == len(feats) == players.where(F.col("pace").isNotNull()).count()
    x = frame[list(player_models.Z_FEATURES)].to_numpy()
    lab = frame["cluster"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3]
    centres = np.array([x[lab == c].mean(axis=0) for c in range(4)])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    # Every player is nearest to the mean of its own archetype.
    assert np.allclose(dist[np.arange(len(x)), lab], dist.min(axis=1), rtol=0, atol=1e-9)
    assert cost == pytest.approx(dist[np.arange(len(x)), lab].sum(), rel=1e-9)
    # Archetypes are numbered by ascending mean standardised pace.
    pace = [x[lab == c, 0].mean() for c in range(4)]
    assert pace == sorted(pace)


def test_cluster_profile_matches_pandas_means(spark):
    players = read_table(spark, data_dir("sf0.01"), "players")
    clustered, _ = player_models.archetypes(players, k=4)
    joined = clustered.select("player_id", "cluster").toPandas().merge(
        players.select("player_id", *player_models.PROFILE_COLUMNS).toPandas(), on="player_id")
    got = {r["cluster"]: r for r in ml.cluster_profile(
        clustered.select("player_id", "cluster").join(players, "player_id"), "cluster",
        player_models.PROFILE_COLUMNS, 1).collect()}
    for c, group in joined.groupby("cluster"):
        for col in player_models.PROFILE_COLUMNS:
            assert got[c][col] == pytest.approx(round(group[col].mean(), 1), abs=0.051)


def test_value_regression_matches_numpy_least_squares(spark):
    players = read_table(spark, data_dir("sf0.01"), "players")
    train = player_models.training_rows(players).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in player_models.VALUE_FEATURES])
    y = np.log(train["value_eur"].astype(float).to_numpy())
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    predicted = x @ beta
    r2 = 1 - ((y - predicted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    row = player_models.value_regression(players).first()
    assert row["r2"] == pytest.approx(round(r2, 3), abs=1e-9)
    for name, b in zip(player_models.VALUE_FEATURES, beta[1:]):
        assert row[f"coef_{name}"] == pytest.approx(round(b, 3), abs=1e-3)

    residuals = player_models.value_residuals(players).toPandas().set_index("player_id")
    expected = train.assign(residual=y - predicted).set_index("player_id")["residual"]
    assert residuals["residual"].sort_index().to_numpy() == pytest.approx(expected.sort_index().to_numpy(), abs=1e-6)

    under = [r["player_id"] for r in player_models.mispriced_players(players, "under", 10).collect()]
    assert len(under) == 10
    assert expected[under].to_numpy() == pytest.approx(np.sort(expected.to_numpy())[:10], abs=1e-6)
    over = [r["player_id"] for r in player_models.mispriced_players(players, "over", 10).collect()]
    assert expected[over].to_numpy() == pytest.approx(np.sort(expected.to_numpy())[::-1][:10], abs=1e-6)


def test_value_regression_without_enough_rows_returns_nulls(spark):
    players = read_table(spark, data_dir("sf0.01"), "players").limit(2)
    row = player_models.value_regression(players).first()
    assert row["r2"] is None and row["coef_overall"] is None
    assert player_models.value_residuals(players).count() == 0


def test_elbow_cost_at_four_matches_the_assignment(spark):
    players = read_table(spark, data_dir("sf0.01"), "players")
    runs = player_models.archetype_runs(players, [3, 4], n_init=4)
    _, cost4 = player_models.archetypes(players, k=4, n_init=4)
    assert runs[4][1] == pytest.approx(cost4, rel=1e-12)
    assert runs[3][1] > 0


def test_archetype_job_writes_a_fixed_point_its_profile_and_the_elbow(spark, scratch):
    folder = data_dir("sf0.01")
    players = read_table(spark, folder, "players")
    assigned = player_models.archetype_clustering(spark, folder, out_dir=scratch).toPandas()
    feats = player_models.style_features(players).toPandas().merge(assigned, on="player_id")
    assert len(assigned) == len(feats) == players.where(F.col("pace").isNotNull()).count()
    x = feats[list(player_models.Z_FEATURES)].to_numpy()
    lab = feats["cluster"].to_numpy()
    centres = np.array([x[lab == c].mean(axis=0) for c in range(4)])
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(dist[np.arange(len(x)), lab], dist.min(axis=1), rtol=0, atol=1e-9)

    raw = assigned.merge(players.select("player_id", *player_models.PROFILE_COLUMNS).toPandas(), on="player_id")
    profile = {r["cluster"]: r for r in spark.read.parquet(f"{scratch}/profile").collect()}
    assert sorted(profile) == [0, 1, 2, 3]
    for c, group in raw.groupby("cluster"):
        for col in player_models.PROFILE_COLUMNS:
            assert profile[c][col] == pytest.approx(round(group[col].mean(), 1), abs=0.051)

    elbow = {r["k"]: r["inertia"] for r in spark.read.parquet(f"{scratch}/elbow").collect()}
    assert sorted(elbow) == list(range(2, 9))
    assert elbow[4] == pytest.approx(dist[np.arange(len(x)), lab].sum(), rel=1e-9)


def test_valuation_report_lists_the_extreme_residuals(spark, scratch):
    folder = data_dir("sf0.01")
    players = read_table(spark, folder, "players")
    report = player_models.valuation_report(spark, folder, out_dir=scratch, n=10).collect()
    residuals = player_models.value_residuals(players).toPandas().set_index("player_id")["residual"]
    under = [r for r in report if r["side"] == "under"]
    over = [r for r in report if r["side"] == "over"]
    assert [r["rank"] for r in under] == list(range(1, 11)) and [r["rank"] for r in over] == list(range(1, 11))
    assert [r["residual"] for r in sorted(under, key=lambda r: r["rank"])] == \
        pytest.approx(list(np.sort(residuals.to_numpy())[:10]), abs=1e-9)
    assert [r["residual"] for r in sorted(over, key=lambda r: r["rank"])] == \
        pytest.approx(list(np.sort(residuals.to_numpy())[::-1][:10]), abs=1e-9)
    model = spark.read.parquet(f"{scratch}/model").first()
    assert model["r2"] == player_models.value_regression(players).first()["r2"]
    assert spark.read.parquet(f"{scratch}/residuals").count() == len(residuals)


def test_value_regression_of_dependent_features_returns_nulls(spark):
    players = read_table(spark, data_dir("sf0.01"), "players")
    row = player_models.value_regression(players.withColumn("potential", F.col("overall"))).first()
    assert row["r2"] is None and row["coef_overall"] is None and row["coef_age"] is None


def test_kmeans_gives_a_fixed_point_for_each_k(spark):
    pts = np.array([[0.0, 0.0], [0.5, 0.2], [0.1, 0.9], [0.1, 0.9], [6.0, 6.0], [6.5, 5.5],
                    [5.8, 6.4], [3.0, 3.1], [12.0, 0.0], [2.0, 2.5], [9.0, 1.0]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "id int, a double, b double")
    runs = ml.kmeans_for_each_k(df, ["a", "b"], [2, 3], seed=3, n_init=3)
    for k, (clustered, cost) in runs.items():
        labels = dict(clustered.select("id", "cluster").collect())
        lab = np.array([labels[i] for i in range(len(pts))])
        assert sorted(set(lab)) == list(range(k))
        centres = np.array([pts[lab == c].mean(axis=0) for c in range(k)])
        dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assert np.allclose(dist[np.arange(len(pts)), lab], dist.min(axis=1), rtol=0, atol=1e-9)
        assert cost == pytest.approx(dist[np.arange(len(pts)), lab].sum(), rel=1e-9)
