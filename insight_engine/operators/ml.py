"""Machine-learning operators on Spark: standardisation, k-means with several
starts, cluster profiles and least-squares regression.

Rows never leave the executors.  Only moments, cluster centres and per-cluster
sums (starts × k × features numbers), a few hundred candidates for starting centres and
model coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from insight_engine.functions.expressions import round_half_even


def standardize(df: DataFrame, features: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<feature>_z`` = (x − mean) / population standard deviation for each feature.

    Means and deviations come from one aggregation pass (NULLs skipped) and
    reach the driver as 2 × len(features) numbers; the scaling itself is a
    projection with those numbers as constants, so it stays a narrow,
    code-generated stage.  A constant feature gives 0, a NULL value stays NULL,
    and a feature with no values at all gives NULL throughout.
    """
    stats = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                   *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    z = {}
    for i, f in enumerate(features):
        x, mean, sd = F.col(f).cast("double"), stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or sd is None:
            z[f"{f}{suffix}"] = F.lit(None).cast("double")
        elif sd == 0:
            z[f"{f}{suffix}"] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            z[f"{f}{suffix}"] = (x - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(z)


def _squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as one column expression.

    The minimum of (distance, index) structs computes each distance once.
    """
    pairs = [F.struct(_squared_distance(cols, c).alias("d"), F.lit(i).cast("bigint").alias("i"))
             for i, c in enumerate(centres)]
    return F.array_min(F.array(*pairs))["i"]


# Rounds in which candidates for starting centres are drawn, and how many each round draws on average.
SEED_ROUNDS, SEED_DRAWS = 5, 80


def _gaps(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: its squared distance to the nearest centre, and which that is."""
    apart, nearest = np.empty(len(x)), np.empty(len(x), np.int64)
    for start in range(0, len(x), 1000):
        d2 = ((x[start:start + 1000, None] - centres) ** 2).sum(axis=2)
        nearest[start:start + 1000] = d2.argmin(axis=1)
        apart[start:start + 1000] = d2.min(axis=1)
    return apart, nearest


def _seed_candidates(points: DataFrame, cols: Sequence[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for starting centres, and how many rows are nearest to each (k-means||).

    Every round looks at all rows and draws each with a chance in proportion to its squared distance from the candidates so
    far.  So a small group far from the others is drawn from early, however many rows there are.
    """
    found = np.array([list(r) for r in points.select(*cols).limit(1).collect()], dtype=float).reshape(-1, len(cols))
    if not len(found):
        return found, np.zeros(0)
    numbers = ", ".join(f"x{i} double" for i in range(len(cols)))

    def weigh(batches):
        for pdf in batches:
            apart, nearest = _gaps(pdf.to_numpy(dtype=float), found)
            yield pd.DataFrame({"centre": range(len(found)), "n": np.bincount(nearest, minlength=len(found)),
                                "cost": np.bincount(nearest, apart, len(found))})

    def weights() -> pd.DataFrame:
        rows = (points.select(*cols).mapInPandas(weigh, "centre long, n long, cost double").groupBy("centre")
                .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")).orderBy("centre").collect())
        return pd.DataFrame([tuple(r) for r in rows], columns=["centre", "n", "cost"])

    for i in range(SEED_ROUNDS):
        total = weights()["cost"].sum()
        if total <= 0:
            break

        def draw(batches):
            for pdf in batches:
                x = pdf[list(cols)].to_numpy(dtype=float)
                chosen = x[pdf["chance"].to_numpy() * total < SEED_DRAWS * _gaps(x, found)[0]]
                yield pd.DataFrame(chosen, columns=[f"x{j}" for j in range(len(cols))])

        drawn = points.select(*cols, F.rand(seed + i).alias("chance")).mapInPandas(draw, numbers).distinct().collect()
        found = np.vstack([found, np.array([list(r) for r in drawn], dtype=float).reshape(-1, len(cols))])
    found = np.unique(found, axis=0)
    return found, weights()["n"].to_numpy(dtype=float)


def _kmeans_pp(candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray | None:
    """k initial centres chosen from weighted candidates by k-means++ (distance-squared weighting)."""
    if len(candidates) < k:
        return None
    centres = [candidates[rng.choice(len(candidates), p=weights / weights.sum())]]
    d2 = ((candidates - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = (weights * d2).sum()
        if total <= 0:
            return None
        pick = candidates[rng.choice(len(candidates), p=weights * d2 / total)]
        centres.append(pick)
        d2 = np.minimum(d2, ((candidates - pick) ** 2).sum(axis=1))
    return np.array(centres, dtype=float)


# Centres that move by less than this, relative to the largest coordinate, differ only by rounding.
SETTLED = 1e-12


def _lloyd_partials(cols: Sequence[str], current: dict[int, np.ndarray]):
    """A ``mapInPandas`` function: per start, per-cluster counts and coordinate sums under
    ``current`` centres, and the squared distance to them.  Each task returns starts × k
    rows, however many points it reads."""
    d = len(cols)

    def run(batches):
        acc = {s: [np.zeros(len(c)), np.zeros((len(c), d)), 0.0] for s, c in current.items()}
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            for s, c in current.items():
                dist = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
                labels = dist.argmin(axis=1)
                a = acc[s]
                a[0] += np.bincount(labels, minlength=len(c))
                for i in range(d):
                    a[1][:, i] += np.bincount(labels, weights=x[:, i], minlength=len(c))
                a[2] += float(dist[np.arange(len(x)), labels].sum())
        rows = [(s, j, int(a[0][j]), *map(float, a[1][j]), a[2] if j == 0 else 0.0)
                for s, a in acc.items() for j in range(len(current[s]))]
        yield pd.DataFrame(rows, columns=["start", "cluster", "n", *[f"s{i}" for i in range(d)], "sse"])

    return run


def _multi_start_lloyd(points: DataFrame, cols: Sequence[str], starts: dict[int, np.ndarray]
                       ) -> dict[int, tuple[np.ndarray, float]]:
    """Lloyd's algorithm for many independent starts at once, one Spark job per round.

    Every round scans the points once for all still-moving starts; tasks
    reduce their rows to per-cluster partial sums, and a grouped sum merges
    them.  A start stops when its centres are the means of their own members
    and is dropped if a cluster empties.  Each move lowers its cost, so every
    start comes to a stop.  Returns
    start → (centres, within-cluster sum of squares at those centres).
    """
    d = len(cols)
    schema = ", ".join(["start int", "cluster int", "n bigint", *[f"s{i} double" for i in range(d)], "sse double"])
    current, done = dict(starts), {}
    while current:
        merged = (points.mapInPandas(_lloyd_partials(cols, current), schema)
                  .groupBy("start", "cluster")
                  .agg(F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)],
                       F.sum("sse").alias("sse"))
                  .collect())
        per_start: dict[int, list] = {}
        for r in merged:
            per_start.setdefault(r["start"], []).append(r)
        moved = {}
        for s, rows in per_start.items():
            rows.sort(key=lambda r: r["cluster"])
            counts = np.array([r["n"] for r in rows], dtype=float)
            if (counts == 0).any():
                continue
            means = np.array([[r[f"s{i}"] for i in range(d)] for r in rows]) / counts[:, None]
            if np.abs(means - current[s]).max() <= SETTLED * np.abs(means).max():
                done[s] = (current[s], sum(r["sse"] for r in rows))
            else:
                moved[s] = means
        current = moved
    return done


def kmeans_for_each_k(df: DataFrame, cols: Sequence[str], ks: Sequence[int] = range(2, 9), seed: int = 42,
                      n_init: int = 10, cluster_col: str = "cluster") -> dict[int, tuple[DataFrame, float]]:
    """k-means at every k of ``ks``: k → (rows of ``df`` with ``cluster_col``, within-cluster sum of squares).

    ``cols`` must hold no NULLs.  For each k, ``n_init`` starts are seeded by
    k-means++ on candidates drawn from all rows (``_seed_candidates``), and all
    starts of all k run Lloyd's algorithm together (``_multi_start_lloyd``)
    until their centres stay, so every row is nearest to the mean of its
    own cluster and no cluster is empty; a start that empties a cluster is
    dropped.  The start with the lowest within-cluster sum of squares is kept
    for each k, and rows are labelled with its centres by the same distance
    arithmetic (lowest index on ties).  Only centres and per-cluster sums
    reach the driver; the points are persisted while the rounds run.
    """
    points = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates, weights = _seed_candidates(points, cols, seed)
        starts, owner = {}, {}
        for k in ks:
            for i in range(n_init):
                init = _kmeans_pp(candidates, weights, int(k), np.random.default_rng([seed, int(k), i]))
                if init is not None:
                    sid = len(starts)
                    starts[sid], owner[sid] = init, int(k)
        finished = _multi_start_lloyd(points, cols, starts)
        chosen: dict[int, list[list[float]]] = {}
        costs: dict[int, float] = {}
        for k in dict.fromkeys(int(k) for k in ks):
            options = sorted((cost, s) for s, (_, cost) in finished.items() if owner[s] == k)
            if not options:
                raise ValueError(f"no start gave {k} non-empty clusters")
            costs[k], best = options[0]
            chosen[k] = [list(map(float, c)) for c in finished[best][0]]
        return {k: (df.withColumn(cluster_col, _nearest(cols, chosen[k])), costs[k]) for k in chosen}
    finally:
        points.unpersist()


def kmeans_fixed_point(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, n_init: int = 10,
                       cluster_col: str = "cluster") -> tuple[DataFrame, float]:
    """Cluster rows of ``df`` on ``cols`` into k groups: (rows with ``cluster_col``, cost).  See
    ``kmeans_for_each_k``."""
    return kmeans_for_each_k(df, cols, [k], seed, n_init, cluster_col)[int(k)]


def number_clusters_by(df: DataFrame, cluster_col: str, key_col: str) -> DataFrame:
    """Renumber clusters 0..k−1 in ascending order of the members' mean ``key_col``.

    The mapping has one entry per cluster and is applied as a literal map.
    """
    order = df.groupBy(cluster_col).agg(F.avg(key_col).alias("_key")).orderBy("_key", cluster_col).collect()
    mapping = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r[cluster_col]), F.lit(i))])
    return df.withColumn(cluster_col, mapping[F.col(cluster_col)].cast("bigint"))


def cluster_profile(clustered: DataFrame, cluster_col: str, columns: Sequence[str], digits: int = 1) -> DataFrame:
    """Per-cluster means of ``columns``, rounded with halves to even."""
    return clustered.groupBy(cluster_col).agg(
        *[round_half_even(F.avg(c), digits).alias(c) for c in columns]).orderBy(cluster_col)


class LeastSquaresFit:
    """An ordinary least-squares fit with intercept and no penalty, from MLlib's normal-equation solver.

    ``coefficients`` is None when the design is singular or has too few rows.
    """

    def __init__(self, intercept: float | None, coefficients: list[float] | None, r2: float | None,
                 features: Sequence[str]):
        self.intercept, self.coefficients, self.r2, self.features = intercept, coefficients, r2, list(features)

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(coef) * F.col(name).cast("double")
        return expr


def _independent(df: DataFrame, features: Sequence[str]) -> bool:
    """Whether no feature is constant or a linear combination of the others, from their correlations."""
    d = len(features)
    spread = df.agg(F.count(F.lit(1)).alias("n"), *[(F.max(f) > F.min(f)).alias(f"v{i}") for i, f in enumerate(features)]).first()
    if spread["n"] < d + 1 or not all(spread[f"v{i}"] for i in range(d)):
        return False
    pairs = [(i, j) for i in range(d) for j in range(i)]
    matrix = np.eye(d)
    if pairs:
        for (i, j), r in zip(pairs, df.agg(*[F.corr(features[i], features[j]) for i, j in pairs]).first()):
            matrix[i, j] = matrix[j, i] = r
    return bool(np.linalg.eigvalsh(matrix)[0] > 1e-10)


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LeastSquaresFit:
    """Fit ``label`` on ``features``.  One aggregation pass builds the normal equations."""
    if not _independent(df, features):
        return LeastSquaresFit(None, None, None, features)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(df)
    lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(assembled)
    return LeastSquaresFit(float(model.intercept), [float(c) for c in model.coefficients], float(model.summary.r2), features)
