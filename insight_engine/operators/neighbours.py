"""Exact nearest neighbours without comparing all pairs.

Space is cut into cells of similar size, along planes through the medians of a bounded sample.  Every point first searches
its own cell.  The distance of its k-th neighbour there bounds the search: another cell is visited only if its
bounding box comes at least that close.  Points at the same place share one search, however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.session import saved

Measure = Callable[[np.ndarray], np.ndarray]

SAMPLE_ROWS = 100_000
"""Bound on the sampled places from which the planes are chosen.  They affect cell sizes, not results."""

CELL_ROWS, MOST_CELLS = 4_000, 1 << 16
"""Places in a cell, and the bound on cells: beyond it, cells grow instead.  The boxes of all cells travel with the tasks."""

VISITORS = 50_000
"""Places that search a foreign cell in one task; more are split over several."""



def straight_line(apart: np.ndarray) -> np.ndarray:
    """The distance itself, rounded to 6 decimals."""
    return np.round(apart, 6)


def _planes(sample: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """(dimension, value) of the cuts of a balanced tree with at least ``cells`` leaves, level by level.

    Each part is cut at the median of its widest dimension.
    """
    parts, planes = [sample], []
    while len(parts) < cells:
        halves = []
        for part in parts:
            wide = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            value = float(np.median(part[:, wide])) if len(part) else 0.0
            below = part[part[:, wide] < value, wide]
            if len(below) and value == part[:, wide].max():  # most places share the largest value: cut beneath it
                value = float(below.max())
            planes.append((wide, value))
            halves += [part[part[:, wide] <= value], part[part[:, wide] > value]]
        parts = halves
    return planes


def _cell_of(places: np.ndarray, planes: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of the tree that each place falls in."""
    node = np.zeros(len(places), np.int64)
    wide, value = (np.array(column) for column in zip(*planes)) if planes else (np.zeros(0, int), np.zeros(0))
    while len(planes) and node[0] < len(planes):
        right = places[np.arange(len(places)), wide[node]] > value[node]
        node = 2 * node + 1 + right
    return node - len(planes)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    return np.array(rows.tolist(), float).reshape(-1, width)


def _search(queries: np.ndarray, places: np.ndarray, ids: np.ndarray, k: int, measure: Measure) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: the first ``k`` ids by rounded distance, then id, with their distances."""
    by_id = np.argsort(ids, kind="stable")
    places, ids = places[by_id], ids[by_id]
    step = max(1, 2_000_000 // max(places.size, 1))
    for start in range(0, len(queries), step):
        apart = measure(np.sqrt(((queries[start:start + step, None] - places) ** 2).sum(axis=2)))
        furthest = np.partition(apart, min(k, apart.shape[1]) - 1, axis=1)[:, min(k, apart.shape[1]) - 1]
        for i, row in enumerate(apart):
            near = np.flatnonzero(row <= furthest[i])
            near = near[np.argsort(row[near], kind="stable")[:k]]
            yield start + i, ids[near], row[near]


def nearest_neighbours(points: DataFrame, key: str, columns: Sequence[str], k: int, cell_rows: int = CELL_ROWS,
                       measure: Measure = straight_line) -> DataFrame:
    """The ``k`` nearest other points of every point: ``key``, ``rank`` (from 1), ``neighbour`` and ``distance``.

    ``measure`` turns Euclidean distances over ``columns`` into those reported; it never falls as they grow, and points
    that it puts at an infinite distance are no neighbours.  Ties are broken by the smaller key.  Keys are unique whole
    numbers, and columns hold no nulls.  Fewer than ``k`` other points give fewer rows.
    """
    width = len(columns)
    place = F.array(*[F.col(c).cast("double") + 0.0 for c in columns])
    rows = points.select(F.col(key).cast("long").alias("id"), place.alias("place"))
    # Of points at one place only the first k + 1 can be among anybody's k nearest.
    first = F.row_number().over(Window.partitionBy("place").orderBy("id"))
    candidates = saved(rows.withColumn("nth", first).where(F.col("nth") <= k + 1), "neighbour-places")
    places = candidates.where("nth = 1")
    n = places.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = _matrix(places.where(F.pmod(F.xxhash64("place"), F.lit(1 << 20)) < share * (1 << 20)).select("place").toPandas()["place"], width)
    planes = _planes(sample, min(-(-n // cell_rows), MOST_CELLS))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=_cell_of(_matrix(batch["place"], width), planes))

    placed = saved(candidates.mapInPandas(settle, "id long, place array<double>, nth int, cell long"), "neighbour-cells")
    edges = [f(F.get("place", F.lit(i))).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
    boxes = placed.groupBy("cell").agg(*edges).toPandas()
    low, high = (boxes[[f"{name}{i}" for i in range(width)]].to_numpy(float) for name in ("low", "high"))
    cells = boxes["cell"].to_numpy()
    found = "query long, place array<double>, neighbours array<struct<distance: double, id: long>>"

    def look(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            for i, ids, apart in _search(_matrix(queries["place"], width), _matrix(members["place"], width), members["id"].to_numpy(), k + 1, measure):
                out.append((queries["id"].iat[i], queries["place"].iat[i], [{"distance": d, "id": j} for d, j in zip(apart, ids)]))
        return pd.DataFrame(out, columns=["query", "place", "neighbours"])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The other cells that may hold closer points than a query's own."""
        for batch in batches:
            near, at = [], _matrix(batch["place"], width)
            for i, (own, neighbours) in enumerate(zip(batch["own"], batch["neighbours"])):
                reach = neighbours[k]["distance"] if len(neighbours) > k else np.inf
                gap = np.maximum(np.maximum(low - at[i], at[i] - high), 0)
                least = measure(np.sqrt((gap ** 2).sum(axis=1)) * (1 - 1e-12))  # less what sums may lose in rounding
                near.append(cells[(least <= reach) & np.isfinite(least) & (cells != own)])
            times = [len(c) for c in near]
            yield pd.DataFrame({"id": np.repeat(batch["query"].to_numpy(), times), "place": batch["place"].repeat(times).to_numpy(),
                                "cell": np.concatenate([np.zeros(0, np.int64), *near])})

    queries = placed.where("nth = 1").select("id", "place", "cell")
    home = saved(queries.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(look, found), "neighbours-at-home")
    trips = saved(home.join(queries.select(F.col("id").alias("query"), F.col("cell").alias("own")), "query")
                  .mapInPandas(visit, "id long, place array<double>, cell long"), "neighbour-visits")
    parts = saved(trips.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("parts")), "neighbour-parts")
    guests = trips.join(parts, "cell").select("id", "place", "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    share = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    hosts = (placed.join(parts.select("cell", F.col("parts").alias("copies")), "cell")
             .select("id", "place", "cell", share.alias("part")))
    away = guests.groupBy("cell", "part").cogroup(hosts.groupBy("cell", "part")).applyInPandas(look, found)
    merged = (home.unionByName(away).groupBy("query", "place")
              .agg(F.slice(F.array_sort(F.flatten(F.collect_list("neighbours"))), 1, k + 1).alias("neighbours")))
    others = F.slice(F.filter("neighbours", lambda other: (other["id"] != F.col("id")) & (other["distance"] < float("inf"))), 1, k)
    return (rows.join(merged, "place").select("id", F.posexplode(others).alias("at", "other"))
            .select(F.col("id").alias(key), (F.col("at") + 1).cast("long").alias("rank"), F.col("other.id").alias("neighbour"),
                    F.col("other.distance").alias("distance")))
