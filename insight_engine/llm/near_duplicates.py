"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Every text becomes a set of five-word shingles.  Texts with equal sets form one class, and only one document of
   each class goes on, so that copies never meet each other.
2. Banded MinHash keys put similar classes into common buckets.  Each member of a bucket is first compared
   with the smallest one, which settles nearly all buckets.  Members of buckets that still hold several
   components are then paired by their rarest shingles, of which any two similar sets share one.  So a
   passage common to very many documents makes no pairs.
3. Candidates are compared by batches of their signatures.  After each batch a pair is dropped once the
   posterior probability that it reaches the threshold falls below ``MISS``.
4. Survivors are confirmed on their full shingle sets.  The links give connected components.

Buckets are joined, never gathered, and all intermediate tables are stored on shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insight_engine.llm.stored_tables import stored
from insight_engine.llm.text_hashing import mixed, shingles
from insight_engine.operators.components import components

PERCENT = 75
ROWS, BANDS = 7, 64
"""Two sets at the threshold share no band with probability 0.0001; at similarity 0.3 they share one with 0.014."""

BATCH, COMPARED = 32, 256
"""Signature values compared at a time, and in all.  One byte of each is kept."""

MISS = 1e-6
"""Highest posterior probability of a link at which a pair may be dropped."""

_FACTORS = np.random.default_rng(5).integers(1, 1 << 32, ROWS * BANDS, dtype=np.uint32) | np.uint32(1)
_SKETCH = "id long, n_shingles long, digest binary, bands array<long>, signature binary"


def _minima(found: np.ndarray) -> np.ndarray:
    """The lowest value of each hash function over the set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    products = np.empty((min(len(low), 256), len(_FACTORS)), np.uint32)
    for at in range(0, len(low), 256):
        some = low[at:at + 256, None]
        np.minimum(out, np.multiply(some, _FACTORS, out=products[:len(some)]).min(axis=0), out=out)
    return out


def _sketch(text: str | None) -> tuple[int, bytes, np.ndarray, bytes]:
    """Set size, a 128-bit digest of the set, band keys and signature bytes."""
    found = np.unique(shingles(text))
    if not len(found):
        return 0, b"", np.zeros(0, np.int64), b""
    low = _minima(found)
    bands = low.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return (len(found), blake2b(found.tobytes(), digest_size=16).digest(), keys.view(np.int64),
            (mixed(low[:COMPARED].astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes())


@lru_cache(maxsize=4)
def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> np.ndarray:
    """For each batch, the fewest equal signature bytes at which a pair goes on.

    The similarity has a uniform prior.  Two bytes are equal with its probability, or by chance.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    equal = grid + (1 - grid) / 256
    least = []
    for n in range(BATCH, COMPARED + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(equal) + (n - m) * np.log1p(-equal)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        least.append(int(np.argmax(weight[:, grid >= percent / 100].sum(axis=1) / weight.sum(axis=1) >= miss)))
    return np.array(least)


def _likely(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether each pair of signatures survives all batches."""
    alive = np.arange(len(a))
    x = np.frombuffer(b"".join(a), np.uint8).reshape(-1, COMPARED)
    y = np.frombuffer(b"".join(b), np.uint8).reshape(-1, COMPARED)
    matches = np.zeros(len(a), int)
    for batch, least in enumerate(fewest_matches()):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return pd.Series(out)


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the shingle sets of each pair of texts are similar enough."""
    out, last, left = [], None, np.zeros(0, np.uint64)
    for x, y in zip(a, b):
        if x is not last:
            last, left = x, np.unique(shingles(x))
        right = np.unique(shingles(y))
        shared = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
    return pd.Series(out, dtype=bool)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are links: likely by their signatures, then certain by their texts."""
    likely, linked = F.pandas_udf(_likely, "boolean"), F.pandas_udf(_linked, "boolean")

    def of(table: DataFrame, end: str, column: str) -> DataFrame:
        return table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))

    compared = (pairs.join(of(sketches, "b", "signature"), "b").join(of(sketches, "a", "signature"), "a")
                .where(likely("signature_a", "signature_b")).select("a", "b"))
    survivors = stored(compared, "survivors")
    paired = stored(survivors.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    few = texts.join(paired, "id", "left_semi")
    return stored(survivors.join(of(few, "b", "text"), "b").join(of(few, "a", "text"), "a")
                  .where(linked("text_a", "text_b")).select("a", "b"), "confirmed")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` (set size), ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or more; A-Z are
    lower-cased, and a text of fewer words is one shingle.  ``component_id`` is the smallest key reachable over
    links, and the document with that key is kept.  Texts without words are linked with nothing.  Rows that
    repeat a key are judged as their texts are; if one of them is kept, so are those with the same set.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = [(i, *_sketch(t)) for i, t in zip(part["id"], part["text"])]
                yield pd.DataFrame(found, columns=["id", "n_shingles", "digest", "bands", "signature"])

    sketches = stored(rows.mapInPandas(sketch, _SKETCH), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("class")), "classes")
    unique = stored(sketches.join(classes, (sketches["digest"] == classes["digest"]) & (sketches["id"] == classes["class"]),
                                  "left_semi").dropDuplicates(["id"]), "unique-sketches")
    links = _links(unique, rows)
    merged = components(links).withColumnRenamed("id", "class")
    groups = stored(classes.join(merged, "class", "left")
                    .select("digest", F.coalesce("component", "class").alias("component_id")), "groups")
    component = F.coalesce("component_id", "id")
    return (sketches.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def _links(unique: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all similar classes with a common bucket."""
    keys = unique.select("id", F.explode("bands").alias("bucket"))
    shared = stored(keys.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "shared-buckets")
    members = stored(keys.join(shared, "bucket"), "bucket-members")
    to_first = _confirmed(members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(),
                          unique, texts)
    placed = stored(members.select("bucket", "id").join(components(to_first), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "placed-members")
    undecided = placed.join(_of_several_components(placed, "bucket"), "bucket").select("id", "component").distinct()
    across = _pairs_by_rare_shingles(texts.join(stored(undecided, "undecided"), "id"))
    return to_first.unionByName(_confirmed(across, unique, texts))


def _of_several_components(rows: DataFrame, group: str) -> DataFrame:
    """The groups whose rows belong to more than one component."""
    return (rows.groupBy(group).agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high").select(group))


def _pairs_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Pairs of texts (``id``, ``text``, ``component``) from different components that may be similar.

    In any common order of all shingles, two sets at the threshold share one of their first quarter, and at the first
    that they share, enough of both sets is still to come.  Here the order is by the number of texts that hold
    a shingle, rarest first, so that passages common to many texts come last and make no pairs.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at:at + 100]
                found = [np.unique(shingles(text)) for text in part["text"]]
                sizes = [len(f) for f in found]
                yield pd.DataFrame({"shingle": np.concatenate(found).view(np.int64), "id": part["id"].repeat(sizes).to_numpy(),
                                    "component": part["component"].repeat(sizes).to_numpy(), "size": np.repeat(sizes, sizes)})

    held = stored(texts.select("id", "component", "text")
                  .mapInPandas(spread, "shingle long, id long, component long, size long"), "undecided-shingles")
    held_by = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("texts", F.lit(1)), "shingle")) - 1
    rows = stored(held.join(held_by, "shingle", "left").withColumn("place", place)
                  .where(f"place <= size - ceil({PERCENT} * size / 100) AND texts > 1")
                  .select("shingle", "id", "component", "size", (F.col("size") - F.col("place")).alias("left")), "rare-shingles")
    rows = stored(rows.join(_of_several_components(rows, "shingle"), "shingle"), "shared-rare-shingles")

    def side(name: str) -> DataFrame:
        return rows.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "component", "size", "left")])

    fits = ((F.col("component_a") < F.col("component_b"))
            & ((100 + PERCENT) * F.least("left_a", "left_b") >= PERCENT * (F.col("size_a") + F.col("size_b"))))
    return side("a").join(side("b"), "shingle").where(fits).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
