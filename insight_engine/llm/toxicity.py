"""Toxicity scores from logistic regression over hashed words, word pairs and skip-grams.

The model learns online with FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps weights without steady evidence at exactly zero.  What remains are a few thousand
numbers at most, which travel with the tasks that score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.samples import even_sample
from insight_engine.llm.text_hashing import mixed, span_hashes, word_spans

BITS = 20
SAMPLE_ROWS = 6000
"""Bound on the labelled documents used for fitting, half of them of each class where there are enough."""

STEM_BYTES = 7
"""Beginning of a word that stands for its inflected forms and compounds."""

_PUNCTUATION = str.maketrans({chr(c): " " for c in range(33, 127) if not chr(c).isalnum()})


def grams(text: str | None) -> np.ndarray:
    """Hash buckets of the words, their stems, pairs of neighbours, and pairs with one word between them."""
    running, starts, ends = word_spans((text or "").translate(_PUNCTUATION))
    words = span_hashes(running, starts, ends)
    stems = mixed(span_hashes(running, starts, np.minimum(starts + STEM_BYTES, ends)) * np.uint64(7))
    near = mixed(words[:-1] * np.uint64(3) + words[1:])
    skip = mixed(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, stems, near, skip]) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    """Non-zero weights by hash bucket."""
    bias: float

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BITS, np.float32)
        dense[list(self.weights)] = list(self.weights.values())
        return dense


def fit_ftrl(rows: list[np.ndarray], toxic: np.ndarray, rate: float = 1.0, smooth: float = 1.0, l1: float = 12.0,
             l2: float = 0.1, passes: int = 3) -> ToxicityModel:
    """FTRL-proximal over documents given as sets of buckets.  The bias has no L1 penalty.

    Both classes weigh the same in all, however few documents one of them has.
    """
    share = np.array([0.5 / max((toxic == c).mean(), 1 / max(len(toxic), 1)) for c in (0, 1)]) if len(toxic) else np.ones(2)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS
    order = np.random.default_rng(7)

    def weight(at: np.ndarray) -> np.ndarray:
        keep = np.abs(z[at]) > np.where(at == bias, 0, l1)
        shrunk = z[at] - np.sign(z[at]) * np.where(at == bias, 0, l1)
        return np.where(keep, -shrunk / ((smooth + np.sqrt(n[at])) / rate + l2), 0.0)

    for i in (i for _ in range(passes) for i in order.permutation(len(rows))):
        at = np.append(rows[i], bias)
        w = weight(at)
        error = share[int(toxic[i])] * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic[i])
        z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rate * w
        n[at] += error * error
    w = weight(np.arange(bias + 1))
    return ToxicityModel({int(i): float(w[i]) for i in np.flatnonzero(w[:-1])}, float(w[-1]))


def fit_toxicity(docs: DataFrame, text: str, toxic: str, key: str, sample_rows: int = SAMPLE_ROWS,
                 labels: DataFrame | None = None) -> ToxicityModel:
    """Fit on about ``sample_rows`` rows whose ``toxic`` is 0 or 1, half of each where there are enough, chosen by a hash of ``key``.

    The column ``toxic`` is in ``docs``, or in ``labels`` by ``key``.  Then only keys are joined to choose the rows, and texts
    stay where they are.
    """
    usable = (docs if labels is None else labels).where(F.col(toxic).isin(0, 1))
    if labels is None:
        chosen = even_sample(usable, F.col(toxic), key, sample_rows // 2)
    else:
        counted = docs.select(key).join(usable.select(key, toxic), key)
        chosen = docs.join(F.broadcast(even_sample(usable.select(key, toxic), F.col(toxic), key, sample_rows // 2, counted)), key)
    rows = chosen.select(F.col(key).cast("string").alias("key"), F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "toxic": batch["toxic"],
                                "grams": [np.unique(grams(t)).tobytes() for t in batch["text"]]})

    sample = rows.mapInPandas(describe, "key string, toxic int, grams binary").toPandas().sort_values(["key", "toxic"])
    return fit_ftrl([np.frombuffer(g, np.int32) for g in sample["grams"]], sample["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str, **keep: Column) -> DataFrame:
    """The columns ``keep`` with ``score``: the probability that each whole text is toxic.

    A null or empty text gets the score of a text without evidence.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = model.table()
        for batch in batches:
            sums = []
            for body in batch["text"]:
                found = grams(body)
                sums.append(table[np.unique(found[table[found] != 0])].sum(dtype=float) + model.bias)
            yield batch.drop(columns="text").assign(score=1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35))))

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInPandas(score, f"{kept}score double")
