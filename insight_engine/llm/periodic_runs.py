"""Periodic runs: stretches in which a text says the same words over and over.

A run with period q repeats every word q words later, so the words at any lag q agree over a long overlap.
The search seeds on that overlap.  For the lags from 1, 2, 4, 8 ... on, it indexes all word sequences as long as the
shortest overlap that a run with such a lag can have.  Each occurrence is paired with the next one of the same
sequence, which at the start of a run is exactly one period away, so no other pairs are needed.  A pair is
extended to both sides as far as the words agree.  A table of the furthest word covered at each lag keeps the
other pairs of the same run from being extended again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.text_hashing import running_hash, span_hashes

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first entries two arrays have in common, read in growing pieces."""
    done, piece, n = 0, 32, min(len(a), len(b))
    while done < n:
        differs = a[done:min(done + piece, n)] != b[done:min(done + piece, n)]
        if differs.any():
            return done + int(differs.argmax())
        done, piece = done + len(differs), piece * 2
    return n


def _seeds(running: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the sequences of ``width`` words that start at ``at``: the places that recur, and each with the next of its kind."""
    at = at[at + width < len(running)]
    hashes = span_hashes(running, at, at + width)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    recurs = np.zeros(len(at), bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    first, second = at[order[:-1][same]], at[order[1:][same]]
    by_place = np.argsort(first)
    return at[recurs], first[by_place], second[by_place]


def periodic_runs(words: list[bytes], least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch with the given smallest period that no neighbouring word extends.  It has at least
    ``least_words`` words and ``least_repeats`` (3 or more) periods.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three periods are not searched for")
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    running, at, lag, runs = running_hash(ids), np.arange(len(ids)), 1, []
    while len(at) and max(least_words, least_repeats * lag) <= len(ids):
        overlap = max((least_repeats - 1) * lag, least_words - 2 * lag + 1)
        at, first, second = _seeds(running, at, overlap)
        fits = (second - first >= lag) & (second - first < 2 * lag)
        covered: dict[int, int] = {}
        for i, period in zip(first[fits].tolist(), (second - first)[fits].tolist()):
            if i < covered.get(period, 0):
                continue
            end = i + period + _agreement(ids[i:], ids[i + period:])
            start = i - _agreement(ids[:i][::-1], ids[:i + period][::-1])
            covered[period] = end - period
            if end - start >= max(least_words, least_repeats * period):
                runs.append((start, end - start, period))
        lag *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, int)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def find_periodic_runs(docs: DataFrame, text: str, least_words: int = 6, least_repeats: int = 4, **keep: Column) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``runs`` and ``collapsed`` for each whole text.

    ``runs`` holds start, length and period in words, numbered from 0; ``collapsed`` is the text with one period left
    of each run and single spaces between words.  Words are separated by ASCII white space and compared exactly.  A null
    or blank text has no words, no runs and an empty ``collapsed``.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, found, collapsed = [], [], []
            for body in batch["text"]:
                words = (body or "").encode("utf-8", "replace").split()
                runs = periodic_runs(words, least_words, least_repeats)
                n_words.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(collapse(words, runs)).decode())
            yield batch.drop(columns="text").assign(n_words=np.array(n_words, np.int64), runs=found, collapsed=collapsed)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInPandas(search, kept + FOUND)
