"""Finding short test items inside long documents.

A short item and a long document have almost no similarity as sets, so MinHash cannot
compare them directly.  Here items are partitioned by size, and for each size class documents are
cut into overlapping windows of a fixed multiple of that size.  A window that holds an
item is then similar enough for a shared MinHash value to be all but certain.  Candidates are
verified by exact containment of the item's shingles in the whole document.

Documents are never shuffled: the signatures of the items travel to them, in blocks of a bounded
number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.stored_tables import stored
from insight_engine.llm.text_hashing import shingles

HASHES = 72
"""With windows of at most four times an item's size and three quarters of the item present, a
window agrees with the item in each hash with probability 0.17 at least; 72 hashes miss one
in a million."""

BLOCK_ITEMS = 20_000
"""Most items whose signatures travel with the tasks at once."""

_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_PREFILTER_BITS = 22
_SHINGLES_AT_ONCE = 4096


def _size_class(n: int) -> int:
    return max(n, 1).bit_length() - 1


class ItemIndex:
    """MinHash values of test items by size class, with the shingles for exact checks."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.share = share
        self.ids, self.sets = [], []
        for item, text in items:
            found = np.unique(shingles(text))
            if len(found):
                self.ids.append(item)
                self.sets.append(found)
        keys, owners = [], []
        for at, found in enumerate(self.sets):
            low = _minima(found)
            keys.append(self._keys(low, _size_class(len(found))))
            owners.append(np.full(HASHES, at))
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], (np.concatenate(owners)[order] if owners else keys)
        self.classes = sorted({_size_class(len(s)) for s in self.sets})
        self.prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        self.prefilter[self.keys & np.uint64((1 << _PREFILTER_BITS) - 1)] = True

    @staticmethod
    def _keys(minima: np.ndarray, size_class: int) -> np.ndarray:
        """One number for each hash value, telling apart hash functions and size classes."""
        which = (np.arange(HASHES, dtype=np.uint64) + np.uint64(HASHES * size_class)) << np.uint64(32)
        return (minima.astype(np.uint64) | which) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(8)

    def search(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(item, its shingles, those found in the text) for each item contained in the text."""
        found = shingles(text)
        if not len(found) or not self.classes:
            return
        smallest = self.classes[0]
        blocks = _block_minima(found, 2 << smallest)
        candidates: set[int] = set()
        for size_class in range(smallest, self.classes[-1] + 1):
            if size_class > smallest:
                blocks = np.minimum(blocks[::2], np.concatenate([blocks[1::2], blocks[-1:]])[:len(blocks[::2])])
            if size_class in self.classes:
                windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
                keys = self._keys(windows, size_class).ravel()
                keys = np.unique(keys[self.prefilter[keys & np.uint64((1 << _PREFILTER_BITS) - 1)]])
                first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
                known = last > first
                for a, b in zip(first[known], last[known]):
                    candidates.update(self.owners[a:b].tolist())
        if candidates:
            found = np.sort(found)
        for at in sorted(candidates):
            places = np.minimum(np.searchsorted(found, self.sets[at]), len(found) - 1)
            shared = int((found[places] == self.sets[at]).sum())
            if shared >= self.share * len(self.sets[at]):
                yield self.ids[at], len(self.sets[at]), shared


def _minima(found: np.ndarray) -> np.ndarray:
    return _block_minima(found, max(len(found), 1))[0]


def _block_minima(found: np.ndarray, block: int) -> np.ndarray:
    """Lowest value of each hash in consecutive blocks of shingles."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    low = np.pad(low, (0, -len(low) % block), "edge").reshape(-1, block)
    at_once = max(_SHINGLES_AT_ONCE // block, 1)
    return np.concatenate([(low[at:at + at_once].T[:, :, None] * _FACTORS).min(axis=0)
                           for at in range(0, len(low), at_once)])


def find_contained(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", share: float = 0.75) -> DataFrame:
    """One row for each document and test item with at least ``share`` of the item's shingles in the document.

    Returns ``key``, ``item``, ``item_shingles``, ``shared_shingles`` and ``containment``.  Shingles are runs of five
    words, A-Z lower-cased; an item with fewer words is a single run, found only in an equally short text.  Null and
    empty items match nothing.  A document or an item that is repeated gives a row for each copy.  The documents are
    read once for every ``BLOCK_ITEMS`` items, of which one block at a time is in memory.
    """
    blocks = items.count() // BLOCK_ITEMS + 1
    block = F.pmod(F.xxhash64(item, item_text), F.lit(blocks))
    kind = {f.name: f.dataType.simpleString() for f in (docs.schema[key], items.schema[item])}
    schema = f"`{key}` {kind[key]}, `{item}` {kind[item]}, item_shingles long, shared_shingles long"

    def searched(number: int) -> DataFrame:
        rows = items.where(F.col(item_text).isNotNull() & (block == number)).select(item, item_text)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows.collect()], share))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(k, *hit) for k, body in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                         for hit in index.value.search(body)]
                yield pd.DataFrame(found, columns=[key, item, "item_shingles", "shared_shingles"])

        found = stored(docs.select(key, text).mapInPandas(search, schema), "contained-items")
        index.destroy()
        return found

    pairs = reduce(DataFrame.unionByName, [searched(n) for n in range(blocks)])
    return pairs.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
