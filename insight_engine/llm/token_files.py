"""Token ids as flat binary files.

A corpus is a set of file triples, one for each sorted partition:

- ``.ids``  token ids, little-endian unsigned integers of 16 bits (32 where the vocabulary needs them)
- ``.off``  little-endian 64-bit offsets, in ids, of each document in its file, and the end
- ``.key``  little-endian 64-bit document ids

The manifest, a small table with one row for each triple, says where each file starts in the whole
corpus.  A reader maps the files into memory and finds any document without reading the rest.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.shared_files import create, new_name, open_ranges, read_range
from insight_engine.llm.stored_tables import part_bases, stored
from insight_engine.session import fresh_dir

MANIFEST = "part long, file string, width int, docs long, tokens long"

_PIECE_GAP = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n)")
_LATIN = frozenset(c for c in map(chr, range(0x180)) if c.isalpha())
_KNOWN_PIECES = 800_000
"""Pieces that an encoder remembers before it forgets those that did not recur since the last time."""

_OPENINGS = "\u0120", "\u010a"
"""How byte-level vocabularies write a leading space and a leading line end."""


def _cut(text: str) -> list[str]:
    """The text cut at each single space between two other characters, and before line ends that follow one.

    A piece that opens with a line end stands as it is, any other after the first had a space before it.
    Where white space is plain, the quick way does.
    """
    if " ".join(text.split()) == text.replace("\n", " "):
        return text.replace("\n", " \n").split(" ")
    return _PIECE_GAP.split(text)


def _word(piece: str) -> str:
    """The piece without the marks that close it, if they follow a letter; else all of it."""
    word = piece.rstrip(string.punctuation)
    return word if word[-1:] in _LATIN else piece


class Encoder:
    """Ids of whole texts, as the tokenizer gives them.

    A byte-level tokenizer never joins a character with a single space or a line end after it, so a text may be cut
    before these.  Nor does it join a letter with a punctuation mark after it.  Most words recur, so their ids are
    remembered, without the marks that close them.  When the memory is full, words that have not recurred for long are
    forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.by_piece = (isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                         and self.tokenizer.normalizer is None)
        ids = self.tokenizer.get_vocab()
        self.width = 2 if max(ids.values()) < 1 << 16 else 4
        self.opens_piece = np.zeros(max(ids.values()) + 1, bool)
        self.opens_piece[[i for token, i in ids.items() if token.startswith(_OPENINGS)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, f"<u{self.width}")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Pieces are encoded many at a time, and told apart by the space or line end that opens each."""
        found, plain, other = {}, [], []
        for piece in pieces:
            (other if " " in piece or "\n" in piece[1:] else plain).append(piece)
        for at in range(0, len(plain), 500):
            some = plain[at:at + 500]
            ids = self._encode([f" {' '.join(some)}".replace(" \n", "\n")])[0]
            starts = np.flatnonzero(self.opens_piece[ids]) * self.width
            data = ids.tobytes()
            if len(starts) == len(some):
                found.update(zip(some, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))
            else:
                other += some
        opened = [p if p.startswith("\n") else f" {p}" for p in other]
        found.update(zip(other, (x.tobytes() for x in self._encode(opened))))
        return found

    def _look_up(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece, from memory where its word is known."""
        found = dict(zip(pieces, map(self.known.get, pieces)))
        words = {p: _word(p) for p, ids in found.items() if ids is None}
        heads = {word: self.known.get(word) or self.older.get(word) for word in words.values()}
        heads.update(self._encode_pieces([word for word, ids in heads.items() if ids is None]))
        closing = {p: p[len(word):] for p, word in words.items() if p is not word}
        marks = list(set(closing.values()))
        tails = dict(zip(marks, (x.tobytes() for x in self._encode(marks))))
        found.update(heads)
        found.update((p, heads[words[p]] + tails[mark]) for p, mark in closing.items())
        self.known.update(heads)
        if len(self.known) >= _KNOWN_PIECES:
            self.known, self.older = {}, self.known
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return [x.tobytes() for x in self._encode(texts)]
        pieces = [_cut(t) for t in texts]
        firsts = self._encode([p.pop(0) for p in pieces])
        ids = self._look_up(set().union(*pieces))
        return [first.tobytes() + b"".join(map(ids.__getitem__, rest)) for first, rest in zip(firsts, pieces)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, which serves many tasks."""
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                      folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, write the files in ascending ``key`` order; return the manifest.

    The manifest has ``file`` (without suffix), ``width`` (bytes per id), ``docs``, ``tokens`` and ``start``, the number of
    ids in all earlier files.  ``tokenizer`` is a tokenizer file that every executor can read.  A null text is
    empty.  Rows with a null key are refused by the format and raise an error.  Repeated keys keep a document each.
    """
    folder = folder or fresh_dir(docs.sparkSession, "token-files")
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key")
               .select(F.spark_partition_id().cast("long").alias("part"), "key", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, name, part = encoder(tokenizer), new_name(folder, ""), None
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        keys, lengths = [], []
        with create(f"{name}.ids") as ids:
            for batch in batches:
                part = batch["part"].iloc[0]
                keys.extend(batch["key"])
                for at in range(0, len(batch), 64):
                    for data in encode(batch["text"].iloc[at:at + 64].tolist()):
                        ids.write(data + end)
                        lengths.append(len(data) // encode.width + 1)
        with create(f"{name}.off") as out:
            out.write(np.concatenate([[0], np.cumsum(lengths)]).astype("<i8").tobytes())
        with create(f"{name}.key") as out:
            out.write(np.array(keys, "<i8").tobytes())
        if keys:
            yield pd.DataFrame({"part": [part], "file": [name], "width": [encode.width], "docs": [len(keys)],
                                "tokens": [sum(lengths)]})

    written = stored(ordered.mapInPandas(write, MANIFEST), "token-manifest")
    starts = part_bases(written, tokens=F.sum("tokens")).select("part", F.col("tokens_before").alias("start"))
    return written.join(F.broadcast(starts), "part").drop("part")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the corpus: ``key``, ``start`` (ids before it in the whole corpus), ``n_tokens``, ``ids`` (binary,
    little-endian, 32 bits each)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for entry in (row for batch in batches for row in batch.itertuples(index=False)):
            with open_ranges(f"{entry.file}.off") as file:
                offsets = np.frombuffer(read_range(file, 0, 8 * (entry.docs + 1)), "<i8").copy()
            with open_ranges(f"{entry.file}.key") as file:
                keys = np.frombuffer(read_range(file, 0, 8 * entry.docs), "<i8").copy()
            with open_ranges(f"{entry.file}.ids") as file:
                for at in range(0, entry.docs, 256):
                    ends = offsets[at:at + 257]
                    ids = [np.frombuffer(read_range(file, int(a) * entry.width, int(b - a) * entry.width),
                                         f"<u{entry.width}").astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]
                    yield pd.DataFrame({"key": keys[at:at + 256], "start": entry.start + ends[:-1],
                                        "n_tokens": np.diff(ends), "ids": ids})

    return (manifest.repartition(manifest.count() or 1, "file")
            .mapInPandas(read, "key long, start long, n_tokens long, ids binary"))
