"""Log-probabilities of whole texts, from a byte model and from word counts of a training corpus.

All training documents are counted, and all of them teach the mixing weights: each task adds up its own tables, and Spark sums them.  Only tables of a fixed size
reach the driver and travel with the scoring tasks, whatever the size of the corpus: the counts of the byte
model (see ``context_mixing``), and the most frequent word of each slot in a word table.  Words that are not in that
table are looked up in the full word counts by a join.

Texts are scored as their words, with A-Z in lower case, separated by single spaces and closed by an end sign.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.llm.context_mixing import REACH, SLOTS, ByteCode, Learner, Mixer, byte_code, decisions, grams
from insight_engine.llm.stored_tables import stored
from insight_engine.llm.text_hashing import span_hashes, word_spans

LESSON = 4_000_000
"""Bytes of the corpus that a task should at least learn mixing weights from: smaller corpora are dealt to fewer tasks."""

PIECE = 1 << 21
"""Bytes that a task looks at together."""

HELD, KINDS = 2 << 20, 1 << 16
"""Bytes with their contexts that a task keeps before it adds them to its tables, and how many it adds at a time."""

ROWS = 1000
"""Texts that a task takes from a batch at a time."""

BLOCK = 1 << 10
"""Slots whose counts make one row when tasks hand on their tables."""

_MOST = 60_000
WORD_BITS = 20


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch.iloc[start:start + ROWS] for batch in batches for start in range(0, len(batch), ROWS))


def _as_bytes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each opened by ``REACH`` end signs and closed by one; where each begins and ends."""
    bodies = [b" ".join((t or "").encode("utf-8", "replace").lower().split()) for t in texts]
    ends = np.cumsum([len(b) + REACH + 1 for b in bodies])
    data = b"".join(b"\n" * REACH + b + b"\n" for b in bodies)
    return np.frombuffer(data, np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64) + REACH, ends


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and their counts."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def _byte_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _parts(batches):
        codes, *_ = _as_bytes(batch["text"])
        yield pd.DataFrame({"byte": range(256), "n": np.bincount(codes, minlength=256)})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte with its context, and how often it occurs among the texts that a task looks at together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in _parts(batches):
        codes, begins, ends = _as_bytes(batch["text"])
        counted = np.zeros(len(codes) + 1, np.int8)
        counted[begins] += 1
        counted[ends] -= 1
        counted = np.cumsum(counted[:-1], dtype=np.int8).astype(bool)
        for start in range(REACH, len(codes), PIECE):
            end = min(start + PIECE, len(codes))
            held.append(_distinct(grams(codes, start, end)[counted[start:end]]))
            if sum(len(kinds) for kinds, _ in held) >= HELD:
                yield _merged(held)
                held = []
    if held:
        yield _merged(held)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    kinds, n = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(kinds)
    kinds, repeats = _distinct(kinds)
    return kinds, np.add.reduceat(n[order], np.cumsum(repeats) - repeats) if len(kinds) else n


def _tables_of(batches: Iterator[pd.DataFrame], code: ByteCode) -> Iterator[pd.DataFrame]:
    """The counts of one task by block of slots."""
    seen = np.zeros((2, SLOTS), np.uint32)
    for kinds, n in _counted(batches):
        for first in range(0, len(kinds), KINDS):
            some = n[first:first + KINDS].astype(np.uint32)
            for has, slots, bits in decisions(kinds[first:first + KINDS], code):
                for at in slots:
                    np.add.at(seen.reshape(-1), bits * SLOTS + at, some[has])
    blocks = seen.reshape(2, -1, BLOCK).transpose(1, 0, 2)
    used = np.flatnonzero(blocks.any(axis=(1, 2)))
    for start in range(0, len(used), 512):
        some = used[start:start + 512]
        yield pd.DataFrame({"block": some, "counts": [_planes(blocks[i]) for i in some]})


def _planes(block: np.ndarray) -> bytes:
    """Counts with their lowest bytes first, then the next, and so on: mostly zeros, which Spark compresses."""
    return np.ascontiguousarray(np.ascontiguousarray(block, "<u4").reshape(-1).view(np.uint8).reshape(-1, 4).T).tobytes()


def _add_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the blocks.  Large counts are scaled down in pairs, so that two bytes hold each."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"], batch["counts"]):
            planes = np.frombuffer(counts, np.uint8).reshape(4, -1).T
            total.setdefault(block, np.zeros(2 * BLOCK))
            total[block] += np.ascontiguousarray(planes).view("<u4").reshape(-1)
    for block, counts in total.items():
        pair = counts.reshape(2, BLOCK)
        scaled = pair / np.maximum(pair.max(axis=0) / _MOST, 1)
        yield pd.DataFrame({"block": [block], "counts": [scaled.astype("<f2").tobytes()]})


def _lessons_of(batches: Iterator[pd.DataFrame], code: ByteCode, seen: np.ndarray) -> Iterator[pd.DataFrame]:
    """What one task learned from all its texts."""
    learner = Learner(Mixer(code, seen))
    for kinds, n in _counted(batches):
        learner.learn(kinds, n)
    lessons = learner.lessons()
    yield pd.DataFrame({"block": list(lessons), "sums": [lesson.tobytes() for lesson in lessons.values()]})


def _add_lessons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"], batch["sums"]):
            total[block] = total.get(block, 0) + np.frombuffer(sums)
    yield pd.DataFrame({"block": list(total), "sums": [sums.tobytes() for sums in total.values()]})


@dataclass
class LanguageModel:
    mixer: Mixer
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def fit_language_model(docs: DataFrame, text: str) -> LanguageModel:
    """The byte model of all texts in ``docs``.  Without any text, every byte value is equally likely.

    Tasks learn mixing weights side by side, each from all its texts, and the model takes their mean.
    """
    rows = docs.select(F.col(text).alias("text"))
    counts = np.zeros(256)
    for byte, n in rows.mapInPandas(_byte_counts, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect():
        counts[byte] = n
    code = byte_code(counts)
    tables = (rows.mapInPandas(lambda batches: _tables_of(batches, code), "block int, counts binary")
              .repartition("block").mapInPandas(_add_tables, "block int, counts binary").toArrow())
    blocks = np.zeros((2, SLOTS // BLOCK, BLOCK), np.float16)
    for block, pair in zip(tables["block"].to_pylist(), tables["counts"]):
        blocks[:, block] = np.frombuffer(pair.as_buffer(), "<f2").reshape(2, BLOCK)
    seen = blocks.reshape(2, SLOTS)
    lessons = (rows.coalesce(max(int(counts.sum()) // LESSON, 1))
               .mapInPandas(lambda batches: _lessons_of(batches, code, seen), "block int, sums binary")
               .repartition("block").mapInPandas(_add_lessons, "block int, sums binary").toArrow())
    mixer = Mixer(code, seen)
    mixer.take({block: np.frombuffer(sums.as_buffer()) for block, sums in zip(lessons["block"].to_pylist(), lessons["sums"])})
    return LanguageModel(mixer)


class _Memory:
    """Bits of bytes after contexts met lately, by worker.  It saves time and changes no result."""

    def __init__(self, bits: int = 22):
        self.shift = np.uint64(64 - bits)
        self.grams, self.bits = np.full(1 << bits, 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(1 << bits, np.float32)

    def cost(self, mixer: Mixer, found: np.ndarray) -> np.ndarray:
        at = (found * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
        out, new = self.bits.take(at), self.grams.take(at) != found
        if new.any():
            kinds, _ = _distinct(found[new])
            bits = np.concatenate([mixer.cost(kinds[i:i + 8192]) for i in range(0, len(kinds), 8192)])
            slots = (kinds * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)
            self.grams[slots], self.bits[slots] = kinds, bits
            out[new] = self.bits[at[new]]
            crowded = np.flatnonzero(new)[self.grams[at[new]] != found[new]]
            out[crowded] = bits[np.searchsorted(kinds, found[crowded])]
        return out


@lru_cache(maxsize=1)
def _memory(model: str) -> _Memory:
    return _Memory()


def text_bits(model: LanguageModel, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Bits of information in each text with its end sign, and its length in bytes."""
    codes, begins, ends = _as_bytes(texts)
    bits, memory = np.zeros(len(texts)), _memory(model.name)
    for start in range(REACH, len(codes), PIECE):
        end = min(start + PIECE, len(codes))
        running = np.concatenate(([0.0], np.cumsum(memory.cost(model.mixer, grams(codes, start, end)))))
        bits += running[np.clip(ends, start, end) - start] - running[np.clip(begins, start, end) - start]
    return bits, ends - begins


@dataclass
class WordCounts:
    table: DataFrame
    """``word`` (a 64-bit hash) and ``n`` for every word of the corpus."""
    texts: int
    """Texts, and so end signs."""
    tokens: int
    distinct: int


def count_words(docs: DataFrame, text: str) -> WordCounts:
    """How often each word occurs in ``docs``.  Every text also ends with one end sign, null and empty ones too."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            words, n = _distinct(np.concatenate([span_hashes(*word_spans(t)) for t in batch["text"]]))
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    table = stored(docs.select(F.col(text).alias("text")).mapInPandas(count, "word long, n long").groupBy("word")
                   .agg(F.sum("n").alias("n")), "word-counts")
    texts, (words, distinct) = docs.count(), table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return WordCounts(table, texts, words + texts, distinct + (texts > 0))


def _frequent(words: WordCounts) -> tuple[np.ndarray, np.ndarray]:
    """A table of 2 ** ``WORD_BITS`` slots with the most frequent word of each and the logarithm of its count plus 1."""
    slot = F.shiftrightunsigned("word", 64 - WORD_BITS)
    top = words.table.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "word")).alias("top")).select("slot", "top.*").toArrow()
    known, logs = np.zeros(1 << WORD_BITS, np.int64), np.zeros(1 << WORD_BITS)
    at = top["slot"].to_numpy()
    known[at], logs[at] = top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 1.0)
    return known, logs


def score_texts(docs: DataFrame, text: str, model: LanguageModel, words: WordCounts, **keep: Column) -> DataFrame:
    """The columns ``keep`` with the scores of each whole text.

    - ``n_tokens``        words and the end sign; ``n_known`` of them occur in the word counts
    - ``train_tokens``    tokens in the word counts
    - ``base_score``      log10 probability by word counts with one added to each
    - ``score``           log10 probability by the byte model
    - ``bits_per_byte``   the same in bits, for each byte of the normalised text

    A null text counts as empty: it has the end sign only.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("text"))
    known, logs = _frequent(words)
    end_log = np.log10(words.texts + 1.0)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in _parts(batches):
            out = []
            for body in batch["text"]:
                found = span_hashes(*word_spans(body))
                at = (found >> np.uint64(64 - WORD_BITS)).astype(np.int64)
                hit = (known[at] == found.view(np.int64)) & (logs[at] > 0)
                out.append((len(found) + 1, int(hit.sum()), logs[at[hit]].sum(), found[~hit].view(np.int64)))
            bits, size = text_bits(model, batch["text"])
            scores = pd.DataFrame(out, columns=["n_tokens", "n_frequent", "frequent_logs", "others"], index=batch.index)
            scores = scores.assign(bits=bits, n_bytes=size, row=np.arange(row, row + len(batch)))
            yield pd.concat([batch.drop(columns="text"), scores], axis=1)
            row += len(batch)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    scored = stored(rows.mapInPandas(score, kept + "n_tokens long, n_frequent long, frequent_logs double, others array<long>, "
                                                   "bits double, n_bytes long, row long"), "text-scores")
    rare = (scored.select("row", F.explode("others").alias("word")).join(words.table, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    all_logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(end_log))
    return scored.join(rare, "row", "left").select(
        *keep, "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(words.texts > 0)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * float(np.log10(words.tokens + words.distinct + 1))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))
