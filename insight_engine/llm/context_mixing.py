"""Probabilities of bytes by logistic mixing of bit predictors.

A byte is predicted bit by bit, in a code that is short for frequent bytes.  One predictor for each context length looks
up how often the corpus had a one or a zero at this bit after the same bytes.  Contexts are hashed into tables of a fixed size.  The predictions are
added up as log-odds.  Their weights depend on how far back the context was seen before (the gate), and are
learned online.  A last table refines the mixed probability, by gate and last byte, towards what really followed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from insight_engine.llm.text_hashing import mixed

REACH = 6
"""Bytes in the longest context."""

CONTEXTS = REACH + 1
SLOT_BITS = 20
SLOTS = CONTEXTS << SLOT_BITS
"""Table entries of all predictors."""

PRIOR = 0.05
"""Added to both counts of a slot."""

GATES = 3 * CONTEXTS
LIMIT, STEPS = 12.0, 24
"""Log-odds stay between -12 and 12; the refining table has two cells for each unit."""

ROWS = 16
"""Last bytes whose part of the refining table makes one block when learners hand on what they counted."""

STEP, MOST_STEPS, NEAR = 1 << 12, 128, 16
"""Grams in one learning step, or more where that would make too many steps; neighbours that a step takes together."""


def grams(codes: np.ndarray, start: int, end: int) -> np.ndarray:
    """The bytes from ``start`` to ``end``, each with the ``REACH`` bytes before it in one number.

    The byte itself is lowest, and the one just before it highest.  So sorted grams with long common contexts are neighbours.
    """
    out = np.zeros(end - start, np.uint64)
    for back in range(CONTEXTS):
        out |= codes[start - back:end - back].astype(np.uint64) << np.uint64(8 * (-back % CONTEXTS))
    return out


@dataclass
class ByteCode:
    """For each byte: the number of its bits, the node of the code's tree at each, and the bits."""

    length: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def byte_code(counts: np.ndarray) -> ByteCode:
    """The Huffman code for bytes with these counts.  Bytes that never occurred have a code too."""
    heap = [(float(n) + 1, byte, (byte,)) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    for node in range(1, 256):
        (n, _, zero), (m, _, one) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, members in enumerate((zero, one)):
            for byte in members:
                paths[byte].insert(0, (node, bit))
        heapq.heappush(heap, (n + m, 255 + node, zero + one))
    length = np.array([len(path) for path in paths])
    nodes, bits = np.zeros((2, 256, length.max()), np.int64)
    for byte, path in enumerate(paths):
        nodes[byte, :len(path)], bits[byte, :len(path)] = zip(*path)
    return ByteCode(length, nodes, bits)


def decisions(found: np.ndarray, code: ByteCode) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each place in the code: which grams have a bit there, their table slots by context length, and the bits.

    The nodes of a context lie within 256 slots of each other, so that they are near in memory too.
    """
    byte, before = (found & np.uint64(255)).astype(np.int64), found >> np.uint64(8)
    bases = [(mixed((before >> np.uint64(8 * (REACH - size))) * np.uint64(8) + np.uint64(size)) >> np.uint64(64 - SLOT_BITS))
             .astype(np.int64) + (size << SLOT_BITS) for size in range(CONTEXTS)]
    at = np.arange(len(found))
    for step in range(code.nodes.shape[1]):
        has = code.length[byte] > step
        if not has.all():
            at, byte, bases = at[has], byte[has], [base[has] for base in bases]
        if not len(at):
            return
        node = code.nodes[byte, step]
        yield at, [base ^ node for base in bases], code.bits[byte, step]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Counts of zeros and ones by slot (``seen``), gated weights, and the refining table."""

    def __init__(self, code: ByteCode, seen: np.ndarray):
        self.code, self.seen = code, seen
        self.weights = np.full((CONTEXTS, GATES), 0.3, np.float32)
        self.refined = np.tile(np.linspace(-LIMIT, LIMIT, 2 * STEPS + 1, dtype=np.float32), (GATES * 256, 1))

    @staticmethod
    def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR)))

    @staticmethod
    def _level(total: np.ndarray) -> np.ndarray:
        """How well a context is known: 0 for one that was seen less than twice, up to 3."""
        return (total >= 2).astype(np.uint8) + (total >= 8) + (total >= 64)

    @cached_property
    def _fixed(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds and level of every slot."""
        odds, level = np.empty(SLOTS, np.float32), np.empty(SLOTS, np.uint8)
        for start in range(0, SLOTS, 1 << SLOT_BITS):
            part = slice(start, start + (1 << SLOT_BITS))
            zeros, ones = self.seen[:, part].astype(np.float32)
            odds[part], level[part] = self._log_odds(zeros, ones), self._level(zeros + ones)
        return odds, level

    @staticmethod
    def _gate(levels: Iterable[np.ndarray]) -> np.ndarray:
        """The gate for levels by context length."""
        known = longest = np.uint8(0)
        for level in levels:
            known = known + (level > 0)
            longest = np.where(level > 0, level, longest)
        return np.maximum(known.astype(np.int64) - 1, 0) * 3 + np.maximum(longest, 1) - 1

    def _inputs(self, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Log-odds by context length, and the gate."""
        odds, level = self._fixed
        return [odds.take(at) for at in slots], self._gate(level.take(at) for at in slots)

    def _mix(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(weights.take(gate) * x for weights, x in zip(self.weights, inputs)), -LIMIT, LIMIT)

    @staticmethod
    def _cell(x: np.ndarray, gate: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of the refining table below each mixed prediction, and how far that lies towards the next."""
        place = (np.clip(x, -LIMIT, LIMIT - 1e-3) + LIMIT) * (STEPS / LIMIT)
        cell = place.astype(np.int64)
        return (gate * 256 + last) * (2 * STEPS + 1) + cell, place - cell

    def take(self, lessons: dict[int, np.ndarray]) -> None:
        """Set the weights and the refining table from the summed lessons of all learners (see ``Learner.lessons``)."""
        weights, bits = np.zeros((GATES, CONTEXTS)), np.zeros(GATES)
        refined = self.refined.reshape(-1, ROWS * (2 * STEPS + 1))
        for block, lesson in lessons.items():
            met, ones = lesson[CONTEXTS:].reshape(2, -1)
            weights[block * ROWS // 256] += lesson[:CONTEXTS]
            bits[block * ROWS // 256] += met.sum()
            p = np.clip((_chance(refined[block]) * 8 + ones) / (8 + met), 1e-5, 1 - 1e-5)
            refined[block] = np.where(met > 0, np.log(p / (1 - p)), refined[block])
        self.weights[:, bits > 0] = (weights[bits > 0] / bits[bits > 0, None]).T

    def cost(self, found: np.ndarray) -> np.ndarray:
        """Bits of information in the last byte of each gram, given those before it."""
        out, refined = np.zeros(len(found)), self.refined.reshape(-1)
        last = (found >> np.uint64(8 * REACH)).astype(np.int64)
        for at, slots, bits in decisions(found, self.code):
            inputs, gate = self._inputs(slots)
            x = self._mix(inputs, gate)
            cell, part = self._cell(x, gate, last[at])
            x = (x + refined[cell] * (1 - part) + refined[cell + 1] * part) / 2
            out[at] += np.logaddexp(0, np.where(bits == 1, -x, x))
        return out / np.log(2)


class Learner:
    """Learns the weights of a mixer online from a part of the corpus, and counts what followed each mixed prediction."""

    def __init__(self, mixer: Mixer):
        self.mixer = mixer
        self.pairs = np.ascontiguousarray(mixer.seen.T, np.float16).view(np.uint32).reshape(-1)
        self.slopes = np.full(mixer.weights.shape, 1e-3)
        self.met, self.ones = np.zeros((2, mixer.refined.size))

    def learn(self, found: np.ndarray, n: np.ndarray, rate: float = 0.02) -> None:
        """Steps over sorted grams that occurred ``n`` times, each predicted without one occurrence of its own.

        Every step takes grams from the whole range, a few neighbours at a time because their slots are near in memory.
        """
        apart = min(-(-len(found) // STEP), MOST_STEPS)
        order = np.argsort(np.arange(len(found)) // NEAR % max(apart, 1), kind="stable")
        for some in np.array_split(order, max(apart, 1)):
            self._step(found[some], n[some].astype(float), rate)

    def _inputs(self, slots: list[np.ndarray], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As the mixer has them, with ``bits`` taken off the counts first, once each."""
        counts = self.pairs.take(np.stack(slots)).view(np.float16).astype(np.float32)
        zeros = np.maximum(counts[:, ::2] - (bits == 0), 0, dtype=np.float32)
        ones = np.maximum(counts[:, 1::2] - (bits == 1), 0, dtype=np.float32)
        return self.mixer._log_odds(zeros, ones), self.mixer._gate(self.mixer._level(zeros + ones))

    def _step(self, found: np.ndarray, n: np.ndarray, rate: float) -> None:
        mixer, last = self.mixer, (found >> np.uint64(8 * REACH)).astype(np.int64)
        for at, slots, bits in decisions(found, mixer.code):
            inputs, gate = self._inputs(slots, bits)
            x, times = mixer._mix(inputs, gate), n[at]
            error = (bits - _chance(x)) * times
            for size, given in enumerate(inputs):
                slope = np.bincount(gate, error * given, GATES)
                self.slopes[size] += slope ** 2
                mixer.weights[size] += rate * slope / np.sqrt(self.slopes[size])
            cell, part = mixer._cell(x, gate, last[at])
            cell += part >= 0.5
            np.add.at(self.met, cell, times)
            np.add.at(self.ones, cell, times * bits)

    def lessons(self) -> dict[int, np.ndarray]:
        """By block of the refining table: the weights of its gate times the bits met, then for each cell the bits and the ones.

        Lessons of several learners can be added up.
        """
        met, ones = (counts.reshape(-1, ROWS * (2 * STEPS + 1)) for counts in (self.met, self.ones))
        return {int(block): np.concatenate([self.mixer.weights[:, block * ROWS // 256] * met[block].sum(), met[block], ones[block]])
                for block in np.flatnonzero(met.any(axis=1))}
