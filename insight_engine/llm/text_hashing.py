"""Vectorised hashes of words and character runs of whole texts, for use inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, kept for the longest text so far."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser that spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Running hash of a sequence of whole numbers, from which ``span_hashes`` takes the hash of any stretch."""
    running = np.zeros(len(codes) + 1, np.uint64)
    if len(codes):
        np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(codes)), out=running[1:])
    return running


def word_spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running hash of the lower-cased text with single spaces, and where its words start and end.

    Only A-Z are lower-cased; words are runs of characters other than ASCII white space.
    """
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    codes = np.frombuffer(data, np.uint8)
    running = np.zeros(len(codes) + 1, np.uint64)
    if not len(codes):
        return running, np.zeros(0, np.int64), np.zeros(0, np.int64)
    np.cumsum(_CODES[codes] * _power(_BASE, len(codes)), out=running[1:])
    gaps = np.flatnonzero(codes == 32)
    return running, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(codes)]))


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans: equal spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return mixed((running[ends] - running[starts]) * _power(_INVERSE, int(starts[-1]) + 1)[starts])


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order; a shorter text is one run; no words, none."""
    running, starts, ends = word_spans(text)
    n = max(len(starts) - size + 1, min(len(starts), 1))
    return span_hashes(running, starts[:n], ends[min(size, len(starts)) - 1:] if n else ends)
