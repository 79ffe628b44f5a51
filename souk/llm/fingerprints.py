"""Word positions and 64-bit fingerprints of one text, as numpy arrays.

A fingerprint of a span is a polynomial over its bytes modulo 2**64, taken
from one prefix sum per text and then mixed, so every word of a text is
hashed in a few vector operations.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial sums of ``values`` up to each position, for ``hashes_between``."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=prefix[1:])
    return prefix


def hashes_between(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the values from ``starts`` to ``ends``, wherever these lie."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hashes_between(prefix_sums(values), starts, ends)


def word_spans(data: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that ``between`` doesn't mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats (for short arrays quicker than ``np.unique``)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words.

    ``A-Z`` are lower-cased. A text of fewer words has one shingle, the whole
    sequence; a text without words has none.
    """
    data = LOWER[text_bytes(text)]
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = span_hashes(data, starts, ends)
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k, factor in enumerate(powers(BASE, width + 1)[1:]):
        total += words[k : len(words) - width + 1 + k] * factor
    return distinct(mix(total))
