"""Vectorised word and shingle hashing over batches of texts.

Words are maximal runs of bytes other than the ASCII blanks (space, tab to
carriage return), compared with A-Z lower-cased. A batch of texts is hashed as
one byte buffer, so the cost per text is a few array operations and no Python
object is made per word. Hashes are 64-bit and do not depend on the process,
the batch or the position of a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 20
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _CHUNK)
        pair = []
        for factor in (_BASE, _INVERSE):
            p = np.full(size, factor, np.uint64)
            p[0] = 1
            pair.append(np.multiply.accumulate(p))
        _powers = (pair[0], pair[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_buffer(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start offsets and end offsets of the words of texts laid end to end in ``data``."""
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start offsets and end offsets of the words of one text's bytes."""
    return _hash_buffer(raw, np.array([0, len(raw)]))


def sequence_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of words ``words[start:end]``; the order of the words counts."""
    up, down = _powers_to(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def hashed_words(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for a null or blank text."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(raw) > _CHUNK:
            yield from _split(group)
            group, size = [], 0
        group.append(raw)
        size += len(raw)
    if group:
        yield from _split(group)


def _split(group: list[bytes]) -> Iterator[np.ndarray]:
    bounds = np.zeros(len(group) + 1, np.int64)
    np.cumsum([len(raw) for raw in group], out=bounds[1:])
    hashes, starts, _ = _hash_buffer(np.frombuffer(b"".join(group), np.uint8), bounds)
    cuts = np.searchsorted(starts, bounds)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield hashes[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of every run of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    width = min(size, len(words))
    count = len(words) - width + 1
    run = np.full(count, width, np.uint64)
    for k in range(width):
        run = run * np.uint64(_BASE) + words[k:k + count]
    return np.unique(mix(run))
