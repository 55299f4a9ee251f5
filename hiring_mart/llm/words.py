"""Hashed words and word shingles of many texts at once, with numpy.

Words are the runs between ASCII white space; A-Z counts as a-z and every other
character stays as it is. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BATCH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of them."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first ``n`` powers modulo 2**64, and their inverses."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            x = np.full(max(n, _BATCH_BYTES * 5 // 4), base, dtype=np.uint64)
            x[0] = 1
            _POWERS[name] = np.multiply.accumulate(x)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of the bytes."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def batches(texts: list[bytes]):
    """Index ranges of texts that together stay near the batch size; a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BATCH_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts and ends."""
    visible = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    return edges[0::2], edges[1::2]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and where each text's begin (one entry more than texts)."""
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for first, end in batches(texts):
        some = texts[first:end]
        data = np.frombuffer(b" ".join(some).lower() + b" ", dtype=np.uint8)
        starts, ends = word_edges(data)
        hashes.append(span_hashes(prefix_hashes(data), starts, ends))
        limits = np.cumsum([len(x) + 1 for x in some])
        counts.append(np.diff(np.searchsorted(starts, limits), prepend=0))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run, none make none."""
    if len(words) == 0:
        return np.zeros(0, dtype=np.uint64)
    n = min(size, len(words))
    with np.errstate(over="ignore"):
        out = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for j in range(n):
            out = out * np.uint64(_BASE) + words[j : len(words) - n + 1 + j]
    return mix(out)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    words, at = hashed_words(texts)
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(at, at[1:])]
