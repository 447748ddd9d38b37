"""Word and shingle hashes of whole texts, computed over Arrow buffers.

Words are runs of anything but ASCII white space; only A-Z are lower-cased.
Hashes are 64 bits wide and stand for the words and shingles they are made of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20_24)
_ODD = np.uint64(1)
#: A random value for each byte; bytes between words count 0.
CASED = _RNG.integers(1, 2**63, 256, np.uint64)
CASED[[0x20, *range(0x09, 0x0E)]] = 0
#: The same with capitals as small letters.
FOLDED = CASED.copy()
FOLDED[ord("A"):ord("Z") + 1] = FOLDED[ord("a"):ord("z") + 1]
#: The same with ASCII signs and digits between words.
LETTERS = FOLDED.copy()
LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RNG.integers(1, 2**63, 64, np.uint64) | _ODD

#: Texts are hashed in runs of about this many bytes, which bounds memory.
_RUN_BYTES = 500_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return bounds, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_hashes(texts: pa.Array, value: np.ndarray = FOLDED, prefix: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each text: hashes of its words, and their first and last byte
    (exclusive) relative to the text, and the text's length in bytes. ``value``
    says what counts as a word; only a word's first ``prefix`` bytes count."""
    bounds, data = _buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _RUN_BYTES, "right")) - 1)
        last = min(last, len(texts))
        base = int(bounds[first])
        run = data[base:int(bounds[last])]
        edges = bounds[first:last + 1] - base
        inside = value[run] != 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = edges[:-1][edges[:-1] < len(run)]
        starts[cuts] = inside[cuts]
        begin = np.flatnonzero(starts)
        if len(begin):
            span = np.diff(np.append(begin, len(run)))
            at = np.arange(begin[0], len(run)) - np.repeat(begin, span)
            longest = int(at.max())
            powers = np.cumprod(np.concatenate([[_ODD], np.full(longest, _BASE)]), dtype=np.uint64)
            powers[prefix or longest + 1:] = 0
            hashes = mix(np.add.reduceat(value[run[begin[0]:]] * powers[at], begin - begin[0]))
            letters = np.add.reduceat(inside[begin[0]:], begin - begin[0], dtype=np.int64)
        else:
            hashes, letters = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        parts = np.searchsorted(begin, edges)
        for i in range(last - first):
            a, b = parts[i], parts[i + 1]
            start = begin[a:b] - edges[i]
            yield hashes[a:b], start, start + letters[a:b], int(edges[i + 1] - edges[i])
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, in order; a shorter text is one
    shingle of all its words, and one without words has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total = total + words[k:len(words) - width + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    for words, *_ in word_hashes(texts):
        yield np.unique(shingle_hashes(words, size))
