"""Hashes of whole texts' words and word shingles, computed on Arrow buffers.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z
taken as a-z; it never crosses from one text into the next.  Everything here
works on a batch of texts at once, so a task costs a few array passes and no
loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a window always ends between two words.
WINDOW = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (multiply and shift rounds)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(cased: bool = False) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if not cased:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    raw: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = _SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in ``raw``, and each text's first word number.

    ``spaces`` tells for each of the 256 bytes whether it stands between words.
    """
    inside = ~spaces[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[cuts] = inside[cuts]
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    behind = offsets[1:][offsets[1:] > 0]
    ends[behind] = inside[behind - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and each text's first word number."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    return span_hashes(raw, starts, ends), first


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """A 64-bit hash of each of the ascending spans of bytes; unless ``cased``, A-Z are taken as a-z."""
    out = np.empty(len(starts), np.uint64)
    values = _byte_values(cased)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        size = int(ends[to - 1] - low)
        up, down = _powers(max(WINDOW, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[low : low + size]] * up[:size], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and each text's first run number.

    A text of fewer words has one run that holds all of them; one without
    words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    if not len(words):
        return np.zeros(0, np.uint64), offsets
    power = [np.uint64(pow(_BASE, k + 1, 1 << 64)) for k in range(n)]
    full = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        full += words[k : k + len(full)] * power[k]
    at = np.repeat(first[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    out = full[np.minimum(at, len(full) - 1)] if len(full) else np.zeros(len(at), np.uint64)
    for doc in np.flatnonzero((counts > 0) & (counts < n)):
        few = words[first[doc] : first[doc + 1]]
        out[offsets[doc]] = np.sum(few * np.array(power[: len(few)], np.uint64), dtype=np.uint64)
    return mix(out), offsets
