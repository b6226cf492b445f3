"""64-bit hashes of words and word sequences, for a batch of texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Hashing works on the whole byte buffer of an Arrow batch with numpy, so its
cost doesn't depend on the number of words. Hashes are the same everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes in a slice; a longer text is a slice of its own.
CHUNK_BYTES = 4 << 20

# Text bytes whose positions are held in memory at once, at about 40 bytes each.
HASHED_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A number for each byte: 0 for white space, the same for A and a."""
    with np.errstate(over="ignore"):
        values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _ODD)
    powers[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(powers)


_BYTES = _byte_values()
_SPACE = _BYTES == 0


def chunks(texts: pa.Array):
    """Cut an array of texts into slices of about ``CHUNK_BYTES``: pairs of
    the first index and a slice without NULLs."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice in order, and the bounds of each
    text in them (one more than there are texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) > 1 and offsets[-1] - offsets[0] > HASHED_BYTES:
        half = len(texts) // 2
        (words, bounds), (more, ends) = word_hashes(texts.slice(0, half)), word_hashes(texts.slice(half))
        return np.concatenate([words, more]), np.append(bounds, ends[1:] + len(words))
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = ~space[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[space] = 0
    with np.errstate(over="ignore"):
        values = _BYTES[data] * _powers(int(place.max()) + 1)[place]
        return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` words in a row (``words`` of one or more
    texts; the caller leaves out sequences that cross a text's end)."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            total = total * _ODD + words[i:i + count]
    return mixed(total + np.uint64(length))
