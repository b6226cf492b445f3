"""Elias-Fano coding of a non-decreasing list of offsets.

Each value is split: its low bits are packed side by side, its high part is
a unary step in a bit string. A list of n values up to u takes about
2 + log2(u / n) bits a value, and any value can be read without decoding
the others.
"""

from __future__ import annotations

import numpy as np

# One position is sampled for every so many values, to start a search there.
SAMPLE_EVERY = 256


def _bits(data: bytes, first: int, last: int) -> np.ndarray:
    """Bits ``first`` up to ``last`` (exclusive) of ``data``."""
    start = first // 8
    held = np.frombuffer(data, np.uint8)[start:(last + 7) // 8]
    return np.unpackbits(held, bitorder="little")[first - 8 * start:last - 8 * start]


def encode(values: np.ndarray) -> dict:
    """Encode a non-decreasing array of non-negative integers; returns the
    fields ``count``, ``low_bits``, ``low``, ``high`` and ``samples``."""
    values = np.asarray(values, np.int64)
    count = len(values)
    if not count:
        return {"count": 0, "low_bits": 0, "low": b"", "high": b"", "samples": []}
    low_bits = max(0, int((int(values[-1]) + 1) // count).bit_length() - 1)
    low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel()
    ones = (values >> low_bits) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    return {"count": count, "low_bits": low_bits,
            "low": np.packbits(low, bitorder="little").tobytes(),
            "high": np.packbits(high, bitorder="little").tobytes(),
            "samples": ones[::SAMPLE_EVERY].tolist()}


def select(coded: dict, i: int) -> int:
    """The value at index ``i``, reading only the bits around it."""
    if not 0 <= i < coded["count"]:
        raise IndexError(i)
    sample, width = divmod(i, SAMPLE_EVERY)[0], coded["low_bits"]
    first = coded["samples"][sample]
    last = (coded["samples"][sample + 1] if sample + 1 < len(coded["samples"])
            else 8 * len(coded["high"]))
    one = first + int(np.flatnonzero(_bits(coded["high"], first, last))[i % SAMPLE_EVERY])
    low = _bits(coded["low"], i * width, (i + 1) * width).astype(np.int64)
    return ((one - i) << width) + int((low << np.arange(width)).sum())


def decode(coded: dict) -> np.ndarray:
    """All values."""
    count, width = coded["count"], coded["low_bits"]
    if not count:
        return np.zeros(0, np.int64)
    ones = np.flatnonzero(_bits(coded["high"], 0, 8 * len(coded["high"])))
    low = _bits(coded["low"], 0, count * width).reshape(count, width).astype(np.int64)
    return ((ones - np.arange(count)) << width) + (low << np.arange(width)).sum(axis=1)
