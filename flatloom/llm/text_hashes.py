"""Hashes of the words of many texts at once, on numpy arrays over Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(7)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if base not in known or len(known[base]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known[base] = np.multiply.accumulate(factors)
    return known[base][:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end] that depends on the values and their order alone."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


def byte_values(octets: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, to hash sequences of them."""
    return _BYTE_VALUES[octets]


@dataclass
class Texts:
    """Some whole texts: row `first + i` of the column is `octets[offsets[i]:offsets[i + 1]]`."""

    first: int
    octets: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Consecutive texts of a column, so many at a time that they hold `max_bytes` or are one text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    octets = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Texts(first, octets[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of some texts in order: byte range, hash, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(texts: Texts, lower: bool = False) -> Words:
    """The words between ASCII white space; `lower` makes A-Z equal to a-z in the hashes."""
    octets, n = texts.octets, len(texts.octets)
    inside = np.zeros(n + 1, np.int8)
    inside[:n] = ~_SPACES[octets]
    steps = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    joined = np.unique(edges[(inside[edges - 1] == 1) & (inside[edges] == 1)]) if len(edges) else edges
    if len(joined):  # a text may begin right after the last word of the one before
        starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
    values = byte_values(_LOWER[octets] if lower else octets)
    return Words(starts, ends, sequence_hashes(values, starts, ends), np.searchsorted(starts, texts.offsets))
