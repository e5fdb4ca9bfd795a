"""Vectorised text helpers for Arrow batches: word spans, word hashes and n-gram hashes.

Batches are cut into slices of a few hundred kilobytes, so a task's memory depends on
the longest single text and not on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_GRAM_MULTIPLIER = 0xC2B2AE3D27D4EB4F | 1


class PowerTable:
    """Powers of an odd 64-bit number and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = n + n // 4
            steps = np.full(size, self._base, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = self._inverse
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_PRIME_BITS = np.uint64(31)
_PRIME = np.uint64((1 << 31) - 1)


def _modulo(x: np.ndarray) -> np.ndarray:
    """Remainders of 62-bit numbers by 2^31 - 1, which the number itself may stand in for."""
    x = (x & _PRIME) + (x >> _PRIME_BITS)
    return (x & _PRIME) + (x >> _PRIME_BITS)


class PrimePowers:
    """Powers of a number and of its inverse modulo 2^31 - 1, grown on demand."""

    def __init__(self, base: int) -> None:
        self._bases = base, pow(base, -1, int(_PRIME))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (self._powers(base, n + n // 4) for base in self._bases)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < size:
            powers = np.concatenate([powers, _modulo(powers * np.uint64(pow(base, len(powers), int(_PRIME))))])
        return powers[:size]


_byte_powers, _word_powers, _prime_powers = PowerTable(_MULTIPLIER), PowerTable(_GRAM_MULTIPLIER), PrimePowers(1_284_865_837)
_byte_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of the splitmix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_class(characters: bytes) -> np.ndarray:
    """A table of 256 flags, true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


def ascii_lower_values() -> np.ndarray:
    """Byte values under which A-Z hash like a-z."""
    values = _byte_values.copy()
    values[65:91] = values[97:123]
    return values


EXACT_VALUES, LOWER_VALUES = _byte_values, ascii_lower_values()


class TextSlice:
    """Some rows of a batch: their bytes back to back, and where each row's text starts."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray) -> None:
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a binary column into slices of at most ``most`` bytes, or one longer text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield TextSlice(at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


class Words:
    """The words of a slice: byte spans, and the index of each row's first word."""

    def __init__(self, part: TextSlice, separators: np.ndarray = WHITE_SPACE) -> None:
        self.part = part
        inside = np.zeros(len(part.data) + 2, bool)
        inside[1:-1] = ~separators[part.data]
        edge = np.zeros(len(part.data) + 1, bool)
        edge[part.bounds] = True
        here, before = inside[1:], inside[:-1]
        self.starts = np.flatnonzero(here & (~before | edge))
        self.ends = np.flatnonzero(before & (~here | edge))
        self.first = np.searchsorted(self.starts, part.bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.part)), self.counts())

    def hashes(self, values: np.ndarray = EXACT_VALUES) -> np.ndarray:
        """One 64-bit hash per word; ``values`` may map several bytes to one value."""
        return span_hashes(self.part.data, self.starts, self.ends, values)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_VALUES) -> np.ndarray:
    """Hash of each byte span, from differences of running sums.

    Sums modulo 2^64 alone would agree for some regular strings of two letters,
    so sums modulo a prime are mixed in.
    """
    up, down = _byte_powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=total[1:])
    hashes = (total[ends] - total[starts]) * down[starts]
    up, down = _prime_powers.upto(len(data) + 1)
    terms = (values >> np.uint64(33))[data]
    terms *= up[:-1]
    high = terms >> _PRIME_BITS
    terms &= _PRIME
    terms += high
    np.cumsum(terms, out=total[1:])
    rest = _modulo(_modulo(total[ends] - total[starts]) * down[starts]) % _PRIME
    return mix(hashes ^ mix(rest))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes; the caller drops runs that cross rows."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    up, down = _word_powers.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[: len(words) - n + 1])


def gram_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the word runs of length ``n`` that lie in one row, and their rows."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return ranges(first[:-1], counts), rows


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair of start and count, back to back."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def batches(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that have rows."""
    return (b for b in found if b.num_rows)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 32-bit keys as differences with equal bytes side by side, which Spark's compression can halve."""
    return np.diff(keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The keys that ``pack_sorted`` was given."""
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)
