"""A bitmap of the hashes that occur often enough over a whole table, for passes that then look only there."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.textbatch import batches, pack_sorted, unpack_sorted

MOST_INDEX_BITS = 31
_KEYS_PER_PART = 4_000_000


class HashFilter:
    """Tells hashes that may be frequent; without a bitmap every hash passes."""

    def __init__(self, bits: int, bitmap: np.ndarray | None = None) -> None:
        self.bits, self.bitmap = bits, bitmap

    def key(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.uint32)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        if self.bitmap is None:
            return np.ones(len(hashes), bool)
        key = self.key(hashes)
        return self.bitmap[key >> np.uint32(3)] >> (key & np.uint32(7)).astype(np.uint8) & 1 > 0


def index_bits(n_hashes: int) -> int:
    """Bits of a bitmap for so many hashes: it follows their number up to 256 MB."""
    return min(MOST_INDEX_BITS, max(16, n_hashes.bit_length()))


def frequent_hashes(table: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], n_hashes: int, bits: int, least: int) -> HashFilter:
    """Count the hashes that ``hashes_of`` finds in each batch, and keep those that reach ``least`` in total.

    Hashes that share their first 32 bits are counted together, and the bitmap
    tells their first ``bits`` bits.  A frequent hash is thus never lost; one let
    through by chance costs time only.
    """
    part_bits = min(bits - 3, max(4, (n_hashes // _KEYS_PER_PART).bit_length()))
    whole = HashFilter(32)

    def count(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *(whole.key(h) for h in hashes_of(batch))]), return_counts=True)
            edges = np.searchsorted(keys, np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(32 - part_bits))
            packed = [pack_sorted(x) for x in np.split(keys, edges)]
            sums = [np.minimum(x, least).astype(np.uint32).tobytes() for x in np.split(counts, edges)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << part_bits), pa.int32()), pa.array(packed, pa.binary()), pa.array(sums, pa.binary())], names=["part", "keys", "counts"])

    def total(key: tuple[pa.Scalar, ...], found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        for batch in found:
            keys = np.concatenate([keys, *(unpack_sorted(x.as_py()) for x in batch.column("keys"))])
            sums = np.concatenate([sums, *(np.frombuffer(x.as_py(), np.uint32) for x in batch.column("counts"))])
            order = np.argsort(keys)
            first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))[: len(keys)]
            keys, sums = keys[order[first]], np.minimum(np.add.reduceat(sums[order], first), least) if len(first) else sums
        bitmap = np.zeros(1 << bits - part_bits, bool)
        bitmap[keys[sums >= least] >> np.uint32(32 - bits) & np.uint32(len(bitmap) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bitmap, bitorder="little").tobytes()], pa.binary())], names=["part", "bits"])

    found = table.mapInArrow(count, "part int, keys binary, counts binary").groupBy("part").applyInArrow(total, "part int, bits binary")
    bitmap = np.zeros(1 << bits - 3, np.uint8)
    width = len(bitmap) >> part_bits
    for part, some in found.toLocalIterator():
        bitmap[part * width : (part + 1) * width] = np.frombuffer(some, np.uint8)
    return HashFilter(bits, bitmap)
