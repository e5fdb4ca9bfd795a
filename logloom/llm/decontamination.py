"""Find benchmark passages in training documents, even with some words replaced.

Spaced seeds are masks over consecutive words of which only some positions
count.  The two masks below are chosen so that any 13 words in a row with up to
two replaced still agree in one seed.  Seeds of the benchmark are joined to
those of every document; around each hit, all words of the item are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.textbatch import LOWER_VALUES, Words, batches, byte_class, gram_hashes, mix, slices

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
PASSAGE_WORDS = 13
MOST_REPLACED = 2
LEAST_WORDS = 5
BLOCK_WORDS = 1_000_000

# Case and ASCII punctuation don't count; bytes of longer characters belong to words.
_SEPARATORS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_FILTER_BITS = 22

HITS_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the words under the mask, at every position."""
    n = max(len(words) - mask[-1], 0)
    total = np.zeros(n, np.uint64)
    for k in mask:
        total = (total + words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total)


@dataclass
class SeedIndex:
    """A bounded block of benchmark items: their word hashes, and where each seed occurs in them."""

    item_ids: list[int] = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def finish(self) -> SeedIndex:
        """Sort the seeds by hash.  An item shorter than a passage is one seed by itself, without gaps."""
        found: dict[tuple[int, ...], list[tuple[np.ndarray, int]]] = {}
        for k, words in enumerate(self.items):
            for mask in MASKS if len(words) >= PASSAGE_WORDS else (tuple(range(len(words))),):
                found.setdefault(mask, []).append((self._seeds(words, mask), k))
        for mask, seeds in found.items():
            hashes = np.concatenate([h for h, _ in seeds])
            owners = np.concatenate([np.full(len(h), k) for h, k in seeds])
            places = np.concatenate([np.arange(len(h)) for h, _ in seeds])
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables[mask] = hashes[order], owners[order], places[order], present
        return self

    @staticmethod
    def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
        return seed_hashes(words, mask) if mask in MASKS else gram_hashes(words, len(mask))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct pairs of item and shift (document position less item position) with an equal seed."""
        found = []
        for mask, (hashes, owners, places, present) in self.tables.items():
            seeds = self._seeds(words, mask)
            at = np.flatnonzero(present[seeds >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(hashes, seeds[at]), np.searchsorted(hashes, seeds[at], "right")
            at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
            entries = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            found.append(np.stack([owners[entries], np.repeat(at, counts) - places[entries]], 1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def best_overlap(item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest stretch of an alignment whose every passage is near enough: (first word in the document, length, equal words)."""
    a, b = max(0, -shift), min(len(item), len(words) - shift)
    size = min(len(item), PASSAGE_WORDS)
    if b - a < size:
        return None
    equal = np.concatenate([[0], np.cumsum(item[a:b] == words[a + shift : b + shift])])
    near = np.concatenate([[0], (equal[size:] - equal[:-size] >= size - (MOST_REPLACED if size == PASSAGE_WORDS else 0)).astype(np.int8), [0]])
    edges = np.diff(near)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return None
    k = int(np.argmax(ends - starts))
    first, last = int(starts[k]), int(ends[k]) + size - 1
    return first + a + shift, last - first, int(equal[last] - equal[first])


def item_blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """The benchmark's items in blocks of bounded size; rows without a text or with fewer than five words have nothing to find."""
    block, size = SeedIndex(), 0
    for item_id, text in benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        for part in slices(pa.array([bytes(text)], pa.binary())):
            words = Words(part, _SEPARATORS).hashes(LOWER_VALUES)
        if len(words) >= LEAST_WORDS:
            block.item_ids.append(item_id)
            block.items.append(words)
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block.finish()
            block, size = SeedIndex(), 0
    if size:
        yield block.finish()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item that share a passage: doc_id, item_id, first_word, n_words, n_equal.

    A passage is 13 words in a row of which at most two differ, or all words of
    an item of 5 to 12.  ``n_words`` is the longest stretch of such passages and
    ``n_equal`` how many of its words agree.  The documents are read once for
    each block of a million benchmark words.  Null and empty texts have no
    passages; repeated rows are reported as often as they occur.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    result = docs.sparkSession.createDataFrame([], HITS_SCHEMA)
    for block in item_blocks(benchmark):
        result = result.union(texts.mapInArrow(_probe(block), HITS_SCHEMA))
    return result


def _probe(block: SeedIndex):
    def probe(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            rows = []
            for part in slices(batch.column(1)):
                spans = Words(part, _SEPARATORS)
                words = spans.hashes(LOWER_VALUES)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for k, shift in block.hits(words).tolist():
                    # A hit may start in one row and end in the next: the alignment is judged within the row of each of its ends.
                    middle = min(max(shift, 0), len(words) - 1), min(max(shift + len(block.items[k]) - 1, 0), len(words) - 1)
                    low, high = np.searchsorted(spans.first, middle, "right") - 1
                    for row in range(low, high + 1):
                        a, b = spans.first[row], spans.first[row + 1]
                        overlap = best_overlap(block.items[k], words[a:b], shift - a)
                        if overlap and overlap[1:] > best.get((row, k), (0, 0, 0))[1:]:
                            best[row, k] = overlap
                rows += [(part.first + row, block.item_ids[k], *overlap) for (row, k), overlap in best.items()]
            if rows:
                at, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    return probe


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
