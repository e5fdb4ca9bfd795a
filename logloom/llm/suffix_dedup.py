"""Remove long byte strings that an earlier document already has, by sorting suffixes.

Every window of 50 bytes takes the smallest hash among the short runs in it, so
equal windows take the same one.  Stretches whose hash occurs only once hold
nothing repeated; the others go to the task that their hash names.  There,
suffixes are sorted one bucket of first bytes at a time.  Ties are resolved by
the ranks of a difference cover: a sample of positions such that any two
suffixes reach sampled ones after the same few bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.hash_filter import frequent_hashes, index_bits
from logloom.llm.textbatch import TextSlice, batches, gram_hashes, ranges, slices, span_hashes

STRING_BYTES = 50
SUFFIXES_PER_BUCKET = 1 << 18
BYTES_PER_PART = 4 << 20

# Differences of these residues give every number modulo 7.
_COVER, _PERIOD = np.array([0, 1, 3]), 7
_SLOT = np.full(_PERIOD, -1)
_SLOT[_COVER] = np.arange(len(_COVER))
_SHIFT = np.array([[next(d for d in range(_PERIOD) if _SLOT[(a + d) % _PERIOD] >= 0 and _SLOT[(b + d) % _PERIOD] >= 0) for b in range(_PERIOD)] for a in range(_PERIOD)])

_byte_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys."""
    order = np.argsort(keys)
    new = np.append(False, keys[order][1:] != keys[order][:-1])
    found = np.empty(len(keys), np.int64)
    found[order] = np.cumsum(new)
    return found


class SuffixBlocks:
    """Sorts chosen suffixes of a text by their first ``length`` bytes, one bucket at a time."""

    def __init__(self, text: bytes, length: int) -> None:
        padded = text + bytes(length + 16 * _PERIOD)
        self.length = length
        self._words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        # Ranks of the sampled positions: first by 8 bytes, then by ever longer runs of sampled neighbours.
        n = len(text) // _PERIOD + 2
        at = (np.arange(n)[:, None] * _PERIOD + _COVER).ravel()
        ranks, depth = _dense_ranks(self._word(np.minimum(at, len(self._words) - 1))), 8
        while depth < length:
            step = depth // _PERIOD
            ahead = np.append(ranks[step * len(_COVER) :], np.zeros(min(step * len(_COVER), len(ranks)), np.int64))
            ranks, depth = _dense_ranks(ranks * (len(ranks) + 1) + ahead), depth + step * _PERIOD
        self._ranks = ranks

    def _word(self, at: np.ndarray) -> np.ndarray:
        """Eight bytes from each position, as numbers in the order of the bytes."""
        return self._words[at].astype(np.uint64)

    def _rank(self, at: np.ndarray) -> np.ndarray:
        return self._ranks[at // _PERIOD * len(_COVER) + _SLOT[at % _PERIOD]]

    def buckets(self, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The given positions in the order of their suffixes, as indices, with marks where the next distinct string begins."""
        words = self._word(at)
        some = np.sort(words[:: max(1, len(words) // 4096)])
        edges = np.unique(some[:: max(1, len(some) * SUFFIXES_PER_BUCKET // max(1, len(at)))])[1:]
        bucket = np.searchsorted(edges, words, "right")
        for k in range(len(edges) + 1):
            chosen = np.flatnonzero(bucket == k)
            if len(chosen):
                chosen = chosen[np.argsort(words[chosen])]
                yield self._resolve(at, chosen, words[chosen])

    def _resolve(self, at: np.ndarray, order: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort groups of equal first bytes further: each is split around one of its members, all groups at once."""
        new = np.append(True, words[1:] != words[:-1])
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        while len(tied):
            first = np.flatnonzero(new[tied])
            sizes = np.diff(np.append(first, len(tied)))
            group = np.repeat(np.arange(len(first)), sizes)
            mine, other = at[order[tied]], at[order[tied[first + sizes // 2]]][group]
            shift = _SHIFT[mine % _PERIOD, other % _PERIOD]
            side = np.sign(self._rank(mine + shift) - self._rank(other + shift)) + 1
            key = group * 3 + side
            sort = np.argsort(key, kind="stable")
            order[tied], key = order[tied[sort]], key[sort]
            new[tied] = np.append(True, key[1:] != key[:-1])
            left = (key % 3 != 1) & ~(new[tied] & np.append(new[tied][1:], True))
            tied = tied[left]
        # Ranks may tell strings apart by what follows them.
        edge = np.flatnonzero(new)[1:]
        here, before = at[order[edge]], at[order[edge - 1]]
        differs = np.zeros(len(edge), bool)
        for k in [*range(0, self.length - 7, 8), self.length - 8]:
            differs |= self._words[here + k] != self._words[before + k]
        new[edge] = differs
        return order, new


def _stretches(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest hash: row, first byte, end, and that hash."""
    counts = np.maximum(np.diff(part.bounds) - length + 1, 0)
    at = ranges(part.bounds[:-1], counts)
    if not len(at):
        return at, at, at, np.zeros(0, np.uint64)
    run = length * 2 // 5
    lowest, width, span = gram_hashes(_byte_codes[part.data], run), 1, length - run + 1
    while width < span:
        step = min(width, span - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    lowest = lowest[at]
    first = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (at[1:] != at[:-1] + 1)))
    last = np.append(first[1:], len(at)) - 1
    row = np.searchsorted(part.bounds, at[first], "right") - 1
    return row, at[first], at[last] + length, lowest[first]


def _contents(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of a text that lie back to back, a few at a time."""
    data, found = np.frombuffer(text, np.uint8), []
    for at in range(0, len(starts), 4096):
        a, b = starts[at : at + 4096], ends[at : at + 4096]
        found.append(span_hashes(data[a[0] : b[-1]], a - a[0], b - a[0]))
    return np.concatenate(found)


def _after_equal(contents: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal contents: which have a larger doc_id than another, and which are the first with the smallest one."""
    order = np.lexsort((doc_ids, contents))
    new = np.append(True, contents[order][1:] != contents[order][:-1])[: len(order)]
    later, first = np.zeros(len(order), bool), np.zeros(len(order), bool)
    if len(order):
        later[order] = doc_ids[order] > doc_ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        first[order[new]] = True
    return later, first


def _later(text: bytes, sizes: np.ndarray, doc_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of stretches that also occur in a stretch of a smaller doc_id: stretch, start and end within it."""
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    at, owner = ranges(begins, counts), np.repeat(np.arange(len(sizes)), counts)
    later = np.zeros(len(at) + 1, bool)
    for order, new in SuffixBlocks(text, length).buckets(at):
        docs = doc_ids[owner[order]]
        smallest = np.minimum.reduceat(docs, np.flatnonzero(new))
        later[order[docs > smallest[np.cumsum(new) - 1]]] = True
    edge = np.append(True, owner[1:] != owner[:-1])
    first = np.flatnonzero(later[:-1] & (edge | ~np.append(False, later[:-2])))
    last = np.flatnonzero(later[:-1] & (np.append(edge[1:], True) | ~later[1:]))
    return owner[first], at[first] - begins[owner[first]], at[last] + length - begins[owner[first]]


_SPAN_FIELDS = (("doc_ids", np.int64), ("versions", np.int64), ("starts", np.uint32), ("ends", np.uint32))


def _dealt(owners: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """Columns of numbers packed by owner."""
    order = np.argsort(owners, kind="stable")
    edges = np.flatnonzero(np.diff(owners[order], prepend=-1, append=-1)) if len(order) else [0]
    for a, b in zip(edges, edges[1:], strict=False):
        yield int(owners[order[a]]), [c[order[a:b]].tobytes() for c in columns]


def repeated_spans(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Spans covered by strings that also start in a document with a smaller doc_id: doc_id, version, spans (pairs of 32-bit start and end).

    Takes ``docs(doc_id, version, text)``, in which version tells rows of one doc_id apart.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(16, total // BYTES_PER_PART)
    known = frequent_hashes(docs, lambda batch: (_stretches(part, length)[3] for part in slices(batch.column(2))), total // 16, index_bits(total // 4), 2)
    names = ["part", "text", "hashes", *(n for n, _ in _SPAN_FIELDS)]

    def register(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send stretches that may repeat to their parts.  Of equal ones in a batch only the first document's go; for the others the answer is known."""
        for batch in batches(found):
            ids, versions = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(), batch.column(1).to_numpy()
            parts_of, some = [], []
            for part in slices(batch.column(2)):
                row, start, end, lowest = (x for x in _stretches(part, length))
                good = known.passes(lowest)
                row, start, end, lowest = row[good], start[good], end[good], lowest[good]
                some.append((np.full(len(row), len(parts_of)), part.first + row, start, end, start - part.bounds[row], lowest, span_hashes(part.data, start, end)))
                parts_of.append(part.data)
            source, row, start, end, offset, lowest, content = (np.concatenate(x) for x in zip(*some, strict=True))
            doc_ids, size = ids[row], end - start
            later, _ = _after_equal(content, doc_ids)
            spans = [doc_ids, versions[row], offset.astype(np.uint32), (offset + size).astype(np.uint32)]
            rows = [(owner, b"", b"", *packed) for owner, packed in _dealt((row % parts)[later], [c[later] for c in spans])]
            sent = np.flatnonzero(~later)
            owners = (lowest[sent] % np.uint64(parts)).astype(np.int64)
            sent = sent[np.argsort(owners, kind="stable")]
            owners = np.sort(owners)
            edges = np.flatnonzero(np.diff(owners, prepend=-1, append=-1)) if len(sent) else [0]
            for a, b in zip(edges, edges[1:], strict=False):
                of = sent[a:b]
                text = b"".join([parts_of[s][i:j].tobytes() for s, i, j in zip(source[of].tolist(), start[of].tolist(), end[of].tolist(), strict=True)])
                rows.append((int(owners[a]), text, (lowest[of] >> np.uint64(32)).astype(np.uint32).tobytes(), *(c[of].tobytes() for c in spans)))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        done = [r for r in rows if not r["text"]]
        rows = [r for r in rows if r["text"]]
        sent = [np.frombuffer(b"".join(r[n] for r in rows), kind) for n, kind in _SPAN_FIELDS]
        spans = [np.frombuffer(b"".join(r[n] for r in done), kind) for n, kind in _SPAN_FIELDS]
        if rows:
            text, hashes = b"".join(r["text"] for r in rows), np.frombuffer(b"".join(r["hashes"] for r in rows), np.uint32)
            sizes = (sent[3] - sent[2]).astype(np.int64)
            ends = np.cumsum(sizes)
            later, first = _after_equal(_contents(text, ends - sizes, ends), sent[0])
            # Stretches can only share strings if their smallest hashes agree; one that differs from all others needs no sorting.
            kinds, counts = np.unique(hashes[first], return_counts=True)
            sorted_ones = np.flatnonzero(~later & (counts[np.searchsorted(kinds, hashes)] > 1))
            bytes_of = np.frombuffer(text, np.uint8)[ranges((ends - sizes)[sorted_ones], sizes[sorted_ones])].tobytes()
            owner, a, b = _later(bytes_of, sizes[sorted_ones], sent[0][sorted_ones], length) if len(sorted_ones) else (sorted_ones,) * 3
            owner = sorted_ones[owner]
            more = sent[0][owner], sent[1][owner], (sent[2][owner] + a).astype(np.uint32), (sent[2][owner] + b).astype(np.uint32)
            spans = [np.concatenate([known, whole[later], new]) for known, whole, new in zip(spans, sent, more, strict=True)]
        packed = list(_dealt(spans[0] % parts, spans))
        columns = {"part": pa.array([p for p, _ in packed], pa.int32())}
        return pa.table(columns | {n: pa.array([c[i] for _, c in packed], pa.binary()) for i, (n, _) in enumerate(_SPAN_FIELDS)})

    def merge(table: pa.Table) -> pa.Table:
        """All spans of each document, overlaps and neighbours joined."""
        doc_ids, versions, starts, ends = (np.frombuffer(b"".join(table[n].to_pylist()), kind) for n, kind in _SPAN_FIELDS)
        order = np.lexsort((starts, versions, doc_ids))
        doc_ids, versions, starts, ends = doc_ids[order], versions[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
        new = np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1]))
        # Each document's spans are moved behind those before it, so one running maximum serves all.
        shift = (np.cumsum(new) - 1) << 33
        reach = np.maximum.accumulate(ends + shift)
        begin = np.flatnonzero(np.append(True, starts[1:] + shift[1:] > reach[:-1]))
        last = np.append(begin[1:], len(order)) - 1
        pairs = np.stack([starts[begin], reach[last] - shift[last]], axis=1).astype(np.uint32)
        edges = np.append(np.searchsorted(begin, np.flatnonzero(new)), len(begin))
        spans = [pairs[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table({"doc_id": doc_ids[new], "version": versions[new], "spans": pa.array(spans, pa.binary())})

    span_schema = ", ".join(f"{n} binary" for n, _ in _SPAN_FIELDS)
    found = docs.mapInArrow(register, f"part int, text binary, hashes binary, {span_schema}").groupBy("part").applyInArrow(compare, f"part int, {span_schema}")
    return found.groupBy("part").applyInArrow(merge, "doc_id long, version long, spans binary")


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the
    other bytes, for every row of ``docs(doc_id, text, ...)``.  Strings are
    judged on the input and may overlap, and none crosses documents.  A null text
    is empty; a row without a doc_id keeps all its bytes, and repeats within one
    document or between rows of one doc_id stay.  ``length`` is 20 or more.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))

    def cut(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            removed, runs, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py()
                pairs = np.frombuffer(spans.as_py() or b"", np.uint32).reshape(-1, 2).tolist()
                edges = [0, *(x for pair in pairs for x in pair), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(pairs))
            sizes = [r + len(k) for r, k in zip(removed, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = texts.join(repeated_spans(texts, length), ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings of 50 bytes from all documents; the kept bytes are returned as their checksum."""
    found = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
