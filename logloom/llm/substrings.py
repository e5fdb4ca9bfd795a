"""Remove long passages that an earlier document already has, word for word.

Every document is a reference: its words are cut into non-overlapping blocks of
half a window, and the index of these blocks is probed with every rolling
block-sized run of words.  A window that another document repeats contains such
a whole block, at whatever offset, so repeats lie only around hits.

Of the hits in a window, the one with the smallest hash is its anchor.  Equal
windows have equal anchors, and neighbouring windows mostly share one.  All
places with the same anchor meet in one task, which extends each of them to both
sides as far as an earlier document has the same words.  Extensions that touch
add up to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.textbatch import TextSlice, Words, batches, gram_hashes, gram_starts, mix, pack_sorted, ranges, slices, unpack_sorted

WINDOW_WORDS = 50
MOST_INDEX_BITS = 31
PROBES_PER_PART = 4_000_000
NO_HIT = np.uint64((1 << 64) - 1)


def _texts(docs: DataFrame) -> DataFrame:
    """The texts with what names them: the doc_id and, should two rows share one, a hash of the text."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _keys(part: TextSlice, block: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit keys of all rolling runs of words, and whether each is one of its document's blocks."""
    words = Words(part)
    starts, rows = gram_starts(words.first, block)
    return (gram_hashes(words.hashes(), block)[starts] >> np.uint64(32)).astype(np.uint32), (starts - words.first[rows]) % block == 0


def hit_blocks(docs: DataFrame, window: int = WINDOW_WORDS) -> np.ndarray:
    """Index all documents' blocks, probe them with all rolling runs, and return the blocks that were hit elsewhere.

    The result is a bitmap over hashes, of a size that follows the input up to
    256 MB.  A bit set by chance costs some comparisons and changes no result.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words, block = total // 6, window // 2
    index_bits = min(MOST_INDEX_BITS, max(20, words.bit_length()))
    part_bits = min(index_bits - 3, max(4, (words // PROBES_PER_PART).bit_length()))

    def deal(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            pairs = [_keys(part, block) for part in slices(batch.column(2))]
            probes = np.sort(np.concatenate([k for k, _ in pairs]))
            blocks = np.unique(np.concatenate([k[b] for k, b in pairs]))
            # That a run repeats is all that matters, so two copies of it stand for any number.
            probes = probes[np.concatenate([np.ones(min(2, len(probes)), bool), probes[2:] != probes[:-2]])]
            edges = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(32 - part_bits)
            columns = [[pack_sorted(x) for x in np.split(keys, np.searchsorted(keys, edges))] for keys in (probes, blocks)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << part_bits), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "probes", "blocks"])

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        probes, blocks = (np.sort(np.concatenate([unpack_sorted(x) for x in table[name].to_pylist()])) for name in ("probes", "blocks"))
        hits = np.intersect1d(probes[1:][probes[1:] == probes[:-1]], blocks)
        bitmap = np.zeros(1 << index_bits - part_bits, bool)
        bitmap[(hits >> np.uint32(32 - index_bits)) & np.uint32(len(bitmap) - 1)] = True
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(bitmap, bitorder="little").tobytes()]}, pa.schema([("part", pa.int32()), ("bits", pa.binary())]))

    found = _texts(docs).mapInArrow(deal, "part int, probes binary, blocks binary").groupBy("part").applyInArrow(probe, "part int, bits binary")
    index = np.zeros(1 << index_bits - 3, np.uint8)
    width = len(index) >> part_bits
    for part, bits in found.toLocalIterator():
        index[part * width : (part + 1) * width] = np.frombuffer(bits, np.uint8)
    return index


def _anchors(keys: np.ndarray, starts: np.ndarray, index: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """The anchor of the window at each word of a slice: key and position of its hit with the smallest key, or NO_HIT."""
    at = keys >> np.uint32(32 - (len(index) * 8).bit_length() + 1)
    hit = index[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8) & 1 > 0
    best = np.full(n_words + window, NO_HIT)
    best[starts[hit]] = keys[hit].astype(np.uint64) << np.uint64(32) | starts[hit].astype(np.uint64)
    runs, reach = window - window // 2 + 1, 1
    while 2 * reach <= runs:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    return np.minimum(best[:n_words], best[runs - reach : runs - reach + n_words])


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new group of equal neighbours begins."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _lengths(heads: np.ndarray, total: int) -> np.ndarray:
    return np.diff(heads, append=total)


def _seen_earlier(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a document with a smaller doc_id."""
    order = np.lexsort((doc_ids, windows))
    heads = _heads(windows[order])
    earlier = np.zeros(len(order), bool)
    earlier[order] = doc_ids[order] > np.repeat(doc_ids[order][heads], _lengths(heads, len(order)))
    return earlier


def maximal_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The stretches of windows that also start in a document with a smaller doc_id.

    Returns doc_id, version and ``stretches``: pairs of 32-bit numbers, the first
    word of a stretch and its number of windows.  A document may have several rows.
    """
    index = hit_blocks(docs, window)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(4, (total // 6 // PROBES_PER_PART).bit_length())
    fields = {"doc_ids": np.int64, "versions": np.int64, "starts": np.uint32, "counts": np.uint32}
    schema = "part int, windows binary, " + ", ".join(f"{name} binary" for name in fields)

    def find(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal the windows around each anchor by its key; what repeats within the batch needs no further comparison."""
        for batch in batches(found):
            doc_ids, versions = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(), batch.column(1).to_numpy()
            some = []
            for part in slices(batch.column(2)):
                words = Words(part)
                hashes = words.hashes()
                runs, _ = gram_starts(words.first, window // 2)
                keys = (gram_hashes(hashes, window // 2)[runs] >> np.uint64(32)).astype(np.uint32)
                starts, rows = gram_starts(words.first, window)
                anchors = _anchors(keys, runs, index, len(hashes), window)[starts]
                near = anchors != NO_HIT
                starts, rows = starts[near], rows[near]
                some.append((gram_hashes(hashes, window)[starts], part.first + rows, starts - words.first[rows], anchors[near]))
            windows, rows, starts, anchors = (np.concatenate(x) for x in zip(*some, strict=True))
            known = _seen_earlier(windows, doc_ids[rows])
            anchors[known] = NO_HIT
            heads = _heads(rows, anchors, starts - np.arange(len(starts)))
            counts, known = _lengths(heads, len(rows)), known[heads]
            owners = np.where(known, rows[heads] % parts, (mix(anchors[heads] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64))
            values = doc_ids[rows[heads]], versions[rows[heads]], starts[heads].astype(np.uint32), counts.astype(np.uint32)
            order = np.lexsort((known, owners))
            firsts = _heads(owners[order], known[order])
            chosen = [order[a : a + n] for a, n in zip(firsts, _lengths(firsts, len(order)), strict=True)]
            columns = [[b"" if known[c[0]] else windows[ranges(heads[c], counts[c])].tobytes() for c in chosen], *([v[c].tobytes() for c in chosen] for v in values)]
            yield pa.RecordBatch.from_arrays([pa.array(owners[order[firsts]], pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "windows", *fields])

    def extend(table: pa.Table) -> pa.Table:
        """Extend every anchored place over the neighbouring windows that an earlier document has too."""
        rows = table.to_pylist()
        known, places = ([np.frombuffer(b"".join(r[name] for r in rows if (not r["windows"]) == is_known), kind) for name, kind in fields.items()] for is_known in (True, False))
        windows = np.frombuffer(b"".join(r["windows"] for r in rows), np.uint64)
        counts = places[3].astype(np.int64)
        place = np.repeat(np.arange(len(counts)), counts)
        earlier = np.flatnonzero(_seen_earlier(windows, places[0][place]))
        place, starts = place[earlier], (places[2][place] + ranges(np.zeros(len(counts), np.int64), counts))[earlier]
        heads = _heads(place, starts - np.arange(len(starts)))
        extended = places[0][place[heads]], places[1][place[heads]], starts[heads], _lengths(heads, len(starts))
        doc_ids, versions, starts, counts = (np.concatenate(x) for x in zip(known, extended, strict=True))
        order = np.lexsort((starts, versions, doc_ids))
        doc_ids, versions = doc_ids[order], versions[order]
        stretches = np.stack([starts[order], counts[order]], axis=1).astype(np.uint32)
        heads = _heads(doc_ids, versions)
        packed = [stretches[a : a + n].tobytes() for a, n in zip(heads, _lengths(heads, len(order)), strict=True)]
        return pa.table({"doc_id": doc_ids[heads], "version": versions[heads], "stretches": pa.array(packed, pa.binary())})

    return _texts(docs).mapInArrow(find, schema).groupBy("part").applyInArrow(extend, "doc_id long, version long, stretches binary")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept_text, the other words joined by
    single spaces, for every row of ``docs(doc_id, text, ...)``.  Words are runs
    of characters other than ASCII white space.  Windows are judged on the
    input.  A null text has no words; a row without a doc_id keeps all of its
    words, and repeats within one document or between rows of one doc_id stay.
    """

    def cut(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            counts, removed, kept = [], [], []
            for text, stretches in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_py().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if stretches.is_valid:
                    first, count = np.frombuffer(b"".join(stretches.as_py()), np.uint32).reshape(-1, 2).T.astype(np.int64)
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + count - 1 + window, -1)
                stays = np.cumsum(covered)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist()) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    repeats = maximal_repeats(docs, window).groupBy("doc_id", "version").agg(F.collect_list("stretches").alias("stretches"))
    found = _texts(docs).join(repeats, ["doc_id", "version"], "left").select("doc_id", "text", "stretches")
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text binary").withColumn("kept_text", F.col("kept_text").cast("string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 50 words from all documents; the kept text is returned as its checksum."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
