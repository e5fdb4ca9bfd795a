"""Pack documents into training sequences of a fixed number of tokens, with little padding.

Documents are cut into whole windows and one shorter rest.  Only the histogram
of lengths, at most one count per length, reaches the driver.  There, the
repeat counts of short combinations that fill a window exactly are fitted to
the histogram by non-negative least squares and rounded; what they leave over is
packed greedily, longest first.  The resulting plan is a small table
that Spark joins to the pieces by length and rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.scratch import stored
from logloom.llm.textbatch import batches, slices
from logloom.llm.tokens import encoder_for, tokenizer_file

WINDOW = 1024
END_ID = 0
PARTNERS = 8
FIT_STEPS = 300
ROWS_PER_BUCKET = 20_000

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLAN_SCHEMA = "length long, from_rank long, to_rank long, times long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, vocabulary_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Encode each whole text, append ``end_id``, and cut it into pieces of ``window`` ids and one rest.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit
    integers.  A null or empty text has one piece, the end id.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def pieces(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches(found):
            for some in slices(batch.column(1)):
                ids, first = encoder.encode(some)
                ids, first = np.insert(ids, first[1:], end_id).astype("<u4"), first + np.arange(len(first))
                totals = np.diff(first)
                counts = -(-totals // window)
                rows = np.repeat(np.arange(len(some)), counts)
                number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = number * window
                lengths = np.minimum(totals[rows] - starts, window)
                at, raw = first[rows] + starts, memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), lengths.tolist(), strict=True)]
                doc_ids = batch.column(0).slice(some.first, len(some)).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, (starts, lengths, np.array(sums, np.int64), totals[rows]))], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(pieces, PIECES_SCHEMA)


def filling_pairs(counts: np.ndarray) -> np.ndarray:
    """Every two occurring lengths whose sum is the window."""
    window = len(counts) - 1
    a = np.arange(1, window // 2 + 1)
    rows = np.stack([np.zeros_like(a), a, window - a], 1)
    return rows[(counts[a] > 0) & (counts[window - a] > 0)]


def filling_triples(counts: np.ndarray, partners: int = PARTNERS) -> np.ndarray:
    """Three occurring lengths whose sum is the window: for each first one, some second ones spread over what is left."""
    window = len(counts) - 1
    a = np.arange(1, window - 1)
    found = []
    for k in range(partners):
        b = np.maximum(1, (window - a) * (k + 1) // (2 * partners))
        found.append(np.stack([a, b, window - a - b], 1))
    rows = np.unique(np.sort(np.concatenate(found), 1), axis=0)
    return rows[(counts[rows] > 0).all(1) & (rows > 0).all(1)]


def fit_repeats(combinations: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose use of lengths is closest to ``counts`` in least squares, by projected gradient steps."""
    weight = (combinations > 0).astype(float)
    target = counts.astype(float)
    target[0] = 0
    shared = np.bincount(combinations.ravel(), weight.ravel(), len(counts))
    step = 1 / np.maximum((shared[combinations] * weight).sum(1), 1)
    repeats = np.zeros(len(combinations))
    for _ in range(steps):
        used = np.bincount(combinations.ravel(), (repeats[:, None] * weight).ravel(), len(counts))
        repeats = np.maximum(0, repeats + step * ((target - used)[combinations] * weight).sum(1))
    return repeats


def _take(left: np.ndarray, most: int, lengths: Counter) -> int:
    """Remove as many sequences of these lengths as asked for and as there are."""
    n = min(most, *(int(left[x]) // times for x, times in lengths.items()))
    for x, times in lengths.items():
        left[x] -= n * times
    return n


def _fitted(left: np.ndarray, combinations: np.ndarray) -> list[tuple[int, Counter]]:
    """Sequences by rounded repeat counts, the most frequent first."""
    repeats = np.rint(fit_repeats(combinations, left)).astype(int)
    kinds = [(int(repeats[k]), Counter(int(x) for x in combinations[k] if x)) for k in np.argsort(-repeats, kind="stable") if repeats[k] > 0]
    return [(n, lengths) for most, lengths in kinds if (n := _take(left, most, lengths))]


def _greedy(left: np.ndarray, shortest: int) -> list[tuple[int, Counter]]:
    """Pack the pieces of at least ``shortest`` tokens, longest first, each with the longest others that fit."""
    window, plan = len(left) - 1, []
    while left[shortest:].any():
        room, lengths, free = window, Counter(), left.copy()
        while room and len(fits := np.flatnonzero(free[: room + 1])):
            x = int(fits[-1])
            times = min(int(free[x]), room // x)
            lengths[x] += times
            free[x] -= times
            room -= times * x
        plan.append((_take(left, int(left.sum()), lengths), lengths))
    return plan


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """Distribute all pieces: ``(repeats, lengths in one sequence)`` for each kind of sequence.

    ``counts[n]`` is the number of pieces of length n, up to the window.  Pieces
    over half a window need the short ones most, so they are served first: in
    pairs that fill the window, then greedily.  Triples share out the rest.
    """
    window, left = len(counts) - 1, counts.copy()
    plan = [(int(left[window]), Counter([window]))] if left[window] else []
    left[window] = 0
    plan += _fitted(left, filling_pairs(left))
    plan += _greedy(left, window // 2 + 1)
    plan += _fitted(left, filling_triples(left))
    return plan + _greedy(left, 1)


def _plan_rows(plan: list[tuple[int, Counter]]) -> list[tuple[int, ...]]:
    """One row for each length of each kind of sequence: which ranks of that length go where."""
    rows, taken, sequence = [], Counter(), 0
    for n, lengths in plan:
        offset = 0
        for x, times in sorted(lengths.items(), reverse=True):
            rows.append((x, taken[x], taken[x] + n * times, times, sequence, offset))
            taken[x] += n * times
            offset += x * times
        sequence += n
    return rows


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces(doc_id, start, length, ...)`` is read several times, so pass a
    stored table.  Repeated rows are packed as often as they occur, other
    columns are kept, and an empty table gives an empty one.
    """
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = pieces.sparkSession.createDataFrame(_plan_rows(plan_sequences(counts)), PLAN_SCHEMA)

    # Ranks within a length come from many buckets, as one length may hold most pieces.
    buckets = max(1, int(counts.sum()) // ROWS_PER_BUCKET)
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_bucket").count().select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start")
    ranked = dealt.withColumn("_rank", F.row_number().over(inside) - 1).join(sizes, ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    # The plan has a few rows for each length up to the window, however many documents there are.
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= from_rank and _rank < to_rank").withColumn("_rank", F.col("_rank") - F.col("from_rank"))
    kept = [F.col(c) for c in pieces.columns]
    return placed.select(*kept, F.expr("first_sequence + _rank div times").alias("sequence_id"), F.expr("first_offset + _rank % times * length").alias("offset"))


def pack_documents(docs: DataFrame, vocabulary_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Encode, cut and pack whole documents; one row per piece, with its place in its document and its sequence."""
    return pack(stored(token_pieces(docs, vocabulary_file, window, end_id), "pieces"), window)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
