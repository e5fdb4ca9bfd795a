"""Token ids as directly addressable codes: any token can be read without decoding its neighbours.

An id is split into bytes, lowest first.  Level k holds the k-th byte of every
id that has one.  A bitmap per level marks the ids that go on to the next
level, and a directory of counts turns a position in one level into the
position in the next: where a token's byte lies follows from ranks alone.

A code table is a Parquet table of segments.  A segment holds the tokens of
some consecutive documents, the documents' ids and their token counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.scratch import scratch_path
from logloom.llm.textbatch import batches, slices
from logloom.llm.tokens import encoder_for, tokenizer_file

END_ID = 2
SEGMENT_TOKENS = 1 << 18
RANK_BYTES = 64

CODES_SCHEMA = "part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, levels array<binary>, more array<binary>, ranks array<binary>"


@dataclass
class DirectCodes:
    """The codes of one segment: bytes, continuation bits and rank directory of each level."""

    levels: list[np.ndarray]
    more: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        codes, rest = cls([], [], []), ids.astype(np.uint32)
        while True:
            goes_on = rest > 0xFF
            bits = np.packbits(goes_on, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES), dtype=np.uint32) if len(bits) else np.zeros(0, np.uint32)
            codes.levels.append((rest & 0xFF).astype(np.uint8))
            codes.more.append(bits)
            codes.ranks.append((np.cumsum(ones) - ones).astype(np.uint32))
            if not goes_on.any():
                return codes
            rest = rest[goes_on] >> 8

    def all(self) -> np.ndarray:
        """Every id of the segment, in order."""
        ids = np.zeros(len(self.levels[0]), np.uint32)
        at = np.arange(len(ids))
        for k, level in enumerate(self.levels):
            ids[at] |= level.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(self.more[k], count=len(level), bitorder="little").astype(bool)]
        return ids

    def __getitem__(self, position: int) -> int:
        """One id, from one byte, one bit and one rank per level."""
        if not 0 <= position < len(self.levels[0]):
            raise IndexError(position)
        value = 0
        for k, level in enumerate(self.levels):
            value |= int(level[position]) << 8 * k
            byte, bit = divmod(position, 8)
            if not self.more[k][byte] >> bit & 1:
                break
            block = byte // RANK_BYTES
            before = int(np.bitwise_count(self.more[k][block * RANK_BYTES : byte]).sum()) + (int(self.more[k][byte]) & (1 << bit) - 1).bit_count()
            position = int(self.ranks[k][block]) + before
        return value

    @classmethod
    def from_row(cls, row: dict) -> DirectCodes:
        """From the columns of a segment, as Spark or Arrow return them."""
        return cls(*([np.frombuffer(x, kind) for x in row[name]] for name, kind in (("levels", np.uint8), ("more", np.uint8), ("ranks", np.uint32))))


def write_token_codes(docs: DataFrame, path: str, vocabulary_file: str, end_id: int | None = END_ID, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode the whole text of every row of ``docs(doc_id, text, ...)`` and write a code table in ascending doc_id order.

    ``end_id`` follows each document's ids, if given.  A null or empty text has
    only that id.  Rows without a doc_id come first, repeated rows are each
    written, other columns are ignored, and an empty input gives an empty table.
    """
    vocabulary = _read_text(vocabulary_file)

    def segments(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        counts: list[int] = []
        parts: list[np.ndarray] = []
        for batch in batches(found):
            names = batch.column(0).to_pylist()
            for some in slices(batch.column(1)):
                ids, first = encoder.encode(some)
                if end_id is not None:
                    ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                doc_ids += names[some.first : some.first + len(some)]
                counts += np.diff(first).tolist()
                parts.append(ids)
                if sum(map(len, parts)) >= segment_tokens:
                    yield _segment(part, number, doc_ids, counts, np.concatenate(parts))
                    doc_ids, counts, parts, number = [], [], [], number + 1
        if doc_ids:
            yield _segment(part, number, doc_ids, counts, np.concatenate(parts))

    ordered = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, CODES_SCHEMA).write.option("compression", "zstd").parquet(path)


def _read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _segment(part: int, number: int, doc_ids: list, counts: list[int], ids: np.ndarray) -> pa.RecordBatch:
    codes = DirectCodes.of(ids)
    binary = pa.list_(pa.binary())
    columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))]
    columns += [pa.array([[x.tobytes() for x in level]], binary) for level in (codes.levels, codes.more, codes.ranks)]
    return pa.RecordBatch.from_arrays(columns, names=["part", "segment", "n_tokens", "doc_ids", "doc_tokens", "levels", "more", "ranks"])


def segment_starts(codes: DataFrame) -> DataFrame:
    """The number of tokens before each segment, from two small running sums: over parts, and over each part's segments."""
    sizes = codes.select("part", "segment", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", "segment", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("before")).join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("before")).alias("segment_start"))


def read_documents(codes: DataFrame) -> DataFrame:
    """Decode a code table to one row per document: doc_id, start, n_tokens and ids (little-endian 32-bit)."""

    def documents(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            for row in batch.to_pylist():
                ids = DirectCodes.from_row(row).all().astype("<u4")
                ends = np.cumsum(np.array(row["doc_tokens"], np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["part", "segment", "doc_id", "at", "n_tokens", "ids"],
                )

    return codes.mapInArrow(documents, "part int, segment int, doc_id long, at long, n_tokens long, ids binary")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' ids as a code table, read it back, and return each document's place, length and checksum."""
    path = scratch_path(spark, "token-codes")
    write_token_codes(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file())
    codes = spark.read.schema(CODES_SCHEMA).parquet(path)
    found = read_documents(codes).select("part", "segment", "doc_id", "at", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(segment_starts(codes), ["part", "segment"]).select("doc_id", (F.col("segment_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
