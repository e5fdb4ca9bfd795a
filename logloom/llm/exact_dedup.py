"""Exact deduplication of whole texts with Patricia tries.

Each task first inserts its own texts into a trie whose terminal nodes hold the
smallest doc_id and the number of copies, so a text with very many copies
leaves each task only once.  What is left is dealt out by length and content
hash and sorted by them.  A second trie then compares full texts; as soon as the
keys move on, the finished subtree is handed out and dropped from memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.textbatch import batches

TRIE_BYTES = 64 << 20

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

OWNERS_SCHEMA = "n_bytes long, digest binary, text binary, keep_id long, copies long"


def normalised(text: bytes | None) -> bytes:
    """Each run of ASCII white space as one space; null as empty."""
    text = (text or b"").translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class Node:
    """A node of a compressed trie: the bytes that lead to it, its children by first byte, and the owner if a text ends here."""

    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes) -> None:
        self.label, self.children = label, {}
        self.owner: int | None = None
        self.copies = 0


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Texts with the smallest identifier and the number of copies of each."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.label) + 200
            elif not text.startswith(child.label, at):
                shared = _common(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                self.size += 200
                child = upper
            node, at = child, at + len(child.label)
        # A row without an identifier owns its text only while no other row does.
        node.owner = owner if node.owner is None else node.owner if owner is None else min(node.owner, owner)
        node.copies += copies

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Hand out all owners, subtree by subtree, and free each one."""
        stack = [(b"", self.root)]
        self.root, self.size = Node(b""), 0
        while stack:
            before, node = stack.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            stack += [(text, child) for child in node.children.values()]
            node.children = {}


def _owner_batches(owners: Iterable[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        texts, ids, copies = zip(*rows, strict=True)
        digests = [hashlib.sha256(t).digest() for t in texts]
        return pa.RecordBatch.from_arrays([pa.array([len(t) for t in texts], pa.int64()), pa.array(digests, pa.binary()), pa.array(texts, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())], names=["n_bytes", "digest", "text", "keep_id", "copies"])

    for row in owners:
        rows.append(row)
        size += len(row[0])
        if size > 4 << 20:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _local_owners(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owners among a task's own rows; a trie that grows too large is spilled, and its texts meet again later."""
    trie = OwnerTrie()
    for batch in batches(found):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            trie.insert(normalised(text.as_py()), doc_id)
            if trie.size > TRIE_BYTES:
                yield from _owner_batches(trie.spill())
    yield from _owner_batches(trie.spill())


def _final_owners(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner of each distinct text of a partition sorted by length and digest."""

    def owners() -> Iterator[tuple[bytes, int | None, int]]:
        trie, key = OwnerTrie(), None
        for batch in batches(found):
            for i in range(batch.num_rows):
                n_bytes, digest, text, keep_id, copies = (column[i].as_py() for column in batch.columns)
                if (n_bytes, digest) != key:
                    yield from trie.spill()
                    key = n_bytes, digest
                trie.insert(text, keep_id, copies)
        yield from trie.spill()

    for batch in _owner_batches(owners()):
        yield batch.select(["n_bytes", "digest", "keep_id", "copies"])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row for each distinct normalised text: n_bytes, digest (SHA-256), keep_id (smallest doc_id), copies."""
    local = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_local_owners, OWNERS_SCHEMA)
    dealt = local.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
    return dealt.mapInArrow(_final_owners, "n_bytes long, digest binary, keep_id long, copies long")


def _digests(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(found):
        digests = [hashlib.sha256(normalised(text.as_py())).digest() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def assign_owners(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, ...)``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    has become one space; a null text counts as empty.  The row with the
    smallest doc_id stays.  Rows that repeat a doc_id share its decision.
    Among equal texts of which none has a doc_id, all stay.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_digests, "doc_id long, digest binary")
    joined = named.join(text_owners(docs), "digest")
    return joined.select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, for all documents."""
    return assign_owners(spark.read.parquet(f"{data_dir}/documents.parquet"))
