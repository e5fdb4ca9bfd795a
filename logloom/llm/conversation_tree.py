"""A tree of the beginnings that conversations share, as a plan for reusing work on common prefixes.

Conversations are sorted by their turns, so those that begin alike lie side by
side, in chunks of bounded size.  Within a chunk, each prefix finds the first and
the last conversation that has it by binary search over a sparse table of range
minima of the neighbours' common lengths.  The few prefixes that reach across a
chunk's edge are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.scratch import stored
from logloom.llm.textbatch import ranges

NODE_SCHEMA = (
    "key binary, parent_key binary, chunk long, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends binary"
)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class RangeMinima:
    """A sparse table: the minimum of every run of values whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each inclusive range."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            found[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last place linked to each place by values of ``least`` or more; value ``i`` links ``i - 1`` and ``i``."""
        left, right, n = at.copy(), at.copy(), len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            level, step = self.levels[k], 1 << k
            start = np.minimum(right + 1, len(level) - 1)
            right += np.where((right + step < n) & (level[start] >= least), step, 0)
            start = np.maximum(left - step + 1, 0)
            left -= np.where((left >= step) & (level[np.minimum(start, len(level) - 1)] >= least), step, 0)
        return left, right


class Chunk:
    """Neighbouring conversations in sorted order, with those just before and after them."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks().sort_by("at")
        turns, words = table["turns"].combine_chunks(), table["words"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())]).astype(np.int64)
        self.digests = np.frombuffer(b"".join(turns.flatten().to_pylist()), np.dtype("V16"))
        common = self._common(bounds)
        edge = table["edge"].to_numpy()
        own = np.flatnonzero(edge == 0)
        self.n = len(own)
        # links[i] is what conversations i - 1 and i share, those of other chunks included; nothing lies beyond the ends.
        self.links = np.concatenate([common[own[:1]], common[own[1:]], common[own[-1:] + 1]])
        self.starts, self.lengths = bounds[own], np.diff(bounds)[own]
        self.sums = np.concatenate([[0], np.cumsum(words.flatten().to_numpy())])
        self.conv_ids = table["conv_id"].to_numpy()[own]

    def _common(self, bounds: np.ndarray) -> np.ndarray:
        """How many first turns each conversation shares with the one before it; -1 at both ends."""
        lengths = np.diff(bounds)
        most = np.minimum(lengths[1:], lengths[:-1])
        pairs = self.digests.view(np.uint64).reshape(-1, 2)
        differ = np.flatnonzero((pairs[ranges(bounds[1:-1], most)] != pairs[ranges(bounds[:-2], most)]).any(axis=1))
        ends = np.cumsum(most)
        found = np.append(differ, ends[-1:].sum())[np.searchsorted(differ, ends - most)]
        return np.concatenate([[-1], np.minimum(found, ends) - (ends - most), [-1]]).astype(np.int64)

    def words(self, conversation: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Words in the first ``depth`` turns."""
        return self.sums[self.starts[conversation] + np.maximum(depth, 0)] - self.sums[self.starts[conversation]]

    def keys(self, conversation: int, depth: int) -> list[bytes]:
        """Names of the prefixes of 0 to ``depth`` turns, alike in every chunk."""
        state, found = hashlib.sha256(), []
        for k in range(depth + 1):
            found.append(state.digest())
            if k < depth:
                state.update(self.digests[self.starts[conversation] + k].tobytes())
        return found

    def nodes(self, chunk: int) -> pa.RecordBatch:
        """The prefixes of this chunk's conversations, counted within the chunk."""
        n, links, lengths = self.n, self.links, self.lengths
        inner = links[:n].copy()
        inner[0] = -1
        minima = RangeMinima(inner)
        at = np.concatenate([np.arange(n), np.arange(1, n)])
        depth = np.concatenate([lengths, inner[1:]])
        left, right = minima.extents(at, depth)
        order = np.lexsort((-depth, right, left))
        left, right, depth = left[order], right[order], depth[order]
        new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)]
        left, right, deepest = left[new], right[new], depth[new]
        # All depths between the branch above and the deepest common one have the same members.
        above = np.maximum(inner[left], np.append(inner, -1)[right + 1])
        some = np.repeat(np.arange(len(left)), deepest - above)
        depth = ranges(above + 1, deepest - above)
        left, right, is_deepest = left[some], right[some], depth == deepest[some]

        conv_ids = RangeMinima(self.conv_ids)
        parent_left, parent_right = minima.extents(left, depth - 1)
        before = self.words(left, depth - 1)
        shared = np.concatenate([[0], np.cumsum(self.words(np.arange(n), links[:n]))])
        leaves = np.concatenate([[0], np.cumsum(lengths > links[1:])])
        branches = np.flatnonzero(lengths > links[:n])
        branches = np.sort(links[branches] * (n + 1) + branches)
        children = np.searchsorted(branches, depth * (n + 1) + right, "right") - np.searchsorted(branches, depth * (n + 1) + left, "right")
        children = np.where(is_deepest, children, 0) + ((links[left] <= depth) & (lengths[left] > depth))

        same = np.append((links[1:n] == lengths[1:]) & (lengths[1:] == lengths[:-1]), False)
        last_equal = np.flatnonzero(~same)
        last_equal = last_equal[np.searchsorted(last_equal, np.arange(n))]
        ending = np.flatnonzero(is_deepest & (lengths[left] == depth))
        ends = [b""] * len(left)
        for i, a, b in zip(ending.tolist(), left[ending].tolist(), last_equal[left[ending]].tolist(), strict=True):
            ends[i] = ",".join(map(str, self.conv_ids[a : b + 1].tolist())).encode()

        firsts, lasts = self.keys(0, max(int(links[0]), -1)) if links[0] >= 0 else [], self.keys(n - 1, int(links[n])) if links[n] >= 0 else []

        def names(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> list[bytes | None]:
            found: list[bytes | None] = [None] * len(left)
            for keys, here in ((firsts, left == 0), (lasts, right == n - 1)):
                for i in np.flatnonzero(here & (depth < len(keys)) & (depth >= 0)).tolist():
                    found[i] = keys[depth[i]]
            return found

        keys = names(left, right, depth)
        columns = {
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(names(parent_left, parent_right, depth - 1), pa.binary()),
            "chunk": np.full(len(left), chunk),
            "depth": depth,
            "conv_id": conv_ids.minimum(left, right),
            "parent_conv_id": pa.array(conv_ids.minimum(parent_left, parent_right), mask=depth == 0),
            "n_convs": right - left + 1,
            "n_children": children.astype(np.int64),
            "n_leaves": leaves[right + 1] - leaves[left],
            "saved_tokens": shared[right + 1] - shared[left + 1] + self.words(left, np.maximum(links[left], depth - 1)) - (right - left + 1) * before,
            "ends_sha256": pa.array([hashlib.sha256(e).hexdigest() if k is None else None for k, e in zip(keys, ends, strict=True)], pa.string()),
            "ends": pa.array([None if k is None or not e else e for k, e in zip(keys, ends, strict=True)], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)


def _hash_ends(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per key from pieces in order; only the checksum's state is held."""
    key, state = None, None
    for batch in found:
        done = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            if name == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = name, hashlib.sha256()
            state.update(piece.as_py())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "checksum": pa.array([c for _, c in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "checksum": pa.array([state.hexdigest()], pa.string())})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, chunks: int | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one (depth 0) to whole ones.

    Takes ``turns(conv_id, turn, role, text, ...)``, ordered by turn with null
    first; turns of one number stand in an order that only their contents fix,
    and repeated rows are turns of their own.
    ``conversations(conv_id)`` may name more of them, which have no turns.  Null
    roles and texts are empty, rows without a conv_id are left out, and without
    any conversation there are no rows.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id
    (that of the beginning one turn shorter), n_convs, n_children, n_leaves
    (beginnings that nothing continues, in the subtree), saved_tokens (words that
    need no second pass if every common beginning is processed once, in the
    subtree) and ends_sha256 (over the comma-joined conv_ids of those that end
    here).  A conversation travels as 20 bytes a turn, not as its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, 16)
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    listed = each.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("t"))
    listed = listed.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.words").alias("words"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        listed = listed.join(known, "conv_id", "full").select("conv_id", *(F.coalesce(c, F.array().cast(t)).alias(c) for c, t in (("turns", "array<binary>"), ("words", "array<int>"))))
    order = ["turns", "conv_id"]
    dealt = listed.repartitionByRange(chunks, *order) if chunks else listed.repartitionByRange(*order)
    placed = stored(dealt.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "conversations")
    placed = placed.withColumn("chunk", F.shiftright("at", 33)).withColumn("edge", F.lit(0))

    ends = placed.groupBy("chunk").agg(F.min(F.struct("at", "turns")).alias("first"), F.max(F.struct("at", "turns")).alias("last"))
    along = Window.orderBy("chunk")
    near = ends.select("chunk", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    near = near.select("chunk", F.explode(F.array(F.struct(F.lit(-1).alias("edge"), F.col("before").alias("c")), F.struct(F.lit(1).alias("edge"), F.col("after").alias("c")))).alias("n"))
    near = near.where("n.c is not null").select(
        F.lit(0).cast("long").alias("conv_id"), "n.c.turns", F.transform("n.c.turns", lambda _: F.lit(0)).alias("words"), "n.c.at", "chunk", "n.edge")

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([Chunk(table).nodes(key[0].as_py())])

    nodes = stored(placed.unionByName(near).groupBy("chunk").applyInArrow(count, NODE_SCHEMA), "prefixes")
    across = nodes.where("key is not null")
    pieces = across.where("ends is not null").select("key", "chunk", "ends").repartition("key").sortWithinPartitions("key", "chunk")
    merged = across.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS))
    merged = stored(merged.join(pieces.mapInArrow(_hash_ends, "key binary, checksum string"), "key", "left").withColumn("ends_sha256", F.coalesce("checksum", F.lit(_NO_ENDS))), "prefixes")
    columns = ["parent_key", "parent_conv_id", "depth", "conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.where("key is null").select(*columns).union(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    return whole.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id"), *_SUMS, "ends_sha256")
