"""The prefix tree against a plain dictionary of prefixes, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from logloom.llm.conversation_tree import prefix_tree


def made_up_turns() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for c in range(400):
        n = rng.choice([1, 1, 2, 3, 4, 6])
        for t in range(n):
            rows.append((c * 3, None if t == 0 else t, rng.choice(["user", None]) if t else "user", rng.choice(["hi", "hi there", "", None, "ok " * 30]) if t else rng.choice(["hi"] * 5 + ["yo", None])))
    rows += [(9000 + i, 1, "user", "all the same") for i in range(150)]
    rows += [(9500 + i, t, "user", "long") for i in range(2) for t in range(300)]
    return rows + [(None, 1, "user", "nobody"), (7000, 1, "a", "b"), (7000, 1, "a", "b")]


def expected(rows, more):
    convs = defaultdict(list)
    for c, *turn in rows:
        if c is not None:
            convs[c].append((turn[0] is not None, turn[0] or 0, turn[1] or "", turn[2] or ""))
    for c in more:
        convs[c] += []
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        path = tuple(t[2:] for t in sorted(convs[c]))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].split()) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("chunks", [1, 7, 40])
def test_prefix_tree(spark, chunks):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string").withColumnRenamed("x", "chunk").repartition(3)
    more = [5, 7000, 8000]
    found = prefix_tree(turns, spark.createDataFrame([(i,) for i in more], "conv_id long"), chunks).fillna(-1, "parent_conv_id")
    assert sorted(tuple(r) for r in found.collect()) == expected(made_up_turns(), more)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_one_conversation_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = prefix_tree(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in found] == [(4, 0, None, 1, 0, 1, 0)]
