"""Repeated byte strings against a dictionary of all strings, on made-up texts."""

import random

import numpy as np

from logloom.llm.suffix_dedup import SuffixBlocks, remove_repeated_strings


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(11)
    passage = "".join(rng.choices("abc é", k=120))
    texts = ["".join(rng.choices("ab", k=rng.randrange(0, 300))) for _ in range(30)]
    texts += ["".join(rng.choices("abcdefgh ", k=80)) + passage[rng.randrange(30) :] + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(50)]
    texts += texts[40:50] + [None, "", "a" * 49, "a" * 50, "a" * 5000, "ab" * 400, "a" * 3000, passage, passage[:50], "x" * 300_000 + passage]
    rng.shuffle(texts)
    return [(i * 2, t) for i, t in enumerate(texts)]


def expected(rows, length):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - length + 1):
            first.setdefault(b[k : k + length], i)
    found = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b) + length, int)
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k : k + length] = 1
        gone = gone[: len(b)]
        found[i] = (len(b), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), bytes(np.frombuffer(b, np.uint8)[gone == 0]))
    return found


def test_repeated_strings(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, version string").repartition(5)
    for length in (50, 33):
        found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_strings(docs, length).collect()}
        assert found == expected(rows, length)


def test_rows_without_id_and_no_rows(spark):
    text = "made up for this test, long enough to be found twice in the table"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_strings(docs).collect())
    assert found == [(0, 0), (3, 0), (3, 0), (4, len(text))]
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    text = rng.integers(97, 99, 3000, np.uint8).tobytes() * 3
    at = np.arange(len(text) - 60)
    (order, new), = SuffixBlocks(text, 60).buckets(at)
    strings = [text[i : i + 60] for i in order]
    assert strings == sorted(strings)
    assert new.tolist() == [True, *(a != b for a, b in zip(strings, strings[1:], strict=False))]
