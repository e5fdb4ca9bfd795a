"""Phrases scored against a plain count, on made-up sentences."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm.collocations import collocations, spelled_phrases
from logloom.llm.double_array import DoubleArrayTrie
from logloom.llm.hash_filter import HashFilter


def made_up_docs() -> list[tuple]:
    rng = random.Random(5)
    words = ["New", "york", "city", "the", "of", "straße", "a", "é", "x" * 1500, "stock", "exchange"]
    rows = []
    for i in range(400):
        text = ""
        for _ in range(rng.randrange(0, 40)):
            text += rng.choice(["New york city", "new York stock exchange", "the", " ".join(rng.choices(words, k=3))]) + rng.choice([" ", "  ", "\t", ", ", ".\n", " ; ", "\r\n"])
        rows.append((text, rng.choice(["en", "en", "de", None, "und"]), i))
    return [*rows, *rows[:9], (None, "en", 1), ("", None, 2), ("word " * 70_000, "fr", 3), (" \n .", "it", 4)]


def expected(rows, most, least):
    langs = {}
    for text, lang, _ in rows:
        f = langs.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            w = tuple(re.findall("[^ \t]+", piece))
            f[()] += len(w)
            for n in range(1, 5):
                f.update(w[k : k + n] for k in range(len(w) - n + 1))
    out = []
    for lang, f in langs.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("per_trie", [1_000_000, 100])
def test_collocations(spark, per_trie):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "text string, lang string, phrase long").repartition(4)
    found = sorted(tuple(r) for r in collocations(docs, most=60, phrases_per_trie=per_trie).collect())
    assert found == expected(rows, 60, 30)
    assert len(found) > 50


def test_memory_follows_distinct_phrases():
    rng = random.Random(6)
    text = " ".join(rng.choices([f"w{i}" for i in range(300)], k=20_000)).encode()
    everything, peaks = HashFilter(20), []
    for copies in (40, 400):
        texts = pa.array([text] * copies, pa.binary())
        tracemalloc.start()
        phrases, hashes, _ = spelled_phrases(texts, np.zeros(copies, np.int32), np.ones(1, np.uint64), everything, everything)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        w = text.split()
        assert len(phrases) == len(set(hashes.tolist()))
        assert set(phrases) == {b" ".join(w[k : k + n]) for n in range(1, 5) for k in range(len(w) - n + 1)}
    assert peaks[1] < 1.5 * peaks[0]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_finds_exactly_its_sequences():
    rng = np.random.default_rng(3)
    rows = np.unique(np.concatenate([rng.integers(0, 5000, (3000, 3)), np.stack([np.full(2000, 7), np.arange(2000), np.zeros(2000, int)], 1)]), axis=0)
    trie = DoubleArrayTrie(rows, np.full(len(rows), 3), 5000)
    tried = np.concatenate([rows, rng.integers(0, 5000, (3000, 3))])
    at, states = np.arange(len(tried)), np.zeros(len(tried), np.int64)
    for k in range(3):
        alive, states = trie.step(states, tried[at, k])
        at = at[alive]
    places = {tuple(r): i for i, r in enumerate(rows.tolist())}
    assert dict(zip(at.tolist(), trie.entry[states].tolist(), strict=True)) == {i: places[tuple(r)] for i, r in enumerate(tried.tolist()) if tuple(r) in places}
