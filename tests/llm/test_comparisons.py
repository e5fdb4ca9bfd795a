"""Operators that compare documents, and the pipeline, against brute force on small made-up documents."""

import random

import pytest
from logloom.llm.substrings import remove_repeats


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with exact copies, a chain of near copies, a passage that many share, and odd texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(60)]
    passage = rng.choices(words, k=70)
    texts += [" ".join(rng.choices(words, k=60) + passage + rng.choices(words, k=60)) for _ in range(40)]
    base = rng.choices(words, k=120)
    for _ in range(60):
        base = list(base)
        base[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(base))
    texts += texts[:5] + [texts[7].upper(), None, "", " \n", "one", "ONE", "one two", "one two"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 0, "extra") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string").repartition(3)


def linked(texts, words, of_hundred):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if sets[a] and label[a] != label[b] and 100 * both >= of_hundred * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def without_repeats(texts, window):
    """Every text without the words of windows that start in a text with a smaller number, too."""
    texts = {i: (t or "").split() for i, t in texts}
    first = {}
    for i, w in sorted(texts.items()):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    kept = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    return kept


def test_repeated_passages(docs):
    assert {r["doc_id"]: r["kept_text"] for r in remove_repeats(docs).collect()} == without_repeats(made_up_texts(), 50)


@pytest.mark.parametrize("window", [5, 8])
def test_repeats_among_few_words(spark, window):
    rng = random.Random(window)
    texts = [(i, " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(60)))) for i in range(300)] + [(300, "a " * 5000), (301, "a b " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: r["kept_text"] for r in remove_repeats(docs, window).collect()} == without_repeats(texts, window)
