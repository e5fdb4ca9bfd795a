"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed three-byte subwords.
Embeddings and output layer are trained together by stochastic gradient descent
in numpy, on a bounded sample of labelled documents.  As everything before the
softmax is linear, both layers fold into one table of subword scores, with
which tasks score whole texts at the speed of a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.textbatch import TextSlice, batches, byte_class, slices

BUCKET_BITS = 15
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
SAMPLE = 6_000
CALIBRATION_SHARE = 5
REJECT_BELOW = 0.5

UNKNOWN = "und"

# Every byte that is neither an ASCII letter nor part of a longer character counts as a word boundary.
_BOUNDARY = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))
_FOLDED = np.where(_BOUNDARY, 0, np.arange(256)).astype(np.uint32)
_FOLDED[65:91] = _FOLDED[97:123]


def subwords(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all rows, word ends included, and the index of each row's first; rows are set apart by boundaries."""
    n = len(part.data)
    rows = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    folded = np.zeros(n + 2 * len(part) + 2, np.uint32)
    folded[np.arange(n) + 2 * rows + 1] = _FOLDED[part.data]
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    code = (a | b << np.uint32(8) | c << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    some = np.flatnonzero(b | (a & c))
    edges = part.bounds + 2 * np.arange(len(part.bounds))
    return code[some], np.searchsorted(some, edges)


@dataclass
class LanguageModel:
    """Scores of each subword for each language, and what turns their average into a calibrated probability."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float

    def predict(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Index of the most likely language of each row, and its probability."""
        codes, first = subwords(part)
        counts = np.maximum(np.diff(first), 1)
        sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(column[codes], dtype=np.float64)])[first]) for column in self.scores.T], 1)
        chances = softmax((sums / counts[:, None] + self.bias) * self.sharpness)
        return chances.argmax(1), chances.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def train(labels: list[str], texts: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit the model to labelled documents, each given as distinct subwords and their shares.

    Every fifth document is kept back to calibrate: the sharpness of the
    softmax is the one under which the kept labels are most likely.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    names = np.array([languages.index(x) for x in labels])
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(labels))
    kept, used = (order[::CALIBRATION_SHARE], np.delete(order, np.s_[::CALIBRATION_SHARE])) if len(order) >= 20 * CALIBRATION_SHARE else (order, order)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(used):
            codes, shares = texts[i]
            average = shares @ embeddings[codes]
            error = softmax(average @ output + bias)
            error[names[i]] -= 1
            embeddings[codes] -= 20 * rate * shares[:, None] * (output @ error)
            output -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
    scores = embeddings @ output
    raw = np.array([shares @ scores[codes] + bias for codes, shares in (texts[i] for i in kept)])
    choices = np.geomspace(0.05, 20, 60)
    right = names[kept]
    sharpness = max(choices, key=lambda s: np.log(softmax(raw * s)[np.arange(len(right)), right] + 1e-12).sum())
    return LanguageModel(languages, scores.astype(np.float32), bias, float(sharpness))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Train on at most ``sample`` rows of ``labelled(doc_id, text, lang)``, chosen by a hash of doc_id.

    Rows without a text or a language are left out.  None if no row is left.
    """

    def features(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            for part in slices(batch.column(1)):
                codes, first = subwords(part)
                rows = [np.unique(codes[a:b], return_counts=True) for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array([c.astype("<u2").tobytes() for c, _ in rows], pa.binary()), pa.array([n.astype("<u4").tobytes() for _, n in rows], pa.binary())], names=["lang", "codes", "counts"]
                )

    usable = labelled.where("lang is not null and text is not null")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = usable.join(F.broadcast(chosen.distinct()), "doc_id").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("binary").alias("text"))
    labels, texts = [], []
    for lang, codes, counts in picked.mapInArrow(features, "lang string, codes binary, counts binary").orderBy("lang", "codes", "counts").toLocalIterator():
        if codes:
            n = np.frombuffer(counts, "<u4").astype(float)
            labels.append(lang)
            texts.append((np.frombuffer(codes, "<u2").astype(np.int64), n / n.sum()))
    return train(labels, texts) if labels else None


def name_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``rejected`` to ``docs(text, ...)``, whose columns all stay.

    A text is rejected if its language is more likely wrong than right.  One that
    is null or has no letter is ``und`` with score 0, and rejected as well.
    Without a model, every other text is ``und`` with score 0 too, but kept.
    """

    def predictions(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            for part in slices(batch.column("text").cast(pa.binary())):
                rows = batch.slice(part.first, len(part))
                letters = np.array([has_letter(part.text(i)) for i in range(len(part))]) if part.bounds[-1] else np.zeros(len(part), bool)
                if model is None:
                    names, scores, rejected = [UNKNOWN] * len(part), np.zeros(len(part)), ~letters
                else:
                    best, scores = model.predict(part)
                    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters, strict=True)]
                    scores = np.where(letters, np.clip(scores, 0, 1), 0)
                    rejected = ~letters | (scores < REJECT_BELOW)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names), pa.array(scores), pa.array(rejected)], names=[*rows.schema.names, "lang_pred", "score", "rejected"])

    columns = docs.drop("lang_pred", "score", "rejected")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields)
    return columns.mapInArrow(predictions, f"{fields}, lang_pred string, score double, rejected boolean")


def is_held_out() -> F.Column:
    """One document in four never trains a model: those whose id's checksum leaves the remainder 2."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~is_held_out()))
    return name_languages(docs.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
