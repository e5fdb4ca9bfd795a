"""Score documents by masked pseudo-likelihood: how well each word fits the words on both sides of it.

The network looks at two words before and two after a masked word, and predicts
the word in two steps, both from this context: first one of 128 classes, then a
member of the class.  Each frequent word is a member by itself.  Rare words share
members; how likely a rare word is within its member follows from its count in
the corpus, kept in a table that has every word.

All tasks start from the same weights, train on the words of their own documents,
and Spark averages the results, so what is learned comes from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.scratch import stored
from logloom.llm.textbatch import LOWER_VALUES, TextSlice, Words, batches, slices

CLASSES = 128
MEMBERS = 128
OWN_MEMBERS = 12_288
SHARED_MEMBERS = CLASSES * MEMBERS - OWN_MEMBERS
LOCAL_WORDS = 1 << 18
DIMENSIONS = 8
OFFSETS = (-2, -1, 1, 2)
MINIBATCH = 8192
RATE = 0.3
SCORED_BYTES = 1 << 18
TRAINED_BYTES = 2 << 20

# What is added to every word's count; a word that the corpus doesn't have counts this much.
UNSEEN = 0.5

_EDGE = CLASSES * MEMBERS
_BLOCK = 1 << 14


def word_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and the index of each row's first."""
    words = Words(part)
    return words.hashes(LOWER_VALUES).view(np.int64), words.first


def contexts(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Members of the words around each word; beyond a row's ends lies an edge."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    padded = np.full(len(members) + 2 * len(first), _EDGE)
    at = np.arange(len(members)) + 2 * rows + 2
    padded[at] = members
    return np.stack([padded[at + o] for o in OFFSETS], 1)


@dataclass
class Vocabulary:
    """The count of every word, as a table, and what tasks need to know of it.

    ``words`` are the hashes of the most frequent words in ascending order, with
    their counts and members.  ``totals`` has the words of each member, every
    count raised by ``UNSEEN``; members that words share leave as much again for
    words that the corpus doesn't have.
    """

    table: DataFrame
    words: np.ndarray
    counts: np.ndarray
    members: np.ndarray
    totals: np.ndarray

    def lookup(self) -> Lookup:
        return Lookup(self.words, self.counts, self.members, self.totals)


@dataclass
class Lookup:
    """The part of a vocabulary that every task holds."""

    words: np.ndarray
    counts: np.ndarray
    members: np.ndarray
    totals: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Member of each word, and its count; that of words only the table has is -1."""
        members, counts = OWN_MEMBERS + hashes % SHARED_MEMBERS, np.full(len(hashes), -1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            members[known], counts[known] = self.members[at[known]], self.counts[at[known]]
        return members, counts


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    return scores


def _groups(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class that occurs, and where."""
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return ((k, order[edges[k] : edges[k + 1]]) for k in range(CLASSES) if edges[k] < edges[k + 1])


def _move(weights: np.ndarray, gradient: np.ndarray, squares: np.ndarray) -> None:
    """Gradient descent in steps that get shorter for each weight the more it has moved (Adagrad), so rare words learn as well."""
    squares += gradient * gradient
    weights -= np.float32(RATE) * gradient / np.sqrt(squares)


def _descend(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """One step for a softmax layer; returns the gradient of each row of its input.  The bias stays: it says how frequent each target is."""
    error = np.exp(_log_softmax(x @ weights + bias))
    error[np.arange(len(targets)), targets] -= 1
    back = error @ weights.T
    _move(weights, x.T @ error, squares)
    return back


@dataclass
class Network:
    """Embeddings of the context words, a softmax layer for the class, and one for the members of each class."""

    embeddings: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def initial(cls, totals: np.ndarray) -> Network:
        """A network that knows how frequent each member is, and nothing of contexts yet."""
        rng, width = np.random.default_rng(11), len(OFFSETS) * DIMENSIONS
        by_class = totals.reshape(CLASSES, MEMBERS)
        parts = rng.normal(0, 0.3, (_EDGE + 1, DIMENSIONS)), np.zeros((width, CLASSES)), np.log(by_class.sum(1)), np.zeros((CLASSES, width, MEMBERS)), np.log(by_class)
        return cls(*(x.astype(np.float32) for x in parts))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.embeddings, self.classes, self.class_bias, self.members, self.member_bias

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def with_weights(self, flat: np.ndarray) -> Network:
        """A network of the same shape with other weights."""
        ends = np.cumsum([x.size for x in self.parts()])
        return Network(*(flat[b - x.size : b].reshape(x.shape) for x, b in zip(self.parts(), ends, strict=True)))

    def _input(self, around: np.ndarray) -> np.ndarray:
        return self.embeddings[around].reshape(len(around), len(OFFSETS) * DIMENSIONS)

    def log_chances(self, around: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Log-probability of each member between the words around it."""
        x, logs = self._input(around), np.zeros(len(members), np.float32)
        for k, at in _groups(members // MEMBERS):
            inner = x[at]
            logs[at] = _log_softmax(inner @ self.classes + self.class_bias)[:, k]
            logs[at] += _log_softmax(inner @ self.members[k] + self.member_bias[k])[np.arange(len(at)), members[at] % MEMBERS]
        return logs

    def learn(self, around: np.ndarray, members: np.ndarray, squares: Network) -> None:
        """One step of gradient descent on a minibatch; ``squares`` holds the squared gradients of all steps so far."""
        x = self._input(around)
        back = _descend(self.classes, squares.classes, self.class_bias, x, members // MEMBERS)
        for k, at in _groups(members // MEMBERS):
            back[at] += _descend(self.members[k], squares.members[k], self.member_bias[k], x[at], members[at] % MEMBERS)
        words, inverse = np.unique(around, return_inverse=True)
        back = back.reshape(-1, DIMENSIONS)
        gradient = np.stack([np.bincount(inverse.ravel(), column, len(words)) for column in back.T], 1).astype(np.float32)
        moved, sums = self.embeddings[words], squares.embeddings[words]
        _move(moved, gradient, sums)
        self.embeddings[words], squares.embeddings[words] = moved, sums


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def learn_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count every word of all documents; the counts stay in a stored table, of which the most frequent words reach the driver."""

    def count(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(found):
            for part in slices(batch.column(1), TRAINED_BYTES):
                words, n = np.unique(word_hashes(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    table = stored(_texts(docs).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    sizes = table.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    few = sizes["n"][sizes["count"].cumsum() <= LOCAL_WORDS]
    frequent = table.where(F.col("n") >= (int(few.min()) if len(few) else 1 << 62)).toPandas()
    words, counts = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    order = np.lexsort([words, -counts])
    words, counts = words[order], counts[order]
    shared = OWN_MEMBERS + words % SHARED_MEMBERS
    own = slice(0, OWN_MEMBERS)
    # Half of what a shared member has besides the counts is for words of the corpus, half for others.
    totals = np.full(CLASSES * MEMBERS, 2 * UNSEEN)
    sums = table.groupBy(F.expr(f"pmod(word, {SHARED_MEMBERS})").alias("at")).agg(F.sum(F.col("n") + 2 * UNSEEN).alias("total")).toPandas()
    totals[OWN_MEMBERS + sums["at"].to_numpy(np.int64)] += sums["total"].to_numpy(float)
    np.subtract.at(totals, shared[own], counts[own] + 2 * UNSEEN)
    members = shared.copy()
    members[own] = np.arange(len(members[own]))
    totals[members[own]] = counts[own] + UNSEEN
    order = np.argsort(words)
    return Vocabulary(table, words[order], counts[order], members[order], totals)


def learn_network(docs: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on every word of all documents, each masked in turn, and average the tasks' networks."""
    lookup = vocabulary.lookup()

    def train(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.initial(lookup.totals), 0
        squares = network.with_weights(np.ones(len(network.flat()), np.float32))
        for batch in batches(found):
            for part in slices(batch.column(1), TRAINED_BYTES):
                hashes, first = word_hashes(part)
                members = lookup.find(hashes)[0]
                around = contexts(members, first)
                order = np.random.default_rng(len(members)).permutation(len(members))
                for k in range(0, len(order), MINIBATCH):
                    at = order[k : k + MINIBATCH]
                    network.learn(around[at], members[at], squares)
                seen += len(members)
        if seen:
            weights = network.flat()
            blocks = [weights[k : k + _BLOCK].tobytes() for k in range(0, len(weights), _BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array(blocks, pa.binary()), pa.array(np.full(len(blocks), seen))], names=["block", "weights", "seen"])

    def average(found: pa.Table) -> pa.Table:
        seen = found["seen"].to_numpy()
        mean = sum(np.frombuffer(w.as_py(), np.float32) * (n / seen.sum()) for w, n in zip(found["weights"], seen, strict=True))
        return pa.table({"block": found["block"][:1], "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    trained = _texts(docs).mapInArrow(train, "block long, weights binary, seen long")
    blocks = trained.groupBy("block").applyInArrow(average, "block long, weights binary").collect()
    network = Network.initial(vocabulary.totals)
    return network.with_weights(np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(blocks, key=lambda r: r["block"])), np.float32)) if blocks else network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: doc_id, n_words, log_likelihood (a sum over all words), mean_log_likelihood.

    A null or empty text, or one of white space, has no words, the sum 0 and no mean.
    """
    lookup = vocabulary.lookup()

    def scores(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and one for each of its words whose count only the table has."""
        row = TaskContext.get().partitionId() << 40
        for batch in batches(found):
            for part in slices(batch.column(1), SCORED_BYTES):
                hashes, first = word_hashes(part)
                members, counts = lookup.find(hashes)
                logs = network.log_chances(contexts(members, first), members).astype(np.float64)
                shared, rare = members >= OWN_MEMBERS, np.flatnonzero(counts < 0)
                logs[shared] += np.log(np.where(counts < 0, 1, counts + UNSEEN) / lookup.totals[members])[shared]
                sums = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[first])
                rows = row + np.arange(len(part))
                owners = np.searchsorted(first, rare, "right") - 1
                ids = batch.column(0).slice(part.first, len(part))
                # A document's own row has no word to look up; its number stands there to spread these rows over the tasks.
                columns = [np.concatenate(x) for x in ((rows, rows[owners]), (rows, hashes[rare]), (np.zeros(len(rows), bool), np.ones(len(rare), bool)), (np.diff(first), np.zeros(len(rare), np.int64)), (sums, np.zeros(len(rare))))]
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([ids, pa.nulls(len(rare), pa.int64())]), *map(pa.array, columns)], names=["doc_id", "row", "word", "rare", "n_words", "score"])
                row += len(part)

    found = _texts(docs).mapInArrow(scores, "doc_id long, row long, word long, rare boolean, n_words long, score double")
    score = F.when(F.col("rare"), F.log(F.coalesce("n", F.lit(0)) + UNSEEN)).otherwise(F.col("score"))
    summed = found.join(vocabulary.table, "word", "left").groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum(score).alias("log_likelihood")).drop("row")
    return summed.withColumn("mean_log_likelihood", F.expr("if(n_words > 0, log_likelihood / n_words, null)"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole corpus and score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = learn_vocabulary(docs)
    return score_documents(docs, vocabulary, learn_network(docs, vocabulary))
