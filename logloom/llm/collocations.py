"""Find phrases whose words occur together far more often than apart.

A phrase can only be frequent if each phrase within it is.  Two cheap passes
count phrases by hash, which never counts too few, and leave the candidates.
Those become double-array tries of bounded size, which are broadcast; numpy then
advances the states of all text positions together, one word at a time, and
counts the phrases that they reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.double_array import DoubleArrayTrie
from logloom.llm.hash_filter import HashFilter, frequent_hashes, index_bits
from logloom.llm.scratch import stored
from logloom.llm.textbatch import LOWER_VALUES, TextSlice, Words, batches, byte_class, gram_hashes, mix, slices

MOST_WORDS = 4
LEAST_COUNT = 30
PHRASES_PER_TRIE = 2_000_000
COUNTED_BYTES = 2 << 20
ENTRIES_PER_SHARD = 1 << 16
_KEYS_PER_PART = 4_000_000

_BREAKS = byte_class(b".,;:!?\n\v\f\r")
_SEPARATORS = _BREAKS | byte_class(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces:
    """The lower-cased words of a slice of texts, with the piece between punctuation marks that each lies in."""

    def __init__(self, part: TextSlice, langs: np.ndarray) -> None:
        self.part, self.words = part, Words(part, _SEPARATORS)
        rows = self.words.rows()
        self.langs = langs[part.first + rows]
        self.piece = np.cumsum(_BREAKS[part.data])[self.words.starts] + rows if len(rows) else rows

    def phrases(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words that lie in one piece."""
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[: max(0, len(self.piece) - n + 1)])

    def texts(self) -> pa.Array:
        """The words themselves."""
        w, inside = self.words, ~_SEPARATORS[self.part.data]
        offsets = np.concatenate([[0], np.cumsum(w.ends - w.starts)]).astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(w.starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[self.part.data[inside]])])


def _hashes(pieces: Pieces, words: np.ndarray, lang_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all phrases of ``n`` words; equal phrases of one language have equal hashes."""
    at = pieces.phrases(n)
    return at, mix(gram_hashes(words, n)[at] + lang_hashes[pieces.langs[at]] + np.uint64(n)) if len(at) else np.zeros(0, np.uint64)


def _languages(column: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Number of each row's language, the languages, and their hashes."""
    coded = column.cast(pa.binary()).dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashes = np.array([int.from_bytes((name * 8)[:8], "little") ^ len(name) << 56 for name in names], np.uint64)
    return coded.indices.to_numpy(), names, mix(hashes)


def _possible(pieces: Pieces, lang_hashes: np.ndarray, shorter: HashFilter, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``n`` words all of whose words and pairs of words pass the filter of shorter phrases."""
    words = pieces.words.hashes(LOWER_VALUES)
    at, hashes = _hashes(pieces, words, lang_hashes, n)
    if n < 2 or shorter.bitmap is None:
        return at, hashes
    size = min(n - 1, 2)
    starts, short = _hashes(pieces, words, lang_hashes, size)
    good = np.zeros(len(words) + 1, bool)
    good[starts] = shorter.passes(short)
    keep = np.logical_and.reduce([good[at + k] for k in range(n - size + 1)])
    return at[keep], hashes[keep]


def frequent_phrases(docs: DataFrame, n_words: int, lengths: tuple[int, ...], least: int, shorter: HashFilter) -> HashFilter:
    """Find the phrases of the given lengths that may occur ``least`` times over all documents."""

    def found(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        langs, _, lang_hashes = _languages(batch.column(0))
        for part in slices(batch.column(1)):
            pieces = Pieces(part, langs)
            for n in lengths:
                yield _possible(pieces, lang_hashes, shorter, n)[1]

    return frequent_hashes(docs, found, len(lengths) * n_words, shorter.bits, least)


def spelled_phrases(texts: pa.Array, langs: np.ndarray, lang_hashes: np.ndarray, short: HashFilter, long: HashFilter) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Each distinct phrase of a batch that passes the filters, with its hash and the number of its language.

    Of every slice, only what no earlier one had is kept.  So memory follows the
    distinct phrases and not the length of the texts.
    """
    seen, phrases, hashes, spoken = np.zeros(0, np.uint64), [], [], []
    for part in slices(texts, COUNTED_BYTES):
        pieces, some = Pieces(part, langs), []
        for n in range(1, MOST_WORDS + 1):
            at, found = _possible(pieces, lang_hashes, short, n)
            good = (short if n <= 2 else long).passes(found)
            some.append((found[good], at[good], at[good] + n - 1))
        found, starts, ends = (np.concatenate(x) for x in zip(*some, strict=True))
        found, first = np.unique(found, return_index=True)
        new = ~np.isin(found, seen, assume_unique=True)
        found, starts, ends = found[new], starts[first[new]], ends[first[new]]
        seen = np.sort(np.concatenate([seen, found]), kind="stable")
        lower = _LOWER[part.data].tobytes()
        phrases += [b" ".join(lower[a:b].split()) for a, b in zip(pieces.words.starts[starts].tolist(), pieces.words.ends[ends].tolist(), strict=True)]
        hashes.append(found)
        spoken.append(pieces.langs[starts])
    return phrases, np.concatenate(hashes), np.concatenate(spoken)


def candidate_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to four words that may occur ``least`` times in their language: lang, phrase.

    Each language also has the phrase without words, which occurs at every word.
    """
    n_words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 5
    nothing = HashFilter(index_bits(n_words))
    short = frequent_phrases(docs, n_words, (1, 2), least, nothing)
    long = frequent_phrases(docs, n_words, tuple(range(3, MOST_WORDS + 1)), least, short)

    parts = max(16, n_words // _KEYS_PER_PART)

    def spell(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch names its candidates once, packed by language and part."""
        for batch in batches(found):
            langs, names, lang_hashes = _languages(batch.column(0))
            phrases, hashes, spoken = spelled_phrases(batch.column(1), langs, lang_hashes, short, long)
            group = spoken.astype(np.int64) * parts + (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group, phrases = group[order], [phrases[i] for i in order.tolist()]
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, np.int64)
            packed = [b"\n".join(sorted(phrases[a:b])) for a, b in zip(edges, edges[1:], strict=False)]
            group = [*group[edges[:-1]].tolist(), *(i * parts for i in range(len(names)))]
            yield pa.RecordBatch.from_arrays([pa.array([names[i // parts] for i in group], pa.binary()), pa.array([i % parts for i in group], pa.int32()), pa.array(packed + [b""] * len(names), pa.binary())], names=["lang", "part", "phrases"])

    def distinct(key: tuple[pa.Scalar, ...], found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = set()
        for batch in found:
            for packed in batch.column("phrases"):
                phrases.update(packed.as_py().split(b"\n"))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()] * len(phrases), pa.binary()), pa.array(sorted(phrases), pa.binary())], names=["lang", "phrase"])

    return docs.mapInArrow(spell, "lang binary, part int, phrases binary").groupBy("lang", "part").applyInArrow(distinct, "lang binary, phrase binary")


class PhraseTrie:
    """Candidates of one block, ready to be broadcast: their words and languages as symbols, and the trie over them."""

    def __init__(self, langs: pa.Array, phrases: pa.Array) -> None:
        spelled = pc.split_pattern(phrases.cast(pa.string()), " ")
        words = spelled.flatten().cast(pa.large_binary())
        lengths = np.where(pc.equal(pc.binary_length(phrases), 0), 0, pc.list_value_length(spelled).to_numpy())
        words = words.filter(pc.greater(pc.binary_length(words), 0))
        self.words, self.langs = words.unique(), langs.cast(pa.binary()).unique()
        symbols = np.zeros((len(phrases), MOST_WORDS + 1), np.int64)
        symbols[:, 0] = pc.index_in(langs.cast(pa.binary()), self.langs).to_numpy()
        rows = np.repeat(np.arange(len(phrases)), lengths)
        symbols[rows, 1 + np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = len(self.langs) + pc.index_in(words, self.words).to_numpy()
        self.trie = DoubleArrayTrie(symbols, lengths + 1, len(self.langs) + len(self.words))
        self.size = len(phrases)

    def count(self, pieces: Pieces, langs: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in a slice; ``langs`` holds the symbols of its languages, or -1."""
        coded = pieces.texts().dictionary_encode()
        known = pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy().astype(np.int64)
        symbols = np.where(known < 0, -1, known + len(self.langs))[coded.indices.to_numpy()]
        at = np.flatnonzero(langs[pieces.langs] >= 0)
        alive, states = self.trie.step(np.zeros(len(at), np.int64), langs[pieces.langs[at]])
        at, reached = at[alive], [states]
        for k in range(MOST_WORDS):
            inside = np.flatnonzero(at + k < len(symbols))
            inside = inside[(pieces.piece[at[inside] + k] == pieces.piece[at[inside]]) & (symbols[at[inside] + k] >= 0)]
            at = at[inside]
            alive, states = self.trie.step(states[inside], symbols[at + k])
            at = at[alive]
            reached.append(states)
        entries = self.trie.entry[np.concatenate(reached)]
        return np.bincount(entries[entries >= 0], minlength=self.size)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, phrases_per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """Occurrences of every phrase of up to four words that has ``least`` of them: lang, phrase, n_words, f.

    The phrase without words holds its language's number of words.  One pass over
    the texts counts the candidates of one trie, so memory doesn't grow with them.
    """
    spark = docs.sparkSession
    found = stored(candidate_phrases(docs, least), "phrases")
    n_tries = max(1, -(-found.count() * 5 // (4 * phrases_per_trie)))
    block = F.pmod(F.xxhash64("lang", "phrase"), F.lit(n_tries)).alias("block")
    order = Window.partitionBy("block").orderBy("lang", "phrase")
    found = stored(found.select(block, "lang", "phrase").withColumn("entry", F.row_number().over(order) - 1), "phrases")
    counts = None
    for i in range(n_tries):
        chosen = found.where(F.col("block") == i)
        table = chosen.orderBy("entry").toArrow()
        trie = spark.sparkContext.broadcast(PhraseTrie(table["lang"].combine_chunks(), table["phrase"].combine_chunks()))

        def advance(batches_in: Iterable[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            total = np.zeros(trie.value.size, np.int64)
            for batch in batches(batches_in):
                langs, names, _ = _languages(batch.column(0))
                symbols = pc.fill_null(pc.index_in(pa.array(names, pa.binary()), trie.value.langs), -1).to_numpy().astype(np.int64)
                for part in slices(batch.column(1), COUNTED_BYTES):
                    total += trie.value.count(Pieces(part, langs), symbols)
            shards = [total[k : k + ENTRIES_PER_SHARD] for k in range(0, len(total), ENTRIES_PER_SHARD)]
            packed = [x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in shards]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(shards)), pa.int32()), pa.array(packed, pa.binary())], names=["shard", "counts"])

        def add(key: tuple[pa.Scalar, ...], found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(ENTRIES_PER_SHARD, np.int64)
            for batch in found:
                for packed in batch.column("counts"):
                    counts = np.frombuffer(packed.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
                    total[: len(counts)] += counts
            some = np.flatnonzero(total >= least)
            yield pa.RecordBatch.from_arrays([pa.array(some + key[0].as_py() * ENTRIES_PER_SHARD, pa.int32()), pa.array(total[some])], names=["entry", "f"])

        sums = docs.mapInArrow(advance, "shard int, counts binary").groupBy("shard").applyInArrow(add, "entry int, f long")
        part = stored(chosen.join(sums, "entry").select("lang", "phrase", "f"), "phrases")
        counts = part if counts is None else counts.union(part)
        trie.destroy()
    text = [F.col(c).cast("string").alias(c) for c in ("lang", "phrase")]
    return counts.select(*text, F.when(F.col("phrase") == F.lit(b""), 0).otherwise(F.size(F.split(text[1], " "))).alias("n_words"), "f")


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT, covered_percent: int = 80, phrases_per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """Each language's ``most`` best phrases of two to four words: lang, rank, phrase, a, l, r, n, score.

    Takes ``docs(text, lang, ...)``.  Words are lower-cased (A-Z), and no phrase
    crosses a line end or one of ``.,;:!?``.  A phrase with ``a`` occurrences is
    scored by the cut that leaves its parts, with ``l`` and ``r`` occurrences of
    their own, the most independent: ``2000000 a / (l + r)``, rounded down.  One
    that mostly occurs inside a longer phrase (``covered_percent``) is left out.
    ``n`` counts the language's words.  A null language is ``und``, a null text
    is empty, and repeated rows count each time; no documents give no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    counted = phrase_counts(texts, least, phrases_per_trie)
    words = F.split("phrase", " ")

    def run(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    phrases = counted.where("n_words >= 2")
    cuts = phrases.select("lang", "phrase", "n_words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    lefts, rights = (counted.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    score = F.expr("cast(cast(2000000 as decimal(18,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)")
    best = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("n_words >= 3").select("lang", "f", "n_words", "phrase", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("length"))
    inner = inner.select("lang", "f", "phrase", "length", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", run(F.col("start"), F.col("length")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * {covered_percent}")
    kept = best.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counted.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
