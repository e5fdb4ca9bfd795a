"""Find secrets in texts, with built-in column functions only.

Three kinds of secrets have a fixed form.  Others are just random strings.  For
those, two character models, of random strings and of ordinary words, are
counted from samples that the fixed forms label; a string whose character pairs
are far more likely under the first model is reported as random.  Keys are
written in several alphabets, which all count the same in that model, however
many samples each of them has.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Forms of secrets, each as the pattern and the least length; for assignments, the length is that of the value in group 3.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
LEAST_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[^\x20\x09-\x0D]{8,}"
KINDS = ("assign", "access", "hex", "random")

# An assigned value looks like a key if it is long and has digits in three places; a year or a number at the end is one place.
KEY_VALUE = r"^(?=.{20})[A-Za-z0-9+/_=-]*$"
DIGITS_APART = r"[0-9][^0-9]+[0-9].*[^0-9][0-9]"

# A sample belongs to the first alphabet that has all its characters.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/_=-",
)

SAMPLE_DOCUMENTS = 1_000
LEAST_RATIO = 25.0
BACK_OFF = 16
LEAST_CHANCE = 1e-9
_CODES = 128


def matches(text: Column, pattern: str, kind: str, value_group: int | None = None) -> Column:
    """All leftmost, non-overlapping matches as (start, kind, end), in code points.

    Each match is taken together with the text since the one before it, so that
    running sums of lengths give the positions.  With ``value_group``, matches
    whose value is too short are left out.
    """
    found = F.arrays_zip(*(F.transform(_groups(text, pattern, group), F.length).alias(name) for name, group in (("whole", 0), ("gap", 1), ("value", value_group)) if group is not None))
    none = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, kind: int, end: int>>))")

    def add(state: Column, match: Column) -> Column:
        end = state["at"] + match["whole"]
        spans = F.concat(state["spans"], F.array(F.struct((state["at"] + match["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))))
        return F.struct(end.alias("at"), (F.when(match["value"] >= LEAST_VALUE, spans).otherwise(state["spans"]) if value_group else spans).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, none, add)["spans"]).otherwise(none["spans"])


def _groups(text: Column, pattern: str, group: int) -> Column:
    """One group of every match: 0 is the match after the text before it, 1 that text, 2 the match alone.

    ``\\G`` ties each match to the end of the last one; without it, the rest of a text would be searched from every position.
    """
    return F.regexp_extract_all(text, F.lit(rf"\G(?s)(.*?)({pattern})"), F.lit(group))


def _pair_counts(strings: DataFrame, group: Column) -> dict[int, dict[int, int]]:
    """How often each pair of ASCII characters occurs in the column ``s``, by group; at most 16,384 rows of each reach the driver."""
    pairs = strings.where("length(s) > 1").select(group.alias("group"), F.explode(F.expr("transform(sequence(1, length(s) - 1), i -> ascii(substr(s, i, 1)) * 128 + ascii(substr(s, i + 1, 1)))")).alias("pair"))
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in pairs.where(F.col("pair").between(0, _CODES**2 - 1)).groupBy("group", "pair").count().collect():
        counts[r["group"]][r["pair"]] = r["count"]
    return counts


def _alphabet(s: Column) -> Column:
    """Index of the first alphabet that has all characters of a string; the last one takes the rest."""
    return F.coalesce(*(F.when(F.translate(s, characters, "") == "", k) for k, characters in enumerate(ALPHABETS)), F.lit(len(ALPHABETS) - 1))


def _random_chances(counts: dict[int, dict[int, int]]) -> list[float]:
    """Probability of each character after another in a random string, whose alphabet may be any with equal chances.

    Where an alphabet has few samples, all its characters are taken as equally likely.
    """
    chances, weights = [0.0] * _CODES**2, [0.0] * _CODES
    for k, characters in enumerate(ALPHABETS):
        codes, found = [ord(c) for c in characters], counts.get(k, {})
        for a in codes:
            seen = sum(found.get(a * _CODES + b, 0) for b in codes)
            weights[a] += 1 / len(codes)
            for b in codes:
                chances[a * _CODES + b] += (found.get(a * _CODES + b, 0) + BACK_OFF / len(codes)) / (seen + BACK_OFF) / len(codes)
    return [x / weights[p // _CODES] if x else LEAST_CHANCE for p, x in enumerate(chances)]


def _ordinary_chances(counts: dict[int, int]) -> list[float]:
    """Probability of each character after another in ordinary words.

    Where a character was rarely seen, the model falls back on how frequent the next one is anywhere.
    """
    before, after = [0] * _CODES, [0] * _CODES
    for pair, n in counts.items():
        before[pair // _CODES] += n
        after[pair % _CODES] += n
    total = sum(before)
    alone = [(n + 0.5) / (total + 0.5 * _CODES) for n in after]
    return [(counts.get(p, 0) + BACK_OFF * alone[p % _CODES]) / (before[p // _CODES] + BACK_OFF) for p in range(_CODES**2)]


def character_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from samples ``(s string)`` of random strings and of ordinary words."""
    chances = _random_chances(_pair_counts(random, _alphabet(F.col("s")))), _ordinary_chances(_pair_counts(ordinary, F.lit(0)).get(0, {}))
    return [math.log(a / b) for a, b in zip(*chances, strict=True)]


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Random strings, as found by the fixed forms, and ordinary words.

    The first are all distinct keys of ``docs``, assigned values that look like
    keys included.  The words come from at most ``documents`` rows, chosen by a
    hash of doc_id.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    form = f"{HEX_KEY}|{ACCESS_KEY}"
    values = F.filter(F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(1)), lambda v: v.rlike(KEY_VALUE) & v.rlike(DIGITS_APART))
    random = texts.where(F.col("text").rlike(f"{form}|{ASSIGNMENT}")).select(F.explode(F.concat(F.regexp_extract_all("text", F.lit(form), F.lit(0)), values)).alias("s")).distinct()
    ordinary = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).select(F.regexp_replace("text", ASSIGNMENT, " ").alias("text"))
    words = ordinary.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("s")).where(~F.col("s").rlike(form))
    return random, words


def random_strings(text: Column, ratios: list[float], known: Column) -> Column:
    """Spans of long unbroken strings that look random and overlap no span in ``known``."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")  # one constant for the planner, not thousands

    def ratio(string: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            pair = F.ascii(F.substring(string, i, F.lit(1))) * _CODES + F.ascii(F.substring(string, i + 1, F.lit(1)))
            return total + F.get(table, pair)

        return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), add)

    def is_secret(found: Column) -> Column:
        span = found["span"]
        overlaps = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return ~overlaps & (ratio(found["string"]) >= LEAST_RATIO)

    found = F.arrays_zip(matches(text, CANDIDATE, "random").alias("span"), _groups(text, CANDIDATE, 2).alias("string"))
    return F.when(text.rlike(CANDIDATE), F.transform(F.filter(found, is_secret), lambda x: x["span"])).otherwise(F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)"))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``base_spans`` and ``spans``, arrays of (start, kind, end), to ``docs(text, ...)``.

    ``kind`` is an index into ``KINDS``.  ``base_spans`` has the secrets of fixed
    form, ``spans`` random strings as well; both are sorted by start and kind.  A
    null or empty text has none.  All other columns and rows stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fixed = F.array_sort(F.concat(matches(text, ASSIGNMENT, "assign", 3), matches(text, ACCESS_KEY, "access"), matches(text, HEX_KEY, "hex")))
    return docs.withColumn("base_spans", fixed).withColumn("spans", F.array_sort(F.concat("base_spans", random_strings(text, ratios, F.col("base_spans")))))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts of each fixed form, their checksum, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs.select("doc_id", "text"), character_ratios(*labelled_samples(docs)))
    counts = [count_kind(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base_spans")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
