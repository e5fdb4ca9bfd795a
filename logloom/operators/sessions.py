"""Sessionization of hits.

A session is one address's hits within one file day, ordered by ``ts``; a
gap strictly over ``gap_seconds`` starts a new session, a gap of exactly
``gap_seconds`` does not, and hits with equal ``ts`` share a session.

Skew: one crawler address can send a large share of all hits.  Hits are
first collapsed to one row per (day, ip, second) with a partial (map-side)
aggregate that spreads even the hottest address over all reducers.  The
window that numbers sessions then runs per (day, ip) over at most one row
per distinct second of that day's timestamps, a bound that does not grow
with the hit volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1800


def seconds(hits: DataFrame) -> DataFrame:
    """One row per (day, ip, ts): hit count and the extreme pages and referers of that second.

    ``first_page``/``last_page`` are the pages of the smallest and greatest
    (page, referer) pair of the second, the order used for transitions.
    """
    return hits.groupBy("day", "ip", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("referer").alias("max_referer"),
        F.max("page").alias("max_page"),
        F.min(F.struct("page", "referer")).getField("page").alias("first_page"),
        F.max(F.struct("page", "referer")).getField("page").alias("last_page"),
    )


def number_seconds(sec: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add ``session_no`` (1, 2, ... within (day, ip)) to per-second rows."""
    w = Window.partitionBy("day", "ip").orderBy("ts")
    gap = F.col("ts") - F.lag("ts").over(w)
    starts = F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    return sec.withColumn("_start", starts).withColumn(
        "session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
    ).drop("_start")


def sessionized_seconds(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    return number_seconds(seconds(hits), gap_seconds)


def sessions(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, extra: bool = False) -> DataFrame:
    """One row per session: day, ip, session_no, start_ts, end_ts, n_hits, entry_referer.

    The entry referer is the referer of the earliest hit, ties on ``ts``
    taking the greatest referer.  ``extra=True`` adds ``entry_page`` and
    ``exit_page`` (ties on ``ts`` take the greatest page).
    """
    sec = sessionized_seconds(hits, gap_seconds)
    aggs = [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum("n").cast("bigint").alias("n_hits"),
        F.min_by("max_referer", "ts").alias("entry_referer"),
    ]
    if extra:
        aggs += [F.min_by("max_page", "ts").alias("entry_page"), F.max_by("max_page", "ts").alias("exit_page")]
    return sec.groupBy("day", "ip", "session_no").agg(*aggs)


def join_sessions(parts: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The sessions of all hits, from those found in separate portions of the hits.

    Portions of one session overlap or lie no more than ``gap_seconds`` apart.  The
    earliest one names the entry referer, the greatest where several begin together.
    """
    by_start = Window.partitionBy("day", "ip").orderBy("start_ts")
    reached = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = parts.withColumn("_start", F.when(reached.isNull() | (F.col("start_ts") - reached > gap_seconds), 1).otherwise(0))
    # Parts that begin together are numbered together, whichever of them comes first.
    numbered = begins.withColumn("session_no", F.sum("_start").over(by_start.rangeBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    return numbered.groupBy("day", "ip", "session_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_hits").cast("bigint").alias("n_hits"),
        F.max_by("entry_referer", F.struct(-F.col("start_ts"), F.col("entry_referer"))).alias("entry_referer"),
    )


def session_summary(sessions_df: DataFrame, *keys: str) -> DataFrame:
    """Session count, bounces, total hits and total seconds per key."""
    return sessions_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n_hits") == 1).alias("bounces"),
        F.sum("n_hits").cast("bigint").alias("session_hits"),
        F.sum(F.col("end_ts") - F.col("start_ts")).cast("bigint").alias("session_seconds"),
    )


def transitions(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Consecutive page pairs within sessions: day, ip, session_no, from_page, to_page, n (how often; a pair may have several rows).

    Hits are ordered by (ts, page, referer).  Pairs across seconds link the last
    hit of a second to the first of the next one in the session.  Pairs within a
    second come from counts of equal hits, whose window spans that second only,
    so an address with very many hits is spread over many tasks.
    """
    numbered = sessionized_seconds(hits, gap_seconds)
    w = Window.partitionBy("day", "ip").orderBy("ts")
    across = numbered.select(
        "day", "ip", "session_no", F.lag("last_page").over(w).alias("from_page"), F.col("first_page").alias("to_page"),
        F.lit(1).cast("bigint").alias("n"), F.lag("session_no").over(w).alias("_previous"),
    ).where(F.col("_previous") == F.col("session_no")).drop("_previous")

    equal = hits.groupBy("day", "ip", "ts", "page", "referer").agg(F.count(F.lit(1)).alias("_hits"))
    following = F.lead("page").over(Window.partitionBy("day", "ip", "ts").orderBy("page", "referer"))
    steps = F.array(F.struct(F.col("page").alias("to_page"), (F.col("_hits") - 1).alias("n")),
                    F.struct(F.col("_next").alias("to_page"), F.lit(1).cast("bigint").alias("n")))
    within = equal.withColumn("_next", following).select("day", "ip", "ts", F.col("page").alias("from_page"), F.inline(steps))
    within = within.where(F.col("to_page").isNotNull() & (F.col("n") > 0))
    return within.join(numbered.select("day", "ip", "ts", "session_no"), ["day", "ip", "ts"]).select(across.columns).union(across)


def sessionize(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every hit with the ``session_no`` of its address-day session."""
    numbered = sessionized_seconds(hits, gap_seconds).select("day", "ip", "ts", "session_no")
    return hits.join(numbered, ["day", "ip", "ts"])
