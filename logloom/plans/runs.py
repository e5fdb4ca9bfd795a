"""Whole runs over the stored results: all jobs for a date range, catching up with changed log files, erasing addresses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions.dates import date_range
from logloom.plans import daily, layers
from logloom.plans.common import Inputs
from logloom.plans.profiles import profile_results_path
from logloom.sources import store

PROFILE_KINDS = ["hits", "users", "top", "likes"]


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("day").agg(F.count("*").alias("rows")).select("day", F.lit(name).alias("result"), "rows")


def _stored(inp: Inputs, path: str, schema, days: tuple[dt.date, dt.date], fmt: str = "parquet") -> DataFrame:
    return store.read_days(inp.spark, path, schema, *days, fmt=fmt, allow_missing=True)


def run_everything(inp: Inputs, start: dt.date, end: dt.date) -> None:
    """Bring every stored result of [start, end] up to date, reading only these days and the history they need."""
    daily.run_days(inp, start, end)
    daily.ensure_profile_results(inp, start, end)
    if store.table_exists(inp.spark, layers.audience_path(inp.root)):
        layers.ensure_audience(inp.spark, inp.root, start, end)


def date_range_run(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Run all daily jobs for [start, end] (default: the whole log) and report the rows each stored per day.

    Returns day, result and rows for every date and each of hits, rejected_lines,
    user_days, sessions, daily_metrics and the four kinds of profile results.
    Other stored days stay as they are, days that are up to date aren't computed
    again, and a run that was stopped can simply be repeated.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None or (start and end and end < start):
        return spark.createDataFrame([], "day date, result string, rows long")
    start, end = inp.between(start, end)
    days = max(start, inp.span[0]), min(end, inp.span[1])
    if days[0] <= days[1]:
        run_everything(inp, *days)
    profile = _stored(inp, profile_results_path(inp.root), schemas.PROFILE_RESULTS, days, "json")
    found = [
        _counts(_stored(inp, layers.hits_path(inp.root), schemas.HITS, days), "hits"),
        _counts(_stored(inp, layers.rejected_path(inp.root), schemas.REJECTED, days), "rejected_lines"),
        _counts(_stored(inp, layers.user_days_path(inp.root), schemas.USER_DAYS, days), "user_days"),
        _counts(_stored(inp, layers.sessions_path(inp.root), schemas.SESSIONS, days), "sessions"),
        _counts(_stored(inp, daily.metrics_path(inp.root), schemas.DAILY_METRICS, days), "daily_metrics"),
        profile.groupBy("day", F.concat(F.lit("profile_"), "kind").alias("result")).agg(F.count("*").alias("rows")),
    ]
    counts = found[0]
    for more in found[1:]:
        counts = counts.union(more)
    names = ["hits", "rejected_lines", "user_days", "sessions", "daily_metrics", *(f"profile_{k}" for k in PROFILE_KINDS)]
    wanted = date_range(spark, start, end).select("day", F.explode(F.array(*map(F.lit, names))).alias("result"))
    return wanted.join(counts, ["day", "result"], "left").select("day", "result", F.coalesce("rows", F.lit(0)).alias("rows"))


def _hits_per_day(inp: Inputs) -> dict[dt.date, int]:
    return {r["day"]: r["n"] for r in layers.read_hits(inp.spark, inp.root).groupBy("day").agg(F.count("*").alias("n")).collect()}


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log days whose files changed since the last run, and bring every stored result up to date.

    Returns for every date of the log: found ('new', 'changed' or 'same'), whether
    its report was recomputed (changed days and the fifteen after each), and its
    stored hits before and after.  Days are told apart by their files' names, sizes
    and times, so a late file counts whatever its own time says.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], "day date, found string, recomputed boolean, hits_before long, hits_after long")
    before, made = _hits_per_day(inp), store.finished(spark, layers.hits_path(inp.root))
    log = inp.log_days
    stale = set(store.outdated(spark, layers.hits_path(inp.root), log, {*log, *made}))
    run_everything(inp, *inp.span)
    if store.table_exists(spark, daily.state_path(inp.root)):
        daily.lifecycle_state(inp)
    after, rows = _hits_per_day(inp), []
    for day in layers.dates(*inp.span):
        found = "same" if day not in stale else "changed" if day in made else "new"
        recomputed = any(day - dt.timedelta(days=k) in stale for k in range(daily.HISTORY_DAYS + 1))
        rows.append((day, found, recomputed, before.get(day, 0), after.get(day, 0)))
    return spark.createDataFrame(rows, "day date, found string, recomputed boolean, hits_before long, hits_after long")


def erase(inp: Inputs, addresses: Iterable[str]) -> None:
    """Remove addresses from all stored results, and keep later runs from storing them again.

    The list of erased addresses is written first, so a repeated call completes one
    that was stopped.  Only days that hold one of them are read again.
    """
    spark = inp.spark
    listed = [(a,) for a in sorted(set(addresses))]
    if listed:
        spark.createDataFrame(listed, "ip string").coalesce(1).write.mode("append").parquet(layers.erased_path(inp.root))
    erased = layers.read_erased(spark, inp.root)
    if erased is None or inp.span is None:
        return
    hits = layers.read_hits(spark, inp.root).select("day", "ip")
    lines = store.read_days(spark, layers.rejected_path(inp.root), schemas.REJECTED, allow_missing=True)
    lines = lines.select("day", F.split_part("line", F.lit(" "), F.lit(1)).alias("ip"))
    days = [r["day"] for r in hits.union(lines).join(erased, "ip", "left_semi").select("day").distinct().collect()]
    if days:
        inp.ingest(days)
    run_everything(inp, *inp.span)
    if store.table_exists(spark, daily.state_path(inp.root)):
        daily.lifecycle_state(inp)


def busiest_address(hits: DataFrame) -> list[str]:
    """The address with the most hits, the smallest of equals; none without hits."""
    top = hits.groupBy("ip").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "ip").limit(1)
    return [r["ip"] for r in top.collect()]


def erase_addresses(spark: SparkSession, data_dir: str, addresses: Iterable[str] | None = None) -> DataFrame:
    """Erase addresses from everything stored and return the corrected daily metrics of the whole log.

    The result is as if no line of theirs had ever been logged.  Without a list this
    is a rehearsal: the busiest address is erased from a store of its own, and the
    main one keeps it.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    if addresses is None:
        addresses, inp = busiest_address(inp.hits), Inputs(spark, data_dir, "erasure_rehearsal")
    erase(inp, addresses)
    return daily.run_days(inp, *inp.span)
