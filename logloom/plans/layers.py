"""The stored layers every job builds on: hits, rejected lines, user days, sessions.

Each layer is a day-partitioned table under the store of one data folder.
``ensure_*`` computes only the days that a layer lacks or that were made from
other inputs than the present ones, so the raw lines are parsed once per day
however many jobs read the hits.  A day whose log hasn't arrived is not stored.
A day is read again when a log file of it is added, replaced or removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import approx, ingest, lifecycle, sessions
from logloom.sources import store

DAYS_PER_BATCH = 12
# Ingest batches aim at this much raw input: small logs go in one batch, a
# multi-terabyte day is a batch of its own (the unit a restart repeats).
TARGET_BATCH_BYTES = 64 << 30


def batch_days_for(spark: SparkSession, input_path: str, n_days: int) -> int:
    """Days per ingest batch so that a batch holds about TARGET_BATCH_BYTES of input."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(input_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or n_days <= 0:
        return DAYS_PER_BATCH
    per_day = max(1, fs.getContentSummary(p).getLength() // n_days)
    return max(1, int(TARGET_BATCH_BYTES // per_day))


def lines_path(root: str) -> str:
    return f"{root}/log_lines"


def hits_path(root: str) -> str:
    return f"{lines_path(root)}/result=hits"


def rejected_path(root: str) -> str:
    return f"{lines_path(root)}/result=rejected"


def user_days_path(root: str) -> str:
    return f"{root}/user_days"


def sessions_path(root: str) -> str:
    return f"{root}/sessions"


def dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def erased_path(root: str) -> str:
    return f"{root}/erased_addresses"


def read_erased(spark: SparkSession, root: str) -> DataFrame | None:
    """The addresses (ip) that must never be stored again, if there are any."""
    path = erased_path(root)
    return spark.read.schema("ip string").parquet(path).distinct() if store.table_exists(spark, path) else None


def without_erased(lines: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Log lines that don't begin with an erased address."""
    if erased is None:
        return lines
    return lines.withColumn("ip", F.split_part("value", F.lit(" "), F.lit(1))).join(erased, "ip", "left_anti").select(*lines.columns)


def ingest_days(spark: SparkSession, root: str, raw: DataFrame, ranges: DataFrame, days,
                days_per_batch: int = DAYS_PER_BATCH, log_days: dict[dt.date, str] | None = None) -> None:
    """Parse, geolocate and store the hits and rejected lines of the given file days.

    Days are processed in batches; each batch replaces exactly its days (a day
    without hits becomes an empty partition), so a stopped run resumes with
    the days not yet stored and a rerun leaves the same tables.  Lines of erased
    addresses are left out.  ``log_days`` names the files behind each day, for the
    record of finished days.
    """
    days, log_days = sorted(set(days)), log_days or {}
    erased = read_erased(spark, root)
    removed = "" if erased is None else str(erased.agg(F.sum(F.xxhash64("ip").cast("decimal(38,0)"))).first()[0])
    for i in range(0, len(days), days_per_batch):
        batch = days[i:i + days_per_batch]
        part = without_erased(raw.where(F.col("day").isin(batch)), erased)
        # One write fills both tables, so lines are parsed once and needn't be cached, however many a file holds.
        store.write_days(ingest.hits_and_rejected(part, ranges), lines_path(root), batch, results=["hits", "rejected"])
        # The record of the hits marks the day as done, for both tables.
        records = store.origins(log_days, batch)
        store.finish(spark, hits_path(root), {d: (made, store.origin({d: contents + removed}, d)) for d, (made, contents) in records.items()})


def ensure_hits(spark: SparkSession, root: str, raw: DataFrame, ranges: DataFrame, log_days: dict[dt.date, str],
                start: dt.date, end: dt.date, force=(), days_per_batch: int = DAYS_PER_BATCH) -> None:
    """Ingest the days of [start, end] whose log files differ from those their hits were made from, and those in ``force``."""
    present = {*log_days, *store.stored_days(spark, hits_path(root))}
    todo = {*store.outdated(spark, hits_path(root), log_days, [d for d in present if start <= d <= end]), *force}
    if todo:
        ingest_days(spark, root, raw, ranges, todo, days_per_batch, log_days)


def _ensure(spark: SparkSession, root: str, path: str, build, start: dt.date, end: dt.date, force) -> None:
    """Build the days of [start, end] that were made from other hits than the stored ones, and those in ``force``."""
    hits = store.contents(spark, hits_path(root))
    todo = sorted({*store.outdated(spark, path, hits, [d for d in hits if start <= d <= end]), *force})
    if todo:
        store.write_days(build(read_hits(spark, root, todo[0], todo[-1]).where(F.col("day").isin(todo))), path, todo)
        store.finish(spark, path, store.origins(hits, todo))


def read_hits(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return store.read_days(spark, hits_path(root), schemas.HITS, start, end, allow_missing=True)


def ensure_user_days(spark: SparkSession, root: str, start: dt.date, end: dt.date, force=()) -> None:
    _ensure(spark, root, user_days_path(root), lifecycle.user_days, start, end, force)


def read_user_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return store.read_days(spark, user_days_path(root), schemas.USER_DAYS, start, end, allow_missing=True)


def ensure_sessions(spark: SparkSession, root: str, start: dt.date, end: dt.date, force=()) -> None:
    _ensure(spark, root, sessions_path(root), sessions.sessions, start, end, force)


def read_sessions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return store.read_days(spark, sessions_path(root), schemas.SESSIONS, start, end, allow_missing=True)


def audience_path(root: str) -> str:
    return f"{root}/audience"


def ensure_audience(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> None:
    """Store one visitor sketch per day; only days whose hits changed are summarised again."""
    _ensure(spark, root, audience_path(root), approx.daily_audience, start, end, ())


def read_audience(spark: SparkSession, root: str) -> DataFrame:
    return store.read_days(spark, audience_path(root), schemas.AUDIENCE, allow_missing=True)
