"""The date-keyed counter store: versioned cells to current daily counters.

Cells are never updated in place: every write is a new version.  Per row
key the current version is the ``cf:value`` cell with the greatest
``cell_ts``, ties broken by the greatest ``seq_id``.  A key whose current
version is invalid has no counter, even if an older version was valid.

Choosing the current version is a max-by aggregate per row key (partial
aggregation, so a key with many versions never ships them all to one
task), and it is idempotent: merging the same cells again changes nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import strip

COUNTER_QUALIFIER = "cf:value"


def parsed_key(row_key):
    """The date of an exactly-eight-digit yyyyMMdd key that forms a real date, else null."""
    return F.when(row_key.rlike(r"^[0-9]{8}\z"), F.try_to_date(row_key, "yyyyMMdd"))


def parsed_value(value):
    """The integer of a value that, stripped, is an optional '-' and digits within BIGINT."""
    s = strip(value)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("bigint"))


def classify(cells: DataFrame) -> DataFrame:
    """Cells with ``key_day``, ``number`` and the first failing test as ``reason`` (null if valid)."""
    c = cells.withColumns({"key_day": parsed_key(F.col("row_key")), "number": parsed_value(F.col("value"))})
    reason = (
        F.when(F.col("qualifier") != COUNTER_QUALIFIER, F.lit("not_counter"))
        .when(F.col("key_day").isNull(), F.lit("bad_key"))
        .when(F.col("number").isNull(), F.lit("bad_value"))
    )
    return c.withColumn("reason", reason)


def current_versions(cells: DataFrame) -> DataFrame:
    """Per row key, the winning ``cf:value`` cell: (row_key, cell_ts, seq_id, value)."""
    versions = cells.where(F.col("qualifier") == COUNTER_QUALIFIER)
    win = F.max_by(F.struct("cell_ts", "seq_id", "value"), F.struct("cell_ts", "seq_id"))
    return versions.groupBy("row_key").agg(win.alias("_w")).select(
        "row_key", F.col("_w.cell_ts").alias("cell_ts"), F.col("_w.seq_id").alias("seq_id"),
        F.col("_w.value").alias("value"))


def counters_from_versions(current: DataFrame) -> DataFrame:
    """(day, value) for the current versions that are valid counters."""
    c = current.select(parsed_key(F.col("row_key")).alias("day"), parsed_value(F.col("value")).alias("value"))
    return c.where(F.col("day").isNotNull() & F.col("value").isNotNull())


def current_counters(cells: DataFrame) -> DataFrame:
    return counters_from_versions(current_versions(cells))


def quarantine(cells: DataFrame) -> DataFrame:
    """Every invalid cell (seq_id, row_key, value, reason, current)."""
    cur = current_versions(cells).select("row_key", F.col("seq_id").alias("_cur_seq"))
    bad = classify(cells).where(F.col("reason").isNotNull())
    return bad.join(cur, "row_key", "left").select(
        "seq_id", "row_key", "value", "reason",
        F.coalesce(F.col("seq_id") == F.col("_cur_seq"), F.lit(False)).alias("current"),
    )


def merge_versions(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """New store state: the winning version per key among stored winners and new cells."""
    incoming = cells.where(F.col("qualifier") == COUNTER_QUALIFIER).select("row_key", "cell_ts", "seq_id", "value")
    both = stored.select("row_key", "cell_ts", "seq_id", "value").unionByName(incoming)
    return current_versions(both.withColumn("qualifier", F.lit(COUNTER_QUALIFIER)))


def period_bounds(year: int, month: int | None = None, day: int | None = None) -> tuple[dt.date, dt.date]:
    """Inclusive first and last date of a calendar year, month or single day."""
    if day is not None and month is None:
        raise ValueError("a day requires a month")
    if month is None:
        return dt.date(year, 1, 1), dt.date(year, 12, 31)
    if day is None:
        return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])
    d = dt.date(year, month, day)
    return d, d


def scan(counters: DataFrame, year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """Counters of a year, month or day, bounds inclusive, in date order."""
    lo, hi = period_bounds(year, month, day)
    return counters.where(F.col("day").between(F.lit(lo), F.lit(hi))).select("day", "value").orderBy("day")


def total(counters: DataFrame, year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """One row: the sum of the period's counters, 0 when there are none."""
    lo, hi = period_bounds(year, month, day)
    return counters.where(F.col("day").between(F.lit(lo), F.lit(hi))).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total"))


def upsert_counters(counters_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Batch put of (day, value) rows into a (day, value) table: the update wins for its day."""
    return counters_df.join(updates.select("day"), "day", "left_anti").unionByName(updates.select("day", "value"))


def scan_counters(counters_df: DataFrame, year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """Counters of a year, month or day in date order (same as :func:`scan`)."""
    return scan(counters_df, year, month, day)


def counter_total(counters_df: DataFrame, year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """Sum over :func:`scan_counters`; 0 when there are none (same as :func:`total`)."""
    return total(counters_df, year, month, day)
