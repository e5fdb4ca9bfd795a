"""Date-range reports over stored results, one call covering many dates and keys.

Chosen keys are given as a DataFrame of keys (or a list, or None for all)
and applied with a left-semi join, so a long key list never becomes a huge
literal predicate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.dates import date_range
from logloom.schemas import DAILY_METRIC_COLUMNS


def _keys(spark, keys, name: str) -> DataFrame | None:
    if keys is None:
        return None
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).alias(name)).distinct()
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{name} string")


def metrics_report(daily_metrics: DataFrame, start, end) -> DataFrame:
    """One row per date from start to end (none if end < start); null metrics where nothing is stored."""
    spark = daily_metrics.sparkSession
    days = date_range(spark, start, end)
    stored = daily_metrics.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return days.join(stored, "day", "left").select(*DAILY_METRIC_COLUMNS)


def profile_report(profile_results: DataFrame, profile_ids: Iterable[str] | DataFrame | None, start, end) -> DataFrame:
    """(day, profile_id, hourly_hits, hourly_users, last_likers) for the chosen profiles and dates."""
    spark = profile_results.sparkSession
    r = profile_results.where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        & F.col("kind").isin("hits", "users", "likes"))
    keys = _keys(spark, profile_ids, "key")
    if keys is not None:
        r = r.join(F.broadcast(keys) if not isinstance(profile_ids, DataFrame) else keys, "key", "left_semi")
    return r.groupBy("day", F.col("key").alias("profile_id")).agg(
        F.first(F.when(F.col("kind") == "hits", F.col("counts")), ignorenulls=True).alias("hourly_hits"),
        F.first(F.when(F.col("kind") == "users", F.col("counts")), ignorenulls=True).alias("hourly_users"),
        F.first(F.when(F.col("kind") == "likes", F.col("names")), ignorenulls=True).alias("last_likers"),
    ).where(F.col("hourly_hits").isNotNull() | F.col("last_likers").isNotNull())


def user_report(profile_results: DataFrame, ips: Iterable[str] | DataFrame | None, start, end) -> DataFrame:
    """(day, ip, profiles) from the 'top' results for the chosen addresses and dates."""
    spark = profile_results.sparkSession
    r = profile_results.where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & (F.col("kind") == "top"))
    keys = _keys(spark, ips, "key")
    if keys is not None:
        r = r.join(F.broadcast(keys) if not isinstance(ips, DataFrame) else keys, "key", "left_semi")
    return r.select("day", F.col("key").alias("ip"), F.col("names").alias("profiles"))
