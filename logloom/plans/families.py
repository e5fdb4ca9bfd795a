"""Metric families: the daily report is stored as independent per-family tables.

Each family is its own day-partitioned table, so writing one family for
some days replaces exactly those days of that family and leaves the other
families untouched.  Reading the report joins the families on ``day``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.plans import layers
from logloom.schemas import DAILY_METRICS
from logloom.sources import store

BASE = "base"
TOP_PAGES = "top_pages"
LIFECYCLE = "lifecycle"
REFERER_STREAK = "referer_streak"

# The report leaves out the sizes behind the conversion.
_FIELDS = {f.name: f for f in [*DAILY_METRICS.fields, T.StructField("cohort_size", T.LongType()), T.StructField("converted", T.LongType())]}
FAMILY_COLUMNS = {
    BASE: ["total_hits", "total_users", "average_session_length", "average_session_time", "bounce_rate",
           "users_by_country"],
    TOP_PAGES: ["top_10_pages"],
    LIFECYCLE: ["new_users", "lost_users", "cohort_size", "converted", "facebook_signup_conversion_3"],
    REFERER_STREAK: ["session_referers", "profile_liked_three_days"],
}


def family_schema(family: str) -> T.StructType:
    return T.StructType([_FIELDS["day"]] + [_FIELDS[c] for c in FAMILY_COLUMNS[family]])


def family_path(store_dir: str, family: str) -> str:
    return f"{store_dir}/metrics/{family}"


# Conversion looks back 15 days; new and lost users 13, streaks 2.
HISTORY_DAYS = 15


def write_family(df: DataFrame, store_dir: str, family: str, days: list[dt.date]) -> None:
    """Replace the family's rows of the given days, and record which hits they were made from."""
    spark, path = df.sparkSession, family_path(store_dir, family)
    hits = store.contents(spark, layers.hits_path(store_dir))
    store.write_days(df.select("day", *FAMILY_COLUMNS[family]), path, days)
    store.finish(spark, path, store.origins(hits, days, HISTORY_DAYS))


def read_family(spark: SparkSession, store_dir: str, family: str,
                start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return store.read_days(spark, family_path(store_dir, family), family_schema(family), start, end, allow_missing=True)


def merged(spark: SparkSession, store_dir: str, spine: DataFrame,
           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """All twelve metrics per spine day, with the values of a day without hits filled in."""
    out = spine.select("day")
    for fam in FAMILY_COLUMNS:
        out = out.join(read_family(spark, store_dir, fam, start, end), "day", "left")
    zero = F.lit(0).cast("bigint")
    empty_map = F.create_map().cast("map<string,bigint>")
    return out.select(
        "day",
        F.coalesce("total_hits", zero).alias("total_hits"),
        F.coalesce("total_users", zero).alias("total_users"),
        "average_session_length", "average_session_time", "bounce_rate",
        F.coalesce("users_by_country", empty_map).alias("users_by_country"),
        F.coalesce("top_10_pages", F.array().cast("array<string>")).alias("top_10_pages"),
        "new_users", "lost_users", "facebook_signup_conversion_3",
        F.coalesce("session_referers", empty_map).alias("session_referers"),
        F.coalesce("profile_liked_three_days", zero).alias("profile_liked_three_days"),
    )
