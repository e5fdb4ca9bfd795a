"""Per-profile and per-visitor results built from profile visits.

A *visit* is a hit whose page starts with '/id' and a digit; likes count as
visits.  ``profile_id`` is the page minus its first character, cut before
the first '?', stripped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.dates import hour_of_day
from logloom.functions.pages import is_like, is_profile_visit, profile_id

HOURS = 24


def visits(hits: DataFrame, include_likes: bool = True) -> DataFrame:
    """Hits of profile pages with ``profile_id``, ``hour`` (since the file day's midnight) and ``is_like``."""
    v = hits.where(is_profile_visit(F.col("page"))).withColumns({
        "profile_id": profile_id(F.col("page")),
        "hour": hour_of_day(F.col("ts"), F.col("day")),
        "is_like": is_like(F.col("page")),
    })
    if not include_likes:
        v = v.where(~F.col("is_like"))
    return v


def hourly_counts(v: DataFrame) -> DataFrame:
    """Visits and distinct visitors per (day, profile_id, hour), hours 0..23 only."""
    return v.where(F.col("hour").between(0, HOURS - 1)).groupBy("day", "profile_id", "hour").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("ip").alias("visitors"))


def profile_hours(v: DataFrame) -> DataFrame:
    """(day, profile_id, hits, users): 24-slot arrays, zero-filled.

    Visits are dealt by day and profile first, which suits all three groupings, so they are shuffled once.
    """
    per_hour = hourly_counts(v.select("day", "profile_id", "hour", "ip").repartition("day", "profile_id"))
    grouped = per_hour.groupBy("day", "profile_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "visits"))).alias("_h"),
        F.map_from_entries(F.collect_list(F.struct("hour", "visitors"))).alias("_u"),
    )

    def slots(by_hour: str) -> Column:
        return F.array(*(F.coalesce(F.element_at(by_hour, F.lit(h)), F.lit(0).cast("bigint")) for h in range(HOURS)))

    return grouped.select("day", "profile_id", slots("_h").alias("hits"), slots("_u").alias("users"))


def ranked_profiles(v: DataFrame, *keys: str) -> DataFrame:
    """Per key: every visited profile, most visits first, ties by profile_id ascending (binary)."""
    counts = v.groupBy(*keys, "profile_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("profile_id").alias("p")))),
            lambda x: x.getField("p"),
        ).alias("profiles")
    )


def user_profile_history(v: DataFrame, start=None, end=None) -> DataFrame:
    """Per ip over a day range: profiles by total visits, visits and distinct visit days."""
    if start is not None:
        v = v.where(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        v = v.where(F.col("day") <= F.lit(end).cast("date"))
    ranked = ranked_profiles(v, "ip")
    totals = v.groupBy("ip").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("day").alias("days"))
    return ranked.join(totals, "ip")


def profile_daily_summary(v: DataFrame) -> DataFrame:
    return v.groupBy("day", "profile_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("ip").alias("visitors"),
        F.count_if("is_like").alias("like_hits"),
        F.count_distinct(F.when(F.col("is_like"), F.col("ip"))).alias("likers"),
    )


def top_liked_profiles(summary: DataFrame, k: int = 10) -> DataFrame:
    liked = summary.where(F.col("likers") > 0)
    w = Window.partitionBy("day").orderBy(F.desc("likers"), F.desc("like_hits"), F.asc("profile_id"))
    return liked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "profile_id", "likers", "like_hits")


def co_visits(v: DataFrame, max_profiles: int = 100, min_users: int = 2) -> DataFrame:
    """Profile pairs visited by at least ``min_users`` addresses on the same day.

    Addresses with more than ``max_profiles`` distinct profiles that day are
    left out for that day (crawlers), which bounds the pairs one address
    contributes to max_profiles * (max_profiles - 1) / 2.
    """
    per_ip = v.select("day", "ip", "profile_id").distinct()
    # Counted with a partial aggregate (a crawler's profiles are never gathered in one task),
    # then crawler address-days are dropped before any pairing.
    small = per_ip.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_profiles)
    kept = per_ip.join(small.select("day", "ip"), ["day", "ip"], "left_semi")
    a = kept.select("day", "ip", F.col("profile_id").alias("profile_a"))
    b = kept.select("day", "ip", F.col("profile_id").alias("profile_b"))
    pairs = a.join(b, ["day", "ip"]).where(F.col("profile_a") < F.col("profile_b"))
    return pairs.groupBy("day", "profile_a", "profile_b").agg(F.count(F.lit(1)).alias("users")).where(
        F.col("users") >= min_users)


def profile_hits(v: DataFrame) -> DataFrame:
    """(day, profile_id, hour, hits): visits per profile and hour, hours 0..23."""
    return hourly_counts(v).select("day", "profile_id", "hour", F.col("visits").alias("hits"))


def profile_users(v: DataFrame) -> DataFrame:
    """(day, profile_id, hour, users): distinct visitors per profile and hour (not additive over hours)."""
    return hourly_counts(v).select("day", "profile_id", "hour", F.col("visitors").alias("users"))


def user_top_profiles(v: DataFrame) -> DataFrame:
    """(day, ip, profiles): every profile an address visited that day, most visits first, ties by id."""
    return ranked_profiles(v, "day", "ip")
