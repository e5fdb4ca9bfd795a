"""Likes: like URLs per day, N-day like streaks and each profile's last likers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.pages import is_like, profile_id

STREAK_DAYS = 3
LIKER_DAYS = 5
LAST_LIKERS = 3


def like_hits(hits: DataFrame) -> DataFrame:
    return hits.where(is_like(F.col("page"))).withColumn("profile_id", profile_id(F.col("page")))


def liked_pages(hits: DataFrame) -> DataFrame:
    """(day, page, profile_id, hits, likers) for every like URL hit that day."""
    return like_hits(hits).groupBy("day", "page").agg(
        F.first("profile_id").alias("profile_id"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip").alias("likers"),
    ).select("day", "page", "profile_id", "hits", "likers")


def _streak_count(present: DataFrame, key: str, spine: DataFrame, n: int, name: str) -> DataFrame:
    """How many keys are present on each of the n days ending at each spine day.

    ``present`` has one row per (day, key).  A range window over the key's
    days counts its presences in D-n+1..D; the key has a streak on D when
    that count is n.  A partition holds one row per day the key occurs.
    """
    if n <= 0:
        return spine.select("day", F.lit(0).cast("bigint").alias(name))
    w = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-(n - 1), 0)
    streaks = present.withColumn("_c", F.count(F.lit(1)).over(w)).where(F.col("_c") == n).groupBy("day").agg(
        F.count(F.lit(1)).alias(name))
    return spine.select("day").join(streaks, "day", "left").select(
        "day", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def like_streaks(hits: DataFrame, spine: DataFrame, n: int = STREAK_DAYS) -> DataFrame:
    """Per spine day: like URLs and liked profiles present on each of the last n days."""
    likes = like_hits(hits)
    pages = likes.select("day", "page").distinct()
    profiles = likes.select("day", "profile_id").distinct()
    sp = spine.select("day").distinct()
    return _streak_count(pages, "page", sp, n, "streak_pages").join(
        _streak_count(profiles, "profile_id", sp, n, "streak_profiles"), "day")


def like_events(hits: DataFrame) -> DataFrame:
    """Distinct like events (day, profile_id, ts, ip)."""
    return like_hits(hits).select("day", "profile_id", "ts", "ip").distinct()


def last_likers(hits: DataFrame, spine: DataFrame, k: int = LAST_LIKERS, days: int = LIKER_DAYS) -> DataFrame:
    """(day, profile_id, ips): addresses behind the k latest like events in D-days+1..D.

    Events are distinct (profile_id, ts, ip) within the window, newest first,
    ties by ip ascending.  Each event is copied to the ``days`` report days
    it belongs to; the top-k window keeps at most k rows per (day, profile)
    on each side of the shuffle.
    """
    ev = like_hits(hits).select("day", "profile_id", "ts", "ip")
    spread = ev.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("report_day"),
        "profile_id", "ts", "ip",
    ).distinct()
    sp = F.broadcast(spine.select(F.col("day").alias("report_day")).distinct())
    spread = spread.join(sp, "report_day", "left_semi")
    w = Window.partitionBy("report_day", "profile_id").orderBy(F.desc("ts"), F.asc("ip"))
    top = spread.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(F.col("report_day").alias("day"), "profile_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "ip"))), lambda x: x.getField("ip")).alias("ips"))


def like_streak(hits: DataFrame, spine: DataFrame, days: int = STREAK_DAYS, key: str = "page") -> DataFrame:
    """(day, streak): like URLs (``key='page'``) or liked profiles (``key='profile_id'``) present on each of the
    last ``days`` days of every spine day."""
    present = like_hits(hits).select("day", key).distinct()
    return _streak_count(present, key, spine.select("day").distinct(), days, "streak")
