"""Profile, visitor and like jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions.dates import date_range
from logloom.operators import likes, profiles, ranking, recommend, sessions, traffic
from logloom.plans import families, layers
from logloom.plans.common import Inputs
from logloom.plans.duckdb_sql import HITS_CTE, SESSIONS_CTE, SPINE_CTE, with_ctes
from logloom.sources import store


JUDGED_DAYS = 7

log = logging.getLogger(__name__)


def profile_results_path(root: str) -> str:
    return f"{root}/profile_results"


def profile_results(hits: DataFrame, spine: DataFrame) -> DataFrame:
    """(day, kind, key, counts, names) rows of the four per-day profile results.

    * 'hits' / 'users': key profile_id, counts = 24 hourly visits / visitors;
    * 'top': key ip, names = every profile it visited, most visits first;
    * 'likes': key profile_id, names = addresses of its 3 latest likes in D-4..D.
    """
    v = profiles.visits(hits)
    hours = profiles.profile_hours(v)
    none_names = F.lit(None).cast("array<string>")
    none_counts = F.lit(None).cast("array<bigint>")
    both = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col("profile_id").alias("key"), F.col(kind).alias("counts"))
                     for kind in ("hits", "users")))
    hour_rows = hours.select("day", F.inline(both)).withColumn("names", none_names)
    top_rows = profiles.ranked_profiles(v, "day", "ip").select(
        "day", F.lit("top").alias("kind"), F.col("ip").alias("key"), none_counts.alias("counts"),
        F.col("profiles").alias("names"))
    like_rows = likes.last_likers(hits, spine).select(
        "day", F.lit("likes").alias("kind"), F.col("profile_id").alias("key"), none_counts.alias("counts"),
        F.col("ips").alias("names"))
    return hour_rows.unionByName(top_rows).unionByName(like_rows)


def export_profile_results(spark: SparkSession, root: str, days: list[dt.date]) -> None:
    """Export the profile results of the given days from the stored hits, and record which hits they were made from."""
    path, chosen = profile_results_path(root), spark.createDataFrame([(d,) for d in days], "day date")
    contents = store.contents(spark, layers.hits_path(root))
    hits = layers.read_hits(spark, root, min(days) - dt.timedelta(days=likes.LIKER_DAYS - 1), max(days))
    store.export_json(profile_results(hits, chosen).join(F.broadcast(chosen), "day", "left_semi"), path, days)
    store.finish(spark, path, store.origins(contents, days, likes.LIKER_DAYS - 1))


def profile_metrics_daily(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Profile results per day of [start, end], exported as one JSON line per (day, kind, key)."""
    inp = Inputs(spark, data_dir)
    path = profile_results_path(inp.store())
    if inp.span is None:
        return profile_results(inp.hits, inp.spine)
    start, end = inp.between(start, end)
    inp.hits_between(start - dt.timedelta(days=likes.LIKER_DAYS - 1), end)
    export_profile_results(spark, inp.store(), layers.dates(start, end))
    return store.read_days(spark, path, schemas.PROFILE_RESULTS, start, end, fmt="json")


_VISITS_CTE = r"""
visits AS (
  SELECT *, trim(split_part(substr(page, 2), '?', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS profile_id,
         CAST(floor((ts - epoch(day)) / 3600) AS INTEGER) AS hour,
         regexp_matches(page, '^/id[0-9]+\?like=1') AS is_like
  FROM hits WHERE regexp_matches(page, '^/id[0-9]'))"""

PROFILE_METRICS_DAILY_SQL = with_ctes(HITS_CTE, SPINE_CTE, _VISITS_CTE, r"""
ph AS (SELECT day, profile_id, hour, count(*) AS n, count(DISTINCT ip) AS u FROM visits
       WHERE hour BETWEEN 0 AND 23 GROUP BY ALL),
hrs AS (SELECT unnest(range(24)) AS hour),
keys AS (SELECT DISTINCT day, profile_id FROM ph),
grid AS (SELECT k.day, k.profile_id, h.hour, coalesce(ph.n, 0) AS n, coalesce(ph.u, 0) AS u
         FROM keys k CROSS JOIN hrs h LEFT JOIN ph USING (day, profile_id, hour)),
pv AS (SELECT day, ip, profile_id, count(*) AS n FROM visits GROUP BY ALL),
ev AS (SELECT DISTINCT s.day, v.profile_id, v.ts, v.ip
       FROM (SELECT * FROM hits WHERE regexp_matches(page, '^/id[0-9]+\?like=1')) v0
       CROSS JOIN LATERAL (SELECT split_part(substr(v0.page, 2), '?', 1) AS profile_id, v0.ts, v0.ip, v0.day AS vday) v
       JOIN spine s ON v.vday BETWEEN s.day - 4 AND s.day),
evr AS (SELECT *, row_number() OVER (PARTITION BY day, profile_id ORDER BY ts DESC, ip ASC) AS r FROM ev)
""") + """
SELECT day, 'hits' AS kind, profile_id AS key, list(CAST(n AS BIGINT) ORDER BY hour) AS counts, NULL::VARCHAR[] AS names
FROM grid GROUP BY day, profile_id
UNION ALL
SELECT day, 'users', profile_id, list(CAST(u AS BIGINT) ORDER BY hour), NULL FROM grid GROUP BY day, profile_id
UNION ALL
SELECT day, 'top', ip, NULL, list(profile_id ORDER BY n DESC, profile_id ASC) FROM pv GROUP BY day, ip
UNION ALL
SELECT day, 'likes', profile_id, NULL, list(ip ORDER BY r) FROM evr WHERE r <= 3 GROUP BY day, profile_id
"""


def profile_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_daily_summary(Inputs(spark, data_dir).visits)


PROFILE_DAILY_SUMMARY_SQL = with_ctes(HITS_CTE, _VISITS_CTE) + """
SELECT day, profile_id, count(*) AS visits, count(DISTINCT ip) AS visitors,
       count(*) FILTER (WHERE is_like) AS like_hits, count(DISTINCT ip) FILTER (WHERE is_like) AS likers
FROM visits GROUP BY ALL
"""


def top_liked_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profiles.top_liked_profiles(profiles.profile_daily_summary(Inputs(spark, data_dir).visits), k)


TOP_LIKED_PROFILES_SQL = with_ctes(HITS_CTE, _VISITS_CTE, r"""
s AS (SELECT day, profile_id, count(*) FILTER (WHERE is_like) AS like_hits,
             count(DISTINCT ip) FILTER (WHERE is_like) AS likers FROM visits GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY likers DESC, like_hits DESC, profile_id ASC) AS rank
      FROM s WHERE likers > 0)
""") + """
SELECT day, CAST(rank AS INTEGER) AS rank, profile_id, likers, like_hits FROM r WHERE rank <= 10
"""


def profile_co_visits(spark: SparkSession, data_dir: str, max_profiles: int = 100, min_users: int = 2) -> DataFrame:
    """Profile pairs visited by the same addresses on the same day ('also viewed')."""
    return profiles.co_visits(Inputs(spark, data_dir).visits, max_profiles, min_users)


PROFILE_CO_VISITS_SQL = with_ctes(HITS_CTE, _VISITS_CTE, r"""
pp AS (SELECT DISTINCT day, ip, profile_id FROM visits),
ok AS (SELECT day, ip FROM pp GROUP BY day, ip HAVING count(*) <= 100),
kp AS (SELECT pp.* FROM pp JOIN ok USING (day, ip))
""") + """
SELECT a.day, a.profile_id AS profile_a, b.profile_id AS profile_b, count(*) AS users
FROM kp a JOIN kp b ON a.day = b.day AND a.ip = b.ip AND a.profile_id < b.profile_id
GROUP BY ALL HAVING count(*) >= 2
"""


def user_profile_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each address's profiles over a day range (default: the whole log), most visited first."""
    return profiles.user_profile_history(Inputs(spark, data_dir).visits, start, end)


USER_PROFILE_HISTORY_SQL = with_ctes(HITS_CTE, _VISITS_CTE, r"""
c AS (SELECT ip, profile_id, count(*) AS n FROM visits GROUP BY ALL)
""") + """
SELECT c.ip, list(profile_id ORDER BY n DESC, profile_id ASC) AS profiles, any_value(t.visits) AS visits,
       any_value(t.days) AS days
FROM c JOIN (SELECT ip, count(*) AS visits, count(DISTINCT day) AS days FROM visits GROUP BY ip) t USING (ip)
GROUP BY c.ip
"""


def liked_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return likes.liked_pages(Inputs(spark, data_dir).hits)


LIKED_PAGES_DAILY_SQL = with_ctes(HITS_CTE) + r"""
SELECT day, page, split_part(substr(page, 2), '?', 1) AS profile_id, count(*) AS hits, count(DISTINCT ip) AS likers
FROM hits WHERE regexp_matches(page, '^/id[0-9]+\?like=1') GROUP BY ALL
"""


def like_streaks(spark: SparkSession, data_dir: str, n: int = likes.STREAK_DAYS) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return likes.like_streaks(inp.hits, inp.spine, n)


STREAK_BODY = r"""
lk AS (SELECT DISTINCT day, page, split_part(substr(page, 2), '?', 1) AS profile_id FROM hits
       WHERE regexp_matches(page, '^/id[0-9]+\?like=1')),
sp AS (SELECT s.day, count(*) AS streak_pages FROM spine s JOIN (SELECT DISTINCT day, page FROM lk) a ON a.day = s.day
       WHERE EXISTS (SELECT 1 FROM lk b WHERE b.page = a.page AND b.day = s.day - 1)
         AND EXISTS (SELECT 1 FROM lk c WHERE c.page = a.page AND c.day = s.day - 2) GROUP BY s.day),
spr AS (SELECT s.day, count(*) AS streak_profiles FROM spine s
        JOIN (SELECT DISTINCT day, profile_id FROM lk) a ON a.day = s.day
        WHERE EXISTS (SELECT 1 FROM lk b WHERE b.profile_id = a.profile_id AND b.day = s.day - 1)
          AND EXISTS (SELECT 1 FROM lk c WHERE c.profile_id = a.profile_id AND c.day = s.day - 2) GROUP BY s.day)"""

LIKE_STREAKS_SQL = with_ctes(HITS_CTE, SPINE_CTE, STREAK_BODY) + """
SELECT s.day, coalesce(streak_pages, 0) AS streak_pages, coalesce(streak_profiles, 0) AS streak_profiles
FROM spine s LEFT JOIN sp USING (day) LEFT JOIN spr USING (day)
"""


def referer_streak_metrics(hits: DataFrame, sessions_df: DataFrame, spine: DataFrame) -> DataFrame:
    """Per spine day: sessions per entry referer (as a map) and the three-day like streak."""
    refs = traffic.session_referers(sessions_df).groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("entry_referer", "sessions"))).alias("session_referers"))
    streak = likes.like_streak(hits, spine).withColumnRenamed("streak", "profile_liked_three_days")
    return streak.join(refs, "day", "left").select(
        "day",
        F.coalesce("session_referers", F.create_map().cast("map<string,bigint>")).alias("session_referers"),
        "profile_liked_three_days",
    )


def referer_streak_metrics_daily(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Session referers and the three-day like streak per day of [start, end]; stores the family."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return referer_streak_metrics(inp.hits, inp.sessions, inp.spine)
    start, end = inp.between(start, end)
    days = date_range(spark, start, end)
    hits = inp.hits_between(start - dt.timedelta(days=likes.STREAK_DAYS - 1), end)
    result = referer_streak_metrics(hits, inp.sessions_between(start, end), days)
    families.write_family(result, inp.store(), families.REFERER_STREAK, layers.dates(start, end))
    return families.read_family(spark, inp.store(), families.REFERER_STREAK, start, end)


REFERER_STREAK_METRICS_DAILY_SQL = with_ctes(SESSIONS_CTE, SPINE_CTE, STREAK_BODY, r"""
refs AS (SELECT day, map(list(entry_referer ORDER BY entry_referer), list(n ORDER BY entry_referer)) AS m
         FROM (SELECT day, entry_referer, count(*) AS n FROM sessions GROUP BY ALL) GROUP BY day)
""") + """
SELECT s.day, coalesce(refs.m, MAP {}::MAP(VARCHAR, BIGINT)) AS session_referers,
       coalesce(streak_pages, 0) AS profile_liked_three_days
FROM spine s LEFT JOIN refs USING (day) LEFT JOIN sp USING (day)
"""



def profile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every profile by how visitors navigate between profiles, over the whole log."""
    inp = Inputs(spark, data_dir)
    return ranking.profile_ranks(inp.visits, sessions.transitions(inp.hits))


def profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten profiles for every visitor, learned from all visits but the last week's.

    The last seven log days judge the suggestions: how many of the visitors who then
    tried a new profile found one among their ten is logged, beside the rate reached
    by suggesting the most visited profiles to everyone.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return recommend.recommend_profiles(inp.visits)
    last = inp.span[1] - dt.timedelta(days=JUDGED_DAYS)
    history, later = inp.visits.where(F.col("day") <= last), inp.visits.where(F.col("day") > last)
    suggested = recommend.recommend_profiles(history).checkpoint()
    visited = history.select("ip", "profile_id").distinct()
    plain = recommend.popular_unvisited(visited, recommend.popular_profiles(visited))
    reached, usual = (recommend.hit_rate(rows, history, later).first() for rows in (suggested, plain))
    log.warning("Profile suggestions: hit rate %s among %s visitors, %s with the most visited profiles", reached.hit_rate, reached.visitors, usual.hit_rate)
    return suggested
