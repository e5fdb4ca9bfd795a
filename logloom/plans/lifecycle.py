"""User-day and lifecycle jobs: new and lost users, conversion, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions import logline
from logloom.functions.dates import date_range
from logloom.operators import geo, lifecycle
from logloom.plans import families
from logloom.plans import layers
from logloom.plans.common import Inputs
from logloom.plans.duckdb_sql import SPINE_CTE, USER_DAYS_CTE, with_ctes
from logloom.sources import store


def user_days_backlog(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Build and store the user-day table for the processed days; returns the stored rows."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.USER_DAYS)
    start = start or inp.span[0]
    end = end or inp.span[1]
    inp.ensure_hits(start, end)
    layers.ensure_user_days(spark, inp.root, start, end, force=layers.dates(start, end))
    return layers.read_user_days(spark, inp.root, start, end)


USER_DAYS_BACKLOG_SQL = with_ctes(USER_DAYS_CTE) + """
SELECT day, ip, first_referer, signed_up FROM user_days
"""


def lifecycle_metrics_daily(spark: SparkSession, data_dir: str, start=None, end=None, allow_missing: bool = False) -> DataFrame:
    """New users, lost users and social-referral signup conversion per day of [start, end]; stores the family.

    Reads the user days from fifteen days before the first report day on.  Days
    before and after the log are inactive; a log day without stored user days is an
    error unless ``allow_missing``.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return lifecycle.lifecycle_metrics(inp.user_days, inp.spine)
    start, end = inp.between(start, end)
    earliest = start - dt.timedelta(days=lifecycle.HISTORY_DAYS)
    inp.user_days_between(earliest, end)
    user_days = store.read_days(spark, layers.user_days_path(inp.root), schemas.USER_DAYS, max(earliest, inp.span[0]), min(end, inp.span[1]), allow_missing=allow_missing)
    result = lifecycle.lifecycle_metrics(user_days, date_range(spark, start, end))
    families.write_family(result, inp.store(), families.LIFECYCLE, layers.dates(start, end))
    return families.read_family(spark, inp.store(), families.LIFECYCLE, start, end)


LIFECYCLE_BODY = r"""
pairs AS (
  SELECT s.day AS d, u.ip, u.day, u.first_referer, u.signed_up
  FROM spine s JOIN user_days u ON u.day BETWEEN s.day - 15 AND s.day),
per_ip AS (
  SELECT d, ip,
         arg_min(first_referer, day) AS first_referer,
         min(day) FILTER (WHERE day >= d - 13) AS first_day,
         min(day) FILTER (WHERE signed_up) AS first_signup
  FROM pairs GROUP BY d, ip),
cohort AS (
  SELECT d AS day, ip, first_day, first_referer, coalesce(first_signup = d, false) AS converted
  FROM per_ip WHERE contains(first_referer, 'facebook') AND first_day >= d - 2),
nbr AS (
  SELECT ip, day, lag(day) OVER (PARTITION BY ip ORDER BY day) AS prev,
         lead(day) OVER (PARTITION BY ip ORDER BY day) AS nxt FROM user_days),
lists AS (
  SELECT day, ip, 'new' AS status FROM nbr WHERE prev IS NULL OR day - prev > 13
  UNION ALL
  SELECT CAST(day + 13 AS DATE), ip, 'lost' FROM nbr WHERE nxt IS NULL OR nxt - day > 13)"""
_LIFECYCLE_CTES = with_ctes(USER_DAYS_CTE, SPINE_CTE, LIFECYCLE_BODY)

LIFECYCLE_METRICS_DAILY_SQL = _LIFECYCLE_CTES + """
SELECT s.day,
       (SELECT count(*) FROM lists l WHERE l.day = s.day AND status = 'new') AS new_users,
       (SELECT count(*) FROM lists l WHERE l.day = s.day AND status = 'lost') AS lost_users,
       (SELECT count(*) FROM cohort c WHERE c.day = s.day) AS cohort_size,
       (SELECT count(*) FROM cohort c WHERE c.day = s.day AND converted) AS converted,
       CAST((SELECT count(*) FROM cohort c WHERE c.day = s.day AND converted) AS DOUBLE)
         / nullif((SELECT count(*) FROM cohort c WHERE c.day = s.day), 0) AS facebook_signup_conversion_3
FROM spine s
"""


def new_and_lost_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lifecycle.new_and_lost(inp.user_days, inp.spine)


NEW_AND_LOST_USER_LISTS_SQL = _LIFECYCLE_CTES + """
SELECT l.day, l.ip, l.status FROM lists l JOIN spine USING (day)
"""


def conversion_cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lifecycle.cohort_members(inp.user_days, inp.spine)


CONVERSION_COHORT_MEMBERS_SQL = _LIFECYCLE_CTES + """
SELECT day, ip, first_day, first_referer, converted FROM cohort
"""


def new_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and lost visitors per (day, country), by the ingest lookup of each address."""
    inp = Inputs(spark, data_dir)
    lists = lifecycle.new_and_lost(inp.user_days, inp.spine)
    ips = lists.select("ip").distinct().withColumn("ip_number", logline.ipv4_number(F.col("ip")))
    located = geo.geolocate(ips, inp.ranges).select("ip", "country")
    return lists.join(located, "ip").groupBy("day", "country").agg(
        F.count_if(F.col("status") == "new").alias("new_users"),
        F.count_if(F.col("status") == "lost").alias("lost_users"),
    )


NEW_USERS_BY_COUNTRY_SQL = _LIFECYCLE_CTES + """,
ipc AS (SELECT DISTINCT ip, country FROM hits)
SELECT l.day, ipc.country, count(*) FILTER (WHERE status = 'new') AS new_users,
       count(*) FILTER (WHERE status = 'lost') AS lost_users
FROM lists l JOIN spine USING (day) JOIN ipc USING (ip) GROUP BY ALL
"""


def _with_history(inp: Inputs, start: dt.date | None, end: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """User days that the conversion of [start, end] depends on, and the report days."""
    if inp.span is None:
        return inp.user_days, inp.spine
    start, end = inp.between(start, end)
    return inp.user_days_between(start - dt.timedelta(days=lifecycle.HISTORY_DAYS), end), date_range(inp.spark, start, end)


def signup_conversion_sliding(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Three-day signup conversion of social referrals, each arrival day looking back thirteen days of its own."""
    found = lifecycle.lifecycle_metrics(*_with_history(Inputs(spark, data_dir), start, end), sliding_lookback=True)
    return found.select("day", "cohort_size", "converted", F.col("facebook_signup_conversion_3").alias("conversion"))


def referer_conversion_by_host(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Signup conversion of recent visitors per day and referring host."""
    return lifecycle.conversion_by_host(*_with_history(Inputs(spark, data_dir), start, end))


def signup_by_first_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.signup_by_first_referer(Inputs(spark, data_dir).user_days)


SIGNUP_BY_FIRST_REFERER_SQL = with_ctes(USER_DAYS_CTE) + """
SELECT day, first_referer, count(*) AS users, count(*) FILTER (WHERE signed_up) AS signed_up,
       count(*) FILTER (WHERE signed_up) / count(*) AS rate
FROM user_days GROUP BY ALL
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lifecycle.rolling_active_users(inp.user_days, inp.spine)


ROLLING_ACTIVE_USERS_SQL = with_ctes(USER_DAYS_CTE, SPINE_CTE) + """
SELECT s.day,
       (SELECT count(DISTINCT ip) FROM user_days u WHERE u.day = s.day) AS active_1d,
       (SELECT count(DISTINCT ip) FROM user_days u WHERE u.day BETWEEN s.day - 6 AND s.day) AS active_7d,
       (SELECT count(DISTINCT ip) FROM user_days u WHERE u.day BETWEEN s.day - 29 AND s.day) AS active_30d
FROM spine s
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return lifecycle.retention_cohorts(inp.user_days, dt.date(1970, 1, 1)).limit(0)
    return lifecycle.retention_cohorts(inp.user_days, inp.span[1])


RETENTION_COHORTS_SQL = with_ctes(USER_DAYS_CTE, r"""
firsts AS (SELECT ip, min(day) AS cohort_day FROM user_days GROUP BY ip),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY cohort_day),
last AS (SELECT max(day) AS last_day FROM access_log),
grid AS (SELECT cohort_day, cohort_size, unnest(range(0, (SELECT last_day FROM last) - cohort_day + 1)) AS k FROM sizes),
ret AS (SELECT f.cohort_day, u.day - f.cohort_day AS k, count(*) AS retained
        FROM user_days u JOIN firsts f USING (ip) GROUP BY ALL)
""") + """
SELECT g.cohort_day, CAST(g.k AS INTEGER) AS k, g.cohort_size, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN ret r ON r.cohort_day = g.cohort_day AND r.k = g.k
"""


def visit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.visit_gap_histogram(Inputs(spark, data_dir).user_days)


VISIT_GAP_HISTOGRAM_SQL = with_ctes(USER_DAYS_CTE, r"""
g AS (SELECT ip, day - lag(day) OVER (PARTITION BY ip ORDER BY day) AS gap FROM user_days),
h AS (SELECT CAST(gap AS INTEGER) AS gap_days, count(*) AS returns, count(DISTINCT ip) AS users
      FROM g WHERE gap IS NOT NULL GROUP BY gap)
""") + """
SELECT gap_days, returns, users,
       sum(returns) FILTER (WHERE gap_days > 13) OVER () / sum(returns) OVER () AS share_over_13
FROM h
"""
