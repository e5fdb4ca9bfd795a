"""Traffic and session jobs over hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import attribution, ingest, sessions as sess_ops, traffic
from logloom.plans import families, layers
from logloom.plans.common import Inputs
from logloom.plans.duckdb_sql import HITS_CTE, SESSIONS_CTE, with_ctes


def _sliced(inp: Inputs, start, end) -> DataFrame:
    return ingest.in_day_range(inp.hits, start, end)


def base_metrics_daily(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Hits, users, session length/time, bounce rate and users per country per day; stores the family."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return traffic.base_metrics(inp.hits, inp.sessions)
    start, end = inp.between(start, end)
    result = traffic.base_metrics(inp.hits_between(start, end), inp.sessions_between(start, end))
    families.write_family(result, inp.store(), families.BASE, layers.dates(start, end))
    return families.read_family(spark, inp.store(), families.BASE, start, end)


BASE_METRICS_DAILY_SQL = with_ctes(SESSIONS_CTE, r"""
per_day AS (SELECT day, count(*) AS total_hits, count(DISTINCT ip) AS total_users FROM hits GROUP BY day),
per_sess AS (
  SELECT day, sum(n_hits) / count(*) AS average_session_length,
         sum(end_ts - start_ts) / count(*) AS average_session_time,
         count(*) FILTER (WHERE n_hits = 1) / count(*) AS bounce_rate
  FROM sessions GROUP BY day),
countries AS (
  SELECT day, map(list(country ORDER BY country), list(users ORDER BY country)) AS users_by_country
  FROM (SELECT day, country, count(DISTINCT ip) AS users FROM hits GROUP BY day, country) GROUP BY day)
""") + """
SELECT p.day, p.total_hits, p.total_users, s.average_session_length, s.average_session_time, s.bounce_rate,
       c.users_by_country
FROM per_day p LEFT JOIN per_sess s USING (day) LEFT JOIN countries c USING (day)
"""


def top_pages_daily(spark: SparkSession, data_dir: str, start=None, end=None, k: int = 10) -> DataFrame:
    """The k most hit pages of each day.

    The ten of the daily report are stored for it, replacing the days of the range;
    lists of another length are only returned.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return traffic.top_pages(inp.hits, k)
    start, end = inp.between(start, end)
    result = traffic.top_pages(inp.hits_between(start, end), k)
    if k != 10:
        return result
    families.write_family(result, inp.store(), families.TOP_PAGES, layers.dates(start, end))
    return families.read_family(spark, inp.store(), families.TOP_PAGES, start, end)


TOP_PAGES_DAILY_SQL = with_ctes(HITS_CTE, r"""
pc AS (SELECT day, page, count(*) AS n FROM hits GROUP BY day, page),
rk AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, page ASC) AS r FROM pc)
""") + """
SELECT day, list(page ORDER BY r) AS top_10_pages FROM rk WHERE r <= 10 GROUP BY day
"""


def sessions(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One row per visitor session; stores the sessions of the processed days."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.SESSIONS)
    start = start or inp.span[0]
    end = end or inp.span[1]
    inp.ensure_hits(start, end)
    layers.ensure_sessions(spark, inp.root, start, end, force=layers.dates(start, end))
    return layers.read_sessions(spark, inp.root, start, end)


SESSIONS_SQL = with_ctes(SESSIONS_CTE) + """
SELECT day, ip, session_no, start_ts, end_ts, n_hits, entry_referer FROM sessions
"""


def users_by_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per (day, country) as rows."""
    return traffic.users_by_country(Inputs(spark, data_dir).hits)


USERS_BY_COUNTRY_ROWS_SQL = with_ctes(HITS_CTE) + """
SELECT day, country, count(DISTINCT ip) AS users FROM hits GROUP BY day, country
"""


def country_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return traffic.country_daily_traffic(inp.hits, inp.sessions)


COUNTRY_DAILY_TRAFFIC_SQL = with_ctes(SESSIONS_CTE, r"""
hc AS (SELECT day, country, count(*) AS hits, count(DISTINCT ip) AS users FROM hits GROUP BY day, country),
ipc AS (SELECT DISTINCT day, ip, country FROM hits),
sc AS (SELECT i.day, i.country, count(*) AS sessions, count(*) FILTER (WHERE s.n_hits = 1) AS bounces
       FROM sessions s JOIN ipc i USING (day, ip) GROUP BY i.day, i.country)
""") + """
SELECT hc.day, hc.country, hc.hits, hc.users, coalesce(sc.sessions, 0) AS sessions,
       sc.bounces / sc.sessions AS bounce_rate
FROM hc LEFT JOIN sc USING (day, country)
"""


def page_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.page_daily_stats(Inputs(spark, data_dir).hits)


PAGE_DAILY_STATS_SQL = with_ctes(HITS_CTE) + """
SELECT day, page, hits, users, row_number() OVER (PARTITION BY day ORDER BY hits DESC, page ASC) AS rank
FROM (SELECT day, page, count(*) AS hits, count(DISTINCT ip) AS users FROM hits GROUP BY day, page)
"""


def top_pages_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return traffic.top_pages(Inputs(spark, data_dir).hits, k, keys=("day", "country"), column="top_pages")


TOP_PAGES_BY_COUNTRY_SQL = with_ctes(HITS_CTE, r"""
pc AS (SELECT day, country, page, count(*) AS n FROM hits GROUP BY day, country, page),
rk AS (SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY n DESC, page ASC) AS r FROM pc)
""") + """
SELECT day, country, list(page ORDER BY r) AS top_pages FROM rk WHERE r <= 10 GROUP BY day, country
"""


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.entry_exit_pages(sess_ops.sessions(Inputs(spark, data_dir).hits, extra=True))


ENTRY_EXIT_PAGES_SQL = with_ctes(SESSIONS_CTE, r"""
en AS (SELECT day, entry_page AS page, count(*) AS entries, count(*) FILTER (WHERE n_hits = 1) AS single_hit
       FROM sessions GROUP BY ALL),
ex AS (SELECT day, exit_page AS page, count(*) AS exits FROM sessions GROUP BY ALL)
""") + """
SELECT day, page, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits,
       coalesce(single_hit, 0) AS single_hit
FROM en FULL OUTER JOIN ex USING (day, page)
"""


def hourly_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return traffic.hourly_site_traffic(inp.hits, inp.sessions)


HOURLY_SITE_TRAFFIC_SQL = with_ctes(SESSIONS_CTE, r"""
h AS (SELECT day, CAST(floor((ts - epoch(day)) / 3600) AS INTEGER) AS hour, count(*) AS hits,
             count(DISTINCT ip) AS users FROM hits GROUP BY ALL),
s AS (SELECT day, CAST(floor((start_ts - epoch(day)) / 3600) AS INTEGER) AS hour, count(*) AS session_starts
      FROM sessions GROUP BY ALL)
""") + """
SELECT day, hour, hits, users, coalesce(session_starts, 0) AS session_starts
FROM h LEFT JOIN s USING (day, hour) WHERE hour BETWEEN 0 AND 23
"""


def top_talkers_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return traffic.top_talkers(inp.hits, inp.sessions, k)


TOP_TALKERS_DAILY_SQL = with_ctes(SESSIONS_CTE, r"""
pi AS (SELECT day, ip, count(*) AS hits FROM hits GROUP BY day, ip),
rk AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, ip ASC) AS rank,
              hits / sum(hits) OVER (PARTITION BY day) AS share FROM pi),
sc AS (SELECT day, ip, count(*) AS sessions FROM sessions GROUP BY day, ip)
""") + """
SELECT day, CAST(rank AS INTEGER) AS rank, ip, hits, share, coalesce(sessions, 0) AS sessions
FROM rk LEFT JOIN sc USING (day, ip) WHERE rank <= 10
"""


def referer_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.referer_host_sessions(Inputs(spark, data_dir).sessions)


REFERER_HOST_SESSIONS_SQL = with_ctes(SESSIONS_CTE) + r"""
SELECT day, host, count(*) AS sessions, count(*) FILTER (WHERE n_hits = 1) AS bounces, count(DISTINCT ip) AS users
FROM (SELECT *, CASE WHEN entry_referer = '-' THEN '-'
                     WHEN strpos(entry_referer, '://') > 0
                       THEN lower(regexp_extract(substr(entry_referer, strpos(entry_referer, '://') + 3), '^[^/?#:]*'))
                     ELSE '(none)' END AS host FROM sessions)
GROUP BY day, host
"""


def bounce_rate_by_entry_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bounce_rate_by_entry_referer(Inputs(spark, data_dir).sessions)


BOUNCE_RATE_BY_ENTRY_REFERER_SQL = with_ctes(SESSIONS_CTE) + """
SELECT day, entry_referer, count(*) AS sessions, count(*) FILTER (WHERE n_hits = 1) / count(*) AS bounce_rate,
       avg(end_ts - start_ts) AS average_session_time, avg(n_hits) AS average_session_length
FROM sessions GROUP BY day, entry_referer
"""


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.session_duration_histogram(Inputs(spark, data_dir).sessions)


SESSION_DURATION_HISTOGRAM_SQL = with_ctes(SESSIONS_CTE) + """
SELECT day, CASE WHEN d = 0 THEN '0' WHEN d < 60 THEN '1-59' WHEN d < 300 THEN '60-299'
                 WHEN d < 900 THEN '300-899' WHEN d < 1800 THEN '900-1799' WHEN d < 3600 THEN '1800-3599'
                 ELSE '3600+' END AS bucket,
       count(*) AS sessions, CAST(sum(n_hits) AS BIGINT) AS hits
FROM (SELECT *, end_ts - start_ts AS d FROM sessions) GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors went from one page to the next within a session."""
    t = sess_ops.transitions(Inputs(spark, data_dir).hits)
    return t.groupBy("day", "from_page", "to_page").agg(
        F.sum("n").alias("transitions"),
        F.count_distinct("ip", "session_no").alias("sessions"),
    )


PAGE_TRANSITIONS_SQL = with_ctes(SESSIONS_CTE, r"""
ordered AS (
  SELECT h.day, h.ip, n.session_no, h.page,
         lag(h.page) OVER (PARTITION BY h.day, h.ip ORDER BY h.ts, h.page, h.referer) AS prev_page,
         lag(n.session_no) OVER (PARTITION BY h.day, h.ip ORDER BY h.ts, h.page, h.referer) AS prev_session
  FROM hits h JOIN numbered n USING (day, ip, ts))
""") + """
SELECT day, prev_page AS from_page, page AS to_page, count(*) AS transitions,
       count(DISTINCT (ip, session_no)) AS sessions
FROM ordered WHERE prev_session = session_no GROUP BY ALL
"""


def signup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit every signup of the log to the referring hosts on the visitor's path."""
    inp = Inputs(spark, data_dir)
    return attribution.signup_attribution(inp.hits, inp.sessions)
