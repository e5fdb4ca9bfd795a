"""The daily run and the reports over its stored results.

``daily_metrics_run`` is the whole batch for a day or a backfill range:

1. ingest the file days whose hits are not stored yet (including the 15
   days of history the lifecycle metrics look back on);
2. build and store the user days that are missing;
3. compute each metric family for the days that do not have all families
   yet, and store them family by family;
4. merge the families per day and store the merged report rows.

Every step stores its output per day, so a run that is stopped restarts
where it stopped and yields the same rows, and a backfill gives the same
rows as day-by-day runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions.dates import ts_day
from logloom.operators import lifecycle, likes, reports, traffic
from logloom.plans import families, layers
from logloom.plans.common import Inputs
from logloom.plans.duckdb_sql import REQUESTS_CTE, SESSIONS_CTE, SPINE_CTE, USER_DAYS_BODY, with_ctes
from logloom.plans.lifecycle import LIFECYCLE_BODY
from logloom.plans.profiles import (
    PROFILE_METRICS_DAILY_SQL, STREAK_BODY, export_profile_results, profile_results_path, referer_streak_metrics,
)
from logloom.sources import store

HISTORY_DAYS = families.HISTORY_DAYS
LIKER_DAYS = likes.LIKER_DAYS - 1  # days before the report day that last likers look back on


def _days_df(spark: SparkSession, days) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(days)], "day date")


def metrics_path(root: str) -> str:
    return f"{root}/daily_metrics"


def compute_families(inp: Inputs, days: list[dt.date]) -> None:
    """Compute and store the four metric families for the given report days."""
    if not days:
        return
    spark, root = inp.spark, inp.store()
    lo, hi = days[0], days[-1]
    day_set = _days_df(spark, days)
    hits = layers.read_hits(inp.spark, inp.root, lo, hi).join(F.broadcast(day_set), "day", "left_semi")
    sess = layers.read_sessions(inp.spark, inp.root, lo, hi).join(F.broadcast(day_set), "day", "left_semi")
    families.write_family(traffic.base_metrics(hits, sess), root, families.BASE, days)
    families.write_family(traffic.top_pages(hits), root, families.TOP_PAGES, days)
    ud = layers.read_user_days(spark, root, lo - dt.timedelta(days=HISTORY_DAYS), hi)
    families.write_family(lifecycle.lifecycle_metrics(ud, day_set), root, families.LIFECYCLE, days)
    streak_hits = layers.read_hits(inp.spark, inp.root, lo - dt.timedelta(days=likes.STREAK_DAYS - 1), hi)
    families.write_family(referer_streak_metrics(streak_hits, sess, day_set), root, families.REFERER_STREAK, days)


def run_days(inp: Inputs, start: dt.date, end: dt.date, force=()) -> DataFrame:
    """Steps 1-4 for [start, end]; ``force`` lists report days to recompute even if stored."""
    spark, root = inp.spark, inp.store()
    first, last = inp.span
    hist_lo = max(first, start - dt.timedelta(days=HISTORY_DAYS))
    hist_hi = min(last, end)
    if hist_lo <= hist_hi:
        inp.ensure_hits(hist_lo, hist_hi)
        layers.ensure_user_days(spark, root, hist_lo, hist_hi)
        layers.ensure_sessions(spark, root, max(first, start), hist_hi)
    hits, days = store.contents(spark, layers.hits_path(root)), layers.dates(start, end)
    paths = [families.family_path(root, f) for f in families.FAMILY_COLUMNS]
    pending = sorted(set(force).union(*(store.outdated(spark, path, hits, days, HISTORY_DAYS) for path in paths)))
    compute_families(inp, pending)
    to_merge = sorted({*pending, *store.outdated(spark, metrics_path(root), hits, days, HISTORY_DAYS)})
    if to_merge:
        spine = _days_df(spark, to_merge)
        store.write_days(families.merged(spark, root, spine, to_merge[0], to_merge[-1]), metrics_path(root), to_merge)
        store.finish(spark, metrics_path(root), store.origins(hits, to_merge, HISTORY_DAYS))
    return store.read_days(spark, metrics_path(root), schemas.DAILY_METRICS, start, end)


def daily_metrics_run(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """All twelve daily site metrics for a day or a backfill range (default: the whole log)."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    return run_days(inp, start or inp.span[0], end or inp.span[1])


DAILY_METRICS_RUN_SQL = with_ctes(SESSIONS_CTE, USER_DAYS_BODY, SPINE_CTE, LIFECYCLE_BODY, STREAK_BODY, r"""
per_day AS (SELECT day, count(*) AS total_hits, count(DISTINCT ip) AS total_users FROM hits GROUP BY day),
per_sess AS (
  SELECT day, sum(n_hits) / count(*) AS average_session_length,
         sum(end_ts - start_ts) / count(*) AS average_session_time,
         count(*) FILTER (WHERE n_hits = 1) / count(*) AS bounce_rate
  FROM sessions GROUP BY day),
countries AS (
  SELECT day, map(list(country ORDER BY country), list(users ORDER BY country)) AS m
  FROM (SELECT day, country, count(DISTINCT ip) AS users FROM hits GROUP BY day, country) GROUP BY day),
pc AS (SELECT day, page, count(*) AS n FROM hits GROUP BY day, page),
top AS (SELECT day, list(page ORDER BY r) AS pages FROM
          (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, page ASC) AS r FROM pc) WHERE r <= 10
        GROUP BY day),
refs AS (SELECT day, map(list(entry_referer ORDER BY entry_referer), list(n ORDER BY entry_referer)) AS m
         FROM (SELECT day, entry_referer, count(*) AS n FROM sessions GROUP BY ALL) GROUP BY day),
nl AS (SELECT day, count(*) FILTER (WHERE status = 'new') AS new_users,
              count(*) FILTER (WHERE status = 'lost') AS lost_users FROM lists GROUP BY day),
co AS (SELECT day, count(*) AS size, count(*) FILTER (WHERE converted) AS conv FROM cohort GROUP BY day)
""") + """
SELECT s.day, coalesce(p.total_hits, 0) AS total_hits, coalesce(p.total_users, 0) AS total_users,
       ps.average_session_length, ps.average_session_time, ps.bounce_rate,
       coalesce(c.m, MAP {}::MAP(VARCHAR, BIGINT)) AS users_by_country,
       coalesce(t.pages, []::VARCHAR[]) AS top_10_pages,
       coalesce(nl.new_users, 0) AS new_users, coalesce(nl.lost_users, 0) AS lost_users,
       CAST(co.conv AS DOUBLE) / nullif(co.size, 0) AS facebook_signup_conversion_3,
       coalesce(refs.m, MAP {}::MAP(VARCHAR, BIGINT)) AS session_referers,
       coalesce(sp.streak_pages, 0) AS profile_liked_three_days
FROM spine s LEFT JOIN per_day p USING (day) LEFT JOIN per_sess ps USING (day) LEFT JOIN countries c USING (day)
     LEFT JOIN top t USING (day) LEFT JOIN refs USING (day) LEFT JOIN nl USING (day) LEFT JOIN co USING (day)
     LEFT JOIN sp USING (day)
"""


def late_data_recompute(spark: SparkSession, data_dir: str, changed_days=None) -> DataFrame:
    """Recompute exactly what changed file days can affect; returns the affected report rows.

    Changed days get their hits and user days replaced; report days D..D+15 of
    each changed day D (within the log) are recomputed and rewritten; profile
    results of D..D+4 are re-exported.  Other stored days are left untouched.
    By default the changed days are those whose files hold lines stamped with
    an earlier day (late arrivals).
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    first, last = inp.span
    run_days(inp, first, last)
    if changed_days is None:
        late = inp.requests.where(ts_day(F.col("ts")) < F.col("day")).select("day").distinct()
        changed_days = [r["day"] for r in late.collect()]
    changed = sorted(d for d in set(changed_days) if first <= d <= last)
    if not changed:
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    inp.ingest(changed)
    layers.ensure_user_days(spark, inp.root, changed[0], changed[-1], force=changed)
    layers.ensure_sessions(spark, inp.root, changed[0], changed[-1], force=changed)
    affected = sorted({d + dt.timedelta(days=k) for d in changed for k in range(HISTORY_DAYS + 1)
                       if d + dt.timedelta(days=k) <= last})
    out = run_days(inp, affected[0], affected[-1], force=affected)
    profile_days = sorted({d + dt.timedelta(days=k) for d in changed for k in range(LIKER_DAYS + 1)
                           if d + dt.timedelta(days=k) <= last})
    export_profile_results(spark, inp.root, profile_days)
    return out.join(F.broadcast(_days_df(spark, affected)), "day", "left_semi")


def stored_daily_metrics(inp: Inputs) -> DataFrame:
    """The stored report rows of every log day, computing whatever is missing."""
    first, last = inp.span
    return run_days(inp, first, last)


def metrics_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Stored daily metrics for every date in [start, end]; null metrics where nothing is stored.

    By default the range runs from two days before the log to two days after it.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.DAILY_METRICS)
    first, last = inp.span
    start = start or first - dt.timedelta(days=2)
    end = end or last + dt.timedelta(days=2)
    stored_daily_metrics(inp)
    return reports.metrics_report(store.read_days(spark, metrics_path(inp.store()), schemas.DAILY_METRICS),
                                  start, end)


def ensure_profile_results(inp: Inputs, start: dt.date, end: dt.date) -> None:
    """Export the profile results of [start, end] that are missing or were made from other hits."""
    inp.ensure_hits(start - dt.timedelta(days=LIKER_DAYS), end)
    hits = store.contents(inp.spark, layers.hits_path(inp.root))
    missing = store.outdated(inp.spark, profile_results_path(inp.root), hits, layers.dates(start, end), LIKER_DAYS)
    if missing:
        export_profile_results(inp.spark, inp.root, missing)


def stored_profile_results(inp: Inputs) -> DataFrame:
    """The profile results of every log day, computing whatever is missing."""
    ensure_profile_results(inp, *inp.span)
    return store.read_days(inp.spark, profile_results_path(inp.root), schemas.PROFILE_RESULTS, fmt="json")


def profile_report(spark: SparkSession, data_dir: str, profile_ids=None, start=None, end=None) -> DataFrame:
    """Hourly hits, hourly users and last likers per day for chosen profiles (default: all, whole log)."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], "day date, profile_id string, hourly_hits array<bigint>, "
                                         "hourly_users array<bigint>, last_likers array<string>")
    return reports.profile_report(stored_profile_results(inp), profile_ids, start or inp.span[0], end or inp.span[1])


def user_report(spark: SparkSession, data_dir: str, ips=None, start=None, end=None) -> DataFrame:
    """Ranked profiles per day for chosen addresses (default: all, whole log)."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], "day date, ip string, profiles array<string>")
    return reports.user_report(stored_profile_results(inp), ips, start or inp.span[0], end or inp.span[1])


def state_path(root: str) -> str:
    return f"{root}/lifecycle_state"


def _snapshots(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The complete snapshots, and which user days each was made from."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    p = Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("after="):
            records = [f.getPath().getName() for f in fs.listStatus(st.getPath()) if f.getPath().getName().startswith(store.RECORD)]
            out |= {dt.date.fromisoformat(name[6:]): r.removeprefix(store.RECORD) for r in records}
    return out


STATE_SCHEMA = ("ip string, first_day date, last_day date, active_days bigint, "
                "first_signup_day date, first_referer string")


def lifecycle_state_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each address's lifecycle state forward day by day; returns the final state.

    The state after day D is the state after D-1 merged with D's user days
    and is stored as its own snapshot, so each step reads only the previous
    snapshot (lineage never grows) and a restart resumes after the last
    complete snapshot.
    """
    inp = Inputs(spark, data_dir)
    return spark.createDataFrame([], STATE_SCHEMA) if inp.span is None else lifecycle_state(inp)


def lifecycle_state(inp: Inputs) -> DataFrame:
    """Bring the stored snapshots up to date; returns the one after the last log day."""
    spark, root, (first, last) = inp.spark, inp.root, inp.span
    inp.ensure_hits(first, last)
    layers.ensure_user_days(spark, root, first, last)
    path = state_path(root)
    # A snapshot holds as long as the user days up to its own are those it was made from.
    user_days = store.contents(spark, layers.user_days_path(root))
    made_from = {d: store.origin(user_days, d, (d - first).days) for d in layers.dates(first, last)}
    snapshots = _snapshots(spark, path)
    state_day = max((d for d in made_from if snapshots.get(d) == made_from[d]), default=None)
    for d in layers.dates(first, last):
        if state_day is not None and d <= state_day:
            continue
        prev = (spark.read.schema(STATE_SCHEMA).parquet(f"{path}/after={state_day.isoformat()}")
                if state_day is not None else spark.createDataFrame([], STATE_SCHEMA))
        today = layers.read_user_days(spark, root, d, d)
        folder = f"{path}/after={d.isoformat()}"
        lifecycle.merge_state(prev, today).write.mode("overwrite").parquet(folder)
        store.record(spark, folder, made_from[d])
        state_day = d
    return spark.read.schema(STATE_SCHEMA).parquet(f"{path}/after={last.isoformat()}")


LIFECYCLE_STATE_BACKFILL_SQL = with_ctes(SESSIONS_CTE, USER_DAYS_BODY) + """
SELECT ip, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       min(day) FILTER (WHERE signed_up) AS first_signup_day, arg_min(first_referer, day) AS first_referer
FROM user_days GROUP BY ip
"""


METRICS_REPORT_SQL = """
SELECT d.day, r.total_hits, r.total_users, r.average_session_length, r.average_session_time, r.bounce_rate,
       r.users_by_country, r.top_10_pages, r.new_users, r.lost_users, r.facebook_signup_conversion_3,
       r.session_referers, r.profile_liked_three_days
FROM (SELECT CAST(unnest(generate_series(min(day) - 2, max(day) + 2, INTERVAL 1 DAY)) AS DATE) AS day
      FROM access_log) d
LEFT JOIN (""" + DAILY_METRICS_RUN_SQL + """) r USING (day)
"""

LATE_DATA_RECOMPUTE_SQL = """
SELECT r.* FROM (""" + DAILY_METRICS_RUN_SQL + """) r
WHERE EXISTS (
  SELECT 1 FROM (""" + with_ctes(REQUESTS_CTE) + """
                 SELECT DISTINCT day FROM requests WHERE CAST(to_timestamp(ts) AS DATE) < day) c
  WHERE r.day BETWEEN c.day AND c.day + 15)
"""

# By default the reports cover all profiles and addresses over the whole log,
# which is the per-day profile results regrouped.
PROFILE_REPORT_SQL = """
SELECT day, key AS profile_id,
       any_value(counts) FILTER (WHERE kind = 'hits') AS hourly_hits,
       any_value(counts) FILTER (WHERE kind = 'users') AS hourly_users,
       any_value(names) FILTER (WHERE kind = 'likes') AS last_likers
FROM (""" + PROFILE_METRICS_DAILY_SQL + """) WHERE kind IN ('hits', 'users', 'likes') GROUP BY day, key
"""

USER_REPORT_SQL = """
SELECT day, key AS ip, names AS profiles FROM (""" + PROFILE_METRICS_DAILY_SQL + """) WHERE kind = 'top'
"""
