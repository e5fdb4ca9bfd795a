"""Daily traffic aggregates over hits, sessions and parsed requests.

Every aggregate groups by ``day`` plus a dimension and relies on Spark's
partial (map-side) aggregation; exact distinct counts go through a
(day, key, ip) pre-aggregation so a hot address never lands in one task
with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.dates import hour_of_day, ts_day
from logloom.functions.pages import referer_host
from logloom.operators.sessions import session_summary
from logloom.session import checkpoint_root


def ratio(num, den):
    """num / den as a double; null when den is 0 (never fails under ANSI mode)."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


def hits_and_users(hits: DataFrame, *keys: str) -> DataFrame:
    """Hits (repeats counted) and distinct addresses per key."""
    return hits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("users")
    )


def users_by_country(hits: DataFrame) -> DataFrame:
    """Distinct addresses per (day, country)."""
    return hits.groupBy("day", "country").agg(F.count_distinct("ip").alias("users"))


def base_metrics(hits: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Hits, users, session averages, bounce rate and users per country, per day."""
    traffic = hits_and_users(hits, "day").withColumnsRenamed({"hits": "total_hits", "users": "total_users"})
    sess = session_summary(sessions_df, "day").select(
        "day",
        ratio("session_hits", "sessions").alias("average_session_length"),
        ratio("session_seconds", "sessions").alias("average_session_time"),
        ratio("bounces", "sessions").alias("bounce_rate"),
    )
    countries = users_by_country(hits).groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("country", "users"))).alias("users_by_country")
    )
    return traffic.join(sess, "day", "left").join(countries, "day", "left").select(
        "day", "total_hits", "total_users", "average_session_length", "average_session_time",
        "bounce_rate", "users_by_country",
    )


def page_counts(hits: DataFrame, *keys: str) -> DataFrame:
    """Hits and distinct users per (keys..., page)."""
    return hits.groupBy(*keys, "page").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("users")
    )


def ranked(df: DataFrame, partition: list[str], order: list, k: int | None = None,
           name: str = "rank", kind: str = "row_number") -> DataFrame:
    """Add a rank column within ``partition``; keep ranks <= k when k is given.

    With a limit, Spark plans a partial WindowGroupLimit before the shuffle,
    so each task forwards at most k rows per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.row_number() if kind == "row_number" else F.rank()
    out = df.withColumn(name, fn.over(w))
    if k is not None:
        out = out.where(F.col(name) <= k)
    return out


def top_pages(hits: DataFrame, k: int = 10, keys: tuple[str, ...] = ("day",),
              column: str = "top_10_pages") -> DataFrame:
    """The k most hit pages per key, most first, ties by page ascending (binary)."""
    counts = hits.groupBy(*keys, "page").agg(F.count(F.lit(1)).alias("hits"))
    top = ranked(counts, list(keys), [F.desc("hits"), F.asc("page")], k)
    return top.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "page"))), lambda x: x.getField("page")).alias(column)
    )


def row_number_by_sort(df: DataFrame, key: str, order: list, name: str = "rank") -> DataFrame:
    """1-based position of each row within its ``key`` under ``order``, without a per-key window.

    A window partitioned by ``key`` sorts each key's rows in one task, and one
    day's distinct pages are unbounded.  Instead the rows are range-sorted by
    (key, order) across all tasks, each row takes its position inside its
    task's sorted run (``monotonically_increasing_id`` keeps the task number
    in its upper bits), and a small per-(task, key) table of run lengths
    turns local positions into global ones.
    """
    local_bits = 33
    checkpoint_root(df.sparkSession)
    # Stored once: a second evaluation of the range sort could split the rows over other tasks.
    sorted_df = df.orderBy(F.col(key), *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    sorted_df = sorted_df.withColumns({
        "_task": F.shiftright("_id", local_bits),
        "_pos": F.col("_id").bitwiseAND(F.lit((1 << local_bits) - 1)),
    })
    runs = sorted_df.groupBy(key, "_task").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return sorted_df.join(runs.select(key, "_task", "_first", "_offset"), [key, "_task"]).withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_id", "_task", "_pos", "_first", "_offset")


def page_daily_stats(hits: DataFrame) -> DataFrame:
    """Hits, users and rank of every page per day (ranks 1..10 are the top pages)."""
    stats = page_counts(hits, "day")
    return row_number_by_sort(stats, "day", [F.desc("hits"), F.asc("page")]).select(
        "day", "page", "hits", "users", "rank")


def hourly_site_traffic(hits: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Hits, users and session starts per (day, hour); hours outside 0..23 left out."""
    h = hits.withColumn("hour", hour_of_day(F.col("ts"), F.col("day"))).where(F.col("hour").between(0, 23))
    per_hour = hits_and_users(h, "day", "hour")
    starts = (
        sessions_df.withColumn("hour", hour_of_day(F.col("start_ts"), F.col("day")))
        .groupBy("day", "hour").agg(F.count(F.lit(1)).alias("session_starts"))
    )
    return per_hour.join(starts, ["day", "hour"], "left").select(
        "day", "hour", "hits", "users", F.coalesce("session_starts", F.lit(0)).cast("bigint").alias("session_starts")
    )


def country_daily_traffic(hits: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Hits, users, sessions and bounce rate per (day, country); a session's country is its address's."""
    per_country = hits_and_users(hits, "day", "country")
    # Each address has exactly one country, so one (day, ip) -> country row per address-day.
    ip_country = hits.groupBy("day", "ip").agg(F.max("country").alias("country"))
    sess = session_summary(sessions_df.join(ip_country, ["day", "ip"]), "day", "country")
    return per_country.join(sess, ["day", "country"], "left").select(
        "day", "country", "hits", "users",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        ratio("bounces", "sessions").alias("bounce_rate"),
    )


def top_talkers(hits: DataFrame, sessions_df: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses with most hits per day, with share of the day's hits and sessions."""
    per_ip = hits.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("hits"))
    totals = per_ip.groupBy("day").agg(F.sum("hits").alias("_day_hits"))
    top = ranked(per_ip, ["day"], [F.desc("hits"), F.asc("ip")], k)
    sess = sessions_df.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("sessions"))
    return (
        top.join(totals, "day").join(sess, ["day", "ip"], "left")
        .select("day", F.col("rank").cast("int").alias("rank"), "ip", "hits",
                ratio("hits", "_day_hits").alias("share"),
                F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
    )


def session_referers(sessions_df: DataFrame) -> DataFrame:
    """Sessions per (day, entry_referer), as rows."""
    return sessions_df.groupBy("day", "entry_referer").agg(F.count(F.lit(1)).alias("sessions"))


def bounce_rate_by_entry_referer(sessions_df: DataFrame) -> DataFrame:
    s = session_summary(sessions_df, "day", "entry_referer")
    return s.select(
        "day", "entry_referer", "sessions",
        ratio("bounces", "sessions").alias("bounce_rate"),
        ratio("session_seconds", "sessions").alias("average_session_time"),
        ratio("session_hits", "sessions").alias("average_session_length"),
    )


def referer_host_sessions(sessions_df: DataFrame) -> DataFrame:
    s = sessions_df.withColumn("host", referer_host(F.col("entry_referer")))
    return s.groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n_hits") == 1).alias("bounces"),
        F.count_distinct("ip").alias("users"),
    )


# Session-duration buckets, inclusive bounds in seconds: (label, low, high).
DURATION_BUCKETS = [
    ("0", 0, 0), ("1-59", 1, 59), ("60-299", 60, 299), ("300-899", 300, 899),
    ("900-1799", 900, 1799), ("1800-3599", 1800, 3599), ("3600+", 3600, None),
]


def duration_bucket(duration):
    expr = None
    for label, lo, hi in DURATION_BUCKETS:
        cond = duration >= lo if hi is None else duration.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def session_duration_histogram(sessions_df: DataFrame) -> DataFrame:
    b = sessions_df.withColumn("bucket", duration_bucket(F.col("end_ts") - F.col("start_ts")))
    return b.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_hits").cast("bigint").alias("hits")
    )


def entry_exit_pages(sessions_df: DataFrame) -> DataFrame:
    """Sessions entering and leaving on each page; needs sessions(extra=True)."""
    entries = sessions_df.groupBy("day", F.col("entry_page").alias("page")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if((F.col("n_hits") == 1)).alias("single_hit"),
    )
    exits = sessions_df.groupBy("day", F.col("exit_page").alias("page")).agg(F.count(F.lit(1)).alias("exits"))
    return entries.join(exits, ["day", "page"], "full_outer").select(
        "day", "page",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce("single_hit", F.lit(0)).cast("bigint").alias("single_hit"),
    )


def status_method_breakdown(requests: DataFrame) -> DataFrame:
    return requests.groupBy("day", "status", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("ip").alias("clients"),
    )


def bytes_served_hourly(requests: DataFrame) -> DataFrame:
    r = requests.withColumn("hour", hour_of_day(F.col("ts"), F.col("day"))).where(F.col("hour").between(0, 23))
    return r.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes_ok"),
        F.max("bytes").cast("bigint").alias("max_bytes"),
    )


def user_agent_breakdown(requests: DataFrame) -> DataFrame:
    return requests.groupBy("day", "user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok_requests"),
        F.count_distinct("ip").alias("clients"),
    )


def late_and_early_lines(requests: DataFrame) -> DataFrame:
    r = requests.withColumn("ts_day", ts_day(F.col("ts"))).where(F.col("ts_day") != F.col("day"))
    return r.groupBy("day", "ts_day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 200).alias("hits")
    )


def duplicate_log_lines(raw_logs: DataFrame) -> DataFrame:
    """Lines occurring at least twice in one day's file, with their copies."""
    return (
        raw_logs.groupBy("day", F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def rejected_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejected lines per (day, reason) with distinct texts and share of the day's lines."""
    day_lines = classified.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    rej = classified.where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("value").alias("distinct_lines")
    )
    return rej.join(day_lines, "day").select(
        "day", "reason", "lines", "distinct_lines", ratio("lines", "_all").alias("share")
    )


# Single metrics per day, each the same definition the combined daily metrics use.

def total_hits(hits: DataFrame) -> DataFrame:
    """(day, total_hits): hits, repeats counted."""
    return hits.groupBy("day").agg(F.count(F.lit(1)).alias("total_hits"))


def total_users(hits: DataFrame) -> DataFrame:
    """(day, total_users): exact distinct addresses."""
    return hits.groupBy("day").agg(F.count_distinct("ip").alias("total_users"))


def average_session_length(sessions_df: DataFrame) -> DataFrame:
    """(day, average_session_length): hits per session."""
    return session_summary(sessions_df, "day").select(
        "day", ratio("session_hits", "sessions").alias("average_session_length"))


def average_session_time(sessions_df: DataFrame) -> DataFrame:
    """(day, average_session_time): mean seconds from first to last hit; one-hit sessions count 0."""
    return session_summary(sessions_df, "day").select(
        "day", ratio("session_seconds", "sessions").alias("average_session_time"))


def bounce_rate(sessions_df: DataFrame) -> DataFrame:
    """(day, bounce_rate): share of sessions with exactly one hit."""
    return session_summary(sessions_df, "day").select("day", ratio("bounces", "sessions").alias("bounce_rate"))
