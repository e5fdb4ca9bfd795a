"""Validation of logged report-API calls, restated as a column job over the request log.

Routes: '/' answers 200; '/api/hw1' (daily metrics) and '/api/hw3' (profiles
and users) are report routes; any other path ('/api/hw1/' included) is 404.
The query string splits on '&' into key=value pairs (a pair without '=' has
an empty value), keys and values are URL-decoded ('+' is a space), keys are
case-sensitive and a repeated key keeps its first value.  A date is valid
when it splits on '-' into three to seven integers (surrounding white space
allowed) forming a real year, month, day and optionally hour, minute,
second and microsecond; the time of day is then ignored.  Report routes
answer 400 unless both start_date and end_date are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import strip

ROOT = "/"
METRICS_ROUTE = "/api/hw1"
PROFILE_ROUTE = "/api/hw3"
REPORT_ROUTES = (METRICS_ROUTE, PROFILE_ROUTE)

# Inclusive bounds of the optional time-of-day parts, in order.
_TIME_PART_MAX = [23, 59, 59, 999_999]


def _decode(text: Column) -> Column:
    """Percent-escapes and '+' decoded; a '%' that begins no escape stays as it is."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), text)


def query_pairs(query: Column) -> Column:
    """array<struct<k, v>> of decoded pairs in their order; empty pairs dropped."""
    raw = F.filter(F.split(query, "&", -1), lambda p: p != "")
    return F.transform(raw, lambda p: F.struct(
        _decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.locate("=", p) > 0, _decode(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)))
        .otherwise(F.lit("")).alias("v"),
    ))


def param(pairs: Column, key: str) -> Column:
    """First value of a key, or null when the key is absent."""
    return F.try_element_at(F.filter(pairs, lambda kv: kv.getField("k") == key), F.lit(1)).getField("v")


def parse_date(text: Column) -> Column:
    """The date of a valid date text, else null."""
    parts = F.transform(F.split(text, "-", -1), lambda p: strip(p))
    n = F.size(parts)
    numeric = F.forall(parts, lambda p: p.rlike(r"^\+?[0-9]+$"))
    nums = F.transform(parts, lambda p: p.try_cast("bigint"))

    def at(i):
        return F.try_element_at(nums, F.lit(i))

    ok = numeric & n.between(3, 7) & F.forall(nums, lambda x: x.isNotNull())
    ok = ok & at(1).between(1, 9999) & at(2).between(1, 12) & at(3).between(1, 31)
    for i, hi in enumerate(_TIME_PART_MAX, start=4):
        ok = ok & ((n < i) | F.coalesce(F.get(nums, i - 1).between(0, hi), F.lit(False)))
    text_date = F.format_string("%04d-%02d-%02d", at(1).cast("int"), at(2).cast("int"), at(3).cast("int"))
    return F.when(ok, F.try_to_date(text_date, "yyyy-MM-dd"))


def validate(requests: DataFrame) -> DataFrame:
    """(request_id, path, status, start_date, end_date, profile_id, user_ip, n_days) per request."""
    pairs = query_pairs(F.col("query"))
    r = requests.select(
        "request_id", "received_at", "path",
        param(pairs, "start_date").alias("_s"), param(pairs, "end_date").alias("_e"),
        param(pairs, "profile_id").alias("profile_id"), param(pairs, "user_ip").alias("user_ip"),
    ).withColumns({"_sd": parse_date(F.col("_s")), "_ed": parse_date(F.col("_e"))})
    report = F.col("path").isin(*REPORT_ROUTES)
    status = (
        F.when(F.col("path") == ROOT, F.lit(200))
        .when(report & F.col("_sd").isNotNull() & F.col("_ed").isNotNull(), F.lit(200))
        .when(report, F.lit(400))
        .otherwise(F.lit(404))
    )
    r = r.withColumn("status", status)
    ok = F.col("status") == 200
    n_days = F.greatest(F.datediff("_ed", "_sd") + 1, F.lit(0))
    return r.select(
        "request_id", "received_at", "path", F.col("status").cast("int").alias("status"),
        F.when(ok, F.col("_sd")).alias("start_date"), F.when(ok, F.col("_ed")).alias("end_date"),
        "profile_id", "user_ip",
        F.when(ok & report, n_days).cast("int").alias("n_days"),
    )
