"""Ingest and log-quality jobs over the raw access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.functions import logline
from logloom.operators import geo, ingest, traffic
from logloom.plans import layers
from logloom.plans.common import Inputs
from logloom.plans.duckdb_sql import HITS_CTE, REQUESTS_CTE, with_ctes

def stored_hits(inp: Inputs, start=None, end=None) -> DataFrame:
    return layers.read_hits(inp.spark, inp.root, start, end)


def ingest_access_logs(spark: SparkSession, data_dir: str, start=None, end=None,
                       days_per_batch: int | None = None) -> DataFrame:
    """Turn raw lines into stored, geolocated hits (and stored rejected lines) per file day.

    Returns the stored hits of the processed days.
    """
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], schemas.HITS)
    start = start or inp.span[0]
    end = end or inp.span[1]
    layers.ingest_days(spark, inp.root, inp.raw, inp.ranges, layers.dates(start, end), days_per_batch or inp.batch_days, inp.log_days)
    return stored_hits(inp, start, end)


INGEST_ACCESS_LOGS_SQL = with_ctes(HITS_CTE) + """
SELECT day, ip, ts, page, referer, country FROM hits
"""


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests of every well-formed line, any status."""
    return Inputs(spark, data_dir).requests


PARSE_REQUESTS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, ip, ts, method, page, status, bytes, referer, user_agent FROM requests
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ingest cannot use, with the reason."""
    return ingest.rejected_lines(Inputs(spark, data_dir).raw)


REJECTED_LINES_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, value AS line, reason FROM classified WHERE reason IS NOT NULL
"""


def successful_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address of every status-200 line by the looser prefix grammar."""
    return ingest.successful_ips(Inputs(spark, data_dir).raw)


SUCCESSFUL_IPS_SQL = r"""
SELECT day, regexp_extract(value, '^([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"', 1) AS ip
FROM access_log
WHERE regexp_matches(value, '^([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"')
  AND regexp_extract(value, '^([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" ([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"', 7) = '200'
"""


def geolocate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of every distinct visitor address, by the ingest lookup."""
    inp = Inputs(spark, data_dir)
    ips = inp.hits.select("ip").distinct().withColumn("ip_number", logline.ipv4_number(F.col("ip")))
    return geo.geolocate(ips, inp.ranges).select("ip", "ip_number", "country_code", "country", "in_range")


GEOLOCATE_ADDRESSES_SQL = with_ctes(REQUESTS_CTE, r"""
ips AS (SELECT DISTINCT ip, ipn FROM requests WHERE status_text = '200'),
lowest AS (SELECT * FROM ip_ranges ORDER BY ip_from LIMIT 1),
m AS (SELECT i.ip, i.ipn, r.ip_from FROM ips i ASOF LEFT JOIN ip_ranges r ON i.ipn >= r.ip_from)
""") + """
SELECT m.ip, m.ipn AS ip_number, r.country_code,
       CASE WHEN r.country = '' THEN '##' ELSE r.country END AS country, m.ipn <= r.ip_to AS in_range
FROM m JOIN ip_ranges r ON r.ip_from = coalesce(m.ip_from, (SELECT ip_from FROM lowest))
"""


def rejected_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.rejected_reason_counts(ingest.classified_lines(Inputs(spark, data_dir).raw))


REJECTED_REASON_COUNTS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, reason, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(*) / any_value(all_lines) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS all_lines FROM classified)
WHERE reason IS NOT NULL GROUP BY day, reason
"""


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.duplicate_log_lines(Inputs(spark, data_dir).raw)


DUPLICATE_LOG_LINES_SQL = """
SELECT day, value AS line, count(*) AS copies FROM access_log GROUP BY day, value HAVING count(*) >= 2
"""


def late_and_early_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.late_and_early_lines(Inputs(spark, data_dir).requests)


LATE_AND_EARLY_LINES_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, CAST(to_timestamp(ts) AS DATE) AS ts_day, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS hits
FROM requests WHERE CAST(to_timestamp(ts) AS DATE) <> day GROUP BY ALL
"""


def status_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.status_method_breakdown(Inputs(spark, data_dir).requests)


STATUS_METHOD_BREAKDOWN_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, status, method, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients
FROM requests GROUP BY ALL
"""


def bytes_served_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bytes_served_hourly(Inputs(spark, data_dir).requests)


BYTES_SERVED_HOURLY_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, hour, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 200), 0) AS BIGINT) AS bytes_ok, max(bytes) AS max_bytes
FROM (SELECT *, CAST(floor((ts - epoch(day)) / 3600) AS INTEGER) AS hour FROM requests)
WHERE hour BETWEEN 0 AND 23 GROUP BY ALL
"""


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.user_agent_breakdown(Inputs(spark, data_dir).requests)


USER_AGENT_BREAKDOWN_SQL = with_ctes(REQUESTS_CTE) + """
SELECT day, user_agent, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok_requests,
       count(DISTINCT ip) AS clients
FROM requests GROUP BY ALL
"""
