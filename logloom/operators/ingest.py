"""Ingest: raw access-log lines to typed requests, rejected lines and hits.

All of it is map-only (one pass over the lines, no shuffle of the log); the
only join is the broadcast range lookup of :mod:`logloom.operators.geo`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import logline
from logloom.operators import geo


def balanced(raw_logs: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer splits than cores.

    Parsing is CPU-bound regex work.  A large input arrives in far more splits
    than cores and is left as it is; a small input stored as a few large
    Parquet row groups would otherwise be parsed by a handful of tasks.
    """
    cores = raw_logs.sparkSession.sparkContext.defaultParallelism
    if raw_logs.rdd.getNumPartitions() < cores:
        return raw_logs.repartition(cores)
    return raw_logs


def _materialize(df: DataFrame, keep: list[str], fields: dict) -> DataFrame:
    """Evaluate ``fields`` once per row and expose them as plain columns.

    The one-element ``inline`` is an optimizer barrier: later filters and
    projections refer to the generated columns instead of re-inlining the
    (regex-heavy) expressions that produced them, so each line is matched
    once however many fields and predicates use the result.
    """
    row = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))


def _with_fields(raw_logs: DataFrame) -> DataFrame:
    """Lines with their parsed fields, ``ip_number`` and reject ``reason`` as columns.

    Three barrier stages, each evaluated once per line: the regex rewrite,
    the split into text fields, and the typed values.
    """
    joined = _materialize(balanced(raw_logs), ["day", "value"], {"_joined": logline.split_fields(F.col("value"))})
    j = F.col("_joined")
    texts = _materialize(joined, ["day", "value"], {"_fields": logline.field_array(j)})
    fields = F.col("_fields")
    typed = logline.typed_columns({n: logline.element(fields, n) for n in
                                   ("ip", "time", "method", "page", "status", "bytes", "referer", "agent")})
    typed["ip_number"] = logline.ipv4_number(logline.element(fields, "ip"))
    typed["_matched"] = logline.element(fields, "ip") != ""
    f = _materialize(texts, ["day", "value"], typed)
    return f.withColumn("reason", logline.reject_reason(F.col("_matched"), F.col("ts"), F.col("ip_number")))


def parse_requests(raw_logs: DataFrame) -> DataFrame:
    """Typed request records of every well-formed line, any status; repeats kept.

    A line qualifies when it matches the whole-line grammar, its time is real
    and its address is valid IPv4.
    """
    f = _with_fields(raw_logs)
    return f.where(F.col("reason").isNull()).select(
        "day", "ip", "ts", "method", "page", "status", "bytes", "referer", "user_agent",
    )


def rejected_lines(raw_logs: DataFrame) -> DataFrame:
    """Lines ingest cannot use, with reason 'malformed', 'bad_time' or 'bad_ip'."""
    f = _with_fields(raw_logs)
    return f.where(F.col("reason").isNotNull()).select("day", F.col("value").alias("line"), "reason")


def classified_lines(raw_logs: DataFrame) -> DataFrame:
    """Every line once, with its reason (null for parsed lines) and typed fields."""
    return _with_fields(raw_logs).drop("_matched")


def lines_to_store(raw_logs: DataFrame) -> DataFrame:
    """What hits and rejected lines are made from: no text of parsed lines, no unused fields or lines."""
    rejected = F.col("reason").isNotNull()
    fields = [F.when(~rejected, F.col(c)).alias(c) for c in ("ip", "ts", "page", "referer", "ip_number", "status_text")]
    lines = classified_lines(raw_logs).where(rejected | (F.col("status_text") == "200"))
    return lines.select("day", F.when(rejected, F.col("value")).alias("value"), "reason", *fields)


def hits_from_classified(lines: DataFrame, ip_ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Hits from :func:`classified_lines` output."""
    ok = lines.where(F.col("reason").isNull() & (F.col("status_text") == "200")).select(
        "day", "ip", "ts", "page", "referer", "ip_number")
    located = geo.geolocate(ok, ip_ranges, "ip_number", broadcast=broadcast)
    return located.select("day", "ip", "ts", "page", "referer", "country")


def rejected_from_classified(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("reason").isNotNull()).select("day", F.col("value").alias("line"), "reason")


def hits_and_rejected(raw_logs: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Hits and rejected lines from one pass over the log; ``result`` says which a row is ('hits' or 'rejected').

    Each kind has nulls in the columns of the other.
    """
    located = geo.geolocate(lines_to_store(raw_logs), ip_ranges, "ip_number")
    result = F.when(F.col("reason").isNull(), "hits").otherwise("rejected")
    return located.select(result.alias("result"), "day", "ip", "ts", "page", "referer", "country", F.col("value").alias("line"), "reason")


def successful_ips(raw_logs: DataFrame) -> DataFrame:
    """Client address of every line whose beginning matches the grammar with status 200.

    Trailing text is allowed and neither time nor address is validated.
    """
    pat = logline.LINE_PREFIX_PATTERN
    v = F.col("value")
    return raw_logs.where(
        v.rlike(pat) & (F.regexp_extract(v, pat, logline.GROUP["status"]) == "200")
    ).select("day", F.regexp_extract(v, pat, logline.GROUP["ip"]).alias("ip"))


def hits(raw_logs: DataFrame, ip_ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Geolocated hits: parsed lines with status exactly 200.

    Columns: day, ip, ts, page, referer, country.  The status filter runs
    before the lookup, so only hits reach the join.
    """
    return hits_from_classified(_with_fields(raw_logs), ip_ranges, broadcast)


def in_day_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Keep days in [start, end] (either bound optional); pushed down to the scan."""
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df


def successful_requests(requests: DataFrame) -> DataFrame:
    """Requests with status exactly 200 (other 2xx and 3xx are not hits)."""
    return requests.where(F.col("status") == 200)
