"""Laws between results, approximation bounds and plan shape."""

import math
import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import audit, geo
from logloom.plans.common import Inputs


@pytest.fixture(scope="module")
def inp(spark):
    return Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_hits_sum_to_day_hits(inp):
    s = {r.day: r.n for r in inp.sessions.groupBy("day").agg(F.sum("n_hits").alias("n")).collect()}
    h = {r.day: r["count"] for r in inp.hits.groupBy("day").count().collect()}
    assert s == h


def test_country_users_sum_to_day_users(inp):
    per_country = {r.day: r.n for r in inp.hits.groupBy("day", "country").agg(F.count_distinct("ip").alias("u"))
                   .groupBy("day").agg(F.sum("u").alias("n")).collect()}
    per_day = {r.day: r.n for r in inp.hits.groupBy("day").agg(F.count_distinct("ip").alias("n")).collect()}
    assert per_country == per_day


def test_result_does_not_depend_on_shuffle_partitions(spark, inp):
    from logloom.operators import traffic
    def rows():
        return sorted(tuple(r) for r in traffic.top_pages(inp.hits).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_geolocation_is_a_hash_join_and_scan_is_pruned(inp):
    text = plan_text(inp.parsed_hits)
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<day:date,value:string>" in text


def test_large_range_tables_are_not_broadcast(spark, inp):
    ips = spark.range(100).select(F.col("id").cast("string").alias("ip"), (F.col("id") * 65537).alias("ip_number"))
    text = plan_text(geo.geolocate(ips, inp.ranges, broadcast=False))
    assert "BroadcastHashJoin" not in text and "NestedLoopJoin" not in text


def test_day_filters_prune_stored_partitions(inp):
    df = inp.hits.where(F.col("day") == F.lit("2030-10-05").cast("date")).select("ip")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(day" in text and "2030-10-05" in text
    assert "ReadSchema: struct<ip:string,_marker:boolean>" in text


def test_day_filters_reach_the_raw_scan(inp):
    text = plan_text(inp.raw.where(F.col("day") == F.lit("2030-10-05").cast("date")))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2030-10-05)]" in text


def test_sample_keeps_whole_addresses(inp):
    f = 0.1
    s = audit.sample_addresses(inp.hits, f, seed=7)
    kept = {r.ip for r in s.select("ip").distinct().collect()}
    all_ips = {r.ip for r in inp.hits.select("ip").distinct().collect()}
    n = len(all_ips)
    assert abs(len(kept) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert s.count() == inp.hits.where(F.col("ip").isin(list(kept))).count()
    again = {r.ip for r in audit.sample_addresses(inp.hits, f, seed=7).select("ip").distinct().collect()}
    assert again == kept


def test_ip_range_audit_covers_address_space(inp):
    total = audit.ip_range_audit(inp.ranges).agg(F.sum("addresses").alias("t")).collect()[0].t
    assert total == 2 ** 32
