"""Single-metric operators agree with the combined jobs built from the same definitions."""

import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import counters, ingest, lifecycle, likes, profiles, sessions, traffic
from logloom.plans.common import Inputs


@pytest.fixture(scope="module")
def inp(spark):
    return Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_single_traffic_metrics_match_base_metrics(inp):
    base = traffic.base_metrics(inp.hits, inp.sessions)
    for col, single in [("total_hits", traffic.total_hits(inp.hits)), ("total_users", traffic.total_users(inp.hits)),
                        ("average_session_length", traffic.average_session_length(inp.sessions)),
                        ("average_session_time", traffic.average_session_time(inp.sessions)),
                        ("bounce_rate", traffic.bounce_rate(inp.sessions))]:
        assert rows(single) == rows(base.select("day", col))


def test_successful_requests_are_the_hits(inp):
    ok = ingest.successful_requests(inp.requests).select("day", "ip", "ts", "page", "referer")
    assert rows(ok) == rows(inp.hits.select("day", "ip", "ts", "page", "referer"))


def test_sessionize_numbers_every_hit(inp):
    numbered = sessions.sessionize(inp.hits)
    assert numbered.count() == inp.hits.count()
    per = numbered.groupBy("day", "ip", "session_no").agg(F.count(F.lit(1)).alias("n_hits"))
    assert rows(per) == rows(inp.sessions.select("day", "ip", "session_no", "n_hits"))


def test_lifecycle_singles_match(inp):
    m = lifecycle.lifecycle_metrics(inp.user_days, inp.spine)
    assert rows(lifecycle.new_users(inp.user_days, inp.spine)) == rows(m.select("day", "new_users"))
    assert rows(lifecycle.lost_users(inp.user_days, inp.spine)) == rows(m.select("day", "lost_users"))
    conv = lifecycle.signup_conversion(inp.user_days, inp.spine)
    assert rows(conv.select("day", "conversion")) == rows(m.select("day", "facebook_signup_conversion_3"))


def test_profile_singles_match_hours(inp):
    v = inp.visits
    h = profiles.profile_hits(v)
    hours = profiles.profile_hours(v)
    exploded = hours.select("day", "profile_id", F.posexplode("hits").alias("hour", "hits")).where("hits > 0")
    assert rows(h) == rows(exploded)
    users = profiles.profile_users(v).join(h, ["day", "profile_id", "hour"])
    assert users.where(F.col("users") > F.col("hits")).count() == 0
    assert profiles.user_top_profiles(v).count() == v.select("day", "ip").distinct().count()


def test_like_streak_keys(inp):
    both = likes.like_streaks(inp.hits, inp.spine)
    assert rows(likes.like_streak(inp.hits, inp.spine)) == rows(both.select("day", "streak_pages"))
    assert rows(likes.like_streak(inp.hits, inp.spine, key="profile_id")) == rows(both.select("day", "streak_profiles"))


def test_upsert_counters_new_value_wins(spark):
    base = spark.createDataFrame([("2024-01-30", 1), ("2024-01-31", 31)], "day string, value bigint") \
        .withColumn("day", F.to_date("day"))
    upd = spark.createDataFrame([("2024-01-31", 1)], "day string, value bigint").withColumn("day", F.to_date("day"))
    once = counters.upsert_counters(base, upd)
    twice = counters.upsert_counters(once, upd)
    assert rows(once) == rows(twice)
    assert counters.counter_total(twice, 2024, 1).collect()[0].total == 2
