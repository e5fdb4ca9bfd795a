"""Model jobs: checks against made-up data with a known answer, and held-out quality."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import models
from logloom.plans import models as model_plan


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up series: hits grow by 10 a day, visitors by 2.
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), 100 + 10 * i, 20 + 2 * i) for i in range(28)]
    daily = spark.createDataFrame(rows, "day date, total_hits bigint, total_users bigint")
    out = {(r.day, r.target): r.forecast for r in models.forecast_daily(daily, 7).where("is_forecast").collect()}
    for i in range(28, 35):
        d = start + dt.timedelta(days=i)
        assert abs(out[(d, "total_hits")] - (100 + 10 * i)) < 1e-6
        assert abs(out[(d, "total_users")] - (20 + 2 * i)) < 1e-6


def test_crawler_address_lands_in_the_crawler_cluster(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clusters = model_plan.crawler_clustering(spark, data_dir)
    top = clusters.orderBy(F.desc("requests")).first()
    assert top.is_crawler_cluster
    n = clusters.count()
    assert n == clusters.select("ip").distinct().count()
    # The crawler cluster separates a few addresses from the people, not a large share of them.
    assert clusters.where("is_crawler_cluster").count() <= 0.05 * n


def test_signup_model_scores_every_visitor_day(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = model_plan.signup_propensity_model(spark, data_dir)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi"),
                     F.first("held_out_auc").alias("auc")).first()
    assert row.n > 0 and 0.0 <= row.lo <= row.hi <= 1.0
    assert 0.0 <= row.auc <= 1.0


def test_signup_model_finds_a_known_signal(spark):
    """Made-up visitors: those who liked a profile on their first day sign up on their second, others don't."""
    start = dt.date(2024, 1, 1)
    hits, days, sessions = [], [], []
    for i in range(300):
        likes, first = i % 3 == 0, start + dt.timedelta(days=i % 20)
        for day, page in ((first, "/id1?like=1" if likes else "/id1"), (first + dt.timedelta(days=1), "/a")):
            hits.append((day, f"ip{i}", 0, page, "-", "X"))
            days.append((day, f"ip{i}", "-", likes and day > first))
            sessions.append((day, f"ip{i}", 1, 0, 0, 1, "-"))
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (hits, schemas.HITS), (sessions, schemas.SESSIONS), (days, schemas.USER_DAYS))]
    assert models.signup_propensity(models.visitor_day_features(*tables))[1] > 0.95
