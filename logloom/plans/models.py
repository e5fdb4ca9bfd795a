"""Model jobs: crawler clustering, signup propensity and the daily traffic forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import models
from logloom.plans import daily
from logloom.plans.common import Inputs


def crawler_clustering(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every client address with its behaviour features, k-means cluster and whether that cluster is the crawler one."""
    inp = Inputs(spark, data_dir)
    inp.root  # make sure the shared checkpoint folder is registered
    # The iterative fit scans the features many times: cut their lineage once
    # (written to the shared checkpoint folder), which also keeps every pass
    # over identical partitions.
    features = models.address_features(inp.requests).checkpoint()
    return models.cluster_addresses(features, k)


def signup_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup score of every visitor-day from a model of earlier behaviour, trained on the first 80% of the days.

    Columns: day, ip, label (signed up that day), score, in_training, and the
    held-out area under the ROC curve (the same on every row).
    """
    inp = Inputs(spark, data_dir)
    feats = models.visitor_day_features(inp.hits, inp.sessions, inp.user_days).checkpoint()
    scored, auc = models.signup_propensity(feats)
    return scored.withColumn("held_out_auc", F.lit(float(auc)))


def daily_traffic_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Fitted and next-week forecast of daily hits and visitors from the stored daily metrics."""
    inp = Inputs(spark, data_dir)
    if inp.span is None:
        return spark.createDataFrame([], "day date, target string, actual double, forecast double, is_forecast boolean")
    return models.forecast_daily(daily.stored_daily_metrics(inp), horizon)
