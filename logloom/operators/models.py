"""Models over the log: crawler clustering, signup propensity and a traffic forecast.

Features are built with DataFrame aggregates; the models are Spark ML
estimators, so training is distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.dates import hour_of_day
from logloom.functions.pages import is_like, is_profile_visit

ADDRESS_FEATURES = [
    "log_requests", "requests_per_active_hour", "active_hours", "distinct_page_share", "profile_share",
    "like_share", "static_share", "error_share", "night_share", "same_second_share", "agents", "bot_agent",
]


def address_features(requests: DataFrame) -> DataFrame:
    """Behaviour of each client address over all its requests: rate, page mix, timing, agents."""
    r = requests.withColumn("hour", hour_of_day(F.col("ts"), F.col("day")))
    per_second = r.groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("_n"))
    bursts = per_second.groupBy("ip").agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_burst"))
    agg = r.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("day", "hour").alias("active_hours"),
        F.count_distinct("page").alias("_pages"),
        F.count_if(is_profile_visit(F.col("page"))).alias("_profile"),
        F.count_if(is_like(F.col("page"))).alias("_likes"),
        F.count_if(F.col("page").rlike(r"^/(static/|favicon|robots)")).alias("_static"),
        F.count_if(F.col("status") >= 400).alias("_errors"),
        F.count_if(F.col("hour").between(0, 5)).alias("_night"),
        F.count_distinct("user_agent").alias("agents"),
        F.max(F.lower("user_agent").rlike("bot|crawl|spider|fetch|curl").cast("int")).alias("bot_agent"),
    )
    n = F.col("requests").cast("double")
    return agg.join(bursts, "ip").select(
        "ip", "requests",
        F.log1p(n).alias("log_requests"),
        (n / F.col("active_hours")).alias("requests_per_active_hour"),
        F.col("active_hours").cast("double").alias("active_hours"),
        (F.col("_pages") / n).alias("distinct_page_share"),
        (F.col("_profile") / n).alias("profile_share"),
        (F.col("_likes") / n).alias("like_share"),
        (F.col("_static") / n).alias("static_share"),
        (F.col("_errors") / n).alias("error_share"),
        (F.col("_night") / n).alias("night_share"),
        (F.col("_burst") / n).alias("same_second_share"),
        F.col("agents").cast("double").alias("agents"),
        F.col("bot_agent").cast("double").alias("bot_agent"),
    )


def cluster_addresses(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over standardized address features; the cluster with the highest mean volume is labelled 'crawler'.

    Returns ip, cluster, is_crawler_cluster, requests and the feature columns.
    """
    assembler = VectorAssembler(inputCols=ADDRESS_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features).drop("_raw", "_features")
    rate = scored.groupBy("cluster").agg(F.avg("log_requests").alias("_rate"))
    top = rate.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("_rate")))).where(F.col("_r") == 1)
    return scored.join(F.broadcast(top.select("cluster", F.lit(True).alias("is_crawler_cluster"))), "cluster", "left") \
        .withColumn("is_crawler_cluster", F.coalesce("is_crawler_cluster", F.lit(False)))


VISITOR_DAY_FEATURES = ["hits", "pages", "profile_visits", "likes", "sessions", "seconds", "social_referer",
                        "days_seen", "signed_up_before"]


def visitor_day_features(hits: DataFrame, sessions_df: DataFrame, user_days: DataFrame) -> DataFrame:
    """Per (day, ip): totals of the visitor's behaviour on all earlier days, and the label (signed up that day).

    Nothing of the scored day itself is a feature; a first visit has zeros.
    """
    h = hits.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("page").alias("pages"),
        F.count_if(is_profile_visit(F.col("page"))).alias("profile_visits"),
        F.count_if(is_like(F.col("page"))).alias("likes"),
    )
    s = sessions_df.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("end_ts") - F.col("start_ts")).alias("seconds"))
    days = user_days.join(h, ["day", "ip"], "left").join(s, ["day", "ip"], "left").withColumns({
        "social_referer": F.col("first_referer").contains("facebook").cast("int"),
        "days_seen": F.lit(1), "signed_up_before": F.col("signed_up").cast("int")})
    earlier = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "day", "ip", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("double").alias(c) for c in VISITOR_DAY_FEATURES],
        F.col("signed_up").cast("double").alias("label"))


def signup_propensity(features: DataFrame, train_fraction: float = 0.8):
    """Logistic regression on visitor-day features, trained on the first days and tested on the later ones.

    Returns (scored DataFrame with ``score`` and ``in_training``, held-out AUC).
    """
    days = features.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    split = days.select(F.date_add("first", (F.datediff("last", "first") * train_fraction).cast("int"))).first()[0]
    data = features.withColumn("in_training", F.col("day") <= F.lit(split))
    assembler = VectorAssembler(inputCols=VISITOR_DAY_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(data.where(F.col("in_training")))
    scored = model.transform(data)
    held_out = scored.where(~F.col("in_training"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held_out)
    out = scored.select("day", "ip", "label", F.get(vector_to_array(F.col("probability")), 1).alias("score"),
                        "in_training")
    return out, auc


def forecast_daily(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Linear trend plus day-of-week effects fitted to daily hits and visitors; the next ``horizon`` days.

    ``daily`` has (day, total_hits, total_users).  Output: day, target, forecast, is_forecast
    (fitted values for the history, forecasts after it).
    """
    base = daily.select("day", "total_hits", "total_users").withColumn("t", F.unix_date("day").cast("double"))
    last = base.agg(F.max("day").alias("_last"))
    future = last.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("day")) \
        .withColumn("t", F.unix_date("day").cast("double"))
    dows = [F.when(F.dayofweek("day") == d, 1.0).otherwise(0.0).alias(f"dow{d}") for d in range(2, 8)]
    hist = base.select("day", "t", "total_hits", "total_users", *dows)
    fut = future.select("day", "t", *dows)
    cols = ["t"] + [f"dow{d}" for d in range(2, 8)]
    assembler = VectorAssembler(inputCols=cols, outputCol="_x")
    out = None
    for target in ("total_hits", "total_users"):
        model = LinearRegression(featuresCol="_x", labelCol=target, regParam=0.0).fit(assembler.transform(hist))
        fitted = model.transform(assembler.transform(hist)).select(
            "day", F.lit(target).alias("target"), F.col(target).cast("double").alias("actual"),
            F.col("prediction").alias("forecast"), F.lit(False).alias("is_forecast"))
        ahead = model.transform(assembler.transform(fut)).select(
            "day", F.lit(target).alias("target"), F.lit(None).cast("double").alias("actual"),
            F.col("prediction").alias("forecast"), F.lit(True).alias("is_forecast"))
        part = fitted.unionByName(ahead)
        out = part if out is None else out.unionByName(part)
    return out

