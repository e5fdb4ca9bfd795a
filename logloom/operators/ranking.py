"""Ranks of linked items: an item counts more if important items lead to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.pages import is_profile_visit, profile_id
from logloom.session import checkpoint_root

DAMPING = 0.85
STEPS_PER_JOB = 4


def link_ranks(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5) -> DataFrame:
    """(id, rank) for ``nodes(id)`` joined by ``links(source, target, weight)``; ranks sum to 1.

    A share ``damping`` of an item's rank goes along its links by weight, or evenly
    to all items if it has none; the rest is spread evenly.  As even shares reach
    all items alike, it suffices to solve ``x = 1 + damping * (x along links)`` and
    scale the result.  Steps repeat until no value grows by more than
    ``tolerance`` of itself; a few steps make one job, whose result is checkpointed.
    """
    checkpoint_root(nodes.sparkSession)  # names the folder for checkpoints
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(out, "source").select(F.col("source").alias("id"), "target", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    ids = nodes.select("id").checkpoint()
    values = ids.withColumn("value", F.lit(1.0))
    while True:
        for _ in range(STEPS_PER_JOB):
            received = shares.join(values, "id").groupBy(F.col("target").alias("id")).agg(F.sum(F.col("share") * F.col("value")).alias("more"))
            before, values = values, ids.join(received, "id", "left").select("id", (1 + F.coalesce("more", F.lit(0.0))).alias("value"))
        values = values.join(before.withColumnRenamed("value", "before"), "id").checkpoint()
        total, growth = values.agg(F.sum("value"), F.max((F.col("value") - F.col("before")) / F.col("value"))).first()
        values = values.select("id", "value")
        if growth is None or growth <= tolerance:
            return values.select("id", (F.col("value") / F.lit(total)).alias("rank"))


def profile_ranks(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    """(profile_id, visits, rank) of every visited profile, ranked by how visitors go from one to another."""
    nodes = visits.groupBy("profile_id").agg(F.count("*").alias("visits"))
    steps = transitions.where(is_profile_visit(F.col("from_page")) & is_profile_visit(F.col("to_page")))
    steps = steps.select(profile_id(F.col("from_page")).alias("source"), profile_id(F.col("to_page")).alias("target"), "n")
    links = steps.where("source <> target").groupBy("source", "target").agg(F.sum("n").cast("double").alias("weight"))
    return nodes.join(link_ranks(nodes.select(F.col("profile_id").alias("id")), links).withColumnRenamed("id", "profile_id"), "profile_id")
