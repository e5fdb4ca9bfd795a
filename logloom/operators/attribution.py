"""Credit for signups, shared among the hosts that brought the visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.pages import referer_host


def signup_attribution(hits: DataFrame, sessions: DataFrame, signup_page: str = "/signup") -> DataFrame:
    """Per referring host: signups it began (first_touch), ended (last_touch), and its even share of each (shared).

    An address's path is its sessions up to the one with its earliest signup.  The
    three columns each sum to the number of addresses that signed up.
    """
    signup = hits.where(F.col("page") == signup_page).groupBy("ip").agg(F.min(F.struct("day", "ts")).alias("signup"))
    path = sessions.join(signup, "ip").where(F.struct("day", F.col("start_ts").alias("ts")) <= F.col("signup"))
    of_ip = Window.partitionBy("ip")
    steps = path.select(
        referer_host(F.col("entry_referer")).alias("host"), F.count("*").over(of_ip).alias("n"),
        F.row_number().over(of_ip.orderBy("day", "session_no")).alias("step"))
    return steps.groupBy("host").agg(
        F.count_if(F.col("step") == 1).alias("first_touch"), F.count_if(F.col("step") == F.col("n")).alias("last_touch"),
        F.sum(F.lit(1.0) / F.col("n")).alias("shared"))
