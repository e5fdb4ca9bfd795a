"""Ranks of all pages of a day, computed by many tasks."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from logloom.operators.traffic import row_number_by_sort


def test_ranks_over_many_tasks_equal_a_plain_window(spark):
    days = F.array(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 2)), F.lit(dt.date(2024, 1, 3)))
    counts = spark.range(30_000).select(F.get(days, F.expr("int(id % 7 % 3)")).alias("day"), F.concat(F.lit("/p"), "id").alias("page"), (F.xxhash64("id") % 50).alias("hits"))
    order = [F.desc("hits"), F.asc("page")]
    window = Window.partitionBy("day").orderBy(*order)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    try:
        for coalesce in ("true", "false"):
            spark.conf.set(name, coalesce)
            ranked = row_number_by_sort(counts.repartition(16), "day", order).select("day", "page", "rank")
            assert ranked.count() == 30_000
            assert ranked.exceptAll(counts.select("day", "page", F.row_number().over(window).cast("long").alias("rank"))).count() == 0
    finally:
        spark.conf.set(name, before)
