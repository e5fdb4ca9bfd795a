"""Readers of the raw files a web server and a geo database ship.

* access logs laid out as ``<root>/<yyyy-MM-dd>/access.log.<yyyy-MM-dd>``,
  one file per day, read as text lines with the day taken from the path;
* the address-range database as a headerless quoted CSV
  ``"ip_from","ip_to","code","name"``, parsed as real CSV so that names
  such as "Korea, Republic of" stay whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def read_access_logs(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of the day files from start to end inclusive as (day, value).

    Missing day folders are skipped (an absent day is an inactive day).
    """
    root = root.rstrip("/")
    paths = [f"{root}/{d.isoformat()}/access.log.{d.isoformat()}" for d in _days(start, end)]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    existing = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            existing.append(p)
    if not existing:
        return spark.createDataFrame([], schemas.ACCESS_LOG)
    lines = spark.read.format("text").load(existing)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"access\.log\.(\d{4}-\d{2}-\d{2})", 1))
    return lines.select(day.alias("day"), "value")


def read_ip_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """The four-column range CSV with an explicit schema."""
    return (
        spark.read.schema(schemas.IP_RANGES)
        .option("header", "false").option("quote", '"').option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
