"""Hits kept as tab-separated text by an older pipeline, one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import schemas
from logloom.sources import store

PRODUCER_OFFSET_SECONDS = 10_800


def read_archive(spark: SparkSession, path: str, offset_seconds: int = PRODUCER_OFFSET_SECONDS) -> DataFrame:
    """Lines of ``path/<folder with yyyy-MM-dd>/<file>`` as (day, value, hit); hit is null for lines that aren't one.

    A hit is five fields between tabs, nothing escaped: ip, ts, page, referer,
    country.  ``offset_seconds`` is added to ts.  The country loses its outer quotes,
    and an empty one becomes '##'; the other fields stay as written.
    """
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}-\d{2}-\d{2})[^/]*/[^/]*$", 1))
    lines = spark.read.format("text").option("recursiveFileLookup", "true").load(path).select(day.alias("day"), "value")
    fields = F.split("value", "\t", -1)
    ts = F.when(fields[1].rlike(r"^-?[0-9]+\z"), fields[1].try_cast("bigint"))
    quoted = fields[4].rlike(r'(?s)^".*"\z') & (F.length(fields[4]) > 1)
    country = F.when(quoted, F.substring(fields[4], F.lit(2), F.length(fields[4]) - 2)).otherwise(fields[4])
    hit = F.struct(
        fields[0].alias("ip"), (ts + offset_seconds).alias("ts"), fields[2].alias("page"), fields[3].alias("referer"),
        F.when(country == "", F.lit("##")).otherwise(country).alias("country"))
    return lines.select("day", "value", F.when((F.size(fields) == 5) & ts.isNotNull(), hit).alias("hit"))


def import_archive(spark: SparkSession, path: str, root: str, offset_seconds: int = PRODUCER_OFFSET_SECONDS) -> DataFrame:
    """Store an archive's hits by day under ``root/hits``, replacing the days imported; returns the hits of those days.

    Lines that are no hit go to ``root/unreadable``.
    """
    lines = read_archive(spark, path, offset_seconds)
    days = lines.select("day").distinct()
    store.write_days(lines.where("hit is null").select("day", "value"), f"{root}/unreadable", days)
    store.write_days(lines.where("hit is not null").select("day", "hit.*").select(*schemas.HITS.names), f"{root}/hits", days)
    return store.read_days(spark, f"{root}/hits", schemas.HITS).join(F.broadcast(days), "day", "left_semi").select(*schemas.HITS.names)
