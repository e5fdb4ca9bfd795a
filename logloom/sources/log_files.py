"""Which files the raw log consists of, and which days each of them holds.

Every file is read once for its days, when it first appears, and the answer is
kept.  A day is then known by its files' names, sizes and times: any file that is
added, replaced or removed changes it, whatever its file time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources import store

FILE_COLUMNS = "file string, length long, written timestamp"


def files_path(root: str) -> str:
    return f"{root}/log_files"


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and time of every file, without opening any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("_metadata.file_path").alias("file"), "length", F.col("modificationTime").alias("written"))


def log_days(spark: SparkSession, root: str, path: str, raw: DataFrame) -> dict[dt.date, str]:
    """The days of the log at ``path``, each with a checksum of the files that hold its lines.

    ``raw`` reads the log as (day, value).  Only files not met before are read, and
    of those only the day column.
    """
    listed, kept = _listed(spark, path), files_path(root)

    def known() -> DataFrame:
        schema = f"{FILE_COLUMNS}, day date, lines long"
        return spark.read.schema(schema).parquet(kept) if store.table_exists(spark, kept) else spark.createDataFrame([], schema)

    def by_day() -> dict[dt.date | None, tuple[str, list[str]]]:
        name = F.concat_ws("|", "file", "length", F.unix_micros("written"))
        unread = F.collect_list(F.when(F.col("lines").isNull(), F.col("file")))
        rows = listed.join(known(), ["file", "length", "written"], "left").groupBy("day").agg(F.sha1(F.concat_ws(",", F.sort_array(F.collect_set(name)))), unread)
        return {day: (checksum, files) for day, checksum, files in rows.collect()}

    days = by_day()
    new = days.get(None, ("", []))[1]
    if new:
        lines = raw.select(F.col("_metadata.file_path").alias("file"), "day")
        if len(days) > 1:
            lines = lines.where(F.col("file").isin(new))
            listed_new = listed.where(F.col("file").isin(new))
        else:
            listed_new = listed
        counts = lines.groupBy("file", "day").agg(F.count("*").alias("lines"))
        found = listed_new.join(counts, "file", "left").select("file", "length", "written", "day", F.coalesce("lines", F.lit(0)).alias("lines"))
        found.coalesce(1).write.mode("append").parquet(kept)
        days = by_day()
    return {day: checksum for day, (checksum, _) in days.items() if day is not None}
