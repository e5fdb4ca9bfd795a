"""The day-partitioned store: hits, user days, sessions, metric families, exports.

Every table is Parquet partitioned by ``day``.  Writes replace exactly the
days they process (dynamic partition overwrite), so reruns are idempotent and
a stopped job can be resumed by processing the days not yet stored.

A processed day that produced no rows must still replace its old partition.
Dynamic overwrite only touches partitions that receive rows, so each write
adds one *marker* row per processed day (``_marker = true``, all other
columns null); readers drop markers.  A day partition therefore exists
exactly when that day was processed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_marker"
RECORD = "_made-"


class MissingDaysError(RuntimeError):
    """A job needed stored days that are not there."""


def _as_days(days: Iterable[dt.date] | DataFrame) -> DataFrame | list[dt.date]:
    return days if isinstance(days, DataFrame) else sorted(set(days))


def write_days(df: DataFrame, path: str, days: Iterable[dt.date] | DataFrame | None = None,
               fmt: str = "parquet", results: Iterable[str] = ()) -> None:
    """Replace the given days of the table at ``path`` with the rows of ``df``.

    ``days`` lists the processed days (a DataFrame with a ``day`` column, or
    dates); by default the days present in ``df``.  Days in ``days`` without
    rows become empty; days not in it are left as they are.

    ``results`` names several tables to write at once.  The column ``result`` then
    tells which one a row belongs to, and each lies at ``path/result=<name>``.
    """
    spark = df.sparkSession
    keys = ["result", "day"] if results else ["day"]
    # Null rather than false: text formats leave null fields out.
    data = df.withColumn(MARKER, F.lit(None).cast("boolean"))
    if days is None:
        day_rows = df.select("day").distinct()
    elif isinstance(days, DataFrame):
        day_rows = days.select("day").distinct()
    else:
        day_rows = spark.createDataFrame([(d,) for d in _as_days(days)], "day date")
    if results:
        day_rows = day_rows.select("day", F.explode(F.array(*map(F.lit, results))).alias("result"))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name not in keys]
    markers = day_rows.select(*keys, *nulls, F.lit(True).alias(MARKER))
    # REBALANCE lets AQE size the write tasks: small days share a task and
    # write one file each, a huge day is split into several tasks.
    out = data.unionByName(markers).hint("rebalance", *keys)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).format(fmt).save(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a table's folder if there is none, so that an empty table can be read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _day_folders(spark: SparkSession, path: str) -> tuple:
    """The table's file system, and (day, folder) of every stored day."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return fs, []
    folders = [s.getPath() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("day=")]
    return fs, [(dt.date.fromisoformat(f.getName()[4:]), f) for f in folders]


def record(spark: SparkSession, folder: str, name: str) -> None:
    """Leave an empty file in a folder just written, telling what it was made from."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, RECORD + name)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def finish(spark: SparkSession, path: str, records: dict[dt.date, tuple[str, str]]) -> None:
    """Record days just written as finished: what each was made from, and a name for its contents.

    The record is an empty file in the day's folder, written last.  Rewriting the
    day removes it, so a day whose write was interrupted counts as unfinished.
    """
    for day, folder in _day_folders(spark, path)[1]:
        if day in records:
            record(spark, str(folder), "-".join(records[day]))


def finished(spark: SparkSession, path: str) -> dict[dt.date, tuple[str, str]]:
    """The finished days: what each was made from, and the name of its contents (metadata listing only)."""
    fs, folders = _day_folders(spark, path)
    out = {}
    for day, folder in folders:
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(RECORD):
                out[day] = tuple(name.removeprefix(RECORD).split("-"))
    return out


def contents(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The name of every finished day's contents."""
    return {day: name for day, (_, name) in finished(spark, path).items()}


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Days with a partition in the table."""
    return sorted(day for day, _ in _day_folders(spark, path)[1])


def origin(inputs: dict[dt.date, str], day: dt.date, history: int = 0) -> str:
    """A name for what a day is made from: the inputs' contents on that day and on the ``history`` days before it."""
    names = "|".join(inputs.get(day - dt.timedelta(days=k), "") for k in range(history + 1))
    return hashlib.sha1(names.encode()).hexdigest()[:20]


def origins(inputs: dict[dt.date, str], days: Iterable[dt.date], history: int = 0) -> dict[dt.date, tuple[str, str]]:
    """Records for :func:`finish` of days whose contents follow from their inputs alone."""
    return {d: (origin(inputs, d, history),) * 2 for d in days}


def outdated(spark: SparkSession, path: str, inputs: dict[dt.date, str], days: Iterable[dt.date], history: int = 0) -> list[dt.date]:
    """The days not finished yet, or made from other inputs than the present ones."""
    have = finished(spark, path)
    return sorted(d for d in set(days) if d not in have or have[d][0] != origin(inputs, d, history))


def read_days(spark: SparkSession, path: str, schema: T.StructType,
              start: dt.date | None = None, end: dt.date | None = None,
              fmt: str = "parquet", allow_missing: bool = False) -> DataFrame:
    """Rows of the stored days in [start, end] (partition-pruned), markers removed.

    Every day of a range given by both ends must have been processed, else
    :class:`MissingDaysError` is raised; ``allow_missing`` reads what there is.
    """
    if not allow_missing and start is not None and end is not None:
        have = set(stored_days(spark, path))
        want = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        missing = [d for d in want if d not in have]
        if missing:
            raise MissingDaysError(f"{path}: days not stored: {missing[:5]}{'...' if len(missing) > 5 else ''}")
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField(MARKER, T.BooleanType())])
    df = spark.read.schema(full).format(fmt).load(path)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df.where(~F.coalesce(F.col(MARKER), F.lit(False))).select(*[f.name for f in schema.fields])


def export_json(df: DataFrame, path: str, days: Iterable[dt.date] | DataFrame | None = None) -> None:
    """Write one JSON line per row, partitioned by day, replacing the days given.

    Each processed day also has a blank line, which readers of JSON lines skip, so
    a day without rows replaces what was there.  Files are compressed with gzip: the
    many small counts take a fraction of their length as text.
    """
    lines = df.select("day", F.to_json(F.struct(*(c for c in df.columns if c != "day"))).alias("value"))
    if days is None:
        listed = df.select("day").distinct()
    else:
        listed = days.select("day").distinct() if isinstance(days, DataFrame) else df.sparkSession.createDataFrame([(d,) for d in _as_days(days)], "day date")
    out = lines.unionByName(listed.select("day", F.lit("").alias("value"))).hint("rebalance", "day")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").option("compression", "gzip").text(path)
