"""Day arithmetic on DATE columns and epoch-second timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def midnight_seconds(day: Column) -> Column:
    """Epoch seconds of the UTC midnight starting ``day``."""
    return F.unix_date(day).cast("bigint") * 86400


def hour_of_day(ts: Column, day: Column) -> Column:
    """Whole hours since midnight of the file day (may fall outside 0..23)."""
    return F.floor((ts - midnight_seconds(day)) / 3600).cast("int")


def ts_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(ts / 86400).cast("int"))


def day_spine(days: DataFrame, col: str = "day", before: int = 0, after: int = 0) -> DataFrame:
    """Every date from min(col) - before to max(col) + after, as a one-column ``day`` table.

    Built from one global min/max aggregate, so no rows reach the driver.
    """
    bounds = days.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.date_sub("_lo", before), F.date_add("_hi", after))).alias("day")
    )


def date_range(spark, start, end) -> DataFrame:
    """Dates from start to end inclusive; no rows when end is before start."""
    df = spark.range(1).select(F.lit(start).cast("date").alias("_s"), F.lit(end).cast("date").alias("_e"))
    return df.where(F.col("_e") >= F.col("_s")).select(F.explode(F.sequence("_s", "_e")).alias("day"))
