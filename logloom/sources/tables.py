"""Readers of the four input tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines: (day of the log file, line text)."""
    return _read(spark, data_dir, "access_log", schemas.ACCESS_LOG)


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv4 ranges to countries."""
    return _read(spark, data_dir, "ip_ranges", schemas.IP_RANGES)


def counter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned cells of the date-keyed counter store."""
    return _read(spark, data_dir, "counter_cells", schemas.COUNTER_CELLS)


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged calls to the report API."""
    return _read(spark, data_dir, "report_requests", schemas.REPORT_REQUESTS)
