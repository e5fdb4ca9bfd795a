"""Inputs shared by the jobs, built lazily from one data folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.dates import date_range
from logloom.operators import ingest, lifecycle, profiles, sessions
from logloom.plans import layers
from logloom.session import store_root
from logloom.sources import log_files, tables


class Inputs:
    """The input tables of one data folder and the standard derived tables.

    Hits, user days and sessions come from the stored layers (see
    :mod:`logloom.plans.layers`), built for the days that lack them on first
    use; requests and visits are lazy plans over them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, purpose: str = "store"):
        self.spark = spark
        self.data_dir = data_dir
        self.purpose = purpose

    @cached_property
    def raw(self) -> DataFrame:
        return tables.access_log(self.spark, self.data_dir)

    @cached_property
    def ranges(self) -> DataFrame:
        return tables.ip_ranges(self.spark, self.data_dir)

    @cached_property
    def cells(self) -> DataFrame:
        return tables.counter_cells(self.spark, self.data_dir)

    @cached_property
    def api_requests(self) -> DataFrame:
        return tables.report_requests(self.spark, self.data_dir)

    @cached_property
    def root(self) -> str:
        return self.store()

    @cached_property
    def hits(self) -> DataFrame:
        """Stored hits of every log day."""
        if self.span is None:
            return self.parsed_hits
        self.ensure_hits(*self.span)
        return layers.read_hits(self.spark, self.root)

    @cached_property
    def batch_days(self) -> int:
        """Days per ingest batch, from the size of the raw log."""
        if self.span is None:
            return layers.DAYS_PER_BATCH
        n = (self.span[1] - self.span[0]).days + 1
        return layers.batch_days_for(self.spark, f"{self.data_dir.rstrip('/')}/access_log.parquet", n)

    @cached_property
    def parsed_hits(self) -> DataFrame:
        """Hits parsed straight from the raw lines (not stored)."""
        return ingest.hits(self.raw, self.ranges)

    @cached_property
    def requests(self) -> DataFrame:
        return ingest.parse_requests(self.raw)

    @cached_property
    def sessions(self) -> DataFrame:
        """Stored sessions of every log day."""
        if self.span is None:
            return sessions.sessions(self.parsed_hits)
        self.hits
        layers.ensure_sessions(self.spark, self.root, *self.span)
        return layers.read_sessions(self.spark, self.root)

    @cached_property
    def user_days(self) -> DataFrame:
        """Stored user days of every log day."""
        if self.span is None:
            return lifecycle.user_days(self.parsed_hits)
        self.hits
        layers.ensure_user_days(self.spark, self.root, *self.span)
        return layers.read_user_days(self.spark, self.root)

    def between(self, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
        """A range of report days; the whole log where an end is not given."""
        return start or self.span[0], end or self.span[1]

    def hits_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Stored hits of [start, end]; only these days are ingested if they aren't stored."""
        self.ensure_hits(start, end)
        return layers.read_hits(self.spark, self.root, start, end)

    def sessions_between(self, start: dt.date, end: dt.date) -> DataFrame:
        self.hits_between(start, end)
        layers.ensure_sessions(self.spark, self.root, start, end)
        return layers.read_sessions(self.spark, self.root, start, end)

    def user_days_between(self, start: dt.date, end: dt.date) -> DataFrame:
        self.hits_between(start, end)
        layers.ensure_user_days(self.spark, self.root, start, end)
        return layers.read_user_days(self.spark, self.root, start, end)

    @cached_property
    def visits(self) -> DataFrame:
        return profiles.visits(self.hits)

    @cached_property
    def log_days(self) -> dict[dt.date, str]:
        """The log's days, each with a checksum of its files."""
        return log_files.log_days(self.spark, self.root, f"{self.data_dir.rstrip('/')}/access_log.parquet", self.raw)

    @cached_property
    def span(self) -> tuple[dt.date, dt.date] | None:
        """First and last log day."""
        return (min(self.log_days), max(self.log_days)) if self.log_days else None

    def ensure_hits(self, start: dt.date, end: dt.date) -> None:
        """Store the hits of [start, end] that are missing or whose log files have changed."""
        layers.ensure_hits(self.spark, self.root, self.raw, self.ranges, self.log_days, start, end, days_per_batch=self.batch_days)

    def ingest(self, days) -> None:
        """Store the hits of the given days anew."""
        layers.ingest_days(self.spark, self.root, self.raw, self.ranges, days, self.batch_days, self.log_days)

    @cached_property
    def spine(self) -> DataFrame:
        """Every date from the first to the last log day."""
        if self.span is None:
            return self.spark.createDataFrame([], "day date")
        return date_range(self.spark, *self.span)

    def store(self, purpose: str | None = None) -> str:
        return store_root(self.spark, self.data_dir, purpose or self.purpose)
