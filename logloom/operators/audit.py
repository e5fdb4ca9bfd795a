"""Audits of dimension tables and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.geo import ADDRESS_SPACE_END, reported_country


def ip_range_audit(ip_ranges: DataFrame) -> DataFrame:
    """Address space per reported country, plus one row (country null) for the uncovered space.

    Ranges do not overlap, so the uncovered intervals are the gaps between
    consecutive ranges and the space below the first and above the last.
    The gap scan is a global window over the range table, a small dimension.
    """
    per_country = ip_ranges.groupBy(reported_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("ranges"),
        F.sum(F.col("ip_to") - F.col("ip_from") + 1).cast("bigint").alias("addresses"),
        F.count_distinct("country_code").alias("codes"),
    )
    w = Window.orderBy("ip_from")
    prev_end = F.coalesce(F.lag("ip_to").over(w), F.lit(-1).cast("bigint"))
    gaps_before = ip_ranges.select((F.col("ip_from") - prev_end - 1).alias("gap"))
    last = ip_ranges.agg((F.lit(ADDRESS_SPACE_END) - F.max("ip_to")).alias("gap"))
    gaps = gaps_before.unionByName(last).where(F.col("gap") > 0)
    uncovered = gaps.agg(
        F.lit(None).cast("string").alias("country"),
        F.count(F.lit(1)).alias("ranges"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("addresses"),
        F.lit(0).cast("bigint").alias("codes"),
    )
    return per_country.unionByName(uncovered)


def sample_addresses(hits: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every hit of a reproducible random subset of addresses.

    An address is kept when a 64-bit hash of (seed, ip), mapped to [0, 1),
    falls below ``fraction``: independent per address, identical on every
    day and in every run, and evaluated row by row without any shuffle.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("ip")), 11).cast("double") / float(1 << 53)
    return hits.where(u < fraction)
