"""Geolocation: an as-of (floor) join of addresses to the address-range table.

An address takes the range with the greatest ``ip_from`` at or below it; an
address below every range takes the lowest range; ``ip_to`` is not consulted,
so an address in a gap takes the range before the gap.  Spark has no as-of
join, so the lookup is restated as an equi-join:

1. Close the gaps: range *i* covers ``[ip_from_i, ip_from_{i+1} - 1]``; the
   lowest range also covers everything below it and the highest everything
   up to 2^32 - 1.  The effective ranges then tile the address space.
2. Cut the space into /16 buckets (``ip >> 16``) and list, for each
   effective range, the buckets it touches.  This adds at most 65,536 rows
   to the range table, whatever the data size.
3. Join on the bucket with ``ip BETWEEN lo AND hi`` as a residual condition.

The bucketed range table is a dimension that does not grow with the logs;
it is broadcast when its row count is under :data:`BROADCAST_MAX_RANGES`,
otherwise the join shuffles on the bucket (with AQE splitting hot buckets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDRESS_SPACE_END = (1 << 32) - 1
BUCKET_BITS = 16
# Ranges beyond this are not broadcast: one million ranges plus the 65,536
# bucket rows stay well under typical broadcast limits (~40 MB).
BROADCAST_MAX_RANGES = 1_000_000


def reported_country(country):
    """Country name as lookups report it: an empty name becomes '##'."""
    return F.when(country == "", F.lit("##")).otherwise(country)


def effective_ranges(ip_ranges: DataFrame) -> DataFrame:
    """(lo, hi, ip_from, ip_to, country_code, country): gap-free tiling of 0..2^32-1.

    Uses a global window over the range table, which is a small dimension.
    """
    w = Window.orderBy("ip_from")
    first = F.row_number().over(w) == 1
    nxt = F.lead("ip_from").over(w)
    return ip_ranges.select(
        F.when(first, F.lit(0).cast("bigint")).otherwise(F.col("ip_from")).alias("lo"),
        F.coalesce(nxt - 1, F.lit(ADDRESS_SPACE_END).cast("bigint")).alias("hi"),
        "ip_from", "ip_to", "country_code", "country",
    )


def bucketed_ranges(ip_ranges: DataFrame) -> DataFrame:
    eff = effective_ranges(ip_ranges)
    return eff.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("lo", BUCKET_BITS), F.shiftright("hi", BUCKET_BITS))),
    )


def geolocate(df: DataFrame, ip_ranges: DataFrame, number_col: str = "ip_number",
              broadcast: bool | None = None) -> DataFrame:
    """Add ``country_code``, ``country`` ('' reported as '##') and ``in_range``.

    Rows whose number is null get null country columns.  ``broadcast=None``
    decides from the size of the range table.
    """
    ranges = bucketed_ranges(ip_ranges).select(
        F.col("bucket").alias("_g_bucket"), F.col("lo").alias("_g_lo"), F.col("hi").alias("_g_hi"),
        F.col("ip_to").alias("_g_ip_to"), F.col("country_code").alias("_g_code"),
        F.col("country").alias("_g_country"),
    )
    if broadcast is None:
        broadcast = ip_ranges.count() <= BROADCAST_MAX_RANGES
    # Above the bound the join shuffles both sides on the bucket (sort-merge);
    # AQE's skew handling splits buckets that hot addresses overload.
    ranges = F.broadcast(ranges) if broadcast else ranges.hint("merge")
    num = F.col(number_col)
    keyed = df.withColumn("_g_key", F.shiftright(num, BUCKET_BITS))
    cond = (
        (keyed["_g_key"] == ranges["_g_bucket"])
        & (num >= ranges["_g_lo"]) & (num <= ranges["_g_hi"])
    )
    joined = keyed.join(ranges, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.col("_g_code").alias("country_code"),
        reported_country(F.col("_g_country")).alias("country"),
        (num <= F.col("_g_ip_to")).alias("in_range"),
    )
