"""User days and the lifecycle metrics built on them.

A *user day* is one (day, ip) with at least one hit.  All lifecycle results
are windows over an address's user days, partitioned by ``ip``: a partition
holds at most one row per calendar day, so even the busiest address is a
small partition.  Report days come from a *spine* (one ``day`` column) that
the caller builds from the log's span; days before the data count as
inactive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.pages import SIGNUP_PAGE, referer_host

LOOKBACK_DAYS = 13
HISTORY_DAYS = 15
COHORT_DAYS = 3
SOURCE = "facebook"


def user_days(hits: DataFrame, signup_page: str = SIGNUP_PAGE) -> DataFrame:
    """One row per (day, ip): first referer of the day and whether it signed up.

    The first referer is that of the earliest hit; among hits tied on the
    earliest ``ts``, the greatest referer.  Signed up means some page equals
    ``signup_page`` exactly.
    """
    return hits.groupBy("day", "ip").agg(
        F.max_by("referer", F.struct((-F.col("ts")).alias("t"), F.col("referer").alias("r"))).alias("first_referer"),
        F.bool_or(F.col("page") == signup_page).alias("signed_up"),
    )


def _neighbours(ud: DataFrame) -> DataFrame:
    w = Window.partitionBy("ip").orderBy("day")
    return ud.withColumn("prev_day", F.lag("day").over(w)).withColumn("next_day", F.lead("day").over(w))


def new_and_lost(ud: DataFrame, spine: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """(day, ip, status) with status 'new' or 'lost' for every report day of the spine.

    New on D: active on D and on none of D-lookback..D-1.  Lost on D: active
    on D-lookback and on none of D-lookback+1..D, so each absence counts on
    exactly one day.
    """
    n = _neighbours(ud.select("day", "ip"))
    new = n.where(F.col("prev_day").isNull() | (F.datediff("day", "prev_day") > lookback)).select(
        "day", "ip", F.lit("new").alias("status"))
    lost = n.where(F.col("next_day").isNull() | (F.datediff("next_day", "day") > lookback)).select(
        F.date_add("day", lookback).alias("day"), "ip", F.lit("lost").alias("status"))
    days = F.broadcast(spine.select("day").distinct())
    return new.unionByName(lost).join(days, "day", "left_semi")


def cohort_members(ud: DataFrame, spine: DataFrame, source: str = SOURCE, lookback: int = LOOKBACK_DAYS,
                   history: int = HISTORY_DAYS, cohort_days: int = COHORT_DAYS,
                   sliding_lookback: bool = False) -> DataFrame:
    """Members of each report day's signup cohort: (day, ip, first_day, first_referer, converted).

    For report day D and an address's user days in D-history..D:
    * from the source: the first_referer of its earliest row contains ``source``;
    * recent: its earliest active day within D-lookback..D is one of the last
      ``cohort_days`` days (D-2, D-1 or D);
    * converted: its earliest signed-up day within D-history..D is D.
    With ``sliding_lookback=True`` each of the last ``cohort_days`` days looks back
    ``lookback`` days of its own: an address is recent if it was new on one of them.

    An address can be a member on a day it is inactive (it was active on D-1
    or D-2), so every user day also proposes the next ``cohort_days - 1`` days
    as report days.  Range windows over ``unix_date(day)`` then evaluate all
    conditions per (ip, report day) in one pass, without exploding each row
    into every report day it affects.
    """
    previous = F.lag("day").over(Window.partitionBy("ip").orderBy("day"))
    is_new = previous.isNull() | (F.datediff("day", previous) > lookback)
    actual = ud.select(
        "ip", F.col("day").alias("d"), F.col("day").alias("data_day"), "first_referer", "signed_up",
        (F.when(is_new, F.col("day")) if sliding_lookback else F.col("day")).alias("recent_day"))
    proposals = [
        ud.select("ip", F.date_add("day", k).alias("d"), F.lit(None).cast("date").alias("data_day"),
                  F.lit(None).cast("string").alias("first_referer"), F.lit(None).cast("boolean").alias("signed_up"),
                  F.lit(None).cast("date").alias("recent_day"))
        for k in range(1, cohort_days)
    ]
    rows = actual
    for p in proposals:
        rows = rows.unionByName(p)
    order = F.unix_date("d")
    w_hist = Window.partitionBy("ip").orderBy(order).rangeBetween(-history, 0)
    w_look = Window.partitionBy("ip").orderBy(order).rangeBetween(-(cohort_days - 1 if sliding_lookback else lookback), 0)
    first_row = F.min(F.when(F.col("data_day").isNotNull(), F.struct("data_day", "first_referer"))).over(w_hist)
    evaluated = rows.select(
        "ip", "d",
        first_row.getField("first_referer").alias("first_referer"),
        F.min("recent_day").over(w_look).alias("first_day"),
        F.min(F.when(F.col("signed_up"), F.col("data_day"))).over(w_hist).alias("first_signup"),
    ).dropDuplicates(["ip", "d"])
    members = evaluated.where(
        F.col("first_referer").contains(source)
        & (F.datediff("d", "first_day") < cohort_days) & F.col("first_day").isNotNull()
    )
    days = F.broadcast(spine.select(F.col("day").alias("d")).distinct())
    return members.join(days, "d", "left_semi").select(
        F.col("d").alias("day"), "ip", "first_day", "first_referer",
        F.coalesce(F.col("first_signup") == F.col("d"), F.lit(False)).alias("converted"),
    )


def lifecycle_metrics(ud: DataFrame, spine: DataFrame, lookback: int = LOOKBACK_DAYS,
                      sliding_lookback: bool = False) -> DataFrame:
    """Per report day: new_users, lost_users, cohort_size, converted, facebook_signup_conversion_3."""
    nl = new_and_lost(ud, spine, lookback).groupBy("day").agg(
        F.count_if(F.col("status") == "new").alias("new_users"),
        F.count_if(F.col("status") == "lost").alias("lost_users"),
    )
    co = cohort_members(ud, spine, lookback=lookback, sliding_lookback=sliding_lookback).groupBy("day").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if("converted").alias("converted"))
    out = spine.select("day").distinct().join(nl, "day", "left").join(co, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day",
        F.coalesce("new_users", zero).alias("new_users"),
        F.coalesce("lost_users", zero).alias("lost_users"),
        F.coalesce("cohort_size", zero).alias("cohort_size"),
        F.coalesce("converted", zero).alias("converted"),
        F.try_divide(F.col("converted").cast("double"), F.col("cohort_size").cast("double")).alias(
            "facebook_signup_conversion_3"),
    )


def conversion_by_host(ud: DataFrame, spine: DataFrame) -> DataFrame:
    """(day, host, cohort_size, converted, conversion): signup conversion of recent visitors by the host that first sent them."""
    # Every referer contains the empty text, so the cohort isn't limited to one source.
    members = cohort_members(ud, spine, source="").withColumn("host", referer_host(F.col("first_referer")))
    counts = members.groupBy("day", "host").agg(F.count("*").alias("cohort_size"), F.count_if("converted").alias("converted"))
    return counts.withColumn("conversion", F.col("converted") / F.col("cohort_size"))


def signup_by_first_referer(ud: DataFrame) -> DataFrame:
    return ud.groupBy("day", "first_referer").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("signed_up").alias("signed_up"),
    ).withColumn("rate", F.try_divide(F.col("signed_up").cast("double"), F.col("users").cast("double")))


def rolling_active_users(ud: DataFrame, spine: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct active addresses over the trailing 1, 7 and 30 days of each report day.

    An address counts for day D in a w-day window when its latest active day
    up to D lies in D-w+1..D.  Each user day (ip, d) with next active day n
    therefore covers the days d..min(d+w, n)-1, and those spans never overlap
    for one address.  The counts are running sums of +1/-1 span edges over the
    day spine: one window by ip, one small global running sum.
    """
    n = _neighbours(ud.select("day", "ip"))
    out = spine.select("day").distinct()
    daily = ud.groupBy("day").agg(F.count(F.lit(1)).alias("active_1d"))
    out = out.join(daily, "day", "left")
    for w in windows:
        end = F.least(F.date_add("day", w), F.coalesce("next_day", F.date_add("day", w)))
        edges = n.select(F.col("day").alias("e"), F.lit(1).alias("delta")).unionByName(
            n.select(end.alias("e"), F.lit(-1).alias("delta")))
        per_day = edges.groupBy(F.col("e").alias("day")).agg(F.sum("delta").alias(f"_d{w}"))
        out = out.join(per_day, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.coalesce("active_1d", F.lit(0)).cast("bigint").alias("active_1d")]
    for w in windows:
        cols.append(F.sum(F.coalesce(f"_d{w}", F.lit(0))).over(running).cast("bigint").alias(f"active_{w}d"))
    return out.select("day", *cols)


def retention_cohorts(ud: DataFrame, last_day) -> DataFrame:
    """(cohort_day, k, cohort_size, retained, retention) for k = 0 .. last_day - cohort_day.

    An address's cohort day is its earliest active day; ``last_day`` is the
    last log day (a date).
    """
    w = Window.partitionBy("ip")
    tagged = ud.select("ip", "day", F.min("day").over(w).alias("cohort_day"))
    retained = tagged.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("k")).agg(
        F.count(F.lit(1)).alias("retained"))
    sizes = retained.where(F.col("k") == 0).select("cohort_day", F.col("retained").alias("cohort_size"))
    grid = sizes.select(
        "cohort_day", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day).cast("date"), "cohort_day"))).alias("k"))
    return grid.join(retained, ["cohort_day", "k"], "left").select(
        "cohort_day", F.col("k").cast("int").alias("k"), "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        F.try_divide(F.coalesce("retained", F.lit(0)).cast("double"), F.col("cohort_size").cast("double")).alias("retention"),
    )


def visit_gap_histogram(ud: DataFrame, threshold: int = LOOKBACK_DAYS) -> DataFrame:
    n = _neighbours(ud.select("day", "ip")).where(F.col("prev_day").isNotNull())
    g = n.groupBy(F.datediff("day", "prev_day").cast("int").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("returns"), F.count_distinct("ip").alias("users"))
    everything = Window.partitionBy()
    share = F.try_divide(
        F.sum(F.when(F.col("gap_days") > threshold, F.col("returns")).otherwise(0)).over(everything).cast("double"),
        F.sum("returns").over(everything).cast("double"))
    return g.withColumn("share_over_13", share)


def lifecycle_state(ud: DataFrame) -> DataFrame:
    """Per address: first_day, last_day, active_days, first_signup_day, first_referer (on first_day)."""
    return ud.groupBy("ip").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.min(F.when(F.col("signed_up"), F.col("day"))).alias("first_signup_day"),
        F.min_by("first_referer", "day").alias("first_referer"),
    )


def merge_state(state: DataFrame, ud_day: DataFrame) -> DataFrame:
    """State after one more day: fold that day's user days into the previous state."""
    step = lifecycle_state(ud_day)
    both = state.unionByName(step)
    return both.groupBy("ip").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("active_days").cast("bigint").alias("active_days"),
        F.min("first_signup_day").alias("first_signup_day"),
        F.min_by("first_referer", "first_day").alias("first_referer"),
    )


def new_users(ud: DataFrame, spine: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """(day, new_users) for every spine day."""
    nl = new_and_lost(ud, spine, lookback).where(F.col("status") == "new").groupBy("day").agg(
        F.count(F.lit(1)).alias("new_users"))
    return spine.select("day").join(nl, "day", "left").select(
        "day", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))


def lost_users(ud: DataFrame, spine: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """(day, lost_users) for every spine day; each absence counts on one day only."""
    nl = new_and_lost(ud, spine, lookback).where(F.col("status") == "lost").groupBy("day").agg(
        F.count(F.lit(1)).alias("lost_users"))
    return spine.select("day").join(nl, "day", "left").select(
        "day", F.coalesce("lost_users", F.lit(0)).cast("bigint").alias("lost_users"))


def signup_conversion(ud: DataFrame, spine: DataFrame, source: str = SOURCE, cohort_days: int = COHORT_DAYS,
                      sliding_lookback: bool = False) -> DataFrame:
    """(day, cohort_size, converted, conversion) of the recent, source-referred cohort of each spine day."""
    co = cohort_members(ud, spine, source=source, cohort_days=cohort_days,
                        sliding_lookback=sliding_lookback).groupBy("day").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if("converted").alias("converted"))
    out = spine.select("day").join(co, "day", "left").select(
        "day", F.coalesce("cohort_size", F.lit(0)).cast("bigint").alias("cohort_size"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"))
    return out.withColumn("conversion", F.try_divide(F.col("converted").cast("double"),
                                                     F.col("cohort_size").cast("double")))
