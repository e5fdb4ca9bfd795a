"""Visitors of date ranges from daily sketches, and conversion by host, against plain sets."""

import datetime as dt

import pytest

from logloom.operators import lifecycle
from logloom.plans import lifecycle as jobs
from logloom.plans.common import Inputs
from logloom.sources import store
from tests.test_stored_days import D


def test_conversion_by_host_adds_up_to_the_social_cohort(spark):
    # Made-up visitors: one back after twelve days, one new from each of three places.
    days = [(0, "a", "http://facebook.com/x", False), (13, "a", "-", True), (15, "b", "http://Facebook.com/", True),
            (14, "c", "http://m.facebook.com/", False), (15, "c", "-", True), (15, "d", "-", False)]
    ud = spark.createDataFrame([(D + dt.timedelta(days=n), *r) for n, *r in days], "day date, ip string, first_referer string, signed_up boolean")
    spine = spark.createDataFrame([(D + dt.timedelta(days=15),)], "day date")
    found = {r.host: (r.cohort_size, r.converted, r.conversion) for r in lifecycle.conversion_by_host(ud, spine).collect()}
    assert found == {"facebook.com": (2, 1, 0.5), "m.facebook.com": (1, 1, 1.0), "-": (1, 0, 0.0)}


def test_sliding_conversion_counts_no_more_than_the_daily_one(spark, sf_mid):
    inp = Inputs(spark, sf_mid)
    daily = {r.day: r for r in lifecycle.lifecycle_metrics(inp.user_days, inp.spine).collect()}
    sliding = jobs.signup_conversion_sliding(spark, sf_mid).collect()
    assert len(sliding) == len(daily)
    assert all(r.cohort_size <= daily[r.day].cohort_size and r.converted <= daily[r.day].converted for r in sliding)
    last = [tuple(r) for r in sliding if r.day == inp.span[1]]
    assert [tuple(r) for r in jobs.signup_conversion_sliding(spark, sf_mid, inp.span[1], inp.span[1]).collect()] == last
    hosts = jobs.referer_conversion_by_host(spark, sf_mid).collect()
    assert len({(r.day, r.host) for r in hosts}) == len(hosts) > 0
