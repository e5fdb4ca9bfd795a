"""Report-API request parsing on made-up request lines, and bulk answers checked by brute force."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import api_requests

T0 = dt.datetime(2030, 10, 5, 12, 0, 0)

# Made-up API calls covering the parsing rules.
CALLS = [
    (1, "/api/hw1", "start_date=2030-10-03&end_date=2030-10-05"),
    (2, "/api/hw1", "start_date=2030%2D10%2D03&end_date=2030-10-3"),
    (3, "/api/hw1", "start_date=03.10.2030&end_date=2030-10-05"),
    (4, "/api/hw1", "end_date=2030-10-05"),
    (5, "/api/hw1", "start_date=2030-10-05&end_date=2030-10-03"),
    (6, "/api/hw1/", "start_date=2030-10-03&end_date=2030-10-05"),
    (7, "/", ""),
    (8, "/api/hw3", "START_DATE=2030-10-03&end_date=2030-10-05"),
    (9, "/api/hw3", "start_date=2030-10-03&start_date=2030-10-01&end_date=2030-10-05-12&profile_id=id7&user_ip=1.2.3.4"),
    (10, "/api/hw3", "start_date= 2030-10-03&end_date=2030-10-05-23-59-59-999999&profile_id=id%37+x"),
    (11, "/api/hw1", "start_date=2030-02-29&end_date=2030-10-05"),
    (12, "/api/hw1", "start_date=2030-10-05-24&end_date=2030-10-05"),
    (13, "/other", "start_date=2030-10-03&end_date=2030-10-05"),
    (14, "/api/hw1", "start_date&end_date=2030-10-05"),
]


def test_validation_rules(spark):
    df = spark.createDataFrame([(i, T0, "10.0.0.1", p, q) for i, p, q in CALLS], schemas.REPORT_REQUESTS)
    got = {r.request_id: r for r in api_requests.validate(df).collect()}
    d = dt.date
    assert (got[1].status, got[1].start_date, got[1].end_date, got[1].n_days) == (200, d(2030, 10, 3), d(2030, 10, 5), 3)
    assert (got[2].status, got[2].start_date, got[2].end_date) == (200, d(2030, 10, 3), d(2030, 10, 3))
    assert got[3].status == 400 and got[3].start_date is None and got[3].n_days is None
    assert got[4].status == 400
    assert (got[5].status, got[5].n_days) == (200, 0)
    assert got[6].status == 404 and got[6].n_days is None
    assert got[7].status == 200 and got[7].n_days is None
    assert got[8].status == 400                          # keys are case-sensitive
    assert (got[9].status, got[9].start_date, got[9].end_date) == (200, d(2030, 10, 3), d(2030, 10, 5))
    assert (got[9].profile_id, got[9].user_ip) == ("id7", "1.2.3.4")
    assert (got[10].status, got[10].start_date, got[10].profile_id) == (200, d(2030, 10, 3), "id7 x")
    assert got[11].status == 400                         # 2030 is not a leap year
    assert got[12].status == 400                         # hour 24 is not a time
    assert got[13].status == 404
    assert got[14].status == 400                         # a key without '=' has an empty value


def test_bad_escape_leaves_the_others_decoded(spark):
    pairs = spark.createDataFrame([("profile_id=a+b%zzc%20d%",)], "query string").select(api_requests.query_pairs(F.col("query")).alias("p"))
    assert pairs.first().p[0].v == "a b%zzc d%"
