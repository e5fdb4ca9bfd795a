"""Streaming jobs: several arriving files, out-of-order lines, restart from the checkpoint."""

import datetime as dt
import functools
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from logloom.operators import ingest, sessions
from logloom.plans.common import Inputs
from logloom.plans.ingest import ingest_access_logs
from logloom.sources import store, tables

# Made-up log lines of two days; documentation-range addresses only.
LINES = [
    ("2024-01-20", '192.0.2.1 - - [20/Jan/2024:00:00:00 +0300] "GET /id1 HTTP/1.1" 200 10 "-" "UA"'),
    ("2024-01-20", '192.0.2.1 - - [20/Jan/2024:00:30:00 +0300] "GET /id2 HTTP/1.1" 200 10 "r1" "UA"'),
    ("2024-01-20", '192.0.2.1 - - [20/Jan/2024:01:00:01 +0300] "GET /id3 HTTP/1.1" 200 10 "r2" "UA"'),
    ("2024-01-20", '198.51.100.7 - - [20/Jan/2024:10:00:00 +0300] "GET /signup HTTP/1.1" 200 10 "-" "UA"'),
    ("2024-01-20", '198.51.100.7 - - [20/Jan/2024:10:00:00 +0300] "GET /signup HTTP/1.1" 200 10 "-" "UA"'),
    ("2024-01-20", 'garbage line'),
    ("2024-01-21", '192.0.2.1 - - [20/Jan/2024:23:59:59 +0300] "GET /late HTTP/1.1" 200 10 "-" "UA"'),
    ("2024-01-21", '203.0.113.5 - - [21/Jan/2024:12:00:00 +0300] "GET /id1?like=1 HTTP/1.1" 200 10 "-" "UA"'),
]

RANGES = pa.table({"ip_from": pa.array([0, 3221225472], pa.int64()), "ip_to": pa.array([10, 3238002687], pa.int64()),
                   "country_code": ["AA", "CC"], "country": ["Alpha", ""]})


def _write(folder, name, rows):
    t = pa.table({"day": pa.array([dt.date.fromisoformat(d) for d, _ in rows], pa.date32()),
                  "value": [v for _, v in rows]})
    pq.write_table(t, os.path.join(folder, name))


def test_sessions_of_separate_portions_join_into_whole_ones(spark):
    day = dt.date(2024, 1, 20)
    hits = [(day, "192.0.2.1", ts, "/id1", referer) for ts, referer in [(0, "a"), (0, "b"), (1800, "c"), (3600, "d"), (5401, "e"), (9000, "f"), (9000, "g"), (9001, "h")]]
    frame = spark.createDataFrame(hits, "day date, ip string, ts long, page string, referer string")
    want = sorted(map(tuple, sessions.sessions(frame).collect()))
    assert len(want) == 3
    for k in (2, 3, 5):
        parts = [sessions.sessions(frame.where(F.pmod(F.hash("ts", "referer"), F.lit(k)) == i)).drop("session_no") for i in range(k)]
        assert sorted(map(tuple, sessions.join_sessions(functools.reduce(lambda a, b: a.union(b), parts)).collect())) == want
