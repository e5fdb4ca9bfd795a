"""Raw-file readers, and the daily run's backfill law on a private copy of the smallest tables."""

import datetime as dt
import os
import shutil
import tempfile

from logloom.plans import daily
from logloom.sources import files


def test_read_access_logs_takes_day_from_path(spark):
    root = tempfile.mkdtemp(prefix="logloom-logs-")
    # Made-up lines in the server's day-folder layout; 2024-01-21 is missing on purpose.
    for day, lines in {"2024-01-20": ["a 1", "a 2"], "2024-01-22": ["b 1"]}.items():
        os.makedirs(os.path.join(root, day))
        with open(os.path.join(root, day, f"access.log.{day}"), "w") as f:
            f.write("\n".join(lines) + "\n")
    df = files.read_access_logs(spark, root, dt.date(2024, 1, 20), dt.date(2024, 1, 22))
    got = sorted((r.day.isoformat(), r.value) for r in df.collect())
    assert got == [("2024-01-20", "a 1"), ("2024-01-20", "a 2"), ("2024-01-22", "b 1")]


def test_read_ip_ranges_csv_keeps_commas_in_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="logloom-csv-"), "ranges.csv")
    with open(path, "w") as f:
        f.write('"16777216","33554431","AA","Alpha"\n"167772160","184549375","BB","Beta, Republic of"\n')
    rows = sorted(tuple(r) for r in files.read_ip_ranges_csv(spark, path).collect())
    assert rows == [(16777216, 33554431, "AA", "Alpha"), (167772160, 184549375, "BB", "Beta, Republic of")]


def test_backfill_equals_day_by_day(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one = tempfile.mkdtemp(prefix="logloom-daily-")
    full = tempfile.mkdtemp(prefix="logloom-backfill-")
    for t in ("access_log", "ip_ranges"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), one)
        shutil.copy(os.path.join(src, f"{t}.parquet"), full)
    days = [dt.date(2030, 10, 20), dt.date(2030, 10, 21), dt.date(2030, 10, 22)]
    singles = []
    for d in days:
        singles += [tuple(r) for r in daily.daily_metrics_run(spark, one, d, d).collect()]
    backfill = [tuple(r) for r in daily.daily_metrics_run(spark, full, days[0], days[-1]).collect()]
    assert sorted(singles, key=repr) == sorted(backfill, key=repr)
    # A second run finds everything stored and returns the same rows.
    again = [tuple(r) for r in daily.daily_metrics_run(spark, full, days[0], days[-1]).collect()]
    assert sorted(again, key=repr) == sorted(backfill, key=repr)
