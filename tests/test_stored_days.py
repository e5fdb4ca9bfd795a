"""Stored tables follow their inputs: late days, changed files, part runs."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from logloom.plans import daily, lifecycle, profiles, traffic

D = dt.date(2024, 1, 20)


def write_log(folder, day, pages, part=""):
    """Made-up requests of one day's log, one address a page."""
    lines = [f'192.0.2.{i} - - [{day:%d/%b/%Y}:10:00:00 +0000] "GET {page} HTTP/1.1" 200 10 "-" "UA"' for i, page in enumerate(pages, 1)]
    pq.write_table(pa.table({"day": pa.array([day] * len(lines), pa.date32()), "value": lines}), f"{folder}/access_log.parquet/{day}{part}.parquet")


def log_folder():
    folder = tempfile.mkdtemp(prefix="logloom-days-")
    os.mkdir(f"{folder}/access_log.parquet")
    pq.write_table(pa.table({"ip_from": pa.array([0], pa.int64()), "ip_to": pa.array([1], pa.int64()), "country_code": ["AA"], "country": ["Alpha"]}), f"{folder}/ip_ranges.parquet")
    return folder


def test_late_days_and_changed_files_are_seen(spark):
    folder, days = log_folder(), [D + dt.timedelta(days=i) for i in range(3)]

    def hits():
        return {r.day: r.total_hits for r in daily.daily_metrics_run(spark, folder, days[0], days[2]).collect()}

    write_log(folder, days[0], ["/a"])
    write_log(folder, days[2], ["/a", "/b"])
    assert hits() == {days[0]: 1, days[1]: 0, days[2]: 2}
    assert {r.ip: r.active_days for r in daily.lifecycle_state_backfill(spark, folder).collect()} == {"192.0.2.1": 2, "192.0.2.2": 1}
    write_log(folder, days[1], ["/a", "/b", "/c"])
    write_log(folder, days[0], ["/a", "/b"])
    assert hits() == {days[0]: 2, days[1]: 3, days[2]: 2}
    assert {r.ip: r.active_days for r in daily.lifecycle_state_backfill(spark, folder).collect()} == {"192.0.2.1": 3, "192.0.2.2": 3, "192.0.2.3": 1}


def test_late_file_with_an_old_time_changes_the_report(spark):
    folder = log_folder()
    write_log(folder, D, ["/a"])
    assert traffic.top_pages_daily(spark, folder).collect()[0].top_10_pages == ["/a"]
    write_log(folder, D, ["/b", "/b", "/c"], "late")
    os.utime(f"{folder}/access_log.parquet/{D}late.parquet", (1, 1))
    assert traffic.top_pages_daily(spark, folder, k=1).collect()[0].top_10_pages == ["/b"]
    report = daily.daily_metrics_run(spark, folder).collect()[0]
    assert (report.total_hits, report.top_10_pages) == (4, ["/b", "/a", "/c"])


def test_day_that_lost_its_hits_loses_its_pages(spark):
    folder = log_folder()
    write_log(folder, D, ["/a"])
    write_log(folder, D + dt.timedelta(days=1), ["/b"])
    assert traffic.top_pages_daily(spark, folder).count() == 2
    pq.write_table(pa.table({"day": pa.array([D], pa.date32()), "value": ["made up for this test"]}), f"{folder}/access_log.parquet/{D}.parquet")
    assert [r.day for r in traffic.top_pages_daily(spark, folder).collect()] == [D + dt.timedelta(days=1)]


def test_one_day_runs_equal_that_day_of_a_full_run(spark, sf_small):
    last = daily.Inputs(spark, sf_small).span[1]
    for job in (lifecycle.lifecycle_metrics_daily, profiles.profile_metrics_daily, profiles.referer_streak_metrics_daily):
        one = sorted(map(str, job(spark, sf_small, last, last).collect()))
        assert one and one == sorted(str(r) for r in job(spark, sf_small).collect() if r.day == last)
