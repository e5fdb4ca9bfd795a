"""Runs over ranges, late files, erased addresses, imports and published counters, on small made-up logs."""

import datetime as dt
import os
import tempfile

import pytest

from logloom.operators.attribution import signup_attribution
from logloom.operators.ranking import link_ranks
from logloom.plans import daily, layers, runs
from logloom.plans.common import Inputs
from logloom.sources.hits_archive import import_archive
from tests.test_stored_days import D, log_folder, write_log

DAYS = [D + dt.timedelta(days=i) for i in range(3)]


def test_range_run_counts_rows_and_leaves_other_days(spark):
    folder = log_folder()
    for day in DAYS:
        write_log(folder, day, ["/id1", "/id1?like=1", "/a"])
    found = {(r.day, r.result): r.rows for r in runs.date_range_run(spark, folder, DAYS[1], DAYS[1] + dt.timedelta(days=3)).collect()}
    assert found[DAYS[1], "hits"] == found[DAYS[2], "sessions"] == found[DAYS[1], "user_days"] == 3
    assert found[DAYS[1], "daily_metrics"] == found[DAYS[1], "profile_hits"] == found[DAYS[1], "profile_likes"] == 1
    assert found[DAYS[1], "profile_top"] == 2 and found[DAYS[1], "rejected_lines"] == 0
    assert found[DAYS[2] + dt.timedelta(days=1), "hits"] == 0 and len(found) == 4 * 9
    assert runs.date_range_run(spark, folder, DAYS[1], DAYS[0]).count() == 0
    whole = {(r.day, r.result): r.rows for r in runs.date_range_run(spark, folder).collect()}
    assert all(whole[k] == n for k, n in found.items() if k in whole)


def test_changed_days_are_found_and_recomputed(spark):
    folder = log_folder()
    write_log(folder, DAYS[0], ["/a"])
    write_log(folder, DAYS[1], ["/a"])
    runs.date_range_run(spark, folder)
    write_log(folder, DAYS[1], ["/b"], "late")
    os.utime(f"{folder}/access_log.parquet/{DAYS[1]}late.parquet", (1, 1))
    write_log(folder, DAYS[2], ["/a"])
    found = [tuple(r)[1:] for r in runs.refresh_changed_days(spark, folder).sort("day").collect()]
    assert found == [("same", False, 1, 1), ("changed", True, 1, 2), ("new", True, 0, 1)]
    assert {r.found for r in runs.refresh_changed_days(spark, folder).collect()} == {"same"}


def test_erased_addresses_stay_away(spark):
    folder = log_folder()
    for day in DAYS[:2]:
        write_log(folder, day, ["/a", "/b"])
    assert [r.total_hits for r in runs.erase_addresses(spark, folder).sort("day").collect()] == [1, 1]
    assert [r.total_hits for r in daily.daily_metrics_run(spark, folder).sort("day").collect()] == [2, 2]
    daily.lifecycle_state_backfill(spark, folder)
    erased = sorted(runs.erase_addresses(spark, folder, ["192.0.2.1", "192.0.2.9"]).collect())
    assert [r.total_hits for r in erased] == [1, 1]
    inp = Inputs(spark, folder)
    assert {r.ip for r in layers.read_hits(spark, inp.root).collect()} == {"192.0.2.2"}
    assert {r.ip for r in daily.lifecycle_state_backfill(spark, folder).collect()} == {"192.0.2.2"}
    inp.ingest(DAYS[:2])
    assert {r.ip for r in layers.read_hits(spark, inp.root).collect()} == {"192.0.2.2"}
    assert sorted(runs.erase_addresses(spark, folder, []).collect()) == erased


def test_archive_import(spark):
    folder = tempfile.mkdtemp(prefix="logloom-archive-")
    os.makedirs(f"{folder}/old/2024-01-20")
    lines = ['192.0.2.1\t100\t/a b\t-\t"Korea, Republic of"', '192.0.2.1\t-5\t/\t"x"\t""', '192.0.2.2\t7\t/\t-\tTo"go', "broken", "192.0.2.1\tsoon\t/\t-\tA"]
    with open(f"{folder}/old/2024-01-20/part-0", "w") as f:
        f.write("\n".join([*lines, lines[0]]) + "\n")
    found = sorted(tuple(r)[1:] for r in import_archive(spark, f"{folder}/old", folder).collect())
    first = ("192.0.2.1", 10_900, "/a b", "-", "Korea, Republic of")
    assert found == [("192.0.2.1", 10_795, "/", '"x"', "##"), first, first, ("192.0.2.2", 10_807, "/", "-", 'To"go')]
    assert spark.read.parquet(f"{folder}/unreadable").where("value is not null").count() == 2


def test_link_ranks_of_a_graph_solved_by_hand(spark):
    # a leads to b, b to a and c evenly, c nowhere: with even = (0.15 + 0.85 c) / 3, a = even + 0.425 b, b = even + 0.85 a, c = even + 0.425 b.
    links = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 1.0), ("b", "c", 1.0)], "source string, target string, weight double")
    ranks = {r["id"]: r["rank"] for r in link_ranks(spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), links).collect()}
    side, middle = 1.425 / 4.7, 1.85 / 4.7
    assert ranks == pytest.approx({"a": side, "b": middle, "c": side}, rel=1e-4)


def test_signup_credit(spark):
    visits = [(DAYS[0], "x", 1, 10, "http://A.example/1"), (DAYS[0], "x", 2, 5000, "-"), (DAYS[1], "x", 1, 10, "http://b.example"), (DAYS[0], "y", 1, 5, "-"), (DAYS[0], "z", 1, 5, "-")]
    sessions = spark.createDataFrame(visits, "day date, ip string, session_no long, start_ts long, entry_referer string")
    hits = spark.createDataFrame([(DAYS[0], "x", 5001, "/signup"), (DAYS[1], "x", 10, "/signup"), (DAYS[0], "y", 5, "/signup"), (DAYS[0], "z", 5, "/signup?a")], "day date, ip string, ts long, page string")
    assert sorted(tuple(r) for r in signup_attribution(hits, sessions).collect()) == [("-", 1, 2, 1.5), ("a.example", 1, 0, 0.5)]
