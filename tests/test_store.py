"""Stored tables: day replacement, empty days, families, counters, reports."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from logloom import schemas
from logloom.operators import counters, reports
from logloom.plans import counters as counter_plan
from logloom.plans import families
from logloom.sources import store

D = dt.date(2024, 1, 20)


def fresh():
    return tempfile.mkdtemp(prefix="logloom-store-")


def hits_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.HITS)


def test_write_days_replaces_only_given_days(spark):
    path = fresh() + "/hits"
    d1, d2 = D, D + dt.timedelta(days=1)
    store.write_days(hits_rows(spark, [(d1, "a", 1, "/", "-", "X"), (d2, "b", 2, "/", "-", "X")]), path, [d1, d2])
    store.write_days(hits_rows(spark, [(d1, "c", 3, "/", "-", "X")]), path, [d1])
    got = sorted((r.day, r.ip) for r in store.read_days(spark, path, schemas.HITS).collect())
    assert got == [(d1, "c"), (d2, "b")]
    # A processed day without rows becomes empty; other days stay.
    store.write_days(hits_rows(spark, []), path, [d1])
    got = sorted((r.day, r.ip) for r in store.read_days(spark, path, schemas.HITS).collect())
    assert got == [(d2, "b")]
    assert store.stored_days(spark, path) == [d1, d2]
    # Rerunning the same write changes nothing.
    store.write_days(hits_rows(spark, []), path, [d1])
    assert store.read_days(spark, path, schemas.HITS).count() == 1


def test_missing_days_are_an_error_unless_allowed(spark):
    path = fresh() + "/user_days"
    ud = spark.createDataFrame([(D, "a", "-", False)], schemas.USER_DAYS)
    store.write_days(ud, path, [D])
    try:
        store.read_days(spark, path, schemas.USER_DAYS, D - dt.timedelta(days=1), D)
        raise AssertionError("expected MissingDaysError")
    except store.MissingDaysError:
        pass
    assert store.read_days(spark, path, schemas.USER_DAYS, D - dt.timedelta(days=1), D, allow_missing=True).count() == 1


def test_families_are_written_independently(spark):
    root = fresh()
    base = spark.createDataFrame([(D, 5, 2, 1.0, 0.0, 1.0, {"X": 2})], families.family_schema(families.BASE))
    top = spark.createDataFrame([(D, ["/a"])], families.family_schema(families.TOP_PAGES))
    families.write_family(base, root, families.BASE, [D])
    families.write_family(top, root, families.TOP_PAGES, [D])
    spine = spark.createDataFrame([(D,), (D + dt.timedelta(days=1),)], "day date")
    rows = {r.day: r for r in families.merged(spark, root, spine).collect()}
    assert rows[D].total_hits == 5 and rows[D].top_10_pages == ["/a"]
    empty = rows[D + dt.timedelta(days=1)]
    assert empty.total_hits == 0 and empty.top_10_pages == [] and empty.bounce_rate is None


def test_counters_period_totals_and_upsert(spark):
    # Made-up counters: value = day of month, 2024-01-01 .. 2024-02-29.
    start = dt.date(2024, 1, 1)
    cells = [(i, (start + dt.timedelta(days=i)).strftime("%Y%m%d"), "cf:value", dt.datetime(2024, 3, 1),
              str((start + dt.timedelta(days=i)).day)) for i in range(60)]
    df = spark.createDataFrame(cells, schemas.COUNTER_CELLS)
    cur = counters.current_counters(df)

    def total(*period):
        return counters.total(cur, *period).collect()[0].total

    assert (total(2024, 1), total(2024, 2), total(2024)) == (496, 435, 931)
    assert total(2024, 2, 29) == 29
    assert total(2023) == 0
    assert [r.day for r in counters.scan(cur, 2024, 1).collect()] == [start + dt.timedelta(days=i) for i in range(31)]
    root = fresh()
    counter_plan.apply_cells(spark, root, df)
    newer = spark.createDataFrame([(1000, "20240131", "cf:value", dt.datetime(2024, 3, 2), " 1 ")], schemas.COUNTER_CELLS)
    counter_plan.apply_cells(spark, root, newer)
    counter_plan.apply_cells(spark, root, newer)
    stored = counter_plan.current_counters(spark, root)
    assert counters.total(stored, 2024, 1).collect()[0].total == 466
    assert counters.scan(stored, 2024, 1).count() == 31


def test_newer_invalid_version_hides_older_valid_one(spark):
    cells = spark.createDataFrame([
        (1, "20300105", "cf:value", dt.datetime(2030, 1, 1), "7"),
        (2, "20300105", "cf:value", dt.datetime(2030, 1, 2), "n/a"),
        (3, "20300106", "cf:value", dt.datetime(2030, 1, 2), "8"),
        (4, "20300106", "cf:value", dt.datetime(2030, 1, 2), "9"),     # same time, greater seq wins
        (5, "20300229", "cf:value", dt.datetime(2030, 1, 2), "1"),     # not a real date
        (6, "20300107", "cf:note", dt.datetime(2030, 1, 2), "hello"),
    ], schemas.COUNTER_CELLS)
    got = {r.day: r.value for r in counters.current_counters(cells).collect()}
    assert got == {dt.date(2030, 1, 6): 9}
    q = {r.seq_id: (r.reason, r.current) for r in counters.quarantine(cells).collect()}
    assert q == {2: ("bad_value", True), 5: ("bad_key", True), 6: ("not_counter", False)}


def test_metrics_report_spans_requested_dates(spark):
    stored = spark.createDataFrame([(D,) + (None,) * 12], schemas.DAILY_METRICS).withColumn("total_hits", F.lit(3).cast("bigint"))
    rows = reports.metrics_report(stored, D - dt.timedelta(days=1), D + dt.timedelta(days=1)).collect()
    assert [r.day for r in rows] == [D - dt.timedelta(days=1), D, D + dt.timedelta(days=1)] or \
        sorted(r.day for r in rows) == [D - dt.timedelta(days=1), D, D + dt.timedelta(days=1)]
    assert sum(1 for r in rows if r.total_hits is None) == 2
    assert reports.metrics_report(stored, D, D - dt.timedelta(days=1)).count() == 0


def test_exported_json_takes_a_fraction_of_its_text(spark, tmp_path):
    counts = spark.range(2000).select(F.lit(D).alias("day"), F.concat(F.lit("id"), "id").alias("key"), F.array_repeat(F.lit(0).cast("long"), 24).alias("counts"))
    store.export_json(counts, str(tmp_path / "export"), [D])
    assert sum(f.stat().st_size for f in (tmp_path / "export").rglob("part-*")) < 2000 * 24
    read = store.read_days(spark, str(tmp_path / "export"), counts.schema, fmt="json")
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, counts.collect()))
