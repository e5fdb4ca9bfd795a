"""Counter-store jobs: apply versioned cells, quarantine bad ones, scan and total by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators import counters
from logloom.plans.common import Inputs
from logloom.sources.store import table_exists

# Default period of the registered scan and total: the year the logs cover.
DEFAULT_YEAR = 2030

VERSIONS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("cell_ts", T.TimestampNTZType()),
    T.StructField("seq_id", T.LongType()),
    T.StructField("value", T.StringType()),
])


def generations_path(root: str) -> str:
    return f"{root}/counters"


def apply_cells(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    """Merge cells into the stored counter table and quarantine the invalid ones.

    The store keeps, per row key, the winning version (valid or not), so a
    newer invalid version keeps hiding older valid ones after later merges.
    Each merge writes a new generation (``gen=N/versions`` and
    ``gen=N/quarantine``); a generation counts only once both parts are
    complete, so a stop mid-write leaves the previous state current.
    Reapplying the same cells yields the same state.
    """
    base = generations_path(root)
    gens = _generations(spark, base)
    prev = f"{base}/gen={gens[-1]}" if gens else None
    stored = (spark.read.schema(VERSIONS).parquet(f"{prev}/versions") if prev
              else spark.createDataFrame([], VERSIONS))
    nxt = f"{base}/gen={(gens[-1] + 1) if gens else 0}"
    counters.merge_versions(stored, cells).write.mode("overwrite").parquet(f"{nxt}/versions")
    bad = counters.classify(cells).where(F.col("reason").isNotNull()).select(
        "seq_id", "row_key", "qualifier", "cell_ts", "value", "reason")
    if prev:
        # Keyed by seq_id: a replayed cell replaces its own earlier quarantine row.
        old = spark.read.parquet(f"{prev}/quarantine")
        bad = old.join(bad.select("seq_id"), "seq_id", "left_anti").unionByName(bad)
    bad.write.mode("overwrite").parquet(f"{nxt}/quarantine")
    return counters.counters_from_versions(spark.read.schema(VERSIONS).parquet(f"{nxt}/versions"))


def _generations(spark: SparkSession, path: str) -> list[int]:
    """Complete generations under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    p = Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("gen=") and all(
                fs.exists(Path(st.getPath(), f"{part}/_SUCCESS")) for part in ("versions", "quarantine")):
            out.append(int(name[4:]))
    return sorted(out)


def current_counters(spark: SparkSession, root: str) -> DataFrame:
    """The counters of the latest complete generation of the store."""
    gens = _generations(spark, generations_path(root))
    if not gens:
        return spark.createDataFrame([], "day date, value bigint")
    latest = f"{generations_path(root)}/gen={gens[-1]}/versions"
    return counters.counters_from_versions(spark.read.schema(VERSIONS).parquet(latest))


def counter_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all counter cells to the stored counter table; returns the current counters."""
    inp = Inputs(spark, data_dir)
    return apply_cells(spark, inp.store("counters"), inp.cells)


def published_path(root: str) -> str:
    return f"{root}/published"


def publish_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log day's number of hits as its counter, in place of whatever was stored.

    Returns day, value and previous (the counter before) for every day that has a
    counter afterwards; days without hits keep theirs.  Published counters are stored
    by month, and only months with a changed counter are written again.
    """
    inp = Inputs(spark, data_dir)
    before = apply_cells(spark, inp.store("counters"), inp.cells)
    updates = inp.hits.groupBy("day").agg(F.count(F.lit(1)).alias("value"))
    after = counters.upsert_counters(before, updates).withColumn("month", F.date_format("day", "yyyy-MM"))
    path = published_path(inp.store("counters"))
    if table_exists(spark, path):
        stored = spark.read.schema("day date, value long, month string").parquet(path)
        changed = after.join(stored, ["day", "value", "month"], "left_anti").select("month").distinct()
        after_changed = after.join(changed, "month", "left_semi")
    else:
        after_changed = after
    after_changed.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    published = spark.read.schema("day date, value long, month string").parquet(path)
    return published.join(before.withColumnRenamed("value", "previous"), "day", "left").select("day", "value", "previous")


COUNTER_STORE_UPSERT_SQL = r"""
WITH cur AS (
  SELECT row_key, arg_max(value, (cell_ts, seq_id)) AS value
  FROM counter_cells WHERE qualifier = 'cf:value' GROUP BY row_key),
parsed AS (
  SELECT CASE WHEN regexp_full_match(row_key, '[0-9]{8}') THEN try_strptime(row_key, '%Y%m%d') END AS d,
         trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v FROM cur)
SELECT CAST(d AS DATE) AS day, TRY_CAST(v AS BIGINT) AS value FROM parsed
WHERE d IS NOT NULL AND regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
"""


def counter_cells_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter cell version that is not a valid counter, with the reason."""
    return counters.quarantine(Inputs(spark, data_dir).cells)


COUNTER_CELLS_QUARANTINE_SQL = r"""
WITH cur AS (
  SELECT row_key, arg_max(seq_id, (cell_ts, seq_id)) AS cur_seq
  FROM counter_cells WHERE qualifier = 'cf:value' GROUP BY row_key),
c AS (
  SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS v,
         CASE WHEN regexp_full_match(row_key, '[0-9]{8}') THEN try_strptime(row_key, '%Y%m%d') END AS d
  FROM counter_cells),
r AS (
  SELECT seq_id, row_key, value,
         CASE WHEN qualifier <> 'cf:value' THEN 'not_counter' WHEN d IS NULL THEN 'bad_key'
              WHEN NOT regexp_full_match(v, '-?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL THEN 'bad_value' END AS reason
  FROM c)
SELECT r.seq_id, r.row_key, r.value, r.reason, coalesce(r.seq_id = cur.cur_seq, false) AS current
FROM r LEFT JOIN cur USING (row_key) WHERE reason IS NOT NULL
"""


def counter_scan(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int | None = None,
                 day: int | None = None) -> DataFrame:
    """Current counters of a year, month or day, in date order."""
    return counters.scan(counters.current_counters(Inputs(spark, data_dir).cells), year, month, day)


COUNTER_SCAN_SQL = ("SELECT * FROM (" + COUNTER_STORE_UPSERT_SQL +
                    ") WHERE day BETWEEN DATE '2030-01-01' AND DATE '2030-12-31' ORDER BY day")


def counter_total(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int | None = None,
                  day: int | None = None) -> DataFrame:
    """Total of the current counters of a year, month or day (0 when none)."""
    return counters.total(counters.current_counters(Inputs(spark, data_dir).cells), year, month, day)


COUNTER_TOTAL_SQL = ("SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM (" + COUNTER_STORE_UPSERT_SQL +
                     ") WHERE day BETWEEN DATE '2030-01-01' AND DATE '2030-12-31'")
