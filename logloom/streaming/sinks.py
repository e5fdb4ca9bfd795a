"""Exactly-once micro-batch sinks and a runner for bounded catch-up streams.

A micro-batch may be replayed after a failure.  Every sink here writes a
batch's output under its own ``batch_id`` partition with dynamic partition
overwrite, so a replay replaces what the first attempt wrote instead of
adding to it.  Readers combine the batch partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (), tables_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` (replays overwrite, never append).

    ``tables_by`` are columns whose values tell apart tables written at once, each in a folder of its own.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*tables_by, "batch_id", *partition_by).parquet(path))


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    Rerunning with the same checkpoint resumes after the last committed
    batch, so a stopped run neither loses nor repeats input.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
