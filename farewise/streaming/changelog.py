"""An idempotent ``foreachBatch`` sink: a changelog that is read as the latest row per key.

Structured Streaming replays a micro-batch after a failure with the same
``batch_id`` and the same input.  Each batch's rows are written into their own
folder ``batch_id=<n>`` with overwrite, so a replay replaces what the first
attempt wrote and nothing is counted twice.  The current table is the latest
row per key over all batches: an aggregate (``max_by`` on ``batch_id``) that
combines map-side, whatever the number of batches.

The changelog grows with every batch.  ``compact_changelog`` writes the current rows up to the
last finished batch as a snapshot, and ``compacting_sink`` does so after every tenth batch.
Readers given the snapshot folder start from the newest snapshot and scan only later batches
(pruned by ``batch_id``), so the cost of a read stops growing with the age of the stream.  A
snapshot counts once one small file names it, which is written last: readers never see half of
one, and a stop on the way leaves the earlier state in use.  Nothing is deleted: batch folders at
or below a snapshot may be removed by the operator's own retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.plans.storage import publish, published

BATCH_COLUMN = "batch_id"


def changelog_sink(path: str, partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's rows into ``<path>/batch_id=<n>`` (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def compacting_sink(
    path: str,
    keys: list[str],
    snapshot_path: str,
    every: int = 10,
    sink: Callable[[DataFrame, int], None] | None = None,
    partition_by: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """A changelog sink that compacts the log after every ``every``-th batch; ``sink`` writes the batches if given."""
    log = sink or changelog_sink(path, partition_by)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        if (batch_id + 1) % every == 0:
            compact_changelog(batch.sparkSession, path, keys, snapshot_path, partition_by)

    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _log_with_snapshot(spark: SparkSession, path: str, snapshot_path: str | None) -> DataFrame:
    """The changelog rows still to read: the newest snapshot (as batch ``n``) and the batches after it."""
    log = spark.read.parquet(path)
    newest = published(spark, snapshot_path) if snapshot_path else None
    if newest is None:
        return log
    upto, folder = newest
    base = spark.read.parquet(folder).withColumn(BATCH_COLUMN, F.lit(upto))
    return log.filter(F.col(BATCH_COLUMN) > upto).unionByName(base.select(*log.columns))


def current_rows(
    spark: SparkSession, path: str, keys: list[str], snapshot_path: str | None = None, where: Column | None = None
) -> DataFrame:
    """The latest row of each key over the changelog at ``path`` (starting from its newest snapshot, if any).

    ``where`` limits the rows to read; it must hold for all versions of a key or for none.
    """
    log = _log_with_snapshot(spark, path, snapshot_path)
    return _latest(log if where is None else log.filter(where), keys)


def compact_changelog(
    spark: SparkSession, path: str, keys: list[str], snapshot_path: str, partition_by: str | None = None
) -> int | None:
    """Publish the current rows up to the last batch ``n`` in the log as a snapshot; return ``n``.

    Batches a running stream adds meanwhile are above ``n`` and stay in the log.  Without a new
    batch nothing changes.  Returns None when no batch has been written yet.
    """
    try:
        log = _log_with_snapshot(spark, path, snapshot_path)
    except AnalysisException:
        return None
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    newest = published(spark, snapshot_path)
    if last is None or newest is not None and newest[0] == last:
        return last
    folder = f"upto-{last}-{uuid.uuid4().hex}"
    writer = _latest(log.filter(F.col(BATCH_COLUMN) <= last), keys).write
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{snapshot_path.rstrip('/')}/{folder}")
    publish(spark, snapshot_path, last, folder)
    return last


def run_to_completion(writer, timeout_s: float | None = None) -> None:
    """Start ``writer`` (a ``DataStreamWriter`` with an available-now trigger) and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
