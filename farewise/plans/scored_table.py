"""A scored-ride table kept current as late receipts and quotes arrive.

Receipts can land hours to days after a ride, and a late quote can change the
quote a ride is charged against.  Rather than rescoring every day on every
run, the table is written once and then merged with the rescoring of the rides
a late batch touches:

* the table is partitioned by ``createddate``; a ride never changes date, so a
  merge rewrites only the dates its rides belong to (Spark prunes the other
  partitions when reading them);
* within those dates, rows of touched rides are replaced and new rides are
  inserted (``left_anti`` on ``rideid``, then a union), so a ride is never
  present twice, and rerunning a batch gives the same table; a touched ride that
  no longer qualifies leaves the table;
* the merged dates are checkpointed to the shared folder before being written
  back, so the overwrite does not read the files it replaces;
* writes are rebalanced by size, so a busy date is
  spread over many tasks.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.operators import rides, scoring
from farewise.plans.per_ride import SCORED_COLUMNS
from farewise.plans.storage import materialize, write_date_partitions
from farewise.sources.tables import RideTables


# Declared, so that a table without rides yet can be read.
SCORED_SCHEMA = (
    "rideid string, createddate date, country string, area_code string, upfrontscenario string, pricecheck_shown decimal(12,2), "
    "normalized_receipt decimal(12,2), fare_diff decimal(12,2), non_issue decimal(12,2), residual decimal(12,2), issue_type string"
)


def score(
    tables: RideTables,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
    ride_ids: DataFrame | None = None,
) -> DataFrame:
    """Scored rides of ``[start, end]``, optionally only the rides listed in ``ride_ids`` (a ``rideid`` column).

    The id list is applied to ``ride_details`` first (a semi join), so only the
    listed rides are joined to upfront rows, receipts and quotes.
    """
    if ride_ids is not None:
        ids = ride_ids.select("rideid").filter(F.col("rideid").isNotNull())
        tables = dataclasses.replace(tables, details=tables.details.join(ids, "rideid", "left_semi"))
    df = scoring.with_score(rides.rides_with_quote(tables, start, end, cfg), cfg)
    return df.select(*SCORED_COLUMNS)


def write_scored_table(scored: DataFrame, path: str) -> None:
    """Write scored rides as the table at ``path``, replacing the dates they cover."""
    write_date_partitions(scored.select(*SCORED_COLUMNS), path, "createddate", large=True)


def merge_scored(spark: SparkSession, path: str, updates: DataFrame, touched: DataFrame) -> None:
    """Replace the rows of ``touched`` rides in the scored table at ``path`` by those in ``updates``.

    ``updates`` holds at most one row per ride, and none for a ride that no
    longer qualifies.  ``touched`` has ``rideid`` and ``createddate`` of every
    ride to replace; only its dates are read and rewritten.
    """
    touched = materialize(touched.select("rideid", "createddate"))
    days = [r[0] for r in touched.select("createddate").distinct().collect() if r[0] is not None]
    current = spark.read.schema(SCORED_SCHEMA).parquet(path).filter(F.col("createddate").isin(days))
    kept = current.join(touched, "rideid", "left_anti")
    merged = materialize(kept.select(*SCORED_COLUMNS).unionByName(updates.select(*SCORED_COLUMNS)))
    write_date_partitions(merged, path, "createddate", large=True, dates=days)


def upsert_late_rides(
    spark: SparkSession,
    tables: RideTables,
    touched: DataFrame,
    path: str,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
) -> None:
    """Rescore the rides in ``touched`` (a ``rideid`` column) over the current tables and merge them into ``path``."""
    dated = rides.in_window(tables.details, start, end).join(touched, "rideid", "left_semi")
    merge_scored(spark, path, score(tables, start, end, cfg, ride_ids=touched), dated)


def read_scored_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORED_SCHEMA).parquet(path).select(*SCORED_COLUMNS)
