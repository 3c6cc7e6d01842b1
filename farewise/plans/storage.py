"""Where jobs write, and how a date-partitioned table is replaced safely.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local path.  A date partition is
written with dynamic partition overwrite: a rerun, or a run resumed after a
stop, replaces exactly the partitions it writes and leaves all other dates
alone, so no date is ever duplicated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: What the small table of published folders holds.
PUBLISHED = "version long, folder string"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``).

    In local mode without one, a private folder is created and set, so tests
    and single-machine runs work; on a cluster an unset folder is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found
    if spark.sparkContext.master.startswith("local"):
        made = tempfile.mkdtemp(prefix="farewise-")
        spark.conf.set("spark.checkpoint.dir", made)
        spark.sparkContext.setCheckpointDir(made)
        return made
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")


def output_path(spark: SparkSession, location: str, table: str) -> str:
    """Default place of a job's output table, kept apart per input location."""
    tag = hashlib.sha1(os.path.abspath(location).encode()).hexdigest()[:12]
    base = shared_dir(spark)
    if "://" not in base and not base.startswith("/"):
        base = os.path.abspath(base)
    return f"{base.rstrip('/')}/farewise/{tag}/{table}"


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt by ``column`` into tasks of even size, without a run to sample it first."""
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({column}) */ * FROM {{rows}}", rows=df)


def write_date_partitions(
    df: DataFrame, path: str, column: str = "report_date", large: bool = False, dates: list[dt.date] | None = None
) -> None:
    """Replace the date partitions present in ``df`` and keep all others (dynamic overwrite).

    ``dates`` are the dates that ``df`` stands for.  One of them that has no rows
    now, but had some before, is replaced by an empty partition.

    Report tables are small, so each date goes to one task and one file.  The rows
    of a ``large`` table are rebalanced: adaptive execution splits a busy date over
    many tasks and files, and puts quiet dates together.
    """
    arranged = rebalanced(df, column) if large else df.repartition(column)
    seen = Observation()
    if dates:
        arranged = arranged.observe(seen, *[F.count_if(F.col(column) == F.lit(d)).alias(str(d)) for d in dates])
    (
        arranged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    empty = [d for d in dates if not seen.get[str(d)]] if dates else []
    if empty:
        published = df.sparkSession.read.schema(df.schema).parquet(path)
        stale = published.where(F.col(column).isin(empty)).select(column).distinct().collect()
        for (day,) in stale:
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def publish(spark: SparkSession, place: str, version: int, folder: str) -> None:
    """Make ``<place>/<folder>`` the table that readers of ``place`` find, by adding one small file."""
    spark.createDataFrame([(version, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{place.rstrip('/')}/published")


def published(spark: SparkSession, place: str) -> tuple[int, str] | None:
    """Version and path of the newest published table of ``place``."""
    try:
        known = spark.read.schema(PUBLISHED).parquet(f"{place.rstrip('/')}/published")
    except AnalysisException:
        return None
    version, folder = known.agg(F.max("version"), F.max_by("folder", "version")).first()
    return None if version is None else (version, f"{place.rstrip('/')}/{folder}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used before a job overwrites a table it has just read: the result no longer
    depends on the files being replaced, and a lost executor recomputes from
    the checkpoint rather than from the old table.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    # Writing a checkpoint runs its input a second time unless the input is kept; keep it for
    # the duration of the write only.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
