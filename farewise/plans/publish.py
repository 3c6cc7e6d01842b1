"""The daily job: compute yesterday's headline and digest and publish them as date-partitioned tables.

A run for run date ``T`` reports on ``D = T - 1`` (the business data lags
about a day).  Both outputs are written with dynamic partition overwrite into
tables partitioned by ``report_date``:

* a rerun for the same ``T``, or a run resumed after a stop, replaces exactly
  the ``D`` partition and leaves every other date alone;
* Spark stages the files of a write and moves the partition into place only
  when the job commits, so a stopped run never leaves half a partition;
* a run made before the day's data was complete is simply replaced by the
  later rerun.

The headline is aggregated per market and the digest per day, area, market,
scenario and issue type, so both outputs are small; the cost of the job is the
scan and scoring of the 29 days the digest covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.plans.context import FareData, as_date, report_calendar, open_data
from farewise.plans.daily import digest
from farewise.plans.spillover import HEADLINE_COLUMNS, day_with_recovery, headline
from farewise.plans.storage import output_path, write_date_partitions


def report_day(data: FareData, run_date=None) -> dt.date:
    """``D = T - 1``; without a run date, ``T`` is the day after the last business date in the data."""
    run_date = as_date(run_date)
    if run_date is None:
        return data.report_date()
    return report_calendar(run_date, data.cfg).report_date


def publish_daily_report(
    spark: SparkSession,
    location: str,
    run_date=None,
    headline_path: str | None = None,
    digest_path: str | None = None,
) -> DataFrame:
    """Publish the headline and digest of ``D = run_date - 1``; return the published headline rows of ``D``.

    Outputs default to tables under the session's shared folder
    (``spark.checkpoint.dir``).  The returned rows are read back from the
    published table, so they are exactly what downstream readers see.
    """
    data = open_data(spark, location)
    day = report_day(data, run_date)
    headline_path = headline_path or output_path(spark, data.location, "daily_headline")
    digest_path = digest_path or output_path(spark, data.location, "daily_digest")

    head = headline(day_with_recovery(data, day), data)
    write_date_partitions(head, headline_path, dates=[day])

    dig = digest(data, day).withColumn("report_date", F.lit(day))
    write_date_partitions(dig, digest_path, dates=[day])

    # An explicit schema reads a day without rides back as no rows rather than failing.
    published = spark.read.schema(head.schema).parquet(headline_path)
    return published.filter(F.col("report_date") == F.lit(day)).select(*HEADLINE_COLUMNS)
