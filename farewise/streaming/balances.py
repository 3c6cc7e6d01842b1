"""Each ride's previous ride and unpaid balance, kept current as rides stream in.

The batch form (``operators.spillover.previous_ride``) splits a passenger's
history into minute buckets of ``created`` so that a heavy account is not one
task.  The stream keeps the same split, with built-in operators only:

1. Streaming aggregation keyed by ``(passengerid, minute bucket)`` keeps the
   set of rides of that bucket as state (``collect_set``, so a ride that
   arrives twice counts once).  Each micro-batch emits the full ride set of
   every bucket it touched, whatever order the rides arrived in.  A bucket holds
   one passenger's rides of one minute, so the state of a key stays small
   however many rides the account has.
2. For each micro-batch, the touched buckets are exploded and an ordinary
   window over ``(passengerid, bucket)`` gives every ride its predecessor
   inside the bucket and marks the bucket's last ride.  These rows go to an
   idempotent changelog; the latest row per ride is current.
3. Reading the table links buckets: the first ride of a bucket takes the last
   ride of the passenger's previous non-empty bucket.  That window runs over
   one row per passenger-minute, never over all of an account's rides.

A NULL passenger has no previous ride.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farewise.functions.money import zero
from farewise.operators.rides import in_window, market_areas
from farewise.operators.spillover import minute_bucket
from farewise.plans.context import FareData
from farewise.sources.tables import read_table_stream
from farewise.streaming.changelog import changelog_sink, compacting_sink, current_rows


def bucket_rides(rides: DataFrame) -> DataFrame:
    """Streaming ride sets per passenger and minute (``rides`` needs ``rideid, passengerid, created, outstandingbalance``).

    Rides without a passenger have no previous ride; each has a set of its own,
    so they never gather in one row of state.
    """
    ride = F.struct("created", "rideid", "outstandingbalance").alias("ride")
    bucket = F.when(F.col("passengerid").isNull(), F.xxhash64("rideid")).otherwise(minute_bucket(F.col("created")))
    keyed = rides.select("passengerid", bucket.alias("bucket"), ride)
    return keyed.groupBy("passengerid", "bucket").agg(F.collect_set("ride").alias("rides"))


def link_buckets(buckets: DataFrame) -> DataFrame:
    """Every ride of the given buckets with its predecessor inside the bucket and a last-ride flag.

    ``buckets`` is a batch of ``(passengerid, bucket, rides)``.
    """
    r = buckets.select("passengerid", "bucket", F.explode("rides").alias("r")).select(
        "passengerid", "bucket", "r.created", "r.rideid", "r.outstandingbalance"
    )
    w = Window.partitionBy("passengerid", "bucket").orderBy(F.col("created").asc_nulls_first(), F.col("rideid").asc())
    known = F.col("passengerid").isNotNull()
    prev_id = F.lag("rideid").over(w)
    return r.select(
        "rideid",
        "passengerid",
        "bucket",
        "outstandingbalance",
        (known & prev_id.isNotNull()).alias("has_prev_in_bucket"),
        F.when(known, prev_id).alias("prev_rideid_in_bucket"),
        F.when(known, F.lag("outstandingbalance").over(w)).alias("prev_balance_in_bucket"),
        (known & F.lead("rideid").over(w).isNull()).alias("last_in_bucket"),
    )


def _link_and_log(output_path: str):
    log = changelog_sink(output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        log(link_buckets(batch), batch_id)

    return write


def passenger_balance_stream(
    data: FareData,
    rides_path: str,
    output_path: str,
    checkpoint_path: str,
    start: dt.date | None,
    end: dt.date | None,
    max_files_per_trigger: int | None = None,
    snapshot_path: str | None = None,
    compact_every: int = 10,
) -> DataStreamWriter:
    """The configured stream from a folder of ``ride_details`` files to the balance changelog.

    Rides are kept when their area is in a market in scope and their business
    date lies in ``[start, end]``; boarding does not matter.  With a
    ``snapshot_path`` the changelog is compacted after every ``compact_every``-th batch.
    """
    sink = _link_and_log(output_path)
    if snapshot_path is not None:
        sink = compacting_sink(output_path, ["rideid"], snapshot_path, compact_every, sink)
    stream = read_table_stream(data.spark, rides_path, "ride_details", max_files_per_trigger)
    scoped = in_window(stream, start, end).join(market_areas(data.tables.areas, data.cfg), "area_code")
    return (
        bucket_rides(scoped)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(sink)
    )


def passenger_balance_table(spark: SparkSession, output_path: str, snapshot_path: str | None = None) -> DataFrame:
    """``rideid, passengerid, prev_rideid, prev_outs`` of every ride seen so far (from the newest snapshot, if given)."""
    links = current_rows(spark, output_path, ["rideid"], snapshot_path)
    lasts = links.filter(F.col("last_in_bucket")).select(
        "passengerid", "bucket", F.col("rideid").alias("_last_id"), F.col("outstandingbalance").alias("_last_bal")
    )
    w = Window.partitionBy("passengerid").orderBy("bucket")
    carried = lasts.select(
        "passengerid", "bucket",
        F.lag("_last_id").over(w).alias("_carried_id"),
        F.lag("_last_bal").over(w).alias("_carried_bal"),
    )
    joined = links.join(carried, ["passengerid", "bucket"], "left")
    inside = F.col("has_prev_in_bucket")
    return joined.select(
        "rideid",
        "passengerid",
        F.when(inside, F.col("prev_rideid_in_bucket")).otherwise(F.col("_carried_id")).alias("prev_rideid"),
        zero(F.when(inside, F.col("prev_balance_in_bucket")).otherwise(F.col("_carried_bal"))).alias("prev_outs"),
    )
