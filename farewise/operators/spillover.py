"""Previous ride per passenger, and the spillover-recovery test.

A small unpaid balance left on one ride is collected on the passenger's next
ride as a cancellation fine; counting that ride as a fare shock would count
the same money twice.  Finding "the passenger's previous ride" is a lag over
each passenger's rides ordered by ``created`` then ``rideid``.

A single account can hold a large share of all rides, so a plain
``lag().over(partitionBy("passengerid"))`` would put all of that account's
history into one task.  The lag is therefore split in two levels:

1. rides are grouped by passenger *and minute* of ``created``; within a
   bucket the previous ride is an ordinary lag, so a task holds at most one
   account's rides of one minute;
2. for the first ride of a bucket, the previous ride is the last ride of the
   passenger's previous non-empty bucket.  The per-bucket "last ride" table
   has at most one row per passenger-minute of the lookback (about 85,000 for
   59 days), so its per-passenger window is bounded by time, not by the
   number of rides the account has.

The bucket is computed from the wall-clock fields of ``created`` (no time
zone is applied), so it never decreases as ``created`` grows, and the two
levels give exactly the global order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.money import dec, zero
from farewise.operators.rides import in_window, market_areas
from farewise.sources.tables import RideTables

# Bucket of rides without a creation time; they sort before every real minute.
_NO_TIME_BUCKET = -(2**62)


def lookback_rides(
    tables: RideTables, start: dt.date | None, end: dt.date | None, cfg: FareConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every ride of the markets in scope over ``[start, end]``, boarded or not, with or without a receipt."""
    d = in_window(tables.details, start, end)
    return d.join(market_areas(tables.areas, cfg), "area_code").select(
        "rideid", "passengerid", "created", "createddate", "outstandingbalance", "country"
    )


def minute_bucket(created: Column) -> Column:
    """Minutes since 1970-01-01 of the wall-clock time ``created``; rides without a time share the lowest bucket."""
    minutes = F.unix_date(F.to_date(created)).cast("bigint") * 1440 + F.hour(created) * 60 + F.minute(created)
    return F.coalesce(minutes, F.lit(_NO_TIME_BUCKET))


def previous_ride(rides: DataFrame) -> DataFrame:
    """For each ride, the same passenger's ride immediately before it (by ``created``, then ``rideid``).

    ``rides`` needs ``rideid``, ``passengerid``, ``created``, ``createddate`` and
    ``outstandingbalance``.  Returns ``rideid``, ``passengerid``,
    ``createddate`` (the ride's own), ``prev_rideid``,
    ``prev_outstandingbalance``, ``prev_created`` and ``prev_createddate`` (all
    NULL without a previous ride).  A NULL creation time sorts first; a NULL
    passenger has no previous ride.

    The in-bucket lag and the bucket's last ride come from one window over one
    shuffle of the rides; only the per-passenger-minute rows are shuffled again.
    """
    info = F.struct(
        F.col("rideid").alias("prev_rideid"),
        F.col("outstandingbalance").alias("prev_outstandingbalance"),
        F.col("created").alias("prev_created"),
        F.col("createddate").alias("prev_createddate"),
    )
    known = rides.filter(F.col("passengerid").isNotNull()).withColumn("_bucket", minute_bucket(F.col("created")))
    w_in = Window.partitionBy("passengerid", "_bucket").orderBy(
        F.col("created").asc_nulls_first(), F.col("rideid").asc()
    )
    known = known.withColumns(
        {"_info": info, "_prev_in": F.lag(info).over(w_in), "_last_in": F.lead(F.lit(1)).over(w_in).isNull()}
    )

    bucket_last = known.filter(F.col("_last_in")).select("passengerid", "_bucket", F.col("_info").alias("_last"))
    w_b = Window.partitionBy("passengerid").orderBy(F.col("_bucket").asc())
    carried = bucket_last.select(
        "passengerid", "_bucket", F.lag("_last").over(w_b).alias("_prev_bucket")
    )

    out = known.join(carried, ["passengerid", "_bucket"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    )
    fields = ["prev_rideid", "prev_outstandingbalance", "prev_created", "prev_createddate"]
    linked = out.select("rideid", "passengerid", "createddate", *[F.col(f"_prev.{f}").alias(f) for f in fields])
    anonymous = rides.filter(F.col("passengerid").isNull()).select(
        "rideid",
        "passengerid",
        "createddate",
        F.lit(None).cast("string").alias("prev_rideid"),
        F.lit(None).cast("decimal(12,2)").alias("prev_outstandingbalance"),
        F.lit(None).cast("timestamp_ntz").alias("prev_created"),
        F.lit(None).cast("date").alias("prev_createddate"),
    )
    return linked.unionByName(anonymous)


def next_ride(rides: DataFrame, counts: Column | None = None) -> DataFrame:
    """``rideid, next``: the same passenger's next ride, in order of ``created``, then ``rideid``.

    ``rides`` needs ``rideid, passengerid, created`` without NULLs; ``next`` is a struct of all
    its columns, NULL without a later ride.  Only rides for which ``counts`` holds can be the
    next one.  As for previous rides, the search runs within a passenger's minute and then from
    minute to minute, so an account with very many rides is spread over many tasks.
    """
    own = F.struct("created", "rideid", *[c for c in rides.columns if c not in ("created", "rideid")])
    known = rides.withColumns({"_minute": minute_bucket(F.col("created")), "_own": own if counts is None else F.when(counts, own)})
    later = Window.partitionBy("passengerid", "_minute").orderBy(F.desc("created"), F.desc("rideid"))
    known = known.withColumn("_inside", F.last("_own", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)))
    minutes = known.groupBy("passengerid", "_minute").agg(F.min("_own").alias("_first"))
    after = Window.partitionBy("passengerid").orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("passengerid", "_minute", F.last("_first", ignorenulls=True).over(after).alias("_after"))
    return known.join(minutes, ["passengerid", "_minute"]).select("rideid", F.coalesce("_inside", "_after").alias("next"))


def previous_balance(rides: DataFrame) -> DataFrame:
    """``rideid, passengerid, prev_rideid, prev_outs``: the previous ride's unpaid balance, 0 when none."""
    return previous_ride(rides).select(
        "rideid", "passengerid", "prev_rideid", zero("prev_outstandingbalance").alias("prev_outs")
    )


def is_recovery(prev_outs: Column, fine: Column, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """The ride collects the previous ride's balance: ``prev_outs > 0`` and the fine (ex-VAT) within the tolerance of it."""
    f = F.coalesce(fine, dec("0.00"))
    p = F.coalesce(prev_outs, dec("0.00"))
    return F.coalesce((p > 0) & (F.abs(p - f) <= F.lit(cfg.spillover_tolerance)), F.lit(False))


def with_recovery(
    scored: DataFrame, history: DataFrame, cfg: FareConfig = DEFAULT_CONFIG, window_days: int | None = None
) -> DataFrame:
    """Attach ``prev_outs``, ``prev_created`` and ``spillover_recovery`` to scored rides.

    ``history`` is :func:`previous_ride` over the lookback.  With
    ``window_days`` the previous ride only counts when its business date lies
    within that many days before the ride's own date (a per-date lookback,
    used when many report dates are computed in one pass).
    """
    prev = history.select("rideid", "prev_rideid", "prev_outstandingbalance", "prev_created", "prev_createddate")
    df = scored.join(prev, "rideid", "left")
    if window_days is not None:
        ok = F.col("prev_createddate").between(F.date_sub("createddate", window_days), F.col("createddate"))
        keep = F.coalesce(ok, F.lit(False))
        df = df.withColumns(
            {
                "prev_rideid": F.when(keep, F.col("prev_rideid")),
                "prev_outstandingbalance": F.when(keep, F.col("prev_outstandingbalance")),
                "prev_created": F.when(keep, F.col("prev_created")),
            }
        )
    df = df.withColumn("prev_outs", zero("prev_outstandingbalance"))
    return df.withColumn("spillover_recovery", is_recovery(F.col("prev_outs"), F.col("cancellationfine"), cfg))
