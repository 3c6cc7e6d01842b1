"""Ride-level extracts: the analyst's 29-day detail and side-by-side audits of chosen rides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.money import zero
from farewise.operators import flags, rides, scoring
from farewise.plans.context import FareData, sql_scored_ctes, open_data


def ride_level_detail(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Every ride of ``D-28..D`` with each matching quote, its gap, residual and issue type.

    A NULL quote value or receipt total stays NULL here, so the gap is NULL
    and the row is ``unclassified``; repeated quote rows each give a row.
    """
    data = open_data(spark, location)
    day = data.report_date(day)
    start = day - dt.timedelta(days=28)
    df = rides.rides_with_quote(data.tables, start, day, data.cfg, dedupe=False)
    df = scoring.with_score(df, data.cfg, keep_null_totals=True)
    return df.select(
        "rideid", F.col("pc_uniqueid").alias("uniqueid"), "createddate", "country",
        F.col("pc_area_code").alias("area_code"), "request_service", "pricecheck_shown", "normalized_receipt",
        "fare_diff", "residual", "issue_type",
    )


def ride_id_list(spark: SparkSession, ids: list[str]) -> DataFrame:
    """The ride ids of a complaint batch as a one-column relation (``rideid``), to pass to the ride audits.

    A repeated id is kept; the audits collapse it, so each ride is shown once.
    """
    return spark.createDataFrame([(i,) for i in ids], "rideid string")


def audited_rides(data: FareData, ids: DataFrame) -> DataFrame:
    """Listed rides with every input, their chosen quote and score, with no date, market or boarding filter.

    ``ids`` has a ``rideid`` column; repeats and unknown ids are allowed.  The
    list is reduced to distinct ids and joined as a semi join, so it is never
    broadcast blindly: Spark's size check decides.
    """
    t = data.tables
    wanted = ids.select("rideid").distinct()
    d = rides.details_renamed(t.details).join(wanted, "rideid", "left_semi")
    d = d.join(t.areas.select("area_code", F.col("country_code").alias("country")), "area_code")
    spine = d.join(t.upfront, "rideid").join(rides.receipts_renamed(t.receipts), "rideid")
    chosen = rides.latest_quote(d, t.quotes)
    return scoring.with_score(spine.join(chosen, "rideid"), data.cfg)


def audit_ride_gaps(data: FareData, ids: DataFrame) -> DataFrame:
    """For complained-about rides: the chosen quote and the gap split into its parts."""
    df = scoring.with_components(audited_rides(data, ids))
    return df.select(
        "rideid", F.col("pc_uniqueid").alias("uniqueid"), "country", "pricecheck_shown", "normalized_receipt",
        "fare_diff", "d_ridevalue", "d_hailing", "d_surcharge", "non_issue", "issue_type",
    )


def ride_audit(data: FareData, ids: DataFrame) -> DataFrame:
    """Side-by-side audit of chosen rides: quote, ride, upfront and receipt inputs, gap parts, time checks, flags."""
    df = scoring.with_components(audited_rides(data, ids))
    df = flags.with_trip_flags(flags.with_surcharge_flags(flags.with_multiplier_flags(df, data.cfg)))
    # In the audit a missing estimate counts as 0, so that a fare that was never applied stands out.
    df = df.withColumn("reestimated", zero("appliedestimatefare") != zero("originalestimatefare"))
    times = flags.time_checks(data.tables.upfront.join(ids.select("rideid").distinct(), "rideid", "left_semi"))
    df = df.join(times, "rideid", "left")
    worked_out = [
        "surcharge_gross", "pricecheck_shown", "normalized_receipt", "fare_diff", "non_issue", "residual",
        "issue_type", "d_ridevalue", "d_hailing", "d_surcharge",
        "expected_additional_value", "minutes_over_estimate", "actual_seconds", "additional_value_diff",
        "surge_zero_filled", "pd_zero_filled", "details_side", "receipt_side", "reestimated",
    ]
    inputs = [
        c for part in (
            ["country"], rides.details_renamed(data.tables.details).columns,
            [c for c in df.columns if c.startswith("pc_")], data.tables.upfront.columns,
            rides.receipts_renamed(data.tables.receipts).columns,
        ) for c in part if c not in worked_out
    ]
    return df.select("rideid", *[c for c in dict.fromkeys(inputs) if c != "rideid"], *worked_out)


# Reference SQL (DuckDB) ------------------------------------------------------------------

RIDE_LEVEL_DETAIL_SQL = f"""WITH {sql_scored_ctes("d.createddate BETWEEN p.report_d - 28 AND p.report_d", dedupe=False, keep_null_totals=True)}
SELECT rideid, pc_uniqueid AS uniqueid, createddate, country, pc_area_code AS area_code, request_service,
  pricecheck_shown, normalized_receipt, fare_diff, residual, issue_type
FROM scored"""
