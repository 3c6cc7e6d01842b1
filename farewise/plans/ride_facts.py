"""One stored row per ride with its score, flags and cause, which the daily reports add up.

Scoring a ride joins five tables and the event log.  The daily job does that once, writes the
outcome, and every KPI report of the same ``FareData`` reads it from there.  Two more columns
than the reports show keep the flags exact for any part of the stored range: the date of
the previous ride behind a recovery, and the days of the ride's offers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import causes, offers
from farewise.operators.scoring import shock
from farewise.plans import daily
from farewise.plans.context import FareData, open_data
from farewise.plans.daily import FLAGS
from farewise.plans.storage import output_path, write_date_partitions

FACT_COLUMNS = [
    "rideid", "createddate", "country", "area_code", "city_bucket", "upfrontscenario", "fare_diff", "non_issue",
    "residual", "issue_type", *FLAGS, "cause_bucket",
]
#: Days before a report date that its history covers.
HISTORY_DAYS = 28


def facts(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """The facts of every scored ride of ``[start, end]``, worked out from the ride tables."""
    lo = start - dt.timedelta(days=data.cfg.alert_lookback_days)
    df = data.with_recovery(data.scored(start, end), lo, end, rides_from=start)
    df = offers.with_offer_days(df, offers.offer_events(data.tables.events, start, end, data.cfg), data.cfg)
    df = df.withColumn("pickup_mismatch", offers.pickup_mismatch_within(F.lit(start), F.lit(end), data.cfg))
    df = causes.with_cause(daily.with_daily_flags(df, data.cfg), cfg=data.cfg)
    df = df.withColumn("cause_bucket", F.when(F.col("fare_diff") > 0, F.col("cause_bucket")))
    return df.select(*FACT_COLUMNS, F.col("prev_createddate").alias("previous_date"), "offer_days")


def ride_facts(spark: SparkSession, location: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Store the facts of every ride of a date range, partitioned by date, and return them.

    Each date of the range is replaced, also one that has no rides any more; other dates stay
    as they were.  Further daily reports on the same ``FareData`` read the stored rows; a later
    session opens them with ``FareData.use_facts``.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    path = output or output_path(spark, data.location, "ride_facts")
    rows = facts(data, start, end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    write_date_partitions(rows, path, "createddate", large=True, dates=days)
    data.use_facts(path, rows.schema, start, end)
    return data.stored_facts(start, end).select(*FACT_COLUMNS)


def series_by_report_date(data: FareData, first: dt.date, last: dt.date) -> DataFrame:
    """The daily series that each report date of ``[first, last]`` looks back on, market and city rows.

    A ride on day ``d`` is in the history of the 29 report dates from ``d`` on.  For most of
    them it has the same flags.  A recovery ends once the previous ride lies too far before a
    report's history, and the pickup check depends on the offers that a report sees.  Rides
    that change alike are counted together first, so only these counts are repeated for each
    report date, not the rides.
    """
    start = first - dt.timedelta(days=HISTORY_DAYS)
    rides = data.stored_facts(start, last)
    if rides is None:
        rides = facts(data, start, last)
    above = shock("fare_diff", cfg=data.cfg)
    seen_until = F.least(F.date_add("previous_date", HISTORY_DAYS + data.cfg.alert_lookback_days), F.date_add("createddate", HISTORY_DAYS))
    alike = ["createddate", "country", "city_bucket", "known_until", "offer_days"]
    fixed = ("rounding", "surcharge_mismatch", "surge_mismatch", "pd_mismatch")
    counts = rides.withColumn("known_until", F.when(F.col("spillover_recovery"), seen_until)).groupBy(*alike).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(above).alias("shocks"),
        F.count_if(above & (F.col("residual") > F.lit(data.cfg.shock_threshold))).alias("increases"),
        *[F.count_if(f).alias(f"{f}_rides") for f in fixed],
    )
    report_dates = F.sequence(F.greatest("createddate", F.lit(first)), F.least(F.date_add("createddate", HISTORY_DAYS), F.lit(last)))
    each = counts.withColumn("report_date", F.explode(report_dates))
    recovery = F.coalesce(F.col("report_date") <= F.col("known_until"), F.lit(False))
    far = offers.pickup_mismatch_within(F.date_sub("report_date", HISTORY_DAYS), F.col("report_date"), data.cfg)

    def total(column: str, where=None):
        return F.coalesce(F.sum(column if where is None else F.when(where, F.col(column))), F.lit(0))

    day = ["report_date", "createddate", "country"]
    series = each.groupingSets([day, [*day, "city_bucket"]], *day, "city_bucket").agg(
        total("rides").alias("ride_count"),
        total("rides", recovery).alias("spillover_recovery_rides"),
        total("shocks", ~recovery).alias("cumulative_shock_rides"),
        total("increases", ~recovery).alias("increase_pricing_rides"),
        total("rides", far).alias("pickup_mismatch_rides"),
        *[total(f"{f}_rides").alias(f"{f}_rides") for f in fixed],
        F.when(F.grouping("city_bucket") == 1, "country").otherwise("city").alias("grain"),
    )
    return daily.with_rates(series)


# Reference SQL (DuckDB) ------------------------------------------------------------------

RIDE_FACTS_SQL = f"""WITH {daily.sql_flagged_ctes("p.start_d", "p.end_d", "p.start_d", "p.end_d")}
SELECT rideid, createddate, country, area_code, city_bucket, upfrontscenario, fare_diff, non_issue, residual, issue_type,
  {", ".join(FLAGS)},
  CASE WHEN fare_diff <= 0 THEN NULL
       WHEN surge_mismatch OR pd_mismatch THEN '1_surge_or_pd_mismatch'
       WHEN surcharge_mismatch THEN '2_surcharge_mismatch_withina_dest'
       WHEN pickup_mismatch THEN '3_incorrect_pickup_google_estimate'
       WHEN coalesce(cancellationfine, 0) + coalesce(vatoncancellationfine, 0) > 0.01 THEN '4_prev_cancellation_fine'
       WHEN coalesce(waitingcharges, 0) + coalesce(vatonwaitingcharges, 0) > 0.01 THEN '5_waiting_time_charges'
       WHEN fare_diff <= 0.01 THEN '6_rounding_0_01'
       WHEN additional_time AND at_dest THEN '7_additional_time_value'
       ELSE '8_unclassified' END AS cause_bucket
FROM flagged2"""
