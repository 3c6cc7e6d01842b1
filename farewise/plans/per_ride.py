"""Per-ride outputs: scored rides, the chosen quote, gap parts, flags, offers, balances and causes.

Every function takes ``(spark, location, ...)``; a missing date bound means
the first or last business date in the data, so a call without parameters
covers the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import causes, flags, offers, rides, spillover
from farewise.plans.context import (
    SQL_FIRST_OFFER_CTE,
    SQL_MARKET_AREAS,
    SQL_PARAMS,
    FareData,
    sql_previous_ride_cte,
    sql_scored_ctes,
    open_data,
)
from farewise.sources.tables import table_inventory

SCORED_COLUMNS = [
    "rideid", "createddate", "country", "area_code", "upfrontscenario", "pricecheck_shown",
    "normalized_receipt", "fare_diff", "non_issue", "residual", "issue_type",
]


def load_ride_tables(spark: SparkSession, location: str) -> DataFrame:
    """Scan the seven ride tables with declared schemas; one row per table with row and key counts."""
    return table_inventory(spark, location)


def scored_rides(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """One scored row per in-scope ride: quoted and charged fare, gap, non-issue part, residual, issue type.

    The scored rides are written as a table, so that further reports on the same
    ``FareData`` read them there instead of joining the ride tables again.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return data.share_scored(start, end).select(*SCORED_COLUMNS)


def latest_quote(spark: SparkSession, location: str) -> DataFrame:
    """For every ride (no date, area or boarding filter), the quote it was charged against."""
    data = open_data(spark, location)
    chosen = rides.latest_quote(data.tables.details, data.tables.quotes)
    return chosen.select(
        "rideid",
        F.col("pc_uniqueid").alias("uniqueid"),
        F.col("pc_actualdatetime").alias("actualdatetime"),
        F.col("pc_value").alias("value"),
        F.col("pc_vat").alias("vat"),
        F.col("pc_surcharge").alias("surcharge"),
    )


def gap_decomposition(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Each ride's gap split into ride value, hailing fee, surcharge and non-issue parts, with the identity check."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    from farewise.operators.scoring import with_components

    return with_components(data.scored(start, end)).select(
        "rideid", "fare_diff", "d_ridevalue", "d_hailing", "d_surcharge", "non_issue", "identity_gap", "identity_ok"
    )


def multiplier_mismatch(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Surge and PD multiplier mismatch of each ride under the rounded, tolerance and zero-filled rules."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = flags.with_multiplier_flags(data.scored(start, end), data.cfg)
    return df.select(
        "rideid", "surge_rounded", "surge_tolerance", "surge_zero_filled", "pd_rounded", "pd_tolerance", "pd_zero_filled"
    )


def surcharge_mismatch(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Charged against quoted surcharge on withinA rides at destination, from the ride and the receipt side."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return flags.with_surcharge_flags(data.scored(start, end)).select("rideid", "details_side", "receipt_side")


def first_offer_location(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Each ride's first valid driver offer, skipping impossible or missing coordinates."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return data.first_offers(start, end)


def pickup_mismatch(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Distance from the quoted pickup pin to the first offer, flagged above 100 metres."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return data.with_pickup(data.scored(start, end), start, end).select("rideid", "distance_m", "pickup_mismatch")


def previous_balance(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Each market ride's previous ride by the same passenger and the balance it left unpaid."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return spillover.previous_balance(spillover.lookback_rides(data.tables, start, end, data.cfg))


def trip_flags(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Scaled distance, dropoff elsewhere, additional time and silent re-estimate per ride."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return flags.with_trip_flags(data.scored(start, end)).select(
        "rideid", "scaled", "not_at_dest", "additional_time", "reestimated"
    )


def time_checks(spark: SparkSession, location: str) -> DataFrame:
    """Expected additional-time value, minutes over estimate and actual seconds for every upfront row."""
    data = open_data(spark, location)
    return flags.time_checks(data.tables.upfront)


def ride_cause(spark: SparkSession, location: str, start=None, end=None, mode: str = "strict") -> DataFrame:
    """One of eight exclusive causes for each fare-shock ride, first matching rule wins."""
    return caused_shocks(open_data(spark, location), start, end, mode).select("rideid", "fare_diff", "cause_bucket")


def caused_shocks(data: FareData, start, end, mode: str = "strict", ladder=causes.DEFAULT_LADDER) -> DataFrame:
    """Shocks of the given gap mode with their cause (wide frame for further aggregation)."""
    from farewise.operators.scoring import shock

    start, end = data.window(start, end)
    df = data.caused(start, end).filter(shock("fare_diff", mode, data.cfg))
    return causes.with_cause(df, ladder, cfg=data.cfg)


__all__ = [
    "load_ride_tables", "scored_rides", "latest_quote", "gap_decomposition", "multiplier_mismatch",
    "surcharge_mismatch", "first_offer_location", "pickup_mismatch", "previous_balance", "trip_flags",
    "time_checks", "ride_cause", "caused_shocks", "offers",
]


# Reference SQL (DuckDB), one statement per query ------------------------------------------


LOAD_RIDE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT {k})::BIGINT AS distinct_keys, "
    f"count(*) FILTER (WHERE {k} IS NULL)::BIGINT AS null_keys FROM {t}"
    for t, k in [
        ("ride_details", "rideid"), ("ride_upfront", "rideid"), ("ride_receipts", "rideid"),
        ("price_checks", "uniqueid"), ("service_areas", "area_code"), ("ride_events", "id"),
        ("ride_payments", "paymentid"),
    ]
)

SCORED_RIDES_SQL = f"""WITH {sql_scored_ctes()}
SELECT rideid, createddate, country, area_code, upfrontscenario, pricecheck_shown, normalized_receipt,
       fare_diff, non_issue, residual, issue_type
FROM scored"""

LATEST_QUOTE_SQL = """SELECT rideid, uniqueid, actualdatetime, value, vat, surcharge FROM (
  SELECT q.*, row_number() OVER (PARTITION BY q.rideid ORDER BY q.actualdatetime DESC NULLS LAST, q.uniqueid) AS rn
  FROM price_checks q JOIN ride_details d ON q.rideid = d.rideid AND lower(q.servicefilter) = lower(d.request_service)
) WHERE rn = 1"""

GAP_DECOMPOSITION_SQL = f"""WITH {sql_scored_ctes()}
SELECT rideid, fare_diff, d_ridevalue, d_hailing, d_surcharge, non_issue,
       CAST(fare_diff - d_ridevalue - d_hailing - d_surcharge - non_issue AS DECIMAL(12,2)) AS identity_gap,
       fare_diff - d_ridevalue - d_hailing - d_surcharge - non_issue = 0 AS identity_ok
FROM scored"""

MULTIPLIER_MISMATCH_SQL = f"""WITH {sql_scored_ctes()}
SELECT rideid, surge_rounded, surge_tolerance, surge_zero_filled, pd_rounded, pd_tolerance, pd_zero_filled
FROM scored"""

SURCHARGE_MISMATCH_SQL = f"""WITH {sql_scored_ctes()}
SELECT rideid,
  within_a_dest AND round(coalesce(ride_surcharge, 0) + coalesce(ride_intercitysurcharge, 0), 2)
                    <> round(coalesce(pc_surcharge, 0), 2) AS details_side,
  within_a_dest AND round(coalesce(receipt_surcharge, 0) + coalesce(receipt_intercitysurcharge, 0), 2)
                    <> round(coalesce(pc_surcharge, 0), 2) AS receipt_side
FROM scored"""

FIRST_OFFER_LOCATION_SQL = f"""WITH {SQL_PARAMS}, {SQL_FIRST_OFFER_CTE}
SELECT id, triggered_at, location_lat, location_lng FROM first_offer"""

SQL_PICKUP_CTE = """pickup AS (
  SELECT s.rideid,
    CASE WHEN s.pc_lat IS NOT NULL AND s.pc_lng IS NOT NULL AND s.pc_lat BETWEEN -90 AND 90
              AND s.pc_lng BETWEEN -180 AND 180 AND NOT (s.pc_lat = 0 AND s.pc_lng = 0) AND o.id IS NOT NULL
         THEN 2 * 6371008.8 * asin(sqrt(least(1.0,
              pow(sin(radians(o.location_lat - s.pc_lat) / 2), 2)
              + cos(radians(s.pc_lat)) * cos(radians(o.location_lat)) * pow(sin(radians(o.location_lng - s.pc_lng) / 2), 2))))
    END AS distance_m
  FROM scored s LEFT JOIN first_offer o ON o.id = s.rideid
)"""

PICKUP_MISMATCH_SQL = f"""WITH {sql_scored_ctes()}, {SQL_FIRST_OFFER_CTE}, {SQL_PICKUP_CTE}
SELECT rideid, distance_m, coalesce(distance_m > 100, false) AS pickup_mismatch FROM pickup"""

PREVIOUS_BALANCE_SQL = f"""WITH {SQL_PARAMS}, {SQL_MARKET_AREAS}, {sql_previous_ride_cte("p.start_d", "p.end_d")}
SELECT rideid, passengerid, prev_rideid, CAST(coalesce(prev_balance_raw, 0) AS DECIMAL(12,2)) AS prev_outs
FROM prev_ride"""

TRIP_FLAGS_SQL = f"""WITH {sql_scored_ctes()}
SELECT rideid, scaled, NOT at_dest AS not_at_dest, additional_time, reestimated FROM scored"""

TIME_CHECKS_SQL = """SELECT rideid,
  CAST(round(coalesce(additionaltimecomp, 0) * coalesce(factorforadditionaltime, 0), 2) AS DECIMAL(12,2)) AS expected_additional_value,
  CAST(round(coalesce(actualtime, 0) - coalesce(appliedestimatetime, 0), 2) AS DECIMAL(12,2)) AS minutes_over_estimate,
  CAST(round(coalesce(actualtime, 0) * 60, 0) AS BIGINT) AS actual_seconds,
  CAST(round(coalesce(additionaltimevalue, 0)
     - round(coalesce(additionaltimecomp, 0) * coalesce(factorforadditionaltime, 0), 2), 2) AS DECIMAL(12,2)) AS additional_value_diff
FROM ride_upfront"""


def sql_cause(tests: dict[int, str], ladder, labels: dict[int, str]) -> str:
    arms = "\n".join(f"    WHEN {tests[r]} THEN '{labels[r]}'" for r in ladder if r in tests)
    return f"CASE\n{arms}\n    ELSE '{labels[8]}' END"


SQL_CAUSE_TESTS = {
    1: "surge_rounded OR pd_rounded",
    2: "coalesce(within_a_dest AND round(coalesce(ride_surcharge, 0) + coalesce(ride_intercitysurcharge, 0), 2) <> round(coalesce(pc_surcharge, 0), 2), false)",
    3: "coalesce(distance_m > 100, false)",
    4: "coalesce(cancellationfine, 0) + coalesce(vatoncancellationfine, 0) > 0.01",
    5: "coalesce(waitingcharges, 0) + coalesce(vatonwaitingcharges, 0) > 0.01",
    6: "fare_diff > 0 AND fare_diff <= 0.01",
    7: "coalesce(additionaltimevalue, 0) > 0.01 AND at_dest",
}


def sql_caused_ctes(mode: str = "strict") -> str:
    """CTEs ending in ``caused``: shocks of the gap mode with their cause, over the scored rides."""
    from farewise.config import CAUSE_LABELS
    from farewise.operators.causes import CONTRACT_FIRST_LADDER, DEFAULT_LADDER

    gate = "fare_diff > 0.01" if mode == "strict" else "fare_diff > 0"
    return f"""{sql_scored_ctes()}, {SQL_FIRST_OFFER_CTE}, {SQL_PICKUP_CTE},
caused AS (
  SELECT s.*, p.distance_m,
    {sql_cause(SQL_CAUSE_TESTS, DEFAULT_LADDER, CAUSE_LABELS)} AS cause_bucket,
    {sql_cause(SQL_CAUSE_TESTS, CONTRACT_FIRST_LADDER, CAUSE_LABELS)} AS cause_alt
  FROM scored s JOIN pickup p ON p.rideid = s.rideid
  WHERE {gate}
)"""


RIDE_CAUSE_SQL = f"""WITH {sql_caused_ctes()}
SELECT rideid, fare_diff, cause_bucket FROM caused"""
