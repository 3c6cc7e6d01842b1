"""Which boarded rides the fare reports cover, and why they leave out the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.functions.money import rate
from farewise.operators import rides
from farewise.plans.context import open_data, sql_rate, sql_scored_ctes

#: Why a ride is left out, in the order in which the reports drop it; the rest is scored.
REASONS = ("unknown_area", "other_market", "no_upfront", "no_destination", "no_receipt", "no_quote")


def excluded_rides(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Every boarded ride by day, country and the first reason to leave it out, ``scored`` if there is none.

    Each ride is looked up in the tables that the reports join it to, so no ride is lost on the
    way and the reasons add up to all boarded rides.  ``country`` is NULL where the area is unknown.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    t = data.tables
    boarded = rides.in_window(t.details, start, end).filter(F.col("boarded").isNotNull()).select("rideid", "createddate", "area_code", "request_service")
    areas = t.areas.select("area_code", F.col("country_code").alias("country"), F.lit(True).alias("known_area"))
    upfront = t.upfront.select("rideid", F.col("originalestimatefare").isNotNull().alias("has_destination"))
    receipts = t.receipts.select("rideid", F.lit(True).alias("has_receipt"))
    quotes = rides.matching_quotes(boarded, t.quotes).select("rideid", F.lit(True).alias("has_quote")).distinct()
    found = boarded.join(areas, "area_code", "left").join(upfront, "rideid", "left").join(receipts, "rideid", "left").join(quotes, "rideid", "left")
    tests = (
        F.col("known_area").isNull(), ~F.coalesce(F.col("country").isin(*data.cfg.markets), F.lit(False)), F.col("has_destination").isNull(),
        ~F.col("has_destination"), F.col("has_receipt").isNull(), F.col("has_quote").isNull(),
    )
    reason = F.coalesce(*[F.when(test, name) for test, name in zip(tests, REASONS)], F.lit("scored"))
    counts = found.groupBy("createddate", "country", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rides"))
    day = F.sum("rides").over(Window.partitionBy("createddate", "country"))
    return counts.select("createddate", "country", "reason", "rides", rate(F.col("rides"), day, 2).alias("pct_of_day"))


# Reference SQL (DuckDB) ------------------------------------------------------------------

EXCLUDED_RIDES_SQL = f"""WITH {sql_scored_ctes()},
judged AS (
  SELECT d.createddate, a.country_code AS country,
    CASE WHEN a.area_code IS NULL THEN 'unknown_area'
         WHEN a.country_code IS NULL OR a.country_code NOT IN ('SA', 'JO') THEN 'other_market'
         WHEN NOT EXISTS (SELECT 1 FROM ride_upfront u WHERE u.rideid = d.rideid) THEN 'no_upfront'
         WHEN EXISTS (SELECT 1 FROM ride_upfront u WHERE u.rideid = d.rideid AND originalestimatefare IS NULL) THEN 'no_destination'
         WHEN NOT EXISTS (SELECT 1 FROM ride_receipts r WHERE r.rideid = d.rideid) THEN 'no_receipt'
         WHEN s.rideid IS NULL THEN 'no_quote' ELSE 'scored' END AS reason
  FROM ride_details d CROSS JOIN params p LEFT JOIN service_areas a ON a.area_code = d.area_code LEFT JOIN scored s ON s.rideid = d.rideid
  WHERE d.boarded IS NOT NULL AND d.createddate BETWEEN p.start_d AND p.end_d
),
counts AS (SELECT createddate, country, reason, count(*)::BIGINT AS rides FROM judged GROUP BY ALL)
SELECT *, {sql_rate("rides", "sum(rides) OVER (PARTITION BY createddate, country)", 2)} AS pct_of_day FROM counts"""
