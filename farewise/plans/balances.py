"""Money between rides: balances that a later ride collects, and refunds of what was charged too much."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.money import fraction, money_sum, zero
from farewise.functions.text import currency
from farewise.operators import flags
from farewise.operators.rides import market_areas
from farewise.operators.spillover import next_ride
from farewise.plans.context import SQL_MARKET_AREAS, SQL_PARAMS, open_data, sql_scored_ctes
from farewise.plans.storage import PUBLISHED, output_path, publish


def trace_unpaid_balances(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Every balance that a ride of the date range left unpaid, and the ride that collected it.

    The passenger's next ride with a receipt should collect the balance as a fine.  If its fine
    matches, the balance is ``collected``, else it was ``missed``; without such a ride it is still
    ``open``.  One fine settles one balance, the latest of those that match, so the search covers
    the rides of all dates.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    details = data.tables.details
    charged = data.tables.receipts.select("rideid", zero("cancellationfine").alias("fine"))
    market = details.join(market_areas(data.tables.areas, data.cfg), "area_code").select(
        "rideid", "passengerid", "created", "createddate", "country", "outstandingbalance"
    )
    known = market.filter("passengerid is not null and created is not null").join(charged, "rideid", "left")
    following = next_ride(known.select("rideid", "passengerid", "created", "fine"), F.col("fine").isNotNull())
    balances = market.filter("outstandingbalance > 0").join(following, "rideid", "left").withColumnRenamed("outstandingbalance", "owed")
    matches = F.coalesce(F.abs(F.col("owed") - F.col("next.fine")) <= F.lit(data.cfg.spillover_tolerance), F.lit(False))
    balances = balances.withColumns({"next_id": F.col("next.rideid"), "matches": matches})
    collected = balances.filter("matches").groupBy("next_id").agg(F.max(F.struct("created", "rideid")).alias("latest"))
    found = balances.filter(F.col("createddate").between(F.lit(start), F.lit(end))).join(collected, "next_id", "left")
    paid = F.coalesce(F.col("matches") & (F.col("latest.rideid") == F.col("rideid")), F.lit(False))
    now = details.agg(F.max("created")).first()[0]
    until = F.when(paid, F.col("next.created")).otherwise(F.lit(now).cast("timestamp_ntz"))
    return found.select(
        "rideid", "passengerid", "country", "owed",
        F.when(F.col("next_id").isNull(), "open").when(paid, "collected").otherwise("missed").alias("status"),
        F.when(paid, F.col("next_id")).alias("collected_by"),
        fraction(F.timestamp_diff("MICROSECOND", F.col("created"), until), F.lit(3600 * 10**6), 2).alias("hours_open"),
    )


def refunded(spark: SparkSession, ledger: str) -> dict[str, str]:
    """The runs that a refund ledger holds, each with the folder of its rides."""
    try:
        runs = spark.read.schema(PUBLISHED).parquet(f"{ledger.rstrip('/')}/published").collect()
    except AnalysisException:
        return {}
    return {r.folder: f"{ledger.rstrip('/')}/{r.folder}" for r in runs}


def refund_overcharges(
    spark: SparkSession, location: str, start=None, end=None, ledger: str | None = None, run: str | None = None
) -> DataFrame:
    """What each passenger is owed for rides charged above a binding quote, each ride refunded once ever.

    A quote binds if the ride kept to it and ended at its destination; only waiting time and fines
    may then be added.  The ``ledger`` folder records every refunded ride with its amount.  A run
    lists the rides that no earlier run did, and counts once its last small file is there: one
    that stopped before can simply be repeated.  To fetch the list of a finished ``run`` again,
    name it.  Owed rides without a passenger are kept apart in ``<ledger>/without_passenger`` until
    their passenger is known.  Without a ``ledger`` a new one is begun.  Run one job at a time on a ledger.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    ledger = ledger or f"{output_path(spark, data.location, 'refunds')}/{uuid.uuid4().hex}"
    run = f"run-{run or uuid.uuid4().hex}"
    done = refunded(spark, ledger)
    columns = "rideid string, passengerid string, country string, amount decimal(12,2)"
    if run not in done:
        binding = data.scored(start, end).filter(flags.within_a_at_destination() & (F.col("residual") > F.lit(data.cfg.shock_threshold)))
        owed = binding.select("rideid", "passengerid", "country", F.col("residual").alias("amount"))
        if done:
            owed = owed.join(spark.read.schema(columns).parquet(*done.values()), "rideid", "left_anti")
        owed.filter("passengerid is null").write.mode("overwrite").parquet(f"{ledger.rstrip('/')}/without_passenger")
        owed.filter("passengerid is not null").write.mode("overwrite").parquet(f"{ledger.rstrip('/')}/{run}")
        publish(spark, ledger, len(done), run)
    rides = spark.read.schema(columns).parquet(f"{ledger.rstrip('/')}/{run}")
    return rides.groupBy("passengerid", "country").agg(F.count(F.lit(1)).alias("rides"), money_sum(F.col("amount")).alias("refund_amount")).select(
        "passengerid", "country", currency("country", data.cfg).alias("currency"), "rides", "refund_amount"
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

TRACE_UNPAID_BALANCES_SQL = f"""WITH {SQL_PARAMS},
{SQL_MARKET_AREAS},
market AS (
  SELECT d.rideid, d.passengerid, d.created, d.createddate, a.country, d.outstandingbalance AS owed, r.rideid IS NOT NULL AS charged,
    coalesce(r.cancellationfine, 0) AS fine
  FROM ride_details d JOIN market_areas a ON a.area_code = d.area_code LEFT JOIN ride_receipts r ON r.rideid = d.rideid
),
nexts AS (
  SELECT b.rideid, arg_min(n.rideid, (n.created, n.rideid)) AS next_id, arg_min(n.fine, (n.created, n.rideid)) AS fine, min(n.created) AS next_created
  FROM market b JOIN market n ON n.passengerid = b.passengerid AND n.charged AND (n.created > b.created OR n.created = b.created AND n.rideid > b.rideid)
  WHERE b.owed > 0 GROUP BY b.rideid
),
matched AS (
  SELECT m.*, n.next_id, n.next_created, coalesce(abs(m.owed - n.fine) <= 0.02, false) AS fits
  FROM market m LEFT JOIN nexts n ON n.rideid = m.rideid WHERE m.owed > 0
),
judged AS (
  SELECT *, fits AND row_number() OVER (PARTITION BY next_id, fits ORDER BY created DESC, rideid DESC) = 1 AS paid FROM matched
)
SELECT rideid, passengerid, country, owed,
  CASE WHEN next_id IS NULL THEN 'open' WHEN paid THEN 'collected' ELSE 'missed' END AS status, CASE WHEN paid THEN next_id END AS collected_by,
  CAST(CAST((2 * 100 * date_diff('microsecond', created, CASE WHEN paid THEN next_created ELSE (SELECT max(created) FROM ride_details) END)::HUGEINT
       + 3600000000) // 7200000000 AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS hours_open
FROM judged CROSS JOIN params p WHERE createddate BETWEEN p.start_d AND p.end_d"""

REFUND_OVERCHARGES_SQL = f"""WITH {sql_scored_ctes()}
SELECT passengerid, country, CASE WHEN country = 'SA' THEN 'SAR' ELSE 'JOD' END AS currency, count(*)::BIGINT AS rides,
  sum(residual)::DECIMAL(12,2) AS refund_amount
FROM scored WHERE within_a_dest AND residual > 0.01 AND passengerid IS NOT NULL GROUP BY passengerid, country"""
