"""Do passengers stop riding after a fare shock?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.functions.money import rate
from farewise.operators import causes
from farewise.operators.scoring import shock
from farewise.operators.spillover import next_ride
from farewise.plans.context import open_data, sql_rate
from farewise.plans.ride_facts import RIDE_FACTS_SQL


def churn_after_shock(spark: SparkSession, location: str, start=None, end=None, days: int = 30) -> DataFrame:
    """How many rides were the passenger's last for ``days`` days, by market and shock cause, ``none`` without a shock.

    Every ride of the passenger counts as a return, in any area and boarded or not.  Rides
    whose ``days`` days are not over yet are left out, as are rides without a passenger or a time.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    details = data.tables.details
    own = F.when(F.col("createddate").between(F.lit(start), F.lit(end)), F.col("created"))
    latest, first, last = details.agg(F.max("created"), F.min(own), F.max(own)).first()
    span = dt.timedelta(days=days)
    latest, first, last = (t or dt.datetime(1970, 1, 1) for t in (latest, first, last))

    def at(time: dt.datetime):
        return F.lit(time).cast("timestamp_ntz")

    shocks = causes.with_cause(data.caused(start, end), cfg=data.cfg)
    cause = F.when(shock("fare_diff", cfg=data.cfg), F.col("cause_bucket")).otherwise("none")
    closed = shocks.filter(F.col("passengerid").isNotNull() & (F.col("created") <= at(latest - span)))
    # Only rides within reach of the range can be a return.
    near = details.filter(F.col("passengerid").isNotNull() & F.col("created").between(at(first), at(last + span)))
    returns = next_ride(near.select("rideid", "passengerid", "created")).select("rideid", "next.created")
    returns = returns.withColumnRenamed("created", "next_created")
    lost = ~F.coalesce(F.col("next_created") <= F.col("created") + F.expr(f"make_dt_interval({days})"), F.lit(False))
    out = closed.select("rideid", "country", "created", cause.alias("cause_bucket")).join(returns, "rideid").groupBy("country", "cause_bucket").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(lost).alias("lost_rides")
    )
    market = F.sum("lost_rides").over(Window.partitionBy("country"))
    return out.select(
        "country", "cause_bucket", "rides", "lost_rides",
        rate(F.col("lost_rides"), F.col("rides"), 2).alias("pct_lost"), rate(F.col("lost_rides"), market, 2).alias("pct_of_lost"),
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

CHURN_AFTER_SHOCK_SQL = f"""WITH facts AS ({RIDE_FACTS_SQL}),
judged AS (
  SELECT f.country, CASE WHEN f.fare_diff > 0.01 THEN f.cause_bucket ELSE 'none' END AS cause_bucket,
    NOT EXISTS (
      SELECT 1 FROM ride_details n WHERE n.passengerid = d.passengerid AND n.created <= d.created + INTERVAL 30 DAY
        AND (n.created > d.created OR n.created = d.created AND n.rideid > d.rideid)
    ) AS lost
  FROM facts f JOIN ride_details d ON d.rideid = f.rideid
  WHERE d.passengerid IS NOT NULL AND d.created + INTERVAL 30 DAY <= (SELECT max(created) FROM ride_details)
),
counts AS (
  SELECT country, cause_bucket, count(*)::BIGINT AS rides, count(*) FILTER (WHERE lost)::BIGINT AS lost_rides FROM judged GROUP BY ALL
)
SELECT country, cause_bucket, rides, lost_rides, {sql_rate("lost_rides", "rides", 2)} AS pct_lost,
  {sql_rate("lost_rides", "sum(lost_rides) OVER (PARTITION BY country)", 2)} AS pct_of_lost
FROM counts"""
