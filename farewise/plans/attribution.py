"""Attributing fare shocks to causes: mixes, verdicts, precedence sensitivity and day-on-day movement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.config import CAUSE_VERDICT, TICKETED_CAUSES
from farewise.functions.money import avg_money, money_sum, rate
from farewise.operators import causes
from farewise.operators.scoring import shock
from farewise.plans.context import FareData, sql_mean, sql_rate, open_data
from farewise.plans.per_ride import caused_shocks, sql_caused_ctes


def _share(count: str, *part: str) -> Column:
    return rate(F.col(count), F.sum(count).over(Window.partitionBy(*part)), 2)


def cause_mix(spark: SparkSession, location: str, start=None, end=None, mode: str = "strict") -> DataFrame:
    """Shocks by market and cause: rides, share of market, mean and total gap and the sum of each gap part."""
    df = caused_shocks(open_data(spark, location), start, end, mode)
    per = df.groupBy("country", "cause_bucket").agg(
        F.count(F.lit(1)).alias("rides"),
        avg_money(F.col("fare_diff"), 2).alias("avg_gap"),
        money_sum(F.col("fare_diff")).alias("total_gap"),
        money_sum(F.col("d_ridevalue")).alias("sum_d_ridevalue"),
        money_sum(F.col("d_surcharge")).alias("sum_d_surcharge"),
        money_sum(F.col("d_hailing")).alias("sum_d_hailing"),
        money_sum(F.col("non_issue")).alias("sum_non_issue"),
    )
    return per.select(
        "country", "cause_bucket", "rides", _share("rides", "country").alias("pct_of_market"), "avg_gap", "total_gap",
        "sum_d_ridevalue", "sum_d_surcharge", "sum_d_hailing", "sum_non_issue",
    )


def combined_cause_counts(spark: SparkSession, location: str, start=None, end=None, mode: str = "strict") -> DataFrame:
    """Cause counts and shares across both markets together; counts only, since currencies differ."""
    df = caused_shocks(open_data(spark, location), start, end, mode)
    per = df.groupBy("cause_bucket").agg(F.count(F.lit(1)).alias("rides"))
    return per.select("cause_bucket", "rides", _share("rides").alias("pct_of_all"))


def precedence_sensitivity(spark: SparkSession, location: str, start=None, end=None, mode: str = "strict") -> DataFrame:
    """How cause counts move when the fine and waiting-time causes outrank the technical ones."""
    df = caused_shocks(open_data(spark, location), start, end, mode)
    df = causes.with_cause(df, causes.CONTRACT_FIRST_LADDER, name="cause_alt")
    return df.groupBy("country", F.col("cause_bucket").alias("cause_default"), F.col("cause_alt")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def verdict_column(cause: Column) -> Column:
    n = causes.cause_number(cause)
    expr = None
    for rule, verdict in CAUSE_VERDICT.items():
        expr = F.when(n == rule, verdict) if expr is None else expr.when(n == rule, verdict)
    return expr


def verdict_coverage(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Strict shocks by verdict (suspected bug, legitimate, disclosure gap, unknown) and how many are under a ticket."""
    df = caused_shocks(open_data(spark, location), start, end, "strict")
    df = df.withColumn("verdict", verdict_column(F.col("cause_bucket")))
    per = df.groupBy("country", "verdict").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(causes.cause_number("cause_bucket").isin(*TICKETED_CAUSES)).alias("ticketed_rides"),
    )
    return per.select("country", "verdict", "rides", _share("rides", "country").alias("pct_of_shocks"), "ticketed_rides")


def bucket_partition_check(spark: SparkSession, location: str, start=None, end=None, mode: str = "strict") -> DataFrame:
    """Check that causes partition the shocks per market, and that rounding is empty among strict shocks."""
    df = caused_shocks(open_data(spark, location), start, end, mode)
    per = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("shocks"),
        F.count("cause_bucket").alias("bucketed"),
        F.count_distinct("rideid").alias("_distinct"),
        F.count_if(F.col("cause_bucket") == "6_rounding_0_01").alias("rounding_rides"),
    )
    ok = (F.col("shocks") == F.col("bucketed")) & (F.col("_distinct") == F.col("shocks"))
    rounding_ok = (F.col("rounding_rides") == 0) if mode == "strict" else F.lit(True)
    return per.select("country", "shocks", "bucketed", ok.alias("partition_ok"), "rounding_rides", rounding_ok.alias("rounding_ok"))


DIMENSIONS = ("issue_type", "upfrontscenario", "cause_bucket", "area_code")


def _day_members(data: FareData, day: dt.date) -> DataFrame:
    """Rides of one day with their cause (strict shocks) or 'none', one row per dimension member."""
    df = data.caused(day, day)
    df = causes.with_cause(df, cfg=data.cfg)
    df = df.withColumn("cause_bucket", F.when(shock("fare_diff", cfg=data.cfg), F.col("cause_bucket")).otherwise("none"))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member")) for d in DIMENSIONS])
    return df.select("country", "createddate", "fare_diff", F.inline(pairs))


def explain_movement(spark: SparkSession, location: str, day=None, base_day=None) -> DataFrame:
    """How ride counts, shares and mean gaps moved between two days by issue type, scenario, cause and area."""
    data = open_data(spark, location)
    day = data.report_date(day)
    base_day = day - dt.timedelta(days=1) if base_day is None else data.report_date(base_day)
    both = _day_members(data, day)
    if base_day != day:
        both = both.unionByName(_day_members(data, base_day))
    on_day = F.col("createddate") == F.lit(day)
    on_base = F.col("createddate") == F.lit(base_day)
    per = both.groupBy("country", "dimension", "member").agg(
        F.count_if(on_day).alias("rides_day"),
        F.count_if(on_base).alias("rides_base"),
        avg_money(F.when(on_day, F.col("fare_diff")), 2).alias("avg_gap_day"),
        avg_money(F.when(on_base, F.col("fare_diff")), 2).alias("avg_gap_base"),
    )
    # Each ride appears once per dimension, so a country's rides on a date are its issue_type members summed.
    w = Window.partitionBy("country", "dimension")
    per = per.withColumns(
        {
            "pct_day": rate(F.col("rides_day"), F.sum("rides_day").over(w), 2),
            "pct_base": rate(F.col("rides_base"), F.sum("rides_base").over(w), 2),
        }
    )
    return per.select(
        "country", "dimension", "member", "rides_day", "rides_base", "pct_day", "pct_base",
        (F.col("pct_day") - F.col("pct_base")).cast("decimal(12,2)").alias("delta_pp"), "avg_gap_day", "avg_gap_base",
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

CAUSE_MIX_SQL = f"""WITH {sql_caused_ctes()},
per AS (
  SELECT country, cause_bucket, count(*)::BIGINT AS rides,
    {sql_mean("sum(fare_diff)", "count(fare_diff)", 2)} AS avg_gap,
    CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS total_gap,
    CAST(round(sum(d_ridevalue), 2) AS DECIMAL(12,2)) AS sum_d_ridevalue,
    CAST(round(sum(d_surcharge), 2) AS DECIMAL(12,2)) AS sum_d_surcharge,
    CAST(round(sum(d_hailing), 2) AS DECIMAL(12,2)) AS sum_d_hailing,
    CAST(round(sum(non_issue), 2) AS DECIMAL(12,2)) AS sum_non_issue
  FROM caused GROUP BY country, cause_bucket
)
SELECT country, cause_bucket, rides, {sql_rate("rides", "sum(rides) OVER (PARTITION BY country)", 2)} AS pct_of_market,
       avg_gap, total_gap, sum_d_ridevalue, sum_d_surcharge, sum_d_hailing, sum_non_issue
FROM per"""

COMBINED_CAUSE_COUNTS_SQL = f"""WITH {sql_caused_ctes()},
per AS (SELECT cause_bucket, count(*)::BIGINT AS rides FROM caused GROUP BY cause_bucket)
SELECT cause_bucket, rides, {sql_rate("rides", "sum(rides) OVER ()", 2)} AS pct_of_all FROM per"""

PRECEDENCE_SENSITIVITY_SQL = f"""WITH {sql_caused_ctes()}
SELECT country, cause_bucket AS cause_default, cause_alt, count(*)::BIGINT AS rides
FROM caused GROUP BY 1, 2, 3"""

VERDICT_COVERAGE_SQL = f"""WITH {sql_caused_ctes()},
per AS (
  SELECT country,
    CASE WHEN substr(cause_bucket, 1, 1) IN ('1', '2', '3', '6') THEN 'suspected_bug'
         WHEN substr(cause_bucket, 1, 1) IN ('4', '5') THEN 'legitimate'
         WHEN substr(cause_bucket, 1, 1) = '7' THEN 'disclosure_gap' ELSE 'unknown' END AS verdict,
    count(*)::BIGINT AS rides,
    count(*) FILTER (WHERE substr(cause_bucket, 1, 1) IN ('1', '2', '3'))::BIGINT AS ticketed_rides
  FROM caused GROUP BY 1, 2
)
SELECT country, verdict, rides, {sql_rate("rides", "sum(rides) OVER (PARTITION BY country)", 2)} AS pct_of_shocks, ticketed_rides
FROM per"""

BUCKET_PARTITION_CHECK_SQL = f"""WITH {sql_caused_ctes()}
SELECT country, count(*)::BIGINT AS shocks, count(cause_bucket)::BIGINT AS bucketed,
  count(*) = count(cause_bucket) AND count(DISTINCT rideid) = count(*) AS partition_ok,
  count(*) FILTER (WHERE cause_bucket = '6_rounding_0_01')::BIGINT AS rounding_rides,
  count(*) FILTER (WHERE cause_bucket = '6_rounding_0_01') = 0 AS rounding_ok
FROM caused GROUP BY country"""
