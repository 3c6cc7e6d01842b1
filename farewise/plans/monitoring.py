"""Monitoring the report date against history: deltas, 7-day shifts, 28-day exceptions, trends.

The daily series behind every function here is small (a few rows per day and
segment), so these windows are cheap; the heavy work is the single
aggregation that builds the series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.operators.history import long_series, with_history
from farewise.plans import daily, ride_facts
from farewise.plans.context import FareData, open_data
from farewise.plans.daily import KPIS, sql_flag_select, sql_flagged_ctes


def report_series(data: FareData, day: dt.date) -> DataFrame:
    """Market and city series over ``[D-28, D]`` (one grouping-sets pass)."""
    return daily.country_and_city_series(data, day - dt.timedelta(days=28), day)


def country_history(data: FareData, day: dt.date, kpis=KPIS) -> DataFrame:
    series = daily.country_series(data, day - dt.timedelta(days=28), day)
    hist = with_history(long_series(series, ["country"], kpis), ["country"])
    return hist.filter(F.col("createddate") == F.lit(day))


def period_deltas(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Day, week and 28-day change of each market KPI rate on report date D, by calendar date."""
    data = open_data(spark, location)
    day = data.report_date(day)
    return country_history(data, day).select("country", "kpi", "value", "dod", "wow", "mom")


def major_shift(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Market KPI rates on D above their mean over the previous seven calendar days."""
    data = open_data(spark, location)
    day = data.report_date(day)
    return country_history(data, day).select("country", "kpi", "value", "avg7", "major_shift")


def sigma_exception(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Market KPI rates on D above their 28-day mean plus two sample standard deviations."""
    data = open_data(spark, location)
    day = data.report_date(day)
    return country_history(data, day).select("country", "kpi", "value", "avg28", "sd28", "threshold", "exception")


def trend_strip(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Cumulative and residual shock rates of the two days before D, per market, for the report header."""
    data = open_data(spark, location)
    day = data.report_date(day)
    hist = country_history(data, day, ("pct_cumulative_shock", "pct_increase_pricing"))

    def pick(kpi: str, col: str):
        return F.max(F.when(F.col("kpi") == kpi, F.col(col)))

    return hist.groupBy("country").agg(
        pick("pct_cumulative_shock", "v1").alias("cum_trend_t1"),
        pick("pct_cumulative_shock", "v2").alias("cum_trend_t2"),
        pick("pct_increase_pricing", "v1").alias("res_trend_t1"),
        pick("pct_increase_pricing", "v2").alias("res_trend_t2"),
    )


def spillover_watch(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Daily spillover recovery rate per market on D against its mean over the prior seven days."""
    data = open_data(spark, location)
    day = data.report_date(day)
    hist = country_history(data, day, ("pct_spillover_recovery",))
    return hist.select(
        "country", F.col("value").alias("pct_spillover_recovery"), "avg7", F.col("major_shift").alias("spike")
    )


def exceptions_of_series(series: DataFrame, of: tuple[str, ...] = ()) -> DataFrame:
    """Every market or city KPI breaking its 28-day two-sigma threshold, for every date of the series.

    ``of`` names further columns that keep several series apart.
    """
    market, area = [*of, "country"], [*of, "country", "city_bucket"]
    country = with_history(long_series(series.filter(F.col("grain") == "country"), market, KPIS), market)
    country = country.withColumns({"grain": F.lit("country"), "city_bucket": F.lit(None).cast("string")})
    city = with_history(long_series(series.filter(F.col("grain") == "city"), area, KPIS), area)
    city = city.withColumn("grain", F.lit("city"))
    both = country.unionByName(city).filter(F.col("exception"))
    return both.select(
        *of, "createddate", "grain", "country", "city_bucket", "kpi", F.col("value").alias("rate"),
        "avg28", "sd28", "threshold",
    )


def exception_digest(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Every market or city KPI on D that broke its 28-day two-sigma threshold."""
    data = open_data(spark, location)
    day = data.report_date(day)
    out = exceptions_of_series(report_series(data, day)).filter(F.col("createddate") == F.lit(day))
    return out.drop("createddate")


def investigation_leads(spark: SparkSession, location: str, start=None, end=None, k: int = 2) -> DataFrame:
    """One or two leads per report date: the KPI exceptions furthest above their threshold.

    A report date sees only its own 29 days of offers, and previous rides from 30 days
    before these.  The rides are read once; each date then gets a series of its own.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    exc = exceptions_of_series(ride_facts.series_by_report_date(data, start, end), ("report_date",))
    exc = exc.filter(F.col("createddate") == F.col("report_date"))
    exc = exc.withColumn("excess", (F.col("rate") - F.col("threshold")).cast("decimal(12,4)"))
    w = Window.partitionBy("createddate").orderBy(
        F.col("excess").desc(), "grain", "country", F.col("city_bucket").asc_nulls_first(), "kpi"
    )
    ranked = exc.withColumn("lead_rank", F.row_number().over(w).cast("int")).filter(F.col("lead_rank") <= k)
    return ranked.select(
        F.col("createddate").alias("report_date"), "lead_rank", "grain", "country", "city_bucket", "kpi", "excess"
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

SQL_COUNTRY_HISTORY = f"""WITH {sql_flagged_ctes("p.report_d - 28", "p.report_d", "p.report_d - 28", "p.report_d")},
series AS (
  SELECT createddate, country,
  {sql_flag_select()}
  FROM flagged2 GROUP BY createddate, country
),
long AS (
  UNPIVOT series ON {", ".join(KPIS + ("pct_spillover_recovery",))} INTO NAME kpi VALUE value
),
today AS (SELECT l.* FROM long l, params p WHERE l.createddate = p.report_d),
hist AS (
  SELECT t.country, t.kpi, t.value,
    max(h.value) FILTER (WHERE h.createddate = t.createddate - 1) AS v1,
    max(h.value) FILTER (WHERE h.createddate = t.createddate - 2) AS v2,
    max(h.value) FILTER (WHERE h.createddate = t.createddate - 7) AS v7,
    max(h.value) FILTER (WHERE h.createddate = t.createddate - 28) AS v28,
    sum(h.value) FILTER (WHERE h.createddate BETWEEN t.createddate - 7 AND t.createddate - 1) AS s7,
    count(h.value) FILTER (WHERE h.createddate BETWEEN t.createddate - 7 AND t.createddate - 1) AS n7,
    sum(h.value) FILTER (WHERE h.createddate BETWEEN t.createddate - 28 AND t.createddate - 1) AS s28,
    count(h.value) FILTER (WHERE h.createddate BETWEEN t.createddate - 28 AND t.createddate - 1) AS n28,
    stddev_samp(CAST(h.value AS DOUBLE)) FILTER (WHERE h.createddate BETWEEN t.createddate - 28 AND t.createddate - 1) AS sd
  FROM today t LEFT JOIN long h ON h.country = t.country AND h.kpi = t.kpi
  GROUP BY t.country, t.kpi, t.value
),
stats AS (
  SELECT *,
    CAST(CAST(sign(s7) * ((2 * abs(CAST(s7 * 100 AS HUGEINT)) + n7) // (2 * nullif(n7, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS avg7,
    CAST(CAST(sign(s28) * ((2 * abs(CAST(s28 * 100 AS HUGEINT)) + n28) // (2 * nullif(n28, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS avg28,
    CASE WHEN n28 >= 2 THEN CAST(round(CAST(sd AS DECIMAL(30,10)), 4) AS DECIMAL(12,4)) END AS sd28
  FROM hist
),
final AS (
  SELECT *, CAST(avg28 + 2 * sd28 AS DECIMAL(12,4)) AS threshold FROM stats
)"""

PERIOD_DELTAS_SQL = f"""{SQL_COUNTRY_HISTORY}
SELECT country, kpi, value, CAST(value - v1 AS DECIMAL(12,2)) AS dod, CAST(value - v7 AS DECIMAL(12,2)) AS wow,
       CAST(value - v28 AS DECIMAL(12,2)) AS mom
FROM final WHERE kpi <> 'pct_spillover_recovery'"""

MAJOR_SHIFT_SQL = f"""{SQL_COUNTRY_HISTORY}
SELECT country, kpi, value, avg7, coalesce(value > avg7, false) AS major_shift
FROM final WHERE kpi <> 'pct_spillover_recovery'"""

SIGMA_EXCEPTION_SQL = f"""{SQL_COUNTRY_HISTORY}
SELECT country, kpi, value, avg28, sd28, threshold, coalesce(value > threshold, false) AS exception
FROM final WHERE kpi <> 'pct_spillover_recovery'"""

TREND_STRIP_SQL = f"""{SQL_COUNTRY_HISTORY}
SELECT country,
  max(v1) FILTER (WHERE kpi = 'pct_cumulative_shock') AS cum_trend_t1,
  max(v2) FILTER (WHERE kpi = 'pct_cumulative_shock') AS cum_trend_t2,
  max(v1) FILTER (WHERE kpi = 'pct_increase_pricing') AS res_trend_t1,
  max(v2) FILTER (WHERE kpi = 'pct_increase_pricing') AS res_trend_t2
FROM final GROUP BY country"""

SPILLOVER_WATCH_SQL = f"""{SQL_COUNTRY_HISTORY}
SELECT country, value AS pct_spillover_recovery, avg7, coalesce(value > avg7, false) AS spike
FROM final WHERE kpi = 'pct_spillover_recovery'"""

