"""Sizing fare shocks: counts, rates, totals, means and percentiles of the gap.

All of these are one ``groupBy`` over the scored rides, so Spark combines
partial aggregates map-side and shuffles one row per group and partition.
The exact 90th percentile keeps a count per distinct gap value; gaps are
whole cents, so that buffer stays small however many rides a market has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.config import ISSUE_TYPES
from farewise.functions.money import avg_money, double_to_places, exact_mean, money_sum, rate
from farewise.operators.scoring import shock
from farewise.plans.context import sql_mean, sql_rate, sql_scored_ctes, open_data


def _group_issue(scored: DataFrame) -> DataFrame:
    return scored.groupBy("country", "issue_type").agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum(F.col("fare_diff")).alias("sum_fare_diff"),
        avg_money(F.col("fare_diff"), 2).alias("avg_fare_diff"),
    )


def issue_summary(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Rides and gap size per market and issue type over a window (the report uses 30 days)."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return _group_issue(data.scored(start, end))


def quantum_aggs(places: int = 2, money_places: int | None = None, zero_total: bool = True) -> list[Column]:
    """Aggregates of shock sizing: counts, rate, total, mean and exact P90 over shocks."""
    is_shock = shock("fare_diff")
    gap = F.when(is_shock, F.col("fare_diff"))
    mp = places if money_places is None else money_places
    total = money_sum(gap) if zero_total else F.round(F.sum(gap), 2).cast("decimal(12,2)")
    return [
        F.count(F.lit(1)).alias("completed_rides"),
        F.count_if(is_shock).alias("shock_rides"),
        rate(F.count_if(is_shock), F.count(F.lit(1)), places).alias("pct_shock"),
        total.alias("total_excess"),
        exact_mean(F.sum(gap), F.count(gap), mp).alias("avg_overcharge"),
        double_to_places(F.percentile(gap.cast("double"), 0.9), mp).alias("p90_overcharge"),
        F.count_if((F.col("fare_diff") > 0) & (F.col("fare_diff") <= 0.01)).alias("rounding_gaps"),
    ]


def shock_quantum(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per market: completed rides, shocks, rate, total, mean and P90 overcharge, positive rounding gaps."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return data.scored(start, end).groupBy("country").agg(*quantum_aggs())


def shock_quantum_by_day_area(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Shock sizing per business date and area."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return data.scored(start, end).groupBy("createddate", "area_code", "country").agg(*quantum_aggs())


def shock_quantum_rollup(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Shock sizing per market at four decimals, plus an all-market row that adds counts but withholds money."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    aggs = quantum_aggs(places=4, zero_total=False)
    out = data.scored(start, end).rollup("country").agg(*aggs, F.grouping("country").alias("_all"))
    all_row = F.col("_all") == 1
    return out.select(
        "country",
        "completed_rides",
        "shock_rides",
        "pct_shock",
        F.when(~all_row, F.col("total_excess")).alias("total_excess_fare"),
        F.when(~all_row, F.col("avg_overcharge")).alias("avg_overcharge"),
        F.when(~all_row, F.col("p90_overcharge")).alias("p90_overcharge"),
    ).orderBy(F.col("country").asc_nulls_last())


def approx_shock_p90(spark: SparkSession, location: str, start=None, end=None, accuracy: int = 10000) -> DataFrame:
    """Approximate P90 overcharge per day and market with a bounded rank error (relative error 1/accuracy).

    ``percentile_approx`` keeps a small quantile sketch per group and merges
    sketches across partitions, so it costs the same at any group size.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    shocks = data.scored(start, end).filter(shock("fare_diff"))
    return shocks.groupBy("createddate", "country").agg(
        F.count(F.lit(1)).alias("shock_rides"),
        F.percentile_approx("fare_diff", 0.9, accuracy).cast("decimal(12,2)").alias("p90_overcharge"),
    )


def daily_shock_rates(scored: DataFrame) -> DataFrame:
    """Daily gross shock rate per market (percent, two places); days without rides are absent."""
    return scored.groupBy("country", "createddate").agg(
        rate(F.count_if(shock("fare_diff")), F.count(F.lit(1)), 2).alias("pct_shock")
    )


def daily_rate_profile(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Daily gross shock rate per market profiled by weekday (1 = Monday): days, mean, lowest, highest."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    daily = daily_shock_rates(data.scored(start, end))
    pct = F.col("pct_shock").cast("double")
    return (
        daily.withColumn("weekday", (F.weekday("createddate") + 1).cast("int"))
        .groupBy("country", "weekday")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(pct).alias("avg_pct_shock"),
            F.min(pct).alias("min_pct_shock"),
            F.max(pct).alias("max_pct_shock"),
        )
    )


def issue_scenario_matrix(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Rides by market and upfront scenario (as stored) against the five issue types."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    counts = [F.count_if(F.col("issue_type") == t).alias(t) for t in ISSUE_TYPES]
    return data.scored(start, end).groupBy("country", "upfrontscenario").agg(
        *counts, F.count(F.lit(1)).alias("total")
    )


def top_areas(spark: SparkSession, location: str, day=None, k: int = 8) -> DataFrame:
    """The k areas with the most pricing-increase rides on a day, with the gap those rides carry.

    ``orderBy().limit(k)`` keeps the top k per partition before merging, so
    only k rows per partition reach the final ranking.
    """
    data = open_data(spark, location)
    day = data.report_date(day)
    rides = data.scored(day, day).filter(F.col("issue_type") == "increase_pricing")
    per_area = rides.groupBy("area_code", "country").agg(
        F.count(F.lit(1)).alias("increase_pricing_rides"), money_sum(F.col("fare_diff")).alias("sum_fare_diff")
    )
    order = [F.col("increase_pricing_rides").desc(), F.col("area_code").asc_nulls_first(), F.col("country").asc()]
    top = per_area.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "area_code", "country", "increase_pricing_rides", "sum_fare_diff",
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

ISSUE_SUMMARY_SQL = f"""WITH {sql_scored_ctes()}
SELECT country, issue_type, count(*)::BIGINT AS rides,
       CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS sum_fare_diff,
       {sql_mean("sum(fare_diff)", "count(fare_diff)", 2)} AS avg_fare_diff
FROM scored GROUP BY country, issue_type"""


def _sql_quantum(keys: str, places: int = 2) -> str:
    shock_fd = "CASE WHEN fare_diff > 0.01 THEN fare_diff END"
    return f"""SELECT {keys}, count(*)::BIGINT AS completed_rides,
       count(*) FILTER (WHERE fare_diff > 0.01)::BIGINT AS shock_rides,
       {sql_rate("count(*) FILTER (WHERE fare_diff > 0.01)", "count(*)", places)} AS pct_shock,
       CAST(coalesce(sum({shock_fd}), 0) AS DECIMAL(12,2)) AS total_excess,
       {sql_mean(f"sum({shock_fd})", f"count({shock_fd})", places)} AS avg_overcharge,
       CAST(round(CAST(quantile_cont(CAST({shock_fd} AS DOUBLE), 0.9) AS DECIMAL(30,10)), {places}) AS DECIMAL(12,{places})) AS p90_overcharge,
       count(*) FILTER (WHERE fare_diff > 0 AND fare_diff <= 0.01)::BIGINT AS rounding_gaps
FROM scored GROUP BY {keys}"""


SHOCK_QUANTUM_SQL = f"WITH {sql_scored_ctes()}\n{_sql_quantum('country')}"
SHOCK_QUANTUM_BY_DAY_AREA_SQL = f"WITH {sql_scored_ctes()}\n{_sql_quantum('createddate, area_code, country')}"

SHOCK_QUANTUM_ROLLUP_SQL = f"""WITH {sql_scored_ctes()},
q AS ({_sql_quantum('country', 4).replace('GROUP BY country', 'GROUP BY ROLLUP (country)')}),
g AS (SELECT *, grouping_flag FROM (SELECT q.*, country IS NULL AS grouping_flag FROM q))
SELECT country, completed_rides, shock_rides, pct_shock,
       CASE WHEN grouping_flag THEN NULL ELSE CAST(total_excess AS DECIMAL(12,2)) END AS total_excess_fare,
       CASE WHEN grouping_flag THEN NULL ELSE avg_overcharge END AS avg_overcharge,
       CASE WHEN grouping_flag THEN NULL ELSE p90_overcharge END AS p90_overcharge
FROM g"""

DAILY_RATE_PROFILE_SQL = f"""WITH {sql_scored_ctes()},
daily AS (
  SELECT country, createddate,
         {sql_rate("count(*) FILTER (WHERE fare_diff > 0.01)", "count(*)", 2)} AS pct_shock
  FROM scored GROUP BY country, createddate
)
SELECT country, CAST(isodow(createddate) AS INTEGER) AS weekday, count(*)::BIGINT AS days,
       avg(CAST(pct_shock AS DOUBLE)) AS avg_pct_shock, min(CAST(pct_shock AS DOUBLE)) AS min_pct_shock,
       max(CAST(pct_shock AS DOUBLE)) AS max_pct_shock
FROM daily GROUP BY country, weekday"""

ISSUE_SCENARIO_MATRIX_SQL = f"""WITH {sql_scored_ctes()}
SELECT country, upfrontscenario,
""" + ",\n".join(f"  count(*) FILTER (WHERE issue_type = '{t}')::BIGINT AS {t}" for t in ISSUE_TYPES) + """,
  count(*)::BIGINT AS total
FROM scored GROUP BY country, upfrontscenario"""

TOP_AREAS_SQL = f"""WITH {sql_scored_ctes("d.createddate = p.report_d")},
per_area AS (
  SELECT area_code, country, count(*)::BIGINT AS increase_pricing_rides,
         CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS sum_fare_diff
  FROM scored WHERE issue_type = 'increase_pricing' GROUP BY area_code, country
)
SELECT CAST(rank AS INTEGER) AS rank, area_code, country, increase_pricing_rides, sum_fare_diff FROM (
  SELECT *, row_number() OVER (ORDER BY increase_pricing_rides DESC, area_code ASC NULLS FIRST, country) AS rank
  FROM per_area
) WHERE rank <= 8"""
