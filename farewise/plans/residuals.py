"""Where the gap of a fare shock comes from: component sums and shares, drill-downs, ride-value explanations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.money import avg_money, dec, money_sum, whole_quotient, zero
from farewise.functions.text import is_true_text, lower_eq
from farewise.operators.scoring import shock
from farewise.plans.context import FareData, sql_mean, sql_scored_ctes, open_data

PARTS = ("fare_diff", "d_ridevalue", "d_hailing", "d_surcharge", "non_issue")


def share(part: str, whole: str = "sum_fare_diff") -> Column:
    """round(100 x part / whole, 1) half away from zero, exactly; NULL when the whole is 0."""
    num = (F.col(part) * 100).cast("decimal(38,0)") * 1000
    den = (F.col(whole) * 100).cast("decimal(38,0)")
    den_ok = F.when(den != 0, den)
    q = whole_quotient(F.abs(num) * 2 + F.abs(den_ok), F.abs(den_ok) * 2)
    signed = F.when((num < 0) != (den_ok < 0), -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / 10).cast("decimal(12,1)")


def _shocks(data: FareData, start, end) -> DataFrame:
    start, end = data.window(start, end)
    df = data.flagged(start, end).filter(shock("fare_diff", cfg=data.cfg))
    return df.withColumn("dropoff", F.when(is_true_text("dropoffatdestination"), "at_dest").otherwise("not_at_dest"))


def _part_sums() -> list[Column]:
    return [money_sum(F.col(p)).alias(f"sum_{p}") for p in PARTS]


def _identity() -> Column:
    rest = F.col("fare_diff") - F.col("d_ridevalue") - F.col("d_hailing") - F.col("d_surcharge") - F.col("non_issue")
    return money_sum(rest).alias("identity_check")


def residual_decomposition(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Strict shocks by market, scenario and dropoff: part sums, shares, identity check and trip context counts."""
    df = _shocks(open_data(spark, location), start, end)
    per = df.groupBy("country", "upfrontscenario", "dropoff").agg(
        F.count(F.lit(1)).alias("shock_rides"),
        *_part_sums(),
        _identity(),
        F.count_if(F.col("additionaltimevalue") > dec("0.01")).alias("additional_time_rides"),
        money_sum(zero("additionaltimevalue")).alias("sum_additional_time_value"),
        F.count_if(F.col("scaleddistance") > 0).alias("scaled_distance_rides"),
        F.count_if(F.round("appliedestimatefare", 2) != F.round("originalestimatefare", 2)).alias("re_estimated_rides"),
    )
    return per.select(
        "country", "upfrontscenario", "dropoff", "shock_rides", *[f"sum_{p}" for p in PARTS],
        share("sum_d_ridevalue").alias("pct_from_ridevalue"),
        share("sum_d_surcharge").alias("pct_from_surcharge"),
        share("sum_non_issue").alias("pct_from_non_issue"),
        "identity_check", "additional_time_rides", "sum_additional_time_value", "scaled_distance_rides",
        "re_estimated_rides",
    )


def residual_drilldown(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """The residual decomposition with area and charging sources added to the keys."""
    df = _shocks(open_data(spark, location), start, end)
    keys = ["country", "area_code", "upfrontscenario", "dropoff", "chargingdistancesource", "chargingtimesource"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("shock_rides"), *_part_sums(), _identity())


def explanations() -> list[tuple[str, Column]]:
    """Explanations of ride-value movement, in the order they are tried."""
    return [
        ("dropoff_elsewhere", F.col("not_at_dest")),
        ("within_a_anomaly", lower_eq("upfrontscenario", "withina") & ~F.col("additional_time") & ~F.col("reestimated")),
        ("additional_time", F.col("additional_time")),
        ("reestimated", F.col("reestimated")),
        ("charging_path", F.lower(F.col("upfrontscenario")).isin("withinb", "beyondb")),
        ("multiplier", F.col("surge_rounded") | F.col("pd_rounded")),
        ("scaled_distance", F.col("scaled")),
    ]


def explanation_column() -> Column:
    expr = None
    for label, test in explanations():
        t = F.coalesce(test, F.lit(False))
        expr = F.when(t, label) if expr is None else expr.when(t, label)
    return expr.otherwise("unexplained")


def explain_ride_value(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Each strict shock whose ride value moved, with its first documented explanation, totalled per explanation."""
    df = _shocks(open_data(spark, location), start, end).filter(F.abs("d_ridevalue") > dec("0.01"))
    return df.groupBy("country", explanation_column().alias("explanation")).agg(
        F.count(F.lit(1)).alias("rides"), money_sum(F.col("d_ridevalue")).alias("sum_d_ridevalue")
    )


def unexplained_within_a(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """withinA rides dropped at destination whose ride value still moved, split by silent re-estimate."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.flagged(start, end)
    df = df.filter(lower_eq("upfrontscenario", "withina") & is_true_text("dropoffatdestination") & (F.abs("d_ridevalue") > dec("0.01")))
    return df.groupBy("country", "reestimated").agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum(F.col("d_ridevalue")).alias("sum_d_ridevalue"),
        avg_money(F.col("d_ridevalue"), 2).alias("avg_d_ridevalue"),
    )


def decomposition_identity(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per market: rides whose gap differs from the sum of its parts, and the size of the differences."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.flagged(start, end)
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(~F.col("identity_ok")).alias("failing_rides"),
        money_sum(F.col("identity_gap")).alias("sum_identity_gap"),
        F.max(F.abs("identity_gap")).cast("decimal(12,2)").alias("max_abs_identity_gap"),
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------


def _sql_share(part: str) -> str:
    num = f"(CAST({part} * 100 AS HUGEINT) * 1000)"
    den = "CAST(nullif(sum_fare_diff, 0) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DECIMAL(38,0)) / 10 "
        f"AS DECIMAL(12,1))"
    )


SQL_SHOCK_PARTS = """CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS sum_fare_diff,
    CAST(round(sum(d_ridevalue), 2) AS DECIMAL(12,2)) AS sum_d_ridevalue,
    CAST(round(sum(d_hailing), 2) AS DECIMAL(12,2)) AS sum_d_hailing,
    CAST(round(sum(d_surcharge), 2) AS DECIMAL(12,2)) AS sum_d_surcharge,
    CAST(round(sum(non_issue), 2) AS DECIMAL(12,2)) AS sum_non_issue,
    CAST(round(sum(fare_diff - d_ridevalue - d_hailing - d_surcharge - non_issue), 2) AS DECIMAL(12,2)) AS identity_check"""

RESIDUAL_DECOMPOSITION_SQL = f"""WITH {sql_scored_ctes()},
per AS (
  SELECT country, upfrontscenario, CASE WHEN at_dest THEN 'at_dest' ELSE 'not_at_dest' END AS dropoff,
    count(*)::BIGINT AS shock_rides, {SQL_SHOCK_PARTS},
    count(*) FILTER (WHERE additionaltimevalue > 0.01)::BIGINT AS additional_time_rides,
    CAST(round(sum(coalesce(additionaltimevalue, 0)), 2) AS DECIMAL(12,2)) AS sum_additional_time_value,
    count(*) FILTER (WHERE scaleddistance > 0)::BIGINT AS scaled_distance_rides,
    count(*) FILTER (WHERE round(appliedestimatefare, 2) <> round(originalestimatefare, 2))::BIGINT AS re_estimated_rides
  FROM scored WHERE fare_diff > 0.01 GROUP BY 1, 2, 3
)
SELECT country, upfrontscenario, dropoff, shock_rides, sum_fare_diff, sum_d_ridevalue, sum_d_hailing, sum_d_surcharge,
  sum_non_issue, {_sql_share("sum_d_ridevalue")} AS pct_from_ridevalue, {_sql_share("sum_d_surcharge")} AS pct_from_surcharge,
  {_sql_share("sum_non_issue")} AS pct_from_non_issue, identity_check, additional_time_rides, sum_additional_time_value,
  scaled_distance_rides, re_estimated_rides
FROM per"""

RESIDUAL_DRILLDOWN_SQL = f"""WITH {sql_scored_ctes()}
SELECT country, area_code, upfrontscenario, CASE WHEN at_dest THEN 'at_dest' ELSE 'not_at_dest' END AS dropoff,
  chargingdistancesource, chargingtimesource, count(*)::BIGINT AS shock_rides, {SQL_SHOCK_PARTS}
FROM scored WHERE fare_diff > 0.01 GROUP BY 1, 2, 3, 4, 5, 6"""

EXPLAIN_RIDE_VALUE_SQL = f"""WITH {sql_scored_ctes()}
SELECT country,
  CASE WHEN NOT at_dest THEN 'dropoff_elsewhere'
       WHEN coalesce(lower(upfrontscenario) = 'withina', false) AND NOT additional_time AND NOT reestimated THEN 'within_a_anomaly'
       WHEN additional_time THEN 'additional_time'
       WHEN reestimated THEN 'reestimated'
       WHEN coalesce(lower(upfrontscenario) IN ('withinb', 'beyondb'), false) THEN 'charging_path'
       WHEN surge_rounded OR pd_rounded THEN 'multiplier'
       WHEN scaled THEN 'scaled_distance'
       ELSE 'unexplained' END AS explanation,
  count(*)::BIGINT AS rides, CAST(round(sum(d_ridevalue), 2) AS DECIMAL(12,2)) AS sum_d_ridevalue
FROM scored WHERE fare_diff > 0.01 AND abs(d_ridevalue) > 0.01 GROUP BY 1, 2"""

UNEXPLAINED_WITHIN_A_SQL = f"""WITH {sql_scored_ctes()}
SELECT country, reestimated, count(*)::BIGINT AS rides, CAST(round(sum(d_ridevalue), 2) AS DECIMAL(12,2)) AS sum_d_ridevalue,
  {sql_mean("sum(d_ridevalue)", "count(d_ridevalue)", 2)} AS avg_d_ridevalue
FROM scored WHERE within_a_dest AND abs(d_ridevalue) > 0.01 GROUP BY 1, 2"""

DECOMPOSITION_IDENTITY_SQL = f"""WITH {sql_scored_ctes()},
g AS (SELECT *, CAST(fare_diff - d_ridevalue - d_hailing - d_surcharge - non_issue AS DECIMAL(12,2)) AS identity_gap FROM scored)
SELECT country, count(*)::BIGINT AS rides, count(*) FILTER (WHERE identity_gap <> 0)::BIGINT AS failing_rides,
  CAST(sum(identity_gap) AS DECIMAL(12,2)) AS sum_identity_gap, CAST(max(abs(identity_gap)) AS DECIMAL(12,2)) AS max_abs_identity_gap
FROM g GROUP BY country"""
