"""Daily KPI series: per market, per city bucket and per area, and the 29-day digest.

Each series is one aggregation over flagged rides.  Market and city rows come
from a single ``groupingSets`` pass, so the rides are scanned and shuffled
once for both grains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.money import exact_mean, money_sum, rate
from farewise.functions.text import city_bucket, is_false_text
from farewise.operators import flags, offers
from farewise.operators.scoring import shock
from farewise.plans.context import (
    SQL_FIRST_OFFER_CTE,
    FareData,
    sql_mean,
    sql_previous_ride_cte,
    sql_rate,
    sql_scored_ctes,
    open_data,
)
from farewise.plans.per_ride import SQL_PICKUP_CTE

# The flags of the daily series, in report order.
FLAGS = (
    "spillover_recovery", "cumulative_shock", "increase_pricing", "rounding",
    "surcharge_mismatch", "pickup_mismatch", "surge_mismatch", "pd_mismatch",
)
# The seven fare KPIs compared against their history (all flags but spillover).
KPIS = tuple(f"pct_{f}" for f in FLAGS[1:])


def flagged_daily_rides(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """Rides of ``[start, end]`` with the eight daily flags, from the stored ride facts where they cover the range.

    Recovery looks for previous rides from 30 days before ``start``; offers
    are taken over the same ``[start, end]``.
    """
    stored = data.stored_facts(start, end)
    if stored is not None:
        return flags_within(stored, F.lit(start), F.lit(end), data.cfg)
    lo = start - dt.timedelta(days=data.cfg.alert_lookback_days)
    df = data.with_recovery(data.scored(start, end), lo, end, rides_from=start)
    df = data.with_pickup(df, start, end)
    return with_daily_flags(df, data.cfg)


def flags_within(facts: DataFrame, start: Column, end: Column, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ride facts with their flags as a report on ``[start, end]`` sees them, which may be a part of the stored range.

    Such a report finds no previous ride more than 30 days before its start, and no offer
    outside its own days.
    """
    known = F.coalesce(F.col("previous_date") >= F.date_sub(start, cfg.alert_lookback_days), F.lit(False))
    facts = facts.withColumns({
        "spillover_recovery": F.col("spillover_recovery") & known,
        "pickup_mismatch": offers.pickup_mismatch_within(start, end, cfg),
    })
    cum = shock("fare_diff", cfg=cfg) & ~F.col("spillover_recovery")
    return facts.withColumns({"cumulative_shock": cum, "increase_pricing": cum & (F.col("residual") > F.lit(cfg.shock_threshold))})


def with_daily_flags(df: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """The eight daily flags and the city bucket, on scored rides carrying recovery and pickup checks."""
    df = flags.with_multiplier_flags(flags.with_surcharge_flags(df), cfg)
    cum = shock("fare_diff", cfg=cfg) & ~F.col("spillover_recovery")
    return df.withColumns(
        {
            "cumulative_shock": cum,
            "increase_pricing": cum & F.coalesce(F.col("residual") > F.lit(cfg.shock_threshold), F.lit(False)),
            "rounding": (F.abs("fare_diff") > 0) & (F.abs("fare_diff") <= F.lit(cfg.shock_threshold)),
            "surcharge_mismatch": F.col("details_side"),
            "surge_mismatch": F.col("surge_rounded"),
            "pd_mismatch": F.col("pd_rounded"),
            "city_bucket": city_bucket("country", "area_code", cfg),
        }
    )


def flag_aggs(names=FLAGS) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("ride_count")]
    aggs += [F.count_if(F.col(f)).alias(f"{f}_rides") for f in names]
    return aggs


def with_rates(df: DataFrame, names=FLAGS, places: int = 2) -> DataFrame:
    return df.withColumns({f"pct_{f}": rate(F.col(f"{f}_rides"), F.col("ride_count"), places) for f in names})


def series_columns(names=FLAGS) -> list[str]:
    cols = ["ride_count"]
    for f in names:
        cols += [f"{f}_rides", f"pct_{f}"]
    return cols


def country_and_city_series(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """Market rows (``city_bucket`` NULL, ``grain`` 'country') and city rows in one grouping-sets pass."""
    rides = flagged_daily_rides(data, start, end)
    grouped = rides.groupingSets(
        [["createddate", "country"], ["createddate", "country", "city_bucket"]],
        "createddate", "country", "city_bucket",
    ).agg(*flag_aggs(), F.grouping("city_bucket").alias("_g"))
    grouped = grouped.withColumn("grain", F.when(F.col("_g") == 1, "country").otherwise("city")).drop("_g")
    return with_rates(grouped)


def country_series(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """Market rows alone."""
    return with_rates(flagged_daily_rides(data, start, end).groupBy("createddate", "country").agg(*flag_aggs()))


def daily_country_kpis(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per market and day: ride count and count and rate of the eight fare-integrity flags."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return country_series(data, start, end).select("createddate", "country", *series_columns())


def daily_city_kpis(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """The daily flag series per city bucket: major cities by name, the rest of each market as Others."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    rides = flagged_daily_rides(data, start, end)
    out = with_rates(rides.groupBy("createddate", "country", "city_bucket").agg(*flag_aggs(FLAGS[1:])), FLAGS[1:])
    return out.select("createddate", "country", "city_bucket", *series_columns(FLAGS[1:]))


# Area KPIs --------------------------------------------------------------------------------

AREA_RATES = ("increase_pricing", "decrease_pricing", "increase_non_issue", "rounding", "withinB", "beyondB")
AREA_KPIS = tuple(f"pct_{k}" for k in AREA_RATES)


def area_series(scored: DataFrame) -> DataFrame:
    """Per day, area and market: issue-type and scenario counts, scaled rides, mean gap, pricing residual, six rates."""
    issue = F.col("issue_type")
    scen = F.col("upfrontscenario")
    counts = {
        "increase_pricing_rides": F.count_if(issue == "increase_pricing"),
        "decrease_pricing_rides": F.count_if(issue == "decrease_pricing"),
        "increase_non_issue_rides": F.count_if(issue == "increase_non_issue"),
        "rounding_rides": F.count_if(issue == "rounding"),
        "matched_rides": F.count_if(issue == "matched"),
        "withinA_rides": F.count_if(scen == "withinA"),
        "withinB_rides": F.count_if(scen == "withinB"),
        "beyondB_rides": F.count_if(scen == "beyondB"),
        "scaled_distance_rides": F.count_if(F.col("scaleddistance") > 0),
    }
    out = scored.groupBy("createddate", "area_code", "country").agg(
        F.count(F.lit(1)).alias("ride_count"),
        *[c.alias(n) for n, c in counts.items()],
        exact_mean(F.sum("fare_diff"), F.count("fare_diff"), 4).alias("avg_fare_diff"),
        money_sum(F.when(issue == "increase_pricing", F.col("residual"))).alias("sum_pricing_residual"),
    )
    return out.withColumns({f"pct_{k}": rate(F.col(f"{k}_rides"), F.col("ride_count"), 4) for k in AREA_RATES})


def daily_area_kpis(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Daily gross KPIs per area: issue and scenario counts, scaled rides, mean gap, pricing residual, six rates."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    return area_series(data.scored(start, end))


# Digest -----------------------------------------------------------------------------------


def digest(data: FareData, day: dt.date) -> DataFrame:
    """29 days up to ``day`` by date, area, market, scenario and issue type.

    Quotes are not reduced to one per ride here: a ride counts once per
    matching quote, so its counts stay comparable from day to day.
    """
    start = day - dt.timedelta(days=28)
    rides = flags.with_multiplier_flags(data.scored(start, day, dedupe=False), data.cfg)
    return rides.groupBy("createddate", "area_code", "country", "upfrontscenario", "issue_type").agg(
        F.count(F.lit(1)).alias("ride_count"),
        money_sum(F.col("fare_diff")).alias("sum_fare_diff"),
        exact_mean(F.sum("fare_diff"), F.count("fare_diff"), 4).alias("avg_fare_diff"),
        money_sum(F.col("residual")).alias("sum_residual"),
        exact_mean(F.sum("residual"), F.count("residual"), 4).alias("avg_residual"),
        money_sum(F.col("non_issue")).alias("sum_non_issue"),
        F.count_if(is_false_text("dropoffatdestination")).alias("dropoff_not_at_dest_rides"),
        F.count_if(F.col("scaleddistance") > 0).alias("scaled_distance_rides"),
        F.count_if(F.col("surge_tolerance")).alias("surge_mismatch_rides"),
        F.count_if(F.col("pd_tolerance")).alias("pd_mismatch_rides"),
    )


def daily_digest(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Daily digest of the 29 days up to report date D, with gap sums, means and flag counts."""
    data = open_data(spark, location)
    # Published order: newest day first, then area, scenario and issue type.
    return digest(data, data.report_date(day)).orderBy(
        F.col("createddate").desc(), F.col("area_code").asc_nulls_last(),
        F.col("upfrontscenario").asc_nulls_last(), F.col("issue_type").asc_nulls_last(),
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------


def sql_flagged_ctes(lo: str, hi: str, offers_lo: str, offers_hi: str) -> str:
    """CTEs ending in ``flagged``: rides of [lo, hi] with the eight daily flags."""
    where = f"d.createddate BETWEEN {lo} AND {hi}"
    offer_cte = SQL_FIRST_OFFER_CTE.replace("p.start_d", offers_lo).replace("p.end_d", offers_hi)
    cities = "(country = 'SA' AND area_code IN ('RUH','JED','MAD','DMM','MEC')) OR (country = 'JO' AND area_code IN ('AMM','IRB','ZRQ'))"
    return f"""{sql_scored_ctes(where)}, {sql_previous_ride_cte(f"{lo} - 30", hi)}, {offer_cte}, {SQL_PICKUP_CTE},
flagged AS (
  SELECT s.*,
    coalesce(pr.prev_balance_raw, 0) > 0 AND abs(coalesce(pr.prev_balance_raw, 0) - coalesce(s.cancellationfine, 0)) <= 0.02 AS spillover_recovery,
    coalesce(pk.distance_m > 100, false) AS pickup_mismatch,
    within_a_dest AND round(coalesce(ride_surcharge, 0) + coalesce(ride_intercitysurcharge, 0), 2)
                      <> round(coalesce(pc_surcharge, 0), 2) AS surcharge_mismatch,
    surge_rounded AS surge_mismatch, pd_rounded AS pd_mismatch,
    abs(fare_diff) > 0 AND abs(fare_diff) <= 0.01 AS rounding,
    CASE WHEN {cities} THEN area_code ELSE 'Others' END AS city_bucket
  FROM scored s LEFT JOIN prev_ride pr ON pr.rideid = s.rideid JOIN pickup pk ON pk.rideid = s.rideid
),
flagged2 AS (
  SELECT *, fare_diff > 0.01 AND NOT spillover_recovery AS cumulative_shock,
         fare_diff > 0.01 AND NOT spillover_recovery AND residual > 0.01 AS increase_pricing
  FROM flagged
)"""


def sql_flag_select(names=FLAGS) -> str:
    parts = ["count(*)::BIGINT AS ride_count"]
    for f in names:
        parts.append(f"count(*) FILTER (WHERE {f})::BIGINT AS {f}_rides")
        parts.append(f"{sql_rate(f'count(*) FILTER (WHERE {f})', 'count(*)', 2)} AS pct_{f}")
    return ",\n  ".join(parts)


DAILY_COUNTRY_KPIS_SQL = f"""WITH {sql_flagged_ctes("p.start_d", "p.end_d", "p.start_d", "p.end_d")}
SELECT createddate, country,
  {sql_flag_select()}
FROM flagged2 GROUP BY createddate, country"""

DAILY_CITY_KPIS_SQL = f"""WITH {sql_flagged_ctes("p.start_d", "p.end_d", "p.start_d", "p.end_d")}
SELECT createddate, country, city_bucket,
  {sql_flag_select(FLAGS[1:])}
FROM flagged2 GROUP BY createddate, country, city_bucket"""

DAILY_AREA_KPIS_SQL = f"""WITH {sql_scored_ctes()}
SELECT createddate, area_code, country, count(*)::BIGINT AS ride_count,
  count(*) FILTER (WHERE issue_type = 'increase_pricing')::BIGINT AS increase_pricing_rides,
  count(*) FILTER (WHERE issue_type = 'decrease_pricing')::BIGINT AS decrease_pricing_rides,
  count(*) FILTER (WHERE issue_type = 'increase_non_issue')::BIGINT AS increase_non_issue_rides,
  count(*) FILTER (WHERE issue_type = 'rounding')::BIGINT AS rounding_rides,
  count(*) FILTER (WHERE issue_type = 'matched')::BIGINT AS matched_rides,
  count(*) FILTER (WHERE upfrontscenario = 'withinA')::BIGINT AS withinA_rides,
  count(*) FILTER (WHERE upfrontscenario = 'withinB')::BIGINT AS withinB_rides,
  count(*) FILTER (WHERE upfrontscenario = 'beyondB')::BIGINT AS beyondB_rides,
  count(*) FILTER (WHERE scaleddistance > 0)::BIGINT AS scaled_distance_rides,
  {sql_mean("sum(fare_diff)", "count(fare_diff)", 4)} AS avg_fare_diff,
  CAST(coalesce(round(sum(residual) FILTER (WHERE issue_type = 'increase_pricing'), 2), 0) AS DECIMAL(12,2)) AS sum_pricing_residual,
""" + ",\n".join(
    f"  {sql_rate(f'count(*) FILTER (WHERE {cond})', 'count(*)', 4)} AS pct_{k}"
    for k, cond in [
        ("increase_pricing", "issue_type = 'increase_pricing'"), ("decrease_pricing", "issue_type = 'decrease_pricing'"),
        ("increase_non_issue", "issue_type = 'increase_non_issue'"), ("rounding", "issue_type = 'rounding'"),
        ("withinB", "upfrontscenario = 'withinB'"), ("beyondB", "upfrontscenario = 'beyondB'"),
    ]
) + "\nFROM scored GROUP BY createddate, area_code, country"

DAILY_DIGEST_SQL = f"""WITH {sql_scored_ctes("d.createddate BETWEEN p.report_d - 28 AND p.report_d", dedupe=False)}
SELECT createddate, area_code, country, upfrontscenario, issue_type, count(*)::BIGINT AS ride_count,
  CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS sum_fare_diff,
  {sql_mean("sum(fare_diff)", "count(fare_diff)", 4)} AS avg_fare_diff,
  CAST(round(sum(residual), 2) AS DECIMAL(12,2)) AS sum_residual,
  {sql_mean("sum(residual)", "count(residual)", 4)} AS avg_residual,
  CAST(round(sum(non_issue), 2) AS DECIMAL(12,2)) AS sum_non_issue,
  count(*) FILTER (WHERE lower(dropoffatdestination) = 'false')::BIGINT AS dropoff_not_at_dest_rides,
  count(*) FILTER (WHERE scaleddistance > 0)::BIGINT AS scaled_distance_rides,
  count(*) FILTER (WHERE surge_tolerance)::BIGINT AS surge_mismatch_rides,
  count(*) FILTER (WHERE pd_tolerance)::BIGINT AS pd_mismatch_rides
FROM scored GROUP BY createddate, area_code, country, upfrontscenario, issue_type"""

