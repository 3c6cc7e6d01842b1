"""The assembled daily reports: channel summary, watched-city rollup, KPI grid and shift list.

Each report is one aggregation of the rides into a small daily series, one
window over that series (range frames by calendar date) and a filter to the
report date.  Reshaping to the published layout works on a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators.history import with_history
from farewise.plans import daily
from farewise.plans.context import FareData, open_data
from farewise.plans.daily import AREA_KPIS, KPIS, area_series

# Report names of each KPI's columns: (delta stem, 7-day mean, shift flag, exception stem, ride-count column).
SUMMARY_NAMES = {
    "pct_cumulative_shock": ("delta_cumulative_pp", "avg7_pct_cumulative_shock", "major_shift_cumulative", "cumulative", None),
    "pct_increase_pricing": ("delta_pp", "avg7_pct", "major_shift_vs_7d_avg", "residual", None),
    "pct_rounding": ("delta_rounding_pp", "avg7_pct_rounding", "major_shift_rounding", "rounding", "rounding_rides"),
    "pct_surcharge_mismatch": ("delta_surcharge_pp", "avg7_pct_surcharge_mismatch", "major_shift_surcharge_mismatch", "surcharge", "surcharge_mismatch_rides"),
    "pct_pickup_mismatch": ("delta_pickup_pp", "avg7_pct_pickup_mismatch", "major_shift_pickup_mismatch", "pickup", "pickup_mismatch_rides"),
    "pct_surge_mismatch": ("delta_surge_pp", "avg7_pct_surge_mismatch", "major_shift_surge_mismatch", "surge", "surge_mismatch_rides"),
    "pct_pd_mismatch": ("delta_pd_pp", "avg7_pct_pd_mismatch", "major_shift_pd_mismatch", "pd", "pd_mismatch_rides"),
}
_STATS = ("value", "dod", "wow", "mom", "avg7", "major_shift", "avg28", "sd28", "exception", "v1", "v2")
_SEGMENT = ["grain", "country", "city_bucket"]
#: What identifies and describes a watched city on a day, beside its KPIs.
AREA_IDS = ["area_code", "country", "ride_count", "scaled_distance_rides", "sum_pricing_residual"]


def summary_history(data: FareData, day: dt.date) -> DataFrame:
    """Market and city history of the seven KPIs on the report date, one row per segment and KPI."""
    series = daily.country_and_city_series(data, day - dt.timedelta(days=28), day)
    ids = ["ride_count", "spillover_recovery_rides", "pct_spillover_recovery"] + [
        n[4] for n in SUMMARY_NAMES.values() if n[4]
    ]
    long = series.unpivot([*_SEGMENT, "createddate", *ids], list(KPIS), "kpi", "value")
    return with_history(long, _SEGMENT).filter(F.col("createddate") == F.lit(day))


def _wide(hist: DataFrame, keys: list[str], kpis, stats) -> DataFrame:
    """Pivot a long history to one row per segment with ``<kpi>__<stat>`` columns (explicit values: one pass)."""
    aggs = [F.first(s, ignorenulls=True).alias(s) for s in stats]
    wide = hist.groupBy(*keys).pivot("kpi", list(kpis)).agg(*aggs)
    return wide.select(*keys, *[F.col(f"{k}_{s}").alias(f"{k}__{s}") for k in kpis for s in stats])


def daily_channel_summary(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Main daily report: market and city rows for D with seven KPIs, deltas, 7-day shift, 28-day exceptions, trend, spillover."""
    data = open_data(spark, location)
    day = data.report_date(day)
    hist = summary_history(data, day)
    counts = [n[4] for n in SUMMARY_NAMES.values() if n[4]]
    keys = [*_SEGMENT, "ride_count", "spillover_recovery_rides", "pct_spillover_recovery", *counts]
    wide = _wide(hist, keys, KPIS, _STATS)
    is_country = F.col("grain") == "country"
    cols = [
        "grain", F.lit(day).alias("report_date"), "country", "city_bucket", "ride_count",
        "spillover_recovery_rides", "pct_spillover_recovery",
    ]
    for kpi, (delta, avg7, shift, exc, rides_col) in SUMMARY_NAMES.items():

        def c(stat: str, k: str = kpi):
            return F.col(f"{k}__{stat}")

        if rides_col:
            cols.append(rides_col)
        cols += [
            c("value").alias(kpi),
            c("dod").alias(f"dod_{delta}"), c("wow").alias(f"wow_{delta}"), c("mom").alias(f"mom_{delta}"),
            c("avg7").alias(avg7), c("major_shift").alias(shift),
            c("avg28").alias(f"avg28_{kpi}"), c("sd28").alias(f"sd28_{kpi}"), c("exception").alias(f"exception_28d_2sd_{exc}"),
        ]
        if kpi == "pct_cumulative_shock":
            cols += [F.when(is_country, c("v1")).alias("cum_trend_t1"), F.when(is_country, c("v2")).alias("cum_trend_t2")]
        if kpi == "pct_increase_pricing":
            cols += [F.when(is_country, c("v1")).alias("res_trend_t1"), F.when(is_country, c("v2")).alias("res_trend_t2")]
    # Published order: country rows before city rows, then market and city (a handful of rows).
    return wide.select(*cols).orderBy(
        F.col("grain").asc(), F.col("country").asc_nulls_last(), F.col("city_bucket").asc_nulls_first()
    )


def watched_area_history(data: FareData, day: dt.date, kpis=AREA_KPIS) -> DataFrame:
    """History of gross area KPIs for the watched cities on the report date."""
    start = day - dt.timedelta(days=28)
    scored = data.scored(start, day).filter(F.col("area_code").isin(*data.cfg.watchlist))
    series = area_series(scored)
    long = series.unpivot(["createddate", *AREA_IDS], list(kpis), "kpi", "value")
    return with_history(long, ["area_code", "country"], places=4).filter(F.col("createddate") == F.lit(day))


def watchlist_rollup(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Eight watched cities on D: six gross rates and the mean gap, each with its 7-day mean and shift flag and day, week, 28-day deltas.

    Deltas of rates are in percentage points, those of the mean gap in the
    market's currency.  Rides with a scaled distance and the summed pricing
    residual stand beside them.
    """
    data = open_data(spark, location)
    day = data.report_date(day)
    kpis = (*AREA_KPIS, "avg_fare_diff")
    stats = ("value", "avg7", "major_shift", "dod", "wow", "mom")
    wide = _wide(watched_area_history(data, day, kpis), AREA_IDS, kpis, stats)
    cols = [F.lit(day).alias("report_date"), *AREA_IDS]
    for k in kpis:
        name, unit = (k[4:], "_pp") if k in AREA_KPIS else (k, "")
        cols += [
            F.col(f"{k}__value").alias(k), F.col(f"{k}__avg7").alias(f"avg7_{k}"),
            F.col(f"{k}__major_shift").alias(f"major_shift_{name}"),
            *[F.col(f"{k}__{s}").alias(f"{s}_{name}{unit}") for s in ("dod", "wow", "mom")],
        ]
    # Published order: by market, busiest city first.
    return wide.select(*cols).orderBy(F.col("country").asc_nulls_last(), F.col("ride_count").desc())


def major_shift_list(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Watched cities and KPIs whose rate on D is above the previous seven days' mean, with baseline and deltas."""
    data = open_data(spark, location)
    day = data.report_date(day)
    hist = watched_area_history(data, day)
    return hist.filter(F.col("value") > F.col("avg7")).select("area_code", "country", "kpi", "value", "avg7", "dod", "wow")


GRID_MEASURES = (("%inc", "value"), ("DoD", "dod"), ("WoW", "wow"), ("MoM", "mom"))


def kpi_grid(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Per market and KPI: rate and its day, week and 28-day change by major city, Others and Total, one decimal.

    Total is the market row itself, not a mean of cities; a major city without
    rides on D shows 0.0, and a change without a day to compare with is NULL.  ``warning`` is the market's 7-day shift flag.
    """
    data = open_data(spark, location)
    day = data.report_date(day)
    hist = summary_history(data, day)
    label = F.when(F.col("grain") == "country", F.lit("Total")).otherwise(F.col("city_bucket"))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.round(F.col(s), 1).alias("v")) for m, s in GRID_MEASURES])
    cells = hist.select("country", "kpi", label.alias("column"), F.inline(rows))
    warning = hist.filter(F.col("grain") == "country").select("country", "kpi", F.col("major_shift").alias("warning"))
    cities = [c for cs in data.cfg.major_cities.values() for c in cs]
    columns = [*cities, "Others", "Total"]
    grid = cells.groupBy("country", "kpi", "measure").pivot("column", columns).agg(F.first(F.struct("v")))
    zero = F.lit(0).cast("decimal(12,1)")
    out = [F.col("country"), F.col("kpi"), F.col("measure")]
    for city in columns:
        own = F.lit(True) if city in ("Others", "Total") else F.col("country").isin(
            *[m for m, cs in data.cfg.major_cities.items() if city in cs]
        )
        out.append(F.when(own, F.when(F.col(city).isNull(), zero).otherwise(F.col(city)["v"])).cast("decimal(12,1)").alias(city))
    return grid.select(*out).join(warning, ["country", "kpi"], "left")
