"""Comparing a daily rate with its own history, by calendar date.

History is looked up with range frames over ``unix_date(createddate)``, so a
missing day stays missing (a row offset would silently use an older day).
All comparisons for every KPI share one window specification, so Spark plans
a single exchange and a single ``Window`` node over the small daily series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewise.functions.money import double_to_places, exact_mean


def long_series(daily: DataFrame, keys: Sequence[str], kpis: Sequence[str]) -> DataFrame:
    """One row per key, date and KPI: ``(*keys, createddate, kpi, value)``."""
    return daily.unpivot([*keys, "createddate"], list(kpis), "kpi", "value")


def with_history(series: DataFrame, keys: Sequence[str], places: int = 2) -> DataFrame:
    """Add day, week and 28-day lookups, the 7-day mean and the 28-day mean and sample deviation.

    ``series`` is a long series from :func:`long_series`.  Every statistic
    covers only days present in the frame.
    """
    w = Window.partitionBy(*keys, "kpi").orderBy(F.unix_date("createddate"))

    def at(k: int):
        return F.max("value").over(w.rangeBetween(-k, -k))

    w7 = w.rangeBetween(-7, -1)
    w28 = w.rangeBetween(-28, -1)
    out = series.withColumns(
        {
            "v1": at(1),
            "v2": at(2),
            "v7": at(7),
            "v28": at(28),
            "_s7": F.sum("value").over(w7),
            "_n7": F.count("value").over(w7),
            "_s28": F.sum("value").over(w28),
            "_n28": F.count("value").over(w28),
            "_sd28": F.stddev_samp(F.col("value").cast("double")).over(w28),
        }
    )
    dtype = f"decimal(12,{places})"
    out = out.withColumns(
        {
            "avg7": exact_mean(F.col("_s7"), F.col("_n7"), places, places),
            "avg28": exact_mean(F.col("_s28"), F.col("_n28"), 2, places),
            "sd28": F.when(F.col("_n28") >= 2, double_to_places(F.col("_sd28"), 4)),
            "dod": (F.col("value") - F.col("v1")).cast(dtype),
            "wow": (F.col("value") - F.col("v7")).cast(dtype),
            "mom": (F.col("value") - F.col("v28")).cast(dtype),
        }
    )
    threshold = (F.col("avg28") + F.lit(2) * F.col("sd28")).cast("decimal(12,4)")
    out = out.withColumns(
        {
            "major_shift": F.coalesce(F.col("value") > F.col("avg7"), F.lit(False)),
            "threshold": threshold,
        }
    )
    out = out.withColumn("exception", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))
    return out.drop("_s7", "_n7", "_s28", "_n28", "_sd28")
