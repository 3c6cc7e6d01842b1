"""When did a city's fares shift, and what would a wider time band change?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.functions.money import money_sum, rate
from farewise.functions.text import is_true_text, lower_eq
from farewise.operators.scoring import shock, with_components
from farewise.plans.context import open_data, sql_rate, sql_scored_ctes
from farewise.plans.daily import DAILY_CITY_KPIS_SQL, FLAGS, daily_city_kpis


def find_rate_breaks(spark: SparkSession, location: str, start=None, end=None, min_days: int = 7) -> DataFrame:
    """The day on which each city's fare KPIs shifted most, and how many cities of the market shifted with it.

    Every date with at least ``min_days`` days of rides on both sides is tried: the share of
    flagged rides before it is compared with the share from it on, against the spread that
    equal shares would have.  Many cities on one date hint at a release, one alone at a local setting.
    """
    data = open_data(spark, location)
    daily = daily_city_kpis(spark, data, start, end)
    counts = daily.select("country", "city_bucket", "createddate", "ride_count", *[F.col(f"{f}_rides").alias(f) for f in FLAGS[1:]])
    series = ["country", "city_bucket", "kpi"]
    long = counts.unpivot(["country", "city_bucket", "createddate", "ride_count"], list(FLAGS[1:]), "kpi", "flagged")
    every, before = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("createddate").rowsBetween(Window.unboundedPreceding, -1)
    tried = long.withColumns({
        "days": F.count("*").over(every), "days_before": F.count("*").over(before),
        "n": F.sum("ride_count").over(before), "k": F.sum("flagged").over(before),
        "m": F.sum("ride_count").over(every), "l": F.sum("flagged").over(every),
    })
    tried = tried.filter((F.col("days_before") >= min_days) & (F.col("days") - F.col("days_before") >= min_days) & (F.col("l") > 0) & (F.col("l") < F.col("m")))
    tried = tried.withColumns({"p": F.col("l") / F.col("m"), "m": F.col("m") - F.col("n"), "l": F.col("l") - F.col("k")})
    change = F.col("l") / F.col("m") - F.col("k") / F.col("n")
    tried = tried.withColumn("score", change * change / (F.col("p") * (1 - F.col("p")) * (1 / F.col("n") + 1 / F.col("m"))))
    best = Window.partitionBy(*series).orderBy(F.round("score", 6).desc(), "createddate")
    # Shares are compared in whole numbers, so equal ones have no direction.
    way = F.signum((F.col("l") * F.col("n") - F.col("k") * F.col("m")).cast("double"))
    found = tried.withColumn("place", F.row_number().over(best)).filter("place = 1").withColumn("way", way)
    # One row for each market and KPI with the breaks of its cities: a city isn't alike to itself.
    breaks = found.groupBy("country", "kpi").agg(F.collect_list(F.struct("createddate", "way")).alias("breaks"))
    alike = F.filter("breaks", lambda b: (F.abs(F.datediff(b["createddate"], F.col("createddate"))) <= 1) & (b["way"] == F.col("way")))
    return found.join(breaks, ["country", "kpi"]).select(
        *series, F.col("createddate").alias("break_date"), rate(F.col("k"), F.col("n"), 2).alias("pct_before"),
        rate(F.col("l"), F.col("m"), 2).alias("pct_after"), "score", (F.size(alike) - 1).cast("bigint").alias("cities_alike"),
    )


def widen_band_a(spark: SparkSession, location: str, start=None, end=None, percents: tuple[int, ...] = (25, 30, 40, 50)) -> DataFrame:
    """How many rides would pay their quoted ride value if band A reached ``percent`` beyond the estimated time, and what that costs.

    Rides of band B that ended at their destination move into band A if they took no longer than
    that.  All percents are worked out in one pass.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    rides = with_components(data.scored(start, end))
    can_move = lower_eq("upfrontscenario", "withinb") & is_true_text("dropoffatdestination")
    sums = [F.count(F.lit(1)).alias("rides"), F.count_if(shock("fare_diff", cfg=data.cfg)).alias("shocks_now")]
    percents = sorted(set(percents))
    for p in percents:
        moves = F.coalesce(can_move & (F.col("actualtime") * 100 <= F.col("appliedestimatetime") * (100 + p)), F.lit(False))
        then = F.when(moves, F.col("fare_diff") - F.col("d_ridevalue")).otherwise(F.col("fare_diff"))
        sums.append(F.struct(
            F.lit(p).alias("percent"), F.count_if(moves).alias("moved_rides"), F.count_if(shock(then, cfg=data.cfg)).alias("shocks_then"),
            money_sum(F.when(moves, -F.col("d_ridevalue"))).alias("revenue_change"),
        ).alias(f"at_{p}"))
    each = rides.groupBy("country").agg(*sums).select("country", "rides", "shocks_now", F.inline(F.array(*[f"at_{p}" for p in percents])))
    return each.select(
        "country", "percent", "rides", "moved_rides", "shocks_now", "shocks_then",
        rate(F.col("shocks_then"), F.col("rides"), 2).alias("pct_shock_then"), "revenue_change",
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

FIND_RATE_BREAKS_SQL = f"""WITH daily AS ({DAILY_CITY_KPIS_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT country, city_bucket, '{f}' AS kpi, createddate AS d, ride_count AS r, {f}_rides AS f FROM daily" for f in FLAGS[1:])}
),
split AS (
  SELECT c.country, c.city_bucket, c.kpi, c.d, count(*) FILTER (WHERE x.d < c.d) AS days0, count(*) FILTER (WHERE x.d >= c.d) AS days1,
    sum(x.r) FILTER (WHERE x.d < c.d) AS n, sum(x.f) FILTER (WHERE x.d < c.d) AS k, sum(x.r) FILTER (WHERE x.d >= c.d) AS m, sum(x.f) FILTER (WHERE x.d >= c.d) AS l
  FROM long c JOIN long x ON x.country = c.country AND x.city_bucket = c.city_bucket AND x.kpi = c.kpi GROUP BY ALL
),
scores AS (
  SELECT *, sign(l * n - k * m) AS way,
    pow(l / m - k / n, 2) / ((k + l) / (n + m) * (1 - (k + l) / (n + m)) * (1 / n + 1 / m)) AS score
  FROM (SELECT * REPLACE (n::DOUBLE AS n, m::DOUBLE AS m, k::DOUBLE AS k, l::DOUBLE AS l) FROM split)
  WHERE days0 >= 7 AND days1 >= 7 AND k + l > 0 AND k + l < n + m
),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY country, city_bucket, kpi ORDER BY round(score, 6) DESC, d) = 1)
SELECT b.country, b.city_bucket, b.kpi, b.d AS break_date, {sql_rate("b.k", "b.n", 2)} AS pct_before, {sql_rate("b.l", "b.m", 2)} AS pct_after, b.score,
  (SELECT count(*) FROM best o WHERE o.country = b.country AND o.kpi = b.kpi AND o.city_bucket <> b.city_bucket AND abs(o.d - b.d) <= 1 AND o.way = b.way) AS cities_alike
FROM best b"""

WIDEN_BAND_A_SQL = f"""WITH {sql_scored_ctes()},
rides AS (
  SELECT s.country, s.fare_diff, s.d_ridevalue, s.at_dest AND lower(s.upfrontscenario) = 'withinb' AS able, u.actualtime, u.appliedestimatetime
  FROM scored s JOIN ride_upfront u ON u.rideid = s.rideid
),
moved AS (
  SELECT r.*, p.percent, coalesce(able AND actualtime <= appliedestimatetime * (1 + percent * 0.01), false) AS moves FROM rides r CROSS JOIN (VALUES (25), (30), (40), (50)) p(percent)
)
SELECT country, percent, count(*)::BIGINT AS rides, count(*) FILTER (WHERE moves)::BIGINT AS moved_rides,
  count(*) FILTER (WHERE fare_diff > 0.01)::BIGINT AS shocks_now,
  count(*) FILTER (WHERE fare_diff - CASE WHEN moves THEN d_ridevalue ELSE 0 END > 0.01)::BIGINT AS shocks_then,
  {sql_rate("count(*) FILTER (WHERE fare_diff - CASE WHEN moves THEN d_ridevalue ELSE 0 END > 0.01)", "count(*)", 2)} AS pct_shock_then,
  coalesce(-sum(d_ridevalue) FILTER (WHERE moves), 0)::DECIMAL(12,2) AS revenue_change
FROM moved GROUP BY country, percent"""
