"""Net fare shocks: the daily headline, its backfill, cause mix, recovery monitor and recovery lags.

A ride that collects the previous ride's unpaid balance as a fine looks like a
shock but is not one; it stays in the ride count and leaves the shock count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewise.functions.money import avg_money, fraction, money_sum, rate, zero
from farewise.functions.text import card_flag, currency
from farewise.operators import causes, flags
from farewise.operators.scoring import shock
from farewise.plans.context import (
    FareData,
    as_date,
    sql_mean,
    sql_previous_ride_cte,
    sql_rate,
    sql_scored_ctes,
    open_data,
)
from farewise.plans.storage import output_path, write_date_partitions

HEADLINE_COLUMNS = [
    "report_date", "country", "completed_rides", "shocks_gross", "spillover_excluded", "shocks_net",
    "pct_shock_net", "excess_fare_net", "avg_overcharge_net", "currency",
]


def day_with_recovery(data: FareData, day: dt.date) -> DataFrame:
    """Scored rides of one day with the recovery flag, previous rides searched over the alert lookback."""
    lo = day - dt.timedelta(days=data.cfg.alert_lookback_days)
    return data.with_recovery(data.scored(day, day), lo, day, rides_from=day)


def headline(rides: DataFrame, data: FareData) -> DataFrame:
    """Headline aggregates per report date and market over rides carrying ``spillover_recovery``."""
    is_shock = shock("fare_diff", cfg=data.cfg)
    net = is_shock & ~F.col("spillover_recovery")
    net_gap = F.when(net, F.col("fare_diff"))
    out = rides.groupBy(F.col("createddate").alias("report_date"), "country").agg(
        F.count(F.lit(1)).alias("completed_rides"),
        F.count_if(is_shock).alias("shocks_gross"),
        F.count_if(is_shock & F.col("spillover_recovery")).alias("spillover_excluded"),
        F.count_if(net).alias("shocks_net"),
        money_sum(net_gap).alias("excess_fare_net"),
        avg_money(net_gap, 2).alias("avg_overcharge_net"),
    )
    out = out.withColumn("pct_shock_net", rate(F.col("shocks_net"), F.col("completed_rides"), 2))
    return out.withColumn("currency", currency("country", data.cfg)).select(*HEADLINE_COLUMNS)


def net_shock_headline(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Alert headline for report date D per market: gross shocks, recoveries excluded, net shocks, rate and excess."""
    data = open_data(spark, location)
    day = data.report_date(day)
    return headline(day_with_recovery(data, day), data)


def headline_range(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """The headline of every date in ``[start, end]`` in one pass.

    Previous rides are found once over ``[start - 30, end]``; a previous ride
    only counts when its business date lies within 30 days before the ride's
    own date, which is the per-date lookback of the daily headline.
    """
    days = data.cfg.alert_lookback_days
    rides = data.with_recovery(
        data.scored(start, end), start - dt.timedelta(days=days), end, window_days=days, rides_from=start
    )
    return headline(rides, data)


def backfill_headline(spark: SparkSession, location: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Recompute the headline for every date of a range and publish it partitioned by report date.

    The rows are written with dynamic partition overwrite, so a rerun or an
    overlapping range replaces only its own dates.  Returns the published
    rows of the range.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    path = output or output_path(spark, data.location, "headline_history")
    rows = headline_range(data, start, end)
    write_date_partitions(rows, path, dates=[start + dt.timedelta(days=i) for i in range((end - start).days + 1)])
    # An explicit schema reads an empty result back as empty rather than failing.
    published = spark.read.schema(rows.schema).parquet(path)
    return published.filter(F.col("report_date").between(F.lit(start), F.lit(end))).select(*HEADLINE_COLUMNS)


def headline_restatement(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Each day's headline as it was published, beside the one that all receipts give.

    The daily run of D sees the receipts that arrived before 06:00 UTC on D + 1.  Both
    versions come from one pass: a ride counts in the published one if its receipt was there,
    which for a receipt without an arrival time is not known.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    days = data.cfg.alert_lookback_days
    rides = data.with_recovery(
        data.scored(start, end), start - dt.timedelta(days=days), end, window_days=days, rides_from=start
    )
    run_at = F.date_add("createddate", 1).cast("timestamp_ntz") + F.expr("interval 6 hours")
    there = F.coalesce(F.col("receipttime") < run_at, F.lit(False))
    net = shock("fare_diff", cfg=data.cfg) & ~F.col("spillover_recovery")
    out = rides.groupBy(F.col("createddate").alias("report_date"), "country").agg(
        F.count_if(there).alias("completed_rides_published"),
        F.count(F.lit(1)).alias("completed_rides_final"),
        F.count_if(there & net).alias("_published"),
        F.count_if(net).alias("_final"),
        money_sum(F.when(there & net, F.col("fare_diff"))).alias("excess_fare_net_published"),
        money_sum(F.when(net, F.col("fare_diff"))).alias("excess_fare_net_final"),
    )
    published = rate(F.col("_published"), F.col("completed_rides_published"), 2)
    final = rate(F.col("_final"), F.col("completed_rides_final"), 2)
    return out.select(
        "report_date", "country", "completed_rides_published", "completed_rides_final",
        published.alias("pct_shock_net_published"), final.alias("pct_shock_net_final"),
        (final - published).cast("decimal(12,2)").alias("delta_pp"),
        "excess_fare_net_published", "excess_fare_net_final",
    )


# Columns of the watch page.
LATEST_RUN_COLUMNS = ["report_date", "country", "completed_rides", "shocks_net", "pct_shock_net", "excess_fare_net"]


def latest_runs(spark: SparkSession, location: str, start=None, end=None, n: int = 3, published: str | None = None) -> DataFrame:
    """Published headline rows of the ``n`` most recent report dates, for the watch page.

    ``published`` is the folder of a headline history that a scheduled backfill
    keeps; it is only read.  Without one, the history is built first.
    """
    if published:
        history = spark.read.parquet(published)
        for bound, inside in ((start, F.col("report_date") >= F.lit(as_date(start))), (end, F.col("report_date") <= F.lit(as_date(end)))):
            history = history if bound is None else history.filter(inside)
    else:
        history = backfill_headline(spark, location, start, end)
    latest = history.select("report_date").distinct().orderBy(F.col("report_date").desc()).limit(n)
    return history.join(latest, "report_date", "left_semi").select(*LATEST_RUN_COLUMNS)


def spillover_baseline(spark: SparkSession, location: str, day=None, days: int = 30) -> DataFrame:
    """Per market over the ``days`` days up to D: how many gross shocks are recoveries counted twice, and the net rate.

    Each ride's previous ride counts only within the alert lookback before its
    own date, exactly as the daily headline sees it, so the counts equal the
    sum of the daily headlines over the window.  One pass, like the backfill.
    """
    data = open_data(spark, location)
    end = data.report_date(day)
    start = end - dt.timedelta(days=days - 1)
    lookback = data.cfg.alert_lookback_days
    rides = data.with_recovery(
        data.scored(start, end), start - dt.timedelta(days=lookback), end, window_days=lookback, rides_from=start
    )
    is_shock = shock("fare_diff", cfg=data.cfg)
    twice = is_shock & F.col("spillover_recovery")
    out = rides.groupBy("country").agg(
        F.count(F.lit(1)).alias("completed_rides"),
        F.count_if(is_shock).alias("shocks_gross"),
        F.count_if(twice).alias("shocks_counted_twice"),
    )
    out = out.withColumn("shocks_net", F.col("shocks_gross") - F.col("shocks_counted_twice"))
    return out.select(
        F.lit(start).alias("window_start"),
        F.lit(end).alias("window_end"),
        "country",
        "completed_rides",
        "shocks_gross",
        "shocks_counted_twice",
        rate(F.col("shocks_counted_twice"), F.col("shocks_gross"), 2).alias("pct_counted_twice"),
        "shocks_net",
        rate(F.col("shocks_gross"), F.col("completed_rides"), 2).alias("pct_shock_gross"),
        rate(F.col("shocks_net"), F.col("completed_rides"), 2).alias("pct_shock_net"),
    )


def net_shocks_caused(data: FareData, day: dt.date) -> DataFrame:
    """Net shocks of one day with the alert's cause."""
    rides = day_with_recovery(data, day)
    rides = flags.with_surcharge_flags(flags.with_multiplier_flags(rides, data.cfg))
    rides = rides.filter(shock("fare_diff", cfg=data.cfg) & ~F.col("spillover_recovery"))
    return causes.with_alert_cause(rides, data.cfg)


def net_cause_mix(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Net shocks of report date D by market and alert cause: count, share of the market's net shocks, excess."""
    data = open_data(spark, location)
    day = data.report_date(day)
    per = net_shocks_caused(data, day).groupBy("country", "cause_bucket").agg(
        F.count(F.lit(1)).alias("shock_rides_net"), money_sum(F.col("fare_diff")).alias("excess_fare_net")
    )
    market = F.sum("shock_rides_net").over(Window.partitionBy("country"))
    return per.select(
        "country", "cause_bucket", "shock_rides_net",
        rate(F.col("shock_rides_net"), market, 2).alias("pct_of_net"), "excess_fare_net",
    )


def spillover_monitor(spark: SparkSession, location: str, day=None) -> DataFrame:
    """Recoveries of report date D, shock or not, by market, payment method and card flag, with the amount recovered."""
    data = open_data(spark, location)
    day = data.report_date(day)
    rec = day_with_recovery(data, day).filter(F.col("spillover_recovery"))
    return rec.groupBy(
        "country", F.col("modeofpayment").alias("payment_method"), card_flag("cardflag").alias("card_flag")
    ).agg(F.count(F.lit(1)).alias("recovery_leg_rides"), money_sum(zero("cancellationfine")).alias("amount_recovered"))


def recovery_lag_profile(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """How long after the balance-leaving ride a spillover is recovered: shares within 24 h, 7 and 30 days, longest lag."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    lo = start - dt.timedelta(days=data.cfg.alert_lookback_days)
    rec = data.with_recovery(data.scored(start, end), lo, end, rides_from=start).filter(F.col("spillover_recovery"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("prev_created"), F.col("created"))
    hour = 3600 * 10**6
    rec = rec.withColumn("_lag", lag_us)
    out = rec.groupBy("country").agg(
        F.count(F.lit(1)).alias("recoveries"),
        F.count_if(F.col("_lag") <= 24 * hour).alias("_d1"),
        F.count_if(F.col("_lag") <= 7 * 24 * hour).alias("_d7"),
        F.count_if(F.col("_lag") <= 30 * 24 * hour).alias("_d30"),
        F.max("_lag").alias("_max"),
    )
    return out.select(
        "country", "recoveries",
        rate(F.col("_d1"), F.col("recoveries"), 2).alias("pct_24h"),
        rate(F.col("_d7"), F.col("recoveries"), 2).alias("pct_7d"),
        rate(F.col("_d30"), F.col("recoveries"), 2).alias("pct_30d"),
        fraction(F.col("_max"), F.lit(hour), 2).alias("max_lag_hours"),
    )


def sanity_bands(spark: SparkSession, location: str, bands: DataFrame, day=None) -> DataFrame:
    """Compare a day's volume, net shock rate and net cause shares with caller-supplied ranges.

    ``bands`` has ``country, metric, low, high``; metrics are
    ``completed_rides``, ``pct_shock_net`` and ``pct_of_net:<cause>``.
    """
    data = open_data(spark, location)
    day = data.report_date(day)
    rides = day_with_recovery(data, day)
    rides = flags.with_surcharge_flags(flags.with_multiplier_flags(rides, data.cfg))
    net = shock("fare_diff", cfg=data.cfg) & ~F.col("spillover_recovery")
    rides = causes.with_alert_cause(rides, data.cfg).withColumn("cause", F.when(net, F.col("cause_bucket")))
    # One pass over the day: rides per cause, NULL for those that are no net shock.
    per = rides.groupBy("country", "cause").agg(F.count(F.lit(1)).alias("n"))
    per = per.groupBy("country").agg(
        F.sum("n").alias("completed"),
        F.coalesce(F.sum(F.when(F.col("cause").isNotNull(), F.col("n"))), F.lit(0)).alias("shocks"),
        F.collect_list(F.when(F.col("cause").isNotNull(), F.struct("cause", "n"))).alias("causes"),
    )

    def metric(name: Column, value: Column) -> Column:
        return F.struct(name.alias("metric"), value.cast("double").alias("value"))

    totals = F.array(
        metric(F.lit("completed_rides"), F.col("completed")),
        metric(F.lit("pct_shock_net"), rate(F.col("shocks"), F.col("completed"), 2)),
    )
    shares = F.transform("causes", lambda c: metric(F.concat(F.lit("pct_of_net:"), c["cause"]), rate(c["n"], F.col("shocks"), 2)))
    values = per.select("country", F.inline(F.concat(totals, shares)))
    b = bands.select(
        "country", "metric", F.col("low").cast("double").alias("low"), F.col("high").cast("double").alias("high")
    )
    out = b.join(values, ["country", "metric"], "left")
    within = F.coalesce((F.col("value") >= F.col("low")) & (F.col("value") <= F.col("high")), F.lit(False))
    return out.select("country", "metric", "low", "high", "value", within.alias("within"))


# Reference SQL (DuckDB) ------------------------------------------------------------------


def _sql_recovered(day_where: str, lo: str, hi: str) -> str:
    return f"""{sql_scored_ctes(day_where)}, {sql_previous_ride_cte(lo, hi)},
recovered AS (
  SELECT s.*, pr.prev_created, pr.prev_createddate, coalesce(pr.prev_balance_raw, 0) AS prev_outs,
    coalesce(pr.prev_balance_raw, 0) > 0 AND abs(coalesce(pr.prev_balance_raw, 0) - coalesce(s.cancellationfine, 0)) <= 0.02 AS recovery
  FROM scored s LEFT JOIN prev_ride pr ON pr.rideid = s.rideid
)"""


def _sql_headline(src: str) -> str:
    net = "fare_diff > 0.01 AND NOT recovery"
    return f"""SELECT createddate AS report_date, country, count(*)::BIGINT AS completed_rides,
  count(*) FILTER (WHERE fare_diff > 0.01)::BIGINT AS shocks_gross,
  count(*) FILTER (WHERE fare_diff > 0.01 AND recovery)::BIGINT AS spillover_excluded,
  count(*) FILTER (WHERE {net})::BIGINT AS shocks_net,
  {sql_rate(f"count(*) FILTER (WHERE {net})", "count(*)", 2)} AS pct_shock_net,
  CAST(coalesce(sum(fare_diff) FILTER (WHERE {net}), 0) AS DECIMAL(12,2)) AS excess_fare_net,
  {sql_mean(f"sum(fare_diff) FILTER (WHERE {net})", f"count(*) FILTER (WHERE {net})", 2)} AS avg_overcharge_net,
  CASE WHEN country = 'SA' THEN 'SAR' ELSE 'JOD' END AS currency
FROM {src} GROUP BY createddate, country"""


NET_SHOCK_HEADLINE_SQL = f"""WITH {_sql_recovered("d.createddate = p.report_d", "p.report_d - 30", "p.report_d")}
{_sql_headline("recovered")}"""

BACKFILL_HEADLINE_SQL = f"""WITH {_sql_recovered("d.createddate BETWEEN p.start_d AND p.end_d", "p.start_d - 30", "p.end_d")},
windowed AS (
  SELECT * REPLACE (
    CASE WHEN prev_createddate BETWEEN createddate - 30 AND createddate THEN recovery ELSE false END AS recovery)
  FROM recovered
)
{_sql_headline("windowed")}"""

HEADLINE_RESTATEMENT_SQL = f"""WITH {_sql_recovered("d.createddate BETWEEN p.start_d AND p.end_d", "p.start_d - 30", "p.end_d")},
judged AS (
  SELECT r.createddate, r.country, r.fare_diff,
    r.fare_diff > 0.01 AND NOT (r.recovery AND coalesce(r.prev_createddate BETWEEN r.createddate - 30 AND r.createddate, false)) AS net,
    coalesce(rr.receipttime < CAST(r.createddate + 1 AS TIMESTAMP) + INTERVAL 6 HOUR, false) AS early
  FROM recovered r JOIN ride_receipts rr ON rr.rideid = r.rideid
),
final AS (
  SELECT createddate, country, count(*) AS n, count(*) FILTER (WHERE net) AS k, sum(fare_diff) FILTER (WHERE net) AS x FROM judged GROUP BY ALL
),
published AS (
  SELECT createddate, country, count(*) AS n, count(*) FILTER (WHERE net) AS k, sum(fare_diff) FILTER (WHERE net) AS x
  FROM judged WHERE early GROUP BY ALL
),
rates AS (
  SELECT f.createddate AS report_date, f.country, coalesce(p.n, 0)::BIGINT AS n0, f.n::BIGINT AS n1,
    {sql_rate("p.k", "p.n", 2)} AS r0, {sql_rate("f.k", "f.n", 2)} AS r1, coalesce(p.x, 0) AS x0, coalesce(f.x, 0) AS x1
  FROM final f LEFT JOIN published p USING (createddate, country)
)
SELECT report_date, country, n0 AS completed_rides_published, n1 AS completed_rides_final, r0 AS pct_shock_net_published,
  r1 AS pct_shock_net_final, r1 - r0 AS delta_pp, x0 AS excess_fare_net_published, x1 AS excess_fare_net_final
FROM rates"""

LATEST_RUNS_SQL = f"""WITH h AS ({BACKFILL_HEADLINE_SQL})
SELECT report_date, country, completed_rides, shocks_net, pct_shock_net, excess_fare_net FROM h
WHERE report_date IN (SELECT DISTINCT report_date FROM h ORDER BY report_date DESC LIMIT 3)"""

SQL_ALERT_CAUSE = """CASE
    WHEN surge_zero_filled OR pd_zero_filled THEN '1_surge_or_pd_mismatch'
    WHEN within_a_dest AND round(coalesce(receipt_surcharge, 0) + coalesce(receipt_intercitysurcharge, 0), 2)
         <> round(coalesce(pc_surcharge, 0), 2) THEN '2_surcharge_mismatch'
    WHEN coalesce(cancellationfine, 0) + coalesce(vatoncancellationfine, 0) > 0.01 THEN '4_prior_unpaid_balance'
    WHEN coalesce(waitingcharges, 0) + coalesce(vatonwaitingcharges, 0) > 0.01 THEN '5_waiting_time'
    WHEN fare_diff <= 0.01 THEN '6_rounding'
    WHEN coalesce(additionaltimevalue, 0) > 0.01 AND at_dest THEN '7_additional_time'
    ELSE '8_unclassified' END"""

NET_CAUSE_MIX_SQL = f"""WITH {_sql_recovered("d.createddate = p.report_d", "p.report_d - 30", "p.report_d")},
per AS (
  SELECT country, {SQL_ALERT_CAUSE} AS cause_bucket, count(*)::BIGINT AS shock_rides_net,
         CAST(round(sum(fare_diff), 2) AS DECIMAL(12,2)) AS excess_fare_net
  FROM recovered WHERE fare_diff > 0.01 AND NOT recovery GROUP BY 1, 2
)
SELECT country, cause_bucket, shock_rides_net,
  {sql_rate("shock_rides_net", "sum(shock_rides_net) OVER (PARTITION BY country)", 2)} AS pct_of_net, excess_fare_net
FROM per"""

SPILLOVER_MONITOR_SQL = f"""WITH {_sql_recovered("d.createddate = p.report_d", "p.report_d - 30", "p.report_d")}
SELECT country, modeofpayment AS payment_method, coalesce(nullif(trim(cardflag), ''), '(none)') AS card_flag,
  count(*)::BIGINT AS recovery_leg_rides, CAST(round(sum(coalesce(cancellationfine, 0)), 2) AS DECIMAL(12,2)) AS amount_recovered
FROM recovered WHERE recovery GROUP BY 1, 2, 3"""

RECOVERY_LAG_PROFILE_SQL = f"""WITH {_sql_recovered("d.createddate BETWEEN p.start_d AND p.end_d", "p.start_d - 30", "p.end_d")},
lags AS (SELECT country, date_diff('microsecond', prev_created, created) AS lag FROM recovered WHERE recovery)
SELECT country, count(*)::BIGINT AS recoveries,
  {sql_rate("count(*) FILTER (WHERE lag <= 86400000000)", "count(*)", 2)} AS pct_24h,
  {sql_rate("count(*) FILTER (WHERE lag <= 604800000000)", "count(*)", 2)} AS pct_7d,
  {sql_rate("count(*) FILTER (WHERE lag <= 2592000000000)", "count(*)", 2)} AS pct_30d,
  CAST(CAST((2 * max(lag) * 100 + 3600000000) // 7200000000 AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS max_lag_hours
FROM lags GROUP BY country"""


SPILLOVER_BASELINE_SQL = f"""WITH {_sql_recovered("d.createddate BETWEEN p.report_d - 29 AND p.report_d", "p.report_d - 59", "p.report_d")},
windowed AS (
  SELECT * REPLACE (
    CASE WHEN prev_createddate BETWEEN createddate - 30 AND createddate THEN recovery ELSE false END AS recovery)
  FROM recovered
),
counts AS (
  SELECT country, count(*)::BIGINT AS completed_rides,
    count(*) FILTER (WHERE fare_diff > 0.01)::BIGINT AS shocks_gross,
    count(*) FILTER (WHERE fare_diff > 0.01 AND recovery)::BIGINT AS shocks_counted_twice
  FROM windowed GROUP BY country
)
SELECT p.report_d - 29 AS window_start, p.report_d AS window_end, country, completed_rides, shocks_gross,
  shocks_counted_twice, {sql_rate("shocks_counted_twice", "shocks_gross", 2)} AS pct_counted_twice,
  shocks_gross - shocks_counted_twice AS shocks_net,
  {sql_rate("shocks_gross", "completed_rides", 2)} AS pct_shock_gross,
  {sql_rate("shocks_gross - shocks_counted_twice", "completed_rides", 2)} AS pct_shock_net
FROM counts CROSS JOIN params p"""
