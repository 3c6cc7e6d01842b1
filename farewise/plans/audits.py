"""Audits of recorded pricing inputs: time bands, scenarios, additional time, charging path, quotes, charges, settlement.

Each rule is stated by the pricing documentation and checked here against
every recorded row, not a sample; none of them re-prices a ride.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.money import dec, money_sum, r2, zero
from farewise.functions.text import is_true_text, vat_factor
from farewise.operators import rides
from farewise.plans.context import sql_scored_ctes, open_data

BANDS = ("a_low", "a_high", "b_low", "b_high")


def _band_cols(band: str) -> tuple[str, str]:
    side, level = band.split("_")
    return f"timethreshholds{side}{level}value", f"timethreshholds{side}{level}percentage"


def threshold_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every stored band boundary against ``appliedestimatetime x 60 x (1 + pct/100)`` seconds, 1 s tolerance."""
    up = open_data(spark, location).tables.upfront
    aggs = []
    for band in BANDS:
        value, pct = _band_cols(band)
        expected = F.col("appliedestimatetime") * 60 * (F.lit(1) + F.col(pct) * dec("0.01"))
        err = F.when(F.col(value).isNotNull() & F.col(pct).isNotNull() & F.col("appliedestimatetime").isNotNull(), F.abs(F.col(value) - expected))
        aggs += [
            F.count(err).alias(f"{band}_checked"),
            F.count_if(err > 1).alias(f"{band}_mismatched"),
            F.max(err).cast("decimal(18,6)").alias(f"{band}_max"),
        ]
    one = up.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"{b}_checked").alias("checked_rides"),
                 F.col(f"{b}_mismatched").alias("mismatched_rides"), F.col(f"{b}_max").alias("max_abs_error"))
        for b in BANDS
    ])
    return one.select(F.inline(rows))


def derived_scenario() -> Column:
    """Scenario re-derived from actual time and the bands; 'unknown' only when no test can be evaluated."""
    s = F.col("actualtime") * 60
    in_a = s.between(F.col("timethreshholdsalowvalue"), F.col("timethreshholdsahighvalue"))
    var_ok = (F.col("actualtime") - F.col("appliedestimatetime")) <= F.col("maxwithinminutesvariance")
    in_b = s.between(F.col("timethreshholdsblowvalue"), F.col("timethreshholdsbhighvalue"))
    all_null = in_a.isNull() & var_ok.isNull() & in_b.isNull()
    return (
        F.when(all_null, "unknown")
        .when(F.coalesce(in_a, F.lit(False)) | F.coalesce(var_ok, F.lit(False)), "withinA")
        .when(F.coalesce(in_b, F.lit(False)), "withinB")
        .otherwise("beyondB")
    )


def scenario_audit(spark: SparkSession, location: str) -> DataFrame:
    """Re-derive each ride's upfront scenario and cross-count it with the stored label."""
    up = open_data(spark, location).tables.upfront
    df = up.select(F.lower("upfrontscenario").alias("stored"), derived_scenario().alias("derived"))
    per = df.groupBy("stored", "derived").agg(F.count(F.lit(1)).alias("rides"))
    return per.withColumn("agrees", F.coalesce(F.col("stored") == F.lower("derived"), F.lit(False)))


def additional_time_audit(spark: SparkSession, location: str) -> DataFrame:
    """Recompute additional minutes and value above band A (no fixed threshold) and count stored disagreements."""
    up = open_data(spark, location).tables.upfront
    cand = up.filter(
        (F.col("actualtime") * 60 > F.col("timethreshholdsahighvalue")) & ~is_true_text("appliedfixedtimethresholdapplied")
    )
    minutes = F.col("actualtime") - F.col("appliedestimatetime")
    value = r2(minutes * F.col("factorforadditionaltime"))
    comp = F.coalesce(F.col("additionaltimecomp"), dec("0.000"))
    return cand.groupBy(F.lower("upfrontscenario").alias("scenario")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.abs(comp - minutes) > dec("0.001")).alias("minutes_mismatch"),
        F.count_if(zero("additionaltimevalue") != value).alias("value_mismatch"),
    )


def expected_distance_path() -> Column:
    shorter = F.col("taximeterdistance") < F.col("appliedestimatedistance")
    in_limit = F.col("actualspeed") <= F.col("fixedspeedcap")
    return (
        F.when(shorter.isNull(), "unknown")
        .when(shorter, "estimate")
        .when(in_limit.isNull(), "unknown")
        .when(in_limit, "taximeter")
        .otherwise("speed_cap")
    )


def charging_path_audit(spark: SparkSession, location: str) -> DataFrame:
    """Expected charging distance and time path outside band A, cross-counted with the stored sources."""
    up = open_data(spark, location).tables.upfront
    scen = F.lower("upfrontscenario")
    df = up.filter(scen.isin("withinb", "beyondb")).select(
        scen.alias("scenario"),
        expected_distance_path().alias("expected_path"),
        F.col("chargingdistancesource").alias("stored_path"),
        F.when(scen == "withinb", "estimate_plus_additional").otherwise("actual").alias("_time_path"),
        "chargingtimesource",
    )
    differs = F.coalesce(F.col("chargingtimesource") != F.col("_time_path"), F.lit(True))
    return df.groupBy("scenario", "expected_path", "stored_path").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(differs).alias("time_path_mismatch")
    )


def min_fare_from_formula(col: Column) -> Column:
    """The number right after a leading 'max(' of a taximeter formula (case and blanks ignored), else NULL."""
    text = F.lower(F.regexp_replace(col, r"\s+", ""))
    num = F.regexp_extract(text, r"^max\(([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(num != "", num).try_cast("decimal(18,6)")


def quote_audit(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Diagnostic: does each charged quote equal max(base fare x surge, minimum fare) x PD x VAT?"""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.scored(start, end).withColumn("_min", min_fare_from_formula(F.col("taximeterformula")))
    expected = r2(
        F.greatest(F.col("pc_basefare") * F.col("pc_surgemultiplier"), F.col("_min"))
        * F.col("pc_discriminationmultiplier") * vat_factor("country", data.cfg)
    )
    checkable = (
        F.col("pc_value").isNotNull() & F.col("pc_basefare").isNotNull() & F.col("pc_surgemultiplier").isNotNull()
        & F.col("pc_discriminationmultiplier").isNotNull() & F.col("_min").isNotNull()
    )
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(checkable).alias("checkable"),
        F.count_if(checkable & (F.abs(F.col("pc_value") - expected) <= dec("0.01"))).alias("matching"),
        F.count_if(F.col("_min").isNull()).alias("no_min_fare"),
    )


def charge_audit(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Ride value against (taximeter + additional time) x surge x PD, and charging fare against ride value plus VAT."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.scored(start, end)
    expected = r2(
        (zero("taximeterfare") + zero("additionaltimevalue"))
        * F.col("ride_surgemultiplier") * F.col("ride_discriminationmultiplier")
    )
    df = df.withColumn("_exp", expected)
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("_exp").alias("ridevalue_checked"),
        F.count_if(F.abs(zero("ridevalue") - F.col("_exp")) > dec("0.01")).alias("ridevalue_mismatch"),
        F.count_if(zero("chargingfare") != zero("ridevalue") + zero("vatonridevalue")).alias("chargingfare_mismatch"),
    )


def settlement_path(spark: SparkSession, location: str) -> DataFrame:
    """How each charged market ride was settled: exact, left outstanding, second debit, wallet credit, void, cash.

    Payments are reduced to one row per ride (map-side) before joining the
    receipts, so a ride with several payment rows is never multiplied.
    """
    data = open_data(spark, location)
    t = data.tables
    base = rides.details_renamed(t.details).join(rides.market_areas(t.areas, data.cfg), "area_code").join(
        t.receipts.select("rideid", "totalamountwithtax"), "rideid"
    )
    pay = t.payments.groupBy("rideid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(zero("held_amount")).alias("_paid"),
        F.max(F.coalesce(F.col("wallet_credit") > 0, F.lit(False))).alias("_wallet"),
        F.max(F.coalesce(F.col("voided"), F.lit(False))).alias("_voided"),
    )
    df = base.join(pay, "rideid", "left")
    diff = (zero("totalamountwithtax") - F.coalesce(F.col("_paid"), dec("0.00"))).cast("decimal(13,2)")
    limit = None
    for code, amount in data.cfg.settlement_limit.items():
        lit = F.lit(amount).cast("decimal(12,2)")
        limit = F.when(F.col("country") == code, lit) if limit is None else limit.when(F.col("country") == code, lit)
    path = (
        F.when(F.lower("modeofpayment") == "cash", "cash")
        .when(F.col("_n").isNull(), "no_payment")
        .when(F.col("_diff") == 0, "exact")
        .when((F.col("_diff") > 0) & (F.col("_diff") <= limit), "left_outstanding")
        .when(F.col("_diff") > 0, "second_debit")
        .when(F.col("_wallet"), "wallet_credit")
        .when(F.col("_voided"), "void_recharge")
        .otherwise("unresolved_overpayment")
    )
    df = df.withColumn("_diff", diff).withColumn("path", path)
    return df.groupBy("country", "path").agg(F.count(F.lit(1)).alias("rides"), money_sum(F.col("_diff")).alias("sum_diff"))


# Reference SQL (DuckDB) ------------------------------------------------------------------


def _sql_band(band: str) -> str:
    value, pct = _band_cols(band)
    err = (f"CASE WHEN {value} IS NOT NULL AND {pct} IS NOT NULL AND appliedestimatetime IS NOT NULL "
           f"THEN abs({value} - appliedestimatetime * 60 * (1 + {pct} * 0.01)) END")
    return (f"SELECT '{band}' AS band, count({err})::BIGINT AS checked_rides, count(*) FILTER (WHERE {err} > 1)::BIGINT AS mismatched_rides, "
            f"CAST(max({err}) AS DECIMAL(18,6)) AS max_abs_error FROM ride_upfront")


THRESHOLD_AUDIT_SQL = "\nUNION ALL\n".join(_sql_band(b) for b in BANDS)

SCENARIO_AUDIT_SQL = """WITH t AS (
  SELECT lower(upfrontscenario) AS stored,
    actualtime * 60 BETWEEN timethreshholdsalowvalue AND timethreshholdsahighvalue AS in_a,
    actualtime - appliedestimatetime <= maxwithinminutesvariance AS var_ok,
    actualtime * 60 BETWEEN timethreshholdsblowvalue AND timethreshholdsbhighvalue AS in_b
  FROM ride_upfront
),
d AS (
  SELECT stored, CASE WHEN in_a IS NULL AND var_ok IS NULL AND in_b IS NULL THEN 'unknown'
    WHEN coalesce(in_a, false) OR coalesce(var_ok, false) THEN 'withinA'
    WHEN coalesce(in_b, false) THEN 'withinB' ELSE 'beyondB' END AS derived
  FROM t
)
SELECT stored, derived, count(*)::BIGINT AS rides, coalesce(stored = lower(derived), false) AS agrees FROM d GROUP BY 1, 2"""

ADDITIONAL_TIME_AUDIT_SQL = """SELECT lower(upfrontscenario) AS scenario, count(*)::BIGINT AS candidates,
  count(*) FILTER (WHERE abs(coalesce(additionaltimecomp, 0) - (actualtime - appliedestimatetime)) > 0.001)::BIGINT AS minutes_mismatch,
  count(*) FILTER (WHERE coalesce(additionaltimevalue, 0) <> round((actualtime - appliedestimatetime) * factorforadditionaltime, 2))::BIGINT AS value_mismatch
FROM ride_upfront
WHERE actualtime * 60 > timethreshholdsahighvalue AND NOT coalesce(lower(appliedfixedtimethresholdapplied) = 'true', false)
GROUP BY 1"""

CHARGING_PATH_AUDIT_SQL = """WITH t AS (
  SELECT lower(upfrontscenario) AS scenario,
    CASE WHEN taximeterdistance < appliedestimatedistance IS NULL THEN 'unknown'
         WHEN taximeterdistance < appliedestimatedistance THEN 'estimate'
         WHEN actualspeed <= fixedspeedcap IS NULL THEN 'unknown'
         WHEN actualspeed <= fixedspeedcap THEN 'taximeter' ELSE 'speed_cap' END AS expected_path,
    chargingdistancesource AS stored_path,
    CASE WHEN lower(upfrontscenario) = 'withinb' THEN 'estimate_plus_additional' ELSE 'actual' END AS time_path,
    chargingtimesource
  FROM ride_upfront WHERE lower(upfrontscenario) IN ('withinb', 'beyondb')
)
SELECT scenario, expected_path, stored_path, count(*)::BIGINT AS rides,
  count(*) FILTER (WHERE coalesce(chargingtimesource <> time_path, true))::BIGINT AS time_path_mismatch
FROM t GROUP BY 1, 2, 3"""

QUOTE_AUDIT_SQL = f"""WITH {sql_scored_ctes()},
m AS (
  SELECT s.*,
    TRY_CAST(nullif(regexp_extract(lower(regexp_replace(taximeterformula, '\\s+', '', 'g')), '^max\\(([0-9]+(\\.[0-9]+)?)', 1), '') AS DECIMAL(12,2)) AS min_fare
  FROM scored s
),
e AS (
  SELECT rideid, country, pc_value, pc_basefare, pc_surge, pc_pd, min_fare,
    round(CAST(greatest(pc_basefare * pc_surge, min_fare) AS DECIMAL(38,8)) * CAST(pc_pd AS DECIMAL(38,6)) * CASE WHEN country = 'SA' THEN 1.15 ELSE 1.00 END, 2) AS expected
  FROM m
)
SELECT country, count(*)::BIGINT AS rides,
  count(*) FILTER (WHERE pc_value IS NOT NULL AND pc_basefare IS NOT NULL AND pc_surge IS NOT NULL AND pc_pd IS NOT NULL AND min_fare IS NOT NULL)::BIGINT AS checkable,
  count(*) FILTER (WHERE pc_value IS NOT NULL AND pc_basefare IS NOT NULL AND pc_surge IS NOT NULL AND pc_pd IS NOT NULL AND min_fare IS NOT NULL
                   AND abs(pc_value - expected) <= 0.01)::BIGINT AS matching,
  count(*) FILTER (WHERE min_fare IS NULL)::BIGINT AS no_min_fare
FROM e GROUP BY country"""

CHARGE_AUDIT_SQL = f"""WITH {sql_scored_ctes()},
e AS (
  SELECT *, round((coalesce(taximeterfare, 0) + coalesce(additionaltimevalue, 0)) * ride_surge * ride_pd, 2) AS expected
  FROM scored
)
SELECT country, count(*)::BIGINT AS rides, count(expected)::BIGINT AS ridevalue_checked,
  count(*) FILTER (WHERE abs(coalesce(ridevalue, 0) - expected) > 0.01)::BIGINT AS ridevalue_mismatch,
  count(*) FILTER (WHERE coalesce(chargingfare, 0) <> coalesce(ridevalue, 0) + coalesce(vatonridevalue, 0))::BIGINT AS chargingfare_mismatch
FROM e GROUP BY country"""

SETTLEMENT_PATH_SQL = """WITH base AS (
  SELECT d.rideid, d.modeofpayment, a.country_code AS country, r.totalamountwithtax
  FROM ride_details d JOIN service_areas a ON a.area_code = d.area_code AND a.country_code IN ('SA', 'JO')
  JOIN ride_receipts r ON r.rideid = d.rideid
),
pay AS (
  SELECT rideid, count(*) AS n, sum(coalesce(held_amount, 0)) AS paid, bool_or(coalesce(wallet_credit > 0, false)) AS wallet,
         bool_or(coalesce(voided, false)) AS voided
  FROM ride_payments GROUP BY rideid
),
j AS (
  SELECT b.*, p.n, p.wallet, p.voided, coalesce(b.totalamountwithtax, 0) - coalesce(p.paid, 0) AS diff,
         CASE WHEN b.country = 'SA' THEN 1.00 ELSE 0.10 END AS lim
  FROM base b LEFT JOIN pay p ON p.rideid = b.rideid
)
SELECT country,
  CASE WHEN lower(modeofpayment) = 'cash' THEN 'cash' WHEN n IS NULL THEN 'no_payment' WHEN diff = 0 THEN 'exact'
       WHEN diff > 0 AND diff <= lim THEN 'left_outstanding' WHEN diff > 0 THEN 'second_debit'
       WHEN wallet THEN 'wallet_credit' WHEN voided THEN 'void_recharge' ELSE 'unresolved_overpayment' END AS path,
  count(*)::BIGINT AS rides, CAST(round(sum(diff), 2) AS DECIMAL(12,2)) AS sum_diff
FROM j GROUP BY 1, 2"""
