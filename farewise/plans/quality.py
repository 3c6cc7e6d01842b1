"""Data-quality checks over recorded rides: identities, join fan-out, NULL money, expected ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.money import rate, zero
from farewise.operators import rides
from farewise.operators.scoring import shock
from farewise.plans.context import sql_rate, sql_scored_ctes, open_data

RECEIPT_ITEMS = (
    "ridevalue", "surcharge", "intercitysurcharge", "cancellationfine", "ridehailingsurcharge", "waitingcharges",
)
# VAT column of each receipt line item.
RECEIPT_ITEM_VAT = {
    "ridevalue": "vatonridevalue",
    "surcharge": "vatonsurcharge",
    "intercitysurcharge": "vatonintercitysurcharge",
    "cancellationfine": "vatoncancellationfine",
    "ridehailingsurcharge": "vatonridehailingsurcharge",
    "waitingcharges": "vatonwaitingcharges",
}


def receipt_identity(spark: SparkSession, location: str) -> DataFrame:
    """Pass rates of 'line items add up to the normalized total' and 'subtotal less discount is the total'."""
    data = open_data(spark, location)
    t = data.tables
    area = t.details.select("rideid", "area_code").join(
        t.areas.select("area_code", F.col("country_code").alias("country")), "area_code"
    )
    rec = t.receipts.join(area.select("rideid", "country"), "rideid", "left")
    items = None
    for col in RECEIPT_ITEMS:
        part = zero(col) + zero(RECEIPT_ITEM_VAT[col])
        items = part if items is None else items + part
    total = zero("totalamountwithtax")
    items_ok = items == total + zero("discount") + zero("vatondiscount")
    subtotal_ok = zero("subtotal") - zero("discount") - zero("vatondiscount") == total
    per = rec.groupBy("country").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(items_ok).alias("items_ok_count"),
        F.count_if(subtotal_ok).alias("subtotal_ok_count"),
    )
    return per.select(
        "country", "receipts", "items_ok_count", rate(F.col("items_ok_count"), F.col("receipts")).alias("pct_items_ok"),
        "subtotal_ok_count", rate(F.col("subtotal_ok_count"), F.col("receipts")).alias("pct_subtotal_ok"),
    )


def quote_identity(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Pass rates of 'quote value is the original estimate' and 'quote vat is the receipt hailing fee with VAT'."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.scored(start, end)
    value_ok = F.coalesce(F.col("pc_value") == F.col("originalestimatefare"), F.lit(False))
    vat_ok = F.coalesce(F.col("pc_vat") == F.col("ridehailingsurcharge") + F.col("vatonridehailingsurcharge"), F.lit(False))
    per = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(value_ok).alias("value_ok_count"), F.count_if(vat_ok).alias("vat_ok_count")
    )
    return per.select(
        "country", "rides", "value_ok_count", "vat_ok_count",
        rate(F.col("value_ok_count"), F.col("rides")).alias("pct_value_ok"),
        rate(F.col("vat_ok_count"), F.col("rides")).alias("pct_vat_ok"),
    )


def quote_fanout(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Rows of the quote join at each step: ride-id join, service match, one quote per ride.

    Quotes are counted per ride and service before joining (one scan of the
    quote table, combined map-side), and the per-ride counts are summed from
    those, so the check never materialises the fanned-out join itself.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    spine = rides.ride_spine(data.tables, start, end, data.cfg).select(
        "rideid", "country", F.lower("request_service").alias("svc_key")
    )
    q = data.tables.quotes.filter(F.col("rideid").isNotNull())
    by_service = q.groupBy("rideid", F.lower("servicefilter").alias("svc_key")).agg(F.count(F.lit(1)).alias("_n_svc"))
    by_ride = by_service.groupBy("rideid").agg(F.sum("_n_svc").alias("_n_id"))
    df = spine.join(by_ride, "rideid", "left").join(by_service, ["rideid", "svc_key"], "left")
    per = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rides_in_scope"),
        F.coalesce(F.sum("_n_id"), F.lit(0)).cast("bigint").alias("rows_id_join"),
        F.coalesce(F.sum("_n_svc"), F.lit(0)).cast("bigint").alias("rows_service_match"),
        F.count_if(F.col("_n_svc") > 0).alias("rides_with_quote"),
    )
    return per.withColumn("rides_without_quote", F.col("rides_in_scope") - F.col("rides_with_quote"))


def null_money_profile(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Per area: NULL money inputs before they count as 0, and whether the area had any shock."""
    data = open_data(spark, location)
    start, end = data.window(start, end)
    df = data.scored(start, end)
    nulls = {
        "null_quote_value": "pc_value", "null_quote_vat": "pc_vat", "null_quote_surcharge": "pc_surcharge",
        "null_total": "totalamountwithtax", "null_discount": "discount", "null_waiting": "waitingcharges",
        "null_fine": "cancellationfine",
    }
    per = df.groupBy("area_code", "country").agg(
        F.count(F.lit(1)).alias("rides"),
        *[F.count_if(F.col(c).isNull()).alias(n) for n, c in nulls.items()],
        F.count_if(shock("fare_diff", cfg=data.cfg)).alias("shocks"),
    )
    return per.withColumn("no_shocks", F.col("shocks") == 0)


# Reference SQL (DuckDB) ------------------------------------------------------------------

_ITEMS_SQL = " + ".join(f"coalesce({c}, 0) + coalesce({RECEIPT_ITEM_VAT[c]}, 0)" for c in RECEIPT_ITEMS)

RECEIPT_IDENTITY_SQL = f"""WITH r AS (
  SELECT rr.*, a.country_code AS country
  FROM ride_receipts rr LEFT JOIN ride_details d ON d.rideid = rr.rideid LEFT JOIN service_areas a ON a.area_code = d.area_code
),
per AS (
  SELECT country, count(*)::BIGINT AS receipts,
    count(*) FILTER (WHERE {_ITEMS_SQL} = coalesce(totalamountwithtax, 0) + coalesce(discount, 0) + coalesce(vatondiscount, 0))::BIGINT AS items_ok_count,
    count(*) FILTER (WHERE coalesce(subtotal, 0) - coalesce(discount, 0) - coalesce(vatondiscount, 0) = coalesce(totalamountwithtax, 0))::BIGINT AS subtotal_ok_count
  FROM r GROUP BY country
)
SELECT country, receipts, items_ok_count, {sql_rate("items_ok_count", "receipts")} AS pct_items_ok,
  subtotal_ok_count, {sql_rate("subtotal_ok_count", "receipts")} AS pct_subtotal_ok
FROM per"""

QUOTE_IDENTITY_SQL = f"""WITH {sql_scored_ctes()},
per AS (
  SELECT country, count(*)::BIGINT AS rides,
    count(*) FILTER (WHERE pc_value = originalestimatefare)::BIGINT AS value_ok_count,
    count(*) FILTER (WHERE pc_vat = ridehailingsurcharge + vatonridehailingsurcharge)::BIGINT AS vat_ok_count
  FROM scored GROUP BY country
)
SELECT country, rides, value_ok_count, vat_ok_count, {sql_rate("value_ok_count", "rides")} AS pct_value_ok,
  {sql_rate("vat_ok_count", "rides")} AS pct_vat_ok
FROM per"""

QUOTE_FANOUT_SQL = f"""WITH {sql_scored_ctes()},
pairs AS (
  SELECT s.rideid, s.country, count(q.rideid) AS n_id,
    count(q.rideid) FILTER (WHERE lower(q.servicefilter) = lower(s.request_service)) AS n_svc
  FROM spine s LEFT JOIN price_checks q ON q.rideid = s.rideid GROUP BY s.rideid, s.country
)
SELECT country, count(*)::BIGINT AS rides_in_scope, sum(n_id)::BIGINT AS rows_id_join, sum(n_svc)::BIGINT AS rows_service_match,
  count(*) FILTER (WHERE n_svc > 0)::BIGINT AS rides_with_quote, (count(*) - count(*) FILTER (WHERE n_svc > 0))::BIGINT AS rides_without_quote
FROM pairs GROUP BY country"""

NULL_MONEY_PROFILE_SQL = f"""WITH {sql_scored_ctes()}
SELECT area_code, country, count(*)::BIGINT AS rides,
  count(*) FILTER (WHERE pc_value IS NULL)::BIGINT AS null_quote_value,
  count(*) FILTER (WHERE pc_vat IS NULL)::BIGINT AS null_quote_vat,
  count(*) FILTER (WHERE pc_surcharge IS NULL)::BIGINT AS null_quote_surcharge,
  count(*) FILTER (WHERE totalamountwithtax IS NULL)::BIGINT AS null_total,
  count(*) FILTER (WHERE discount IS NULL)::BIGINT AS null_discount,
  count(*) FILTER (WHERE waitingcharges IS NULL)::BIGINT AS null_waiting,
  count(*) FILTER (WHERE cancellationfine IS NULL)::BIGINT AS null_fine,
  count(*) FILTER (WHERE fare_diff > 0.01)::BIGINT AS shocks,
  count(*) FILTER (WHERE fare_diff > 0.01) = 0 AS no_shocks
FROM scored GROUP BY area_code, country"""
