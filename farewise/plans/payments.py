"""Receipts set against the card and wallet transactions that paid for them.

A ride's charge can take several tries: a hold that is captured, a second debit for what the
first left open, or a void followed by a new charge.  What counts is the money that moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.money import MONEY_TYPE, dec, zero
from farewise.operators import rides
from farewise.plans.context import SQL_MARKET_AREAS, SQL_PARAMS, open_data

DEBITS = ("capture", "direct_payment")
RETURNS = ("refund", "wallet_topup")


def money_moved(transactions: DataFrame) -> DataFrame:
    """One row per ride: what its successful transactions debited and returned, and how.

    Holds and releases move no money.  ``charges`` counts debits with a charge number and
    ``charge_numbers`` the different numbers among them.
    """
    kind = F.lower("transactiontype")
    debit = kind.isin(*DEBITS)
    moved = transactions.filter((F.lower("status") == "success") & F.col("rideid").isNotNull())
    number = F.when(debit, F.col("chargenumber"))
    return moved.groupBy("rideid").agg(
        F.sum(F.when(debit, zero("amount"))).alias("debited"),
        F.sum(F.when(kind.isin(*RETURNS), zero("amount"))).alias("returned"),
        F.count_if(debit).alias("debits"),
        F.count(number).alias("charges"),
        F.count_distinct(number).alias("charge_numbers"),
        F.count_if(kind == "void").alias("voids"),
        F.count_if(kind == "direct_payment").alias("direct_payments"),
    )


def settlement_limit(cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """The largest remainder that a market leaves for the next ride instead of debiting it."""
    limits = [F.when(F.col("country") == code, F.lit(amount)) for code, amount in cfg.settlement_limit.items()]
    return F.coalesce(*limits, dec("0.00"))


def reconcile_payments(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Every receipt against all transactions of its ride: who paid too much, who too little, and how it was debited.

    Market rides of the date range with a receipt that weren't paid in cash.  ``path`` tells a
    charge that went through twice (two debits of one charge number) from a second debit for a
    remainder and from a void with a new charge.  Transactions are reduced to one row per ride
    before the join, so a ride with many tries is never multiplied.
    """
    data = open_data(spark, location)
    start, end = data.window(start, end)
    cash = F.coalesce(F.lower("modeofpayment") == "cash", F.lit(False))
    charged = rides.market_rides(data.tables, start, end, data.cfg, boarded_only=False).filter(~cash).select("rideid", "country")
    receipts = data.tables.receipts.select("rideid", zero("totalamountwithtax").alias("charged"))
    nothing = dec("0.00")
    df = charged.join(receipts, "rideid").join(money_moved(data.tables.transactions), "rideid", "left").withColumns(
        {"debited": F.coalesce("debited", nothing), "returned": F.coalesce("returned", nothing)}
    )
    left = F.col("charged") - F.col("debited") + F.col("returned")
    outcome = (
        F.when(left == 0, "settled")
        .when(left < 0, "overpaid")
        .when(left <= settlement_limit(data.cfg), "left_outstanding")
        .otherwise("underpaid")
    )
    path = (
        F.when(F.coalesce("debits", F.lit(0)) == 0, "none")
        .when(F.col("charges") > F.col("charge_numbers"), "repeated_charge")
        .when((F.col("voids") > 0) & (F.col("direct_payments") > 0), "void_recharge")
        .when(F.col("debits") > 1, "second_debit")
        .otherwise("single")
    )
    return df.select(
        "rideid", "country", F.col("charged").cast(MONEY_TYPE), F.col("debited").cast(MONEY_TYPE), F.col("returned").cast(MONEY_TYPE),
        left.cast(MONEY_TYPE).alias("open_amount"), outcome.alias("outcome"), path.alias("path"),
    )


# Reference SQL (DuckDB) ------------------------------------------------------------------

RECONCILE_PAYMENTS_SQL = f"""WITH {SQL_PARAMS},
{SQL_MARKET_AREAS},
good AS (
  SELECT rideid, lower(transactiontype) AS kind, chargenumber, coalesce(amount, 0) AS amount
  FROM payment_transactions WHERE lower(status) = 'success'
),
debits AS (SELECT * FROM good WHERE kind IN ('capture', 'direct_payment')),
twice AS (SELECT DISTINCT rideid FROM debits WHERE chargenumber IS NOT NULL GROUP BY rideid, chargenumber HAVING count(*) > 1),
base AS (
  SELECT d.rideid, a.country, coalesce(r.totalamountwithtax, 0) AS charged,
    coalesce((SELECT sum(amount) FROM debits x WHERE x.rideid = d.rideid), 0) AS debited,
    coalesce((SELECT sum(amount) FROM good x WHERE x.rideid = d.rideid AND kind IN ('refund', 'wallet_topup')), 0) AS returned,
    (SELECT count(*) FROM debits x WHERE x.rideid = d.rideid) AS n,
    d.rideid IN (SELECT rideid FROM twice) AS repeated,
    d.rideid IN (SELECT rideid FROM good WHERE kind = 'void' AND rideid IS NOT NULL)
      AND d.rideid IN (SELECT rideid FROM good WHERE kind = 'direct_payment' AND rideid IS NOT NULL) AS voided
  FROM ride_details d JOIN market_areas a ON a.area_code = d.area_code JOIN ride_receipts r ON r.rideid = d.rideid CROSS JOIN params p
  WHERE d.createddate BETWEEN p.start_d AND p.end_d AND lower(d.modeofpayment) IS DISTINCT FROM 'cash'
),
o AS (SELECT *, charged - debited + returned AS open_amount FROM base)
SELECT rideid, country, charged, debited::DECIMAL(12,2) AS debited, returned::DECIMAL(12,2) AS returned, open_amount,
  CASE WHEN open_amount = 0 THEN 'settled' WHEN open_amount < 0 THEN 'overpaid'
       WHEN open_amount <= CASE WHEN country = 'SA' THEN 1.00 ELSE 0.10 END THEN 'left_outstanding' ELSE 'underpaid' END AS outcome,
  CASE WHEN n = 0 THEN 'none' WHEN repeated THEN 'repeated_charge' WHEN voided THEN 'void_recharge' WHEN n > 1 THEN 'second_debit' ELSE 'single' END AS path
FROM o"""
