"""Receipts against transactions: the reference SQL, and one made-up ride for each path and outcome."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal as D

import pytest

from farewise.plans import payments
from farewise.plans.context import FareData
from farewise.sources.schemas import PAYMENT_TRANSACTIONS, RIDE_DETAILS, RIDE_RECEIPTS
from oracle import assert_matches

DAY = dt.date(2026, 6, 1)


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def reconciled(spark, folder, rides, transactions):
    """``rides``: id, area, payment mode, charged; ``transactions``: ride id, type, charge number, status, amount."""
    tables = dataclasses.replace(
        FareData(spark, folder).tables,
        details=rows_of(spark, RIDE_DETAILS, [dict(rideid=i, area_code=a, modeofpayment=m, createddate=DAY) for i, a, m, _ in rides]),
        receipts=rows_of(spark, RIDE_RECEIPTS, [dict(rideid=i, totalamountwithtax=c and D(c)) for i, _, _, c in rides]),
        transactions=rows_of(spark, PAYMENT_TRANSACTIONS, [
            dict(transactionid=n, rideid=i, transactiontype=t, chargenumber=c, status=s, amount=a and D(a)) for n, (i, t, c, s, a) in enumerate(transactions)
        ]),
    )
    found = payments.reconcile_payments(spark, FareData(spark, "made-up", tables=tables)).collect()
    return {r.rideid: (r.open_amount, r.outcome, r.path) for r in found}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equal_to_sql(spark, folder, request):
    place = request.getfixturevalue(folder)
    assert assert_matches(payments.reconcile_payments(spark, place), place, payments.RECONCILE_PAYMENTS_SQL) > 100


def test_how_a_ride_was_debited(spark, sf001):
    rides = [(i, "RUH", "Card", "20.00") for i in ("once", "twice", "rest", "void", "tries", "free", "other")] + [("cash", "RUH", "CASH", "20.00"), ("null", "RUH", None, None)]
    found = reconciled(spark, sf001, rides, [
        ("once", "PREAUTH", 1, "success", "25.00"), ("once", "Capture", 1, "SUCCESS", "20.00"),
        ("twice", "CAPTURE", 1, "success", "20.00"), ("twice", "CAPTURE", 1, "success", "20.00"), ("twice", "VOID", 1, "success", "0.00"), ("twice", "DIRECT_PAYMENT", 2, "success", None),
        ("rest", "CAPTURE", 1, "success", "15.00"), ("rest", "DIRECT_PAYMENT", 2, "success", "5.00"),
        ("void", "VOID", 1, "success", "25.00"), ("void", "DIRECT_PAYMENT", 2, "success", "22.00"), ("void", "WALLET_TOPUP", 2, "success", "2.00"),
        ("tries", "CAPTURE", 1, "declined", "20.00"), ("tries", "CAPTURE", 1, "timeout", "20.00"), ("tries", "CAPTURE", 1, None, "20.00"),
        ("other", "CAPTURE", None, "success", "10.00"), ("other", "CAPTURE", None, "success", "10.00"),
        ("cash", "CAPTURE", 1, "success", "20.00"), (None, "CAPTURE", 1, "success", "20.00"),
    ])
    assert found == {
        "once": (0, "settled", "single"), "twice": (-20, "overpaid", "repeated_charge"), "rest": (0, "settled", "second_debit"),
        "void": (0, "settled", "void_recharge"), "tries": (20, "underpaid", "none"), "free": (20, "underpaid", "none"),
        "other": (0, "settled", "second_debit"), "null": (0, "settled", "none"),
    }


def test_how_much_may_stay_open(spark, sf001):
    paid = {"a": ("RUH", "19.00"), "b": ("RUH", "18.99"), "c": ("AMM", "19.90"), "d": ("AMM", "19.89"), "e": ("RUH", "20.01"), "f": ("AMM", "20.00")}
    found = reconciled(spark, sf001, [(i, area, "Wallet", "20.00") for i, (area, _) in paid.items()], [(i, "CAPTURE", 1, "success", amount) for i, (_, amount) in paid.items()])
    assert {i: outcome for i, (_, outcome, _) in found.items()} == {
        "a": "left_outstanding", "b": "underpaid", "c": "left_outstanding", "d": "underpaid", "e": "overpaid", "f": "settled",
    }
