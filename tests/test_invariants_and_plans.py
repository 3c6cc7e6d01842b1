"""Invariants that must hold whatever the data, and properties of the physical plans."""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.operators import flags
from farewise.plans import attribution, daily, per_ride, reports, scored_table
from farewise.plans import spillover as S
from farewise.plans.context import FareData

# Physical operators that would mean a Python round trip per row or an all-pairs product.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "make",
    [
        lambda s, loc: S.net_shock_headline(s, loc),
        lambda s, loc: reports.daily_channel_summary(s, loc),
        lambda s, loc: attribution.cause_mix(s, loc),
        lambda s, loc: daily.daily_digest(s, loc),
        lambda s, loc: per_ride.previous_balance(s, loc),
    ],
    ids=["headline", "channel_summary", "cause_mix", "digest", "previous_balance"],
)
def test_plans_stay_on_the_jvm_without_all_pairs_joins(spark, sf001, make):
    plan = _executed(make(spark, sf001))
    for name in FORBIDDEN:
        assert name not in plan


def test_headline_does_not_scan_the_event_log(spark, sf001):
    plan = _executed(S.net_shock_headline(spark, sf001))
    assert "ride_events" not in plan
    assert re.search(r"ride_details", plan)


def test_gross_is_net_plus_excluded(spark, sf001):
    out = S.backfill_headline(spark, sf001, start="2026-06-01", end="2026-06-30",
                              output=f"{spark.conf.get('spark.checkpoint.dir')}/invariant-headline")
    bad = out.filter(F.col("shocks_gross") != F.col("shocks_net") + F.col("spillover_excluded"))
    assert out.count() > 0 and bad.count() == 0


def _scored(tables, data):
    start, end = data.window()
    return Counter(map(tuple, scored_table.score(tables, start, end, data.cfg).collect()))


def test_moving_money_from_total_to_discount_changes_nothing(spark, sf001):
    data = FareData(spark, sf001)
    t = data.tables
    moved = t.receipts.withColumns(
        {
            "totalamountwithtax": F.coalesce("totalamountwithtax", F.lit(D("0.00"))) - F.lit(D("1.25")),
            "discount": F.coalesce("discount", F.lit(D("0.00"))) + F.lit(D("1.00")),
            "vatondiscount": F.coalesce("vatondiscount", F.lit(D("0.00"))) + F.lit(D("0.25")),
        }
    ).select(*t.receipts.columns)
    assert _scored(dataclasses.replace(t, receipts=moved), data) == _scored(t, data)


def test_repartitioned_inputs_change_nothing(spark, sf001):
    data = FareData(spark, sf001)
    t = data.tables
    shuffled = dataclasses.replace(
        t,
        details=t.details.repartition(5),
        quotes=t.quotes.repartition(7, "uniqueid"),
        receipts=t.receipts.repartition(3),
        upfront=t.upfront.repartition(2),
    )
    assert _scored(shuffled, data) == _scored(t, data)


def test_multiplier_rules_on_nulls_and_boundaries(spark):
    # Made-up multiplier pairs (quote, ride).
    pairs = [
        (D("1.200000"), None),
        (None, None),
        (D("1.000040"), D("1.000000")),
        (D("1.000060"), D("1.000000")),
        (D("1.002000"), D("1.000000")),
    ]
    df = spark.createDataFrame(pairs, "q decimal(9,6), r decimal(9,6)")
    modes = ["rounded", "tolerance", "zero_filled"]
    got = df.select(*[flags.multiplier_differs(F.col("q"), F.col("r"), m).alias(m) for m in modes]).collect()
    assert [tuple(bool(v) for v in row) for row in got] == [
        (False, False, True),
        (False, False, False),
        (False, False, False),
        (True, False, True),
        (True, True, True),
    ]
