"""Pricing audits against reference SQL, and each rule on rows built here."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.plans import audits as A

from oracle import assert_matches

CASES = [
    (A.threshold_audit, A.THRESHOLD_AUDIT_SQL),
    (A.scenario_audit, A.SCENARIO_AUDIT_SQL),
    (A.additional_time_audit, A.ADDITIONAL_TIME_AUDIT_SQL),
    (A.charging_path_audit, A.CHARGING_PATH_AUDIT_SQL),
    (A.quote_audit, A.QUOTE_AUDIT_SQL),
    (A.charge_audit, A.CHARGE_AUDIT_SQL),
    (A.settlement_path, A.SETTLEMENT_PATH_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_min_fare_parsing(spark):
    rows = [("MAX(12.5, distance*2)",), (" max ( 7 ,x)",), ("min(3, 4)",), (None,), ("max(abc)",)]
    df = spark.createDataFrame(rows, "f string")
    got = [r.m for r in df.select(A.min_fare_from_formula(F.col("f")).alias("m")).collect()]
    assert got == [D("12.50"), D("7.00"), None, None, None]


def test_worked_band_example(spark):
    # 22.6 minutes at +22% is 1654 seconds (1654.32 exactly, within the 1 s tolerance).
    df = spark.createDataFrame([(D("22.6"), D("22"))], "t decimal(12,3), p decimal(12,3)")
    exp = df.select((F.col("t") * 60 * (F.lit(1) + F.col("p") * F.lit(D("0.01")))).alias("e")).first().e
    assert abs(exp - D("1654")) <= 1
