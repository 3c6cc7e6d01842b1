"""Residual decomposition and quality checks against reference SQL; the share rounding on rows built here."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from farewise.plans import quality as Q
from farewise.plans import residuals as R

from oracle import assert_matches

CASES = [
    (R.residual_decomposition, R.RESIDUAL_DECOMPOSITION_SQL),
    (R.residual_drilldown, R.RESIDUAL_DRILLDOWN_SQL),
    (R.explain_ride_value, R.EXPLAIN_RIDE_VALUE_SQL),
    (R.unexplained_within_a, R.UNEXPLAINED_WITHIN_A_SQL),
    (R.decomposition_identity, R.DECOMPOSITION_IDENTITY_SQL),
    (Q.receipt_identity, Q.RECEIPT_IDENTITY_SQL),
    (Q.quote_identity, Q.QUOTE_IDENTITY_SQL),
    (Q.quote_fanout, Q.QUOTE_FANOUT_SQL),
    (Q.null_money_profile, Q.NULL_MONEY_PROFILE_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("1.00"), D("8.00")), (D("-1.00"), D("8.00")), (D("1.00"), D("0.00")), (D("2.00"), D("3.00"))],
        "part decimal(12,2), sum_fare_diff decimal(12,2)",
    )
    got = [r.s for r in df.select(R.share("part").alias("s")).collect()]
    assert got == [D("12.5"), D("-12.5"), None, D("66.7")]
