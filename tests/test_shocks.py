"""Shock sizing against reference SQL; the approximate P90 against an exact rank check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farewise.plans import shocks as S
from farewise.plans.context import FareData
from farewise.operators.scoring import shock

from oracle import assert_matches

CASES = [
    (S.issue_summary, S.ISSUE_SUMMARY_SQL),
    (S.shock_quantum, S.SHOCK_QUANTUM_SQL),
    (S.shock_quantum_by_day_area, S.SHOCK_QUANTUM_BY_DAY_AREA_SQL),
    (S.shock_quantum_rollup, S.SHOCK_QUANTUM_ROLLUP_SQL),
    (S.daily_rate_profile, S.DAILY_RATE_PROFILE_SQL),
    (S.issue_scenario_matrix, S.ISSUE_SCENARIO_MATRIX_SQL),
    (S.top_areas, S.TOP_AREAS_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_approx_p90_rank_error(spark, sf001):
    got = {(r.createddate, r.country): (r.shock_rides, r.p90_overcharge) for r in S.approx_shock_p90(spark, sf001).collect()}
    data = FareData(spark, sf001)
    start, end = data.window()
    values: dict = {}
    for r in data.scored(start, end).filter(shock("fare_diff")).select("createddate", "country", "fare_diff").collect():
        values.setdefault((r.createddate, r.country), []).append(r.fare_diff)
    assert set(got) == set(values)
    for key, vals in values.items():
        n, p90 = got[key]
        assert n == len(vals)
        vals.sort()
        ranks = [i + 1 for i, v in enumerate(vals) if v == p90]
        assert ranks, "p90 must be one of the group's values"
        target = 0.9 * n
        assert any(abs(r - target) <= max(0.01 * n, 1) for r in ranks)


def test_quantum_example(spark):
    # Three shocks and one matched ride: 75% shocks, mean 2.36, P90 3.64.
    from decimal import Decimal as D

    df = spark.createDataFrame(
        [("SA", D("1.01")), ("SA", D("2.02")), ("SA", D("4.05")), ("SA", D("0.00"))], "country string, fare_diff decimal(12,2)"
    )
    row = df.groupBy("country").agg(*S.quantum_aggs()).first()
    assert (row.shock_rides, row.pct_shock, row.avg_overcharge, row.p90_overcharge) == (3, D("75.00"), D("2.36"), D("3.64"))
    assert row.total_excess == D("7.08")
