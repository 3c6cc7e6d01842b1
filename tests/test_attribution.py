"""Cause attribution against reference SQL, and the movement report against a brute-force count."""

from __future__ import annotations

import datetime as dt

import pytest

from farewise.plans import attribution as A

from oracle import assert_matches

CASES = [
    (A.cause_mix, A.CAUSE_MIX_SQL),
    (A.combined_cause_counts, A.COMBINED_CAUSE_COUNTS_SQL),
    (A.precedence_sensitivity, A.PRECEDENCE_SENSITIVITY_SQL),
    (A.verdict_coverage, A.VERDICT_COVERAGE_SQL),
    (A.bucket_partition_check, A.BUCKET_PARTITION_CHECK_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_partition_holds(spark, sf001):
    for mode in ("strict", "positive"):
        for r in A.bucket_partition_check(spark, sf001, mode=mode).collect():
            assert r.partition_ok and r.rounding_ok


def test_explain_movement_counts(spark, sf001):
    from farewise.plans.per_ride import scored_rides

    day, base = dt.date(2026, 6, 6), dt.date(2026, 6, 5)
    out = {(r.country, r.dimension, r.member): r for r in A.explain_movement(spark, sf001, day, base).collect()}
    rides = scored_rides(spark, sf001, base, day).collect()
    for country in {r.country for r in rides}:
        for d in (day, base):
            mine = [r for r in rides if r.country == country and r.createddate == d]
            for member in {r.issue_type for r in mine}:
                got = out[(country, "issue_type", member)]
                n = sum(1 for r in mine if r.issue_type == member)
                assert (got.rides_day if d == day else got.rides_base) == n
