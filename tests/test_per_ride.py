"""Per-ride queries against their reference SQL, plus rule-level cases on rows built here."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from farewise.plans import per_ride as P

from oracle import assert_matches

CASES = [
    (P.load_ride_tables, P.LOAD_RIDE_TABLES_SQL),
    (P.scored_rides, P.SCORED_RIDES_SQL),
    (P.latest_quote, P.LATEST_QUOTE_SQL),
    (P.gap_decomposition, P.GAP_DECOMPOSITION_SQL),
    (P.multiplier_mismatch, P.MULTIPLIER_MISMATCH_SQL),
    (P.surcharge_mismatch, P.SURCHARGE_MISMATCH_SQL),
    (P.first_offer_location, P.FIRST_OFFER_LOCATION_SQL),
    (P.pickup_mismatch, P.PICKUP_MISMATCH_SQL),
    (P.previous_balance, P.PREVIOUS_BALANCE_SQL),
    (P.trip_flags, P.TRIP_FLAGS_SQL),
    (P.time_checks, P.TIME_CHECKS_SQL),
    (P.ride_cause, P.RIDE_CAUSE_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    n = assert_matches(func(spark, location), location, sql)
    assert n > 0


def test_ride_level_detail(spark, sf001, odd_dir):
    from farewise.plans import extracts as E

    for loc in (sf001, odd_dir):
        assert assert_matches(E.ride_level_detail(spark, loc), loc, E.RIDE_LEVEL_DETAIL_SQL) > 0


def test_audit_ride_gaps_has_no_scope_filter(spark, sf001):
    from farewise.plans import extracts as E
    from farewise.plans.context import FareData

    data = FareData(spark, sf001)
    # Ride ids listed twice, and an id that does not exist (made up for the test).
    some = [r.rideid for r in data.tables.details.select("rideid").orderBy("rideid").limit(40).collect()]
    ids = spark.createDataFrame([(i,) for i in some + some[:5] + ["ffffffffffffffffffffffff"]], "rideid string")
    out = E.audit_ride_gaps(data, ids)
    rows = out.collect()
    assert len(rows) == len({r.rideid for r in rows})
    assert {r.rideid for r in rows} <= set(some)
    audit = E.ride_audit(data, ids)
    assert audit.count() == len(rows)
    # A fare that was never applied is a re-estimate here.
    upfront = data.tables.upfront.withColumn("appliedestimatefare", F.lit(None).cast("decimal(12,2)"))
    unapplied = E.ride_audit(FareData(spark, "unapplied", tables=dataclasses.replace(data.tables, upfront=upfront)), ids)
    assert [r.reestimated for r in unapplied.collect()] == [r.originalestimatefare not in (None, 0) for r in unapplied.collect()]
