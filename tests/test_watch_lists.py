"""Exception digest, investigation leads and sanity bands, checked against the reports they are built from."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from farewise.plans import monitoring, reports
from farewise.plans import spillover as S
from farewise.plans.reports import SUMMARY_NAMES

DAYS = ["2026-06-03", "2026-07-05"]


@pytest.mark.parametrize("day", DAYS)
def test_exception_digest_lists_exactly_the_flagged_kpis(spark, sf001, day):
    digest = monitoring.exception_digest(spark, sf001, day).collect()
    got = {(r.grain, r.country, r.city_bucket, r.kpi) for r in digest}
    assert got

    markets = monitoring.sigma_exception(spark, sf001, day).filter(F.col("exception")).collect()
    want = {("country", r.country, None, r.kpi) for r in markets}
    summary = reports.daily_channel_summary(spark, sf001, day).filter(F.col("grain") == "city").collect()
    for row in summary:
        for kpi, names in SUMMARY_NAMES.items():
            if row[f"exception_28d_2sd_{names[3]}"]:
                want.add(("city", row.country, row.city_bucket, kpi))
    assert got == want

    by_key = {("country", r.country, None, r.kpi): r for r in markets}
    for r in digest:
        m = by_key.get((r.grain, r.country, r.city_bucket, r.kpi))
        if m is not None:
            assert (r.rate, r.avg28, r.sd28, r.threshold) == (m.value, m.avg28, m.sd28, m.threshold)
        assert r.rate > r.threshold


@pytest.mark.parametrize("day", DAYS)
def test_leads_are_the_exceptions_furthest_above_threshold(spark, sf001, day):
    digest = monitoring.exception_digest(spark, sf001, day).collect()
    ranked = sorted(
        digest,
        key=lambda r: (-(r.rate - r.threshold), r.grain, r.country, r.city_bucket or "", r.kpi),
    )
    want = [(i + 1, r.grain, r.country, r.city_bucket, r.kpi) for i, r in enumerate(ranked[:2])]
    leads = monitoring.investigation_leads(spark, sf001, day, day).orderBy("lead_rank").collect()
    assert [(r.lead_rank, r.grain, r.country, r.city_bucket, r.kpi) for r in leads] == want


def test_sanity_bands_compare_the_headline_with_given_ranges(spark, sf001):
    day = "2026-06-03"
    head = {r.country: r for r in S.net_shock_headline(spark, sf001, day).collect()}
    # Made-up expected ranges: one wide, one impossible, one for a metric that has no value.
    bands = spark.createDataFrame(
        [(c, "completed_rides", 0.0, 1e9) for c in head]
        + [(c, "pct_shock_net", -2.0, -1.0) for c in head]
        + [(c, "pct_of_net:9_no_such_cause", 0.0, 100.0) for c in head],
        "country string, metric string, low double, high double",
    )
    got = {(r.country, r.metric): r for r in S.sanity_bands(spark, sf001, bands, day).collect()}
    for c, h in head.items():
        assert got[(c, "completed_rides")].within is True
        assert got[(c, "completed_rides")].value == float(h.completed_rides)
        assert got[(c, "pct_shock_net")].within is False
        assert D(str(got[(c, "pct_shock_net")].value)) == h.pct_shock_net
        missing = got[(c, "pct_of_net:9_no_such_cause")]
        assert missing.value is None and missing.within is False
