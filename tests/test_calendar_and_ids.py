"""The run calendar of a daily report, and audits driven by an inline list of complained-about rides."""

from __future__ import annotations

import datetime as dt

from farewise.plans import extracts
from farewise.plans.context import FareData, report_calendar
from farewise.sources.tables import read_table


def test_report_calendar_for_a_run_date():
    c = report_calendar("2026-08-15")
    assert c.report_date == dt.date(2026, 8, 14)
    assert (c.day_before, c.week_before, c.four_weeks_before) == (
        dt.date(2026, 8, 13), dt.date(2026, 8, 7), dt.date(2026, 7, 17)
    )
    assert (c.baseline7_start, c.baseline28_start, c.baseline_end) == (
        dt.date(2026, 8, 7), dt.date(2026, 7, 17), dt.date(2026, 8, 13)
    )
    assert c.digest_start == dt.date(2026, 7, 17)
    assert c.alert_lookback_start == dt.date(2026, 7, 15)
    assert c.summary_lookback_start == dt.date(2026, 6, 17)
    # Across a month and year boundary.
    assert report_calendar(dt.date(2027, 1, 1)).report_date == dt.date(2026, 12, 31)


def test_audit_of_an_inline_id_list(spark, sf001):
    data = FareData(spark, sf001)
    some = [r.rideid for r in read_table(spark, sf001, "ride_receipts").select("rideid").limit(5).collect()]
    # A repeated complaint and an id no table holds (made up for the test).
    ids = extracts.ride_id_list(spark, some + some[:2] + ["f" * 24])
    got = extracts.audit_ride_gaps(data, ids).collect()
    assert len(got) == len({r.rideid for r in got})
    assert {r.rideid for r in got} <= set(some)
