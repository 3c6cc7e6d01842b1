"""The scored-ride table: initial write, merge of late rides, rerun safety."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from farewise.plans import per_ride, scored_table
from farewise.plans.context import FareData


def _rows(df):
    return Counter(map(tuple, df.select(*per_ride.SCORED_COLUMNS).collect()))


def test_merge_of_late_rides_equals_scoring_everything(spark, sf001):
    data = FareData(spark, sf001)
    start, end = data.window()
    cutoff = F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz")
    t = data.tables
    # Receipts that arrived after the cutoff are held back from the first write, and so are
    # the quotes whose id ends in 0: those rides are first scored against an older quote, or none.
    late_quote = F.col("actualdatetime") >= cutoff
    held = F.coalesce(late_quote, F.lit(False)) | F.col("uniqueid").endswith("0")
    early = dataclasses.replace(
        t,
        receipts=t.receipts.filter(~F.coalesce(F.col("receipttime") >= cutoff, F.lit(False))),
        quotes=t.quotes.filter(~held),
    )
    touched = (
        t.receipts.filter(F.col("receipttime") >= cutoff).select("rideid")
        .unionByName(t.quotes.filter(held).select("rideid"))
    )
    path = os.path.join(tempfile.mkdtemp(prefix="scored-"), "table")
    scored_table.write_scored_table(scored_table.score(early, start, end), path)
    before = _rows(scored_table.read_scored_table(spark, path))
    want = _rows(per_ride.scored_rides(spark, sf001))

    before_ids = {r[0]: r for r in before}
    want_ids = {r[0]: r for r in want}
    inserted = set(want_ids) - set(before_ids)
    updated = {k for k in set(want_ids) & set(before_ids) if want_ids[k] != before_ids[k]}
    assert inserted and updated

    for _ in range(2):
        scored_table.upsert_late_rides(spark, t, touched, path, start, end)
        got = scored_table.read_scored_table(spark, path)
        assert _rows(got) == want
        assert got.count() == got.select("rideid").distinct().count()


def test_a_touched_ride_that_no_longer_qualifies_leaves_the_table(spark, sf001, tmp_path):
    data = FareData(spark, sf001)
    start = end = dt.date(2026, 6, 3)
    path = str(tmp_path / "table")
    scored_table.write_scored_table(scored_table.score(data.tables, start, end), path)
    before = _rows(scored_table.read_scored_table(spark, path))
    for gone in (min(r[0] for r in before), None):  # one ride, then all rides of the day
        touched = data.tables.details.filter(F.lit(True) if gone is None else F.col("rideid") == gone).select("rideid")
        # The receipts of these rides are withdrawn.
        now = dataclasses.replace(data.tables, receipts=data.tables.receipts.join(touched, "rideid", "left_anti"))
        scored_table.upsert_late_rides(spark, now, touched, path, start, end)
        want = Counter({r: n for r, n in before.items() if gone is not None and r[0] != gone})
        assert _rows(scored_table.read_scored_table(spark, path)) == want
