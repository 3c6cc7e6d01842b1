"""The daily job: report date derivation, published partitions and rerun safety."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from farewise.plans import daily, publish
from farewise.plans import spillover as S


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_publish_replaces_only_its_own_date(spark, sf001):
    root = tempfile.mkdtemp(prefix="publish-")
    head_path, dig_path = os.path.join(root, "headline"), os.path.join(root, "digest")

    def run(t):
        return publish.publish_daily_report(spark, sf001, t, headline_path=head_path, digest_path=dig_path)

    first = _rows(run("2026-06-21"))
    assert {r[0] for r in first} == {dt.date(2026, 6, 20)}
    assert first == _rows(S.net_shock_headline(spark, sf001, "2026-06-20"))
    run("2026-06-11")
    # A rerun for the same run date leaves exactly one copy of its partition.
    assert _rows(run("2026-06-21")) == first

    heads = spark.read.parquet(head_path)
    assert heads.count() == heads.select("report_date", "country").distinct().count()
    assert {r.report_date for r in heads.select("report_date").distinct().collect()} == {
        dt.date(2026, 6, 20), dt.date(2026, 6, 10)
    }
    digests = spark.read.parquet(dig_path)
    got = digests.filter(F.col("report_date") == dt.date(2026, 6, 20)).drop("report_date")
    want = daily.daily_digest(spark, sf001, "2026-06-20")
    assert _rows(got.select(*want.columns)) == _rows(want)
    # The other date's partition is untouched by the rerun.
    other = digests.filter(F.col("report_date") == dt.date(2026, 6, 10)).drop("report_date")
    assert other.count() == daily.daily_digest(spark, sf001, "2026-06-10").count()


def test_default_run_date_reports_the_last_day(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="publish-")
    got = publish.publish_daily_report(
        spark, odd_dir, headline_path=os.path.join(root, "h"), digest_path=os.path.join(root, "d")
    )
    assert _rows(got) == _rows(S.net_shock_headline(spark, odd_dir))
