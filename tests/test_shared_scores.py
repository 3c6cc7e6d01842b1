"""Reports that read the shared table of scored rides."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from farewise.plans import monitoring, reports, shocks, spillover
from farewise.plans.context import FareData

DAY = "2026-06-03"


def _rows(df):
    return Counter(map(str, df.collect()))


def test_reports_read_the_shared_table_and_give_the_same_rows(spark, sf001):
    fresh, shared = FareData(spark, sf001), FareData(spark, sf001)
    shared.share_scored(*shared.window())
    for report in (
        lambda d: shocks.issue_summary(spark, d),
        lambda d: spillover.net_shock_headline(spark, d, DAY),
        lambda d: monitoring.major_shift(spark, d, DAY),
        lambda d: reports.watchlist_rollup(spark, d, DAY),
    ):
        assert _rows(report(shared)) == _rows(report(fresh))
        assert any("price_checks" in f for f in report(fresh).inputFiles())
        assert not any("price_checks" in f or "ride_receipts" in f for f in report(shared).inputFiles())


def test_a_table_of_another_run_serves_its_own_dates_only(spark, sf001, tmp_path):
    first = FareData(spark, sf001)
    day = first.report_date(DAY)
    first.share_scored(day, day, str(tmp_path / "scored"))
    later = FareData(spark, sf001)
    later.use_scored(str(tmp_path / "scored"), DAY, DAY)
    assert not any("price_checks" in f for f in later.scored(day, day).inputFiles())
    assert _rows(later.scored(day, day).select("rideid", "fare_diff")) == _rows(FareData(spark, sf001).scored(day, day).select("rideid", "fare_diff"))
    assert any("price_checks" in f for f in later.scored(day, first.span[1]).inputFiles())


def test_watched_cities_show_the_mean_gap_and_its_change(spark, sf001):
    data = FareData(spark, sf001)
    day = data.report_date(DAY)
    scored = data.scored(day, day).groupBy("area_code").agg(F.avg("fare_diff").alias("gap"), F.count_if(F.col("scaleddistance") > 0).alias("scaled"))
    want = {r.area_code: r for r in scored.collect()}
    rows = reports.watchlist_rollup(spark, data, DAY).collect()
    assert rows
    for r in rows:
        assert abs(float(r.avg_fare_diff) - float(want[r.area_code].gap)) < 1e-4
        assert r.scaled_distance_rides == want[r.area_code].scaled
        assert r.major_shift_avg_fare_diff == (r.avg7_avg_fare_diff is not None and r.avg_fare_diff > r.avg7_avg_fare_diff)


def test_the_watch_page_only_reads_a_published_history(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    spillover.backfill_headline(spark, sf001, "2026-06-01", "2026-06-05", output=path)
    rows = spillover.latest_runs(spark, sf001, end="2026-06-04", published=path)
    assert {str(r.report_date) for r in rows.collect()} == {"2026-06-02", "2026-06-03", "2026-06-04"}
    assert all(path in f for f in rows.inputFiles())


def test_bands_on_cause_shares_use_the_cause_mix(spark, sf001):
    mix = spillover.net_cause_mix(spark, sf001, DAY).collect()
    assert mix
    bands = spark.createDataFrame([(r.country, f"pct_of_net:{r.cause_bucket}", 0.0, 100.0) for r in mix], "country string, metric string, low double, high double")
    got = {(r.country, r.metric): r.value for r in spillover.sanity_bands(spark, sf001, bands, DAY).collect()}
    assert got == {(r.country, f"pct_of_net:{r.cause_bucket}"): float(r.pct_of_net) for r in mix}
