"""Headlines that follow the receipts, and changelogs that are compacted while they are read."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farewise.plans import spillover
from farewise.plans.context import FareData
from farewise.streaming import balances, changelog, daily


def _rows(df):
    return Counter(map(str, df.collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_headline_stream_equals_the_backfill(spark, sf001, tmp_path):
    """Newer receipts come first, then older ones with repeats, over a restart."""
    data = FareData(spark, sf001)
    start, end = dt.date(2026, 6, 1), dt.date(2026, 7, 10)
    src, out, ckpt, work = (f"{tmp_path}/{n}" for n in ("src", "out", "ckpt", "work"))

    def arrive(part):
        part.coalesce(1).write.mode("append").parquet(src)
        changelog.run_to_completion(daily.net_shock_stream(data, src, out, ckpt, work, start, end, 1))
        return daily.net_shock_table(spark, out)

    assert daily.net_shock_table(spark, out).collect() == []
    receipts = data.tables.receipts
    newer = F.coalesce(F.col("receipttime") >= F.lit(dt.datetime(2026, 6, 20)).cast("timestamp_ntz"), F.lit(False))
    arrive(receipts.where(newer))
    before = _rows(arrive(receipts.where(~newer & (F.col("rideid").substr(-1, 1) < "8"))))
    contexts = spark.read.parquet(f"{work}/context/published").count()
    # One late receipt restates its own date and no other.
    ride = data.scored(start, end).where("createddate = '2026-06-05'").where(F.col("rideid").substr(-1, 1) >= "8").select("rideid", "country").first()
    after = arrive(receipts.where(F.col("rideid") == ride.rideid)).collect()
    changed = [r for r in after if str(r) not in before]
    assert [(str(r.report_date), r.country) for r in changed] == [("2026-06-05", ride.country)]
    found = arrive(receipts.where(~newer))
    want = spillover.headline_range(data, start, end)
    assert found.columns == want.columns and _rows(found) == _rows(want)
    assert contexts == spark.read.parquet(f"{work}/context/published").count() == 1


def test_only_the_dates_of_a_batch_are_read(spark, sf001, tmp_path):
    data = FareData(spark, sf001)
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 10)
    day = data.scored(start, end).where("createddate = '2026-06-04'").select("rideid")
    plans = []

    def score(arrived):
        plans.append(plan_of(arrived))
        return arrived.select("rideid", "createddate")

    sink = daily.restating_sink(
        data, daily.stored_context(data, str(tmp_path), start, end), str(tmp_path), f"{tmp_path}/out", score,
        lambda kept: kept.groupBy("createddate").count(), "createddate",
    )
    sink(data.tables.receipts.join(day, "rideid", "left_semi"), 0)
    assert re.search(r"PartitionFilters: \[[^]]*createddate#\d+ = 2026-06-04", plans[0])


def test_compaction_is_never_seen(spark, sf001, tmp_path, monkeypatch):
    """A stop between writing and publishing a snapshot changes nothing; the restarted stream compacts again."""
    data = FareData(spark, sf001)
    start, end = data.window()
    src, out, ckpt, snap = (f"{tmp_path}/{n}" for n in ("src", "out", "ckpt", "snap"))
    data.tables.details.repartition(4, F.xxhash64("rideid")).write.parquet(src)

    def stream():
        return balances.passenger_balance_stream(data, src, out, ckpt, start, end, 1, snapshot_path=snap, compact_every=3)

    def stopped(*args):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patched:
        patched.setattr(changelog, "publish", stopped)
        with pytest.raises(Exception, match="stopped here"):
            changelog.run_to_completion(stream())
    assert changelog.published(spark, snap) is None
    assert _rows(balances.passenger_balance_table(spark, out, snap)) == _rows(balances.passenger_balance_table(spark, out))
    changelog.run_to_completion(stream())
    version, folder = changelog.published(spark, snap)
    assert version == 2
    found = balances.passenger_balance_table(spark, out, snap)
    assert any(folder in f for f in found.inputFiles()) and re.search(r"PartitionFilters: \[[^]]*batch_id#\d+ > 2", plan_of(found))
    from farewise.plans.per_ride import previous_balance

    want = _rows(previous_balance(spark, data))
    assert _rows(found) == want
    assert changelog.compact_changelog(spark, out, ["rideid"], snap) == changelog.compact_changelog(spark, out, ["rideid"], snap) == 3
    # An old batch that is replayed brings back no older value.
    spark.read.parquet(f"{out}/batch_id=3").limit(0).write.mode("overwrite").parquet(f"{out}/batch_id=0")
    assert _rows(balances.passenger_balance_table(spark, out, snap)) == want
