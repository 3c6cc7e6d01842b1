"""Reports over catalog tables give the same results as over the Parquet folder."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from farewise.plans import per_ride, publish
from farewise.plans import spillover as S
from farewise.plans.context import FareData
from farewise.sources import MissingInputError, load_catalog_tables, read_catalog_table
from farewise.sources.schemas import TABLE_SCHEMAS


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_reports_over_catalog_tables_match_the_folder(spark, sf001):
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "ride_receipts":
            # Column names in another letter case still match.
            df = df.toDF(*[c.upper() for c in df.columns])
        df.createOrReplaceTempView(f"cat_{name}")
    data = FareData(spark, "catalog-sf001", tables=load_catalog_tables(spark, prefix="cat_"))
    assert _rows(per_ride.scored_rides(spark, data)) == _rows(per_ride.scored_rides(spark, sf001))
    day = "2026-06-20"
    assert _rows(S.net_shock_headline(spark, data, day)) == _rows(S.net_shock_headline(spark, sf001, day))
    # Jobs that write take their default output folder from the data set's name.
    got = S.backfill_headline(spark, data, start="2026-06-18", end="2026-06-20")
    want = S.backfill_headline(spark, sf001, start="2026-06-18", end="2026-06-20")
    assert _rows(got) == _rows(want)
    assert _rows(publish.publish_daily_report(spark, data, "2026-06-21")) == _rows(S.net_shock_headline(spark, sf001, day))


def test_missing_catalog_table_or_column_is_an_error(spark, sf001):
    spark.read.parquet(os.path.join(sf001, "service_areas.parquet")).drop("country_code").createOrReplaceTempView(
        "cat_bad_areas"
    )
    with pytest.raises(MissingInputError):
        read_catalog_table(spark, "cat_bad_areas", "service_areas")
    with pytest.raises(MissingInputError):
        read_catalog_table(spark, "cat_no_such_table", "service_areas")
