"""Tables that change between two calls of one session."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farewise.functions.money import rate
from farewise.plans.context import FareData
from farewise.plans.storage import write_date_partitions
from farewise.sources.tables import MissingInputError, read_table


def test_newer_rides_move_the_default_dates(spark, sf001, tmp_path):
    rides = spark.read.parquet(f"{sf001}/ride_details.parquet")
    last = rides.agg(F.max("createddate")).first()[0]
    for name in ("ride_upfront", "ride_receipts", "price_checks", "service_areas", "ride_events", "ride_payments"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    rides.where(F.col("createddate") < last).write.parquet(f"{tmp_path}/ride_details.parquet")
    assert FareData(spark, str(tmp_path)).report_date() < last
    rides.where(F.col("createddate") == last).write.mode("append").parquet(f"{tmp_path}/ride_details.parquet")
    assert FareData(spark, str(tmp_path)).report_date() == last


def test_a_column_that_disappears_is_an_error(spark, sf001, tmp_path):
    areas = spark.read.parquet(f"{sf001}/service_areas.parquet")
    areas.write.parquet(f"{tmp_path}/service_areas.parquet")
    assert read_table(spark, str(tmp_path), "service_areas").count() == areas.count()
    areas.drop("area_name").write.mode("overwrite").parquet(f"{tmp_path}/service_areas.parquet")
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "service_areas")


def test_a_date_without_rows_is_replaced_too(spark, tmp_path):
    one, two = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    path = f"{tmp_path}/published"
    rows = spark.createDataFrame([(one, 1), (two, 2)], "report_date date, n int")
    write_date_partitions(rows, path, dates=[one, two])
    write_date_partitions(rows.where("n = 3"), path, dates=[two])
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(path).select("report_date", "n").collect()] == [(one, 1)]


def test_rates_of_large_groups_are_exact(spark):
    pairs = [(468_265, 2_495_417), (1_182_722, 2_860_551), (999_999, 1_000_000), (1, 3_000_001), (0, 7), (5, 0)]
    found = spark.createDataFrame(pairs, "a long, b long").select("a", "b", rate(F.col("a"), F.col("b")).alias("r")).collect()
    for a, b, r in found:
        assert (None if b == 0 else (20_000 * a + b) // (2 * b)) == (None if r is None else int(r * 100))
