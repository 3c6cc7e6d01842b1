"""Scanning the ride tables with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.sources.schemas import INVENTORY, TABLE_SCHEMAS


class MissingInputError(ValueError):
    """A table, or a declared column of it, is absent from the input location."""


def table_path(location: str, name: str) -> str:
    """Path of one table under ``location``: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def check_table(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless ``path`` holds a table with every declared column of ``name``.

    Only the file schema is read (a footer read, no data scan).
    """
    schema = TABLE_SCHEMAS[name]
    try:
        found = spark.read.parquet(path).schema
    except Exception as exc:
        raise MissingInputError(f"table {name!r} not found at {path}") from exc
    present = {f.name.lower() for f in found.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks declared columns {missing}")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table with its declared schema, after checking that every declared column exists.

    A missing table or column raises instead of silently turning into an
    empty result or a column of NULLs.
    """
    path = table_path(location, name)
    check_table(spark, path, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Catalog table ``table`` holding ride table ``name``, cast to its declared schema.

    Column names are matched case-blind; a missing declared column raises.
    """
    try:
        df = spark.table(table)
    except Exception as exc:
        raise MissingInputError(f"table {name!r} not found in the catalog as {table!r}") from exc
    present = {c.lower(): c for c in df.columns}
    schema = TABLE_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks declared columns {missing}")
    return df.select([F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Unread:
    """A table that is opened, and checked for its columns, when it is first used."""

    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class RideTables:
    """The ride tables as DataFrames; a table that no report uses is never opened."""

    details: DataFrame
    upfront: DataFrame
    receipts: DataFrame
    quotes: DataFrame
    areas: DataFrame
    events: DataFrame
    payments: DataFrame
    transactions: DataFrame

    def __getattribute__(self, name: str):
        value = object.__getattribute__(self, name)
        if isinstance(value, Unread):
            value = value.read()
            object.__setattr__(self, name, value)
        return value


def _tables(read: Callable[[str], DataFrame]) -> RideTables:
    def later(name: str) -> Unread:
        return Unread(lambda: read(name))

    return RideTables(
        details=later("ride_details"),
        upfront=later("ride_upfront"),
        receipts=later("ride_receipts"),
        quotes=later("price_checks"),
        areas=later("service_areas"),
        events=later("ride_events"),
        payments=later("ride_payments"),
        transactions=later("payment_transactions"),
    )


def load_tables(spark: SparkSession, location: str) -> RideTables:
    """The ride tables under ``location``, each read with its declared schema when first used."""
    return _tables(lambda name: read_table(spark, location, name))


def load_catalog_tables(spark: SparkSession, names: dict[str, str] | None = None, prefix: str = "") -> RideTables:
    """The ride tables from the catalog (``spark.table``), each cast to its declared schema when first used.

    ``names`` maps a ride table name (``ride_details`` ...) to its catalog
    name; a table not listed is looked up as ``prefix + name``.
    """
    names = names or {}
    return _tables(lambda name: read_catalog_table(spark, names.get(name, prefix + name), name))


def table_inventory(spark: SparkSession, location: str) -> DataFrame:
    """What was read per table: rows, distinct and NULL values of its key column.

    One aggregate per table, each a single scan with partial aggregation; the
    seven one-row results are stacked with ``unionByName``.
    """
    parts = []
    for name in INVENTORY:
        key = TABLE_SCHEMAS[name].fields[0].name
        df = read_table(spark, location, name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "null_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of table ``name`` as a stream, with its declared schema.

    New files dropped into the folder are picked up as they arrive, in any
    order.  ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
