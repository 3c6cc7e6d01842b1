"""Assembling rides: scope filters, the one-row-per-ride spine and the quote it was charged against.

Join strategy, in Spark terms:

* ``service_areas`` is a fixed catalogue of operating areas.  No broadcast
  hint is given: Spark's own size check (``autoBroadcastJoinThreshold``)
  broadcasts it, and falls back to a shuffle join if it ever grows.
* details, upfront and receipts are one row per ride and are joined on
  ``rideid``; all three shuffle once on that key, which is unique, so the join
  never skews.
* quotes are matched on ``rideid`` with the service compared as a join
  filter, and reduced to one per ride with a window partitioned by
  ``rideid``; the join, the window and the spine joins therefore share one
  hash partitioning by ride id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.sources.tables import RideTables

# Details columns that clash with receipt or quote columns get a ride_ prefix.
_DETAIL_RENAMES = {
    "surcharge": "ride_surcharge",
    "intercitysurcharge": "ride_intercitysurcharge",
    "surgemultiplier": "ride_surgemultiplier",
    "discriminationmultiplier": "ride_discriminationmultiplier",
}
# Receipt columns that clash with details columns get a receipt_ prefix.
_RECEIPT_RENAMES = {
    "created": "receipt_created",
    "surcharge": "receipt_surcharge",
    "intercitysurcharge": "receipt_intercitysurcharge",
    "distance": "receipt_distance",
    "duration": "receipt_duration",
}


def in_window(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "createddate") -> DataFrame:
    """Closed date range on a date column; a missing bound is open.  NULL dates never pass."""
    c = F.col(col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return df.filter(cond)


def market_areas(areas: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """Areas of the markets in scope, as ``(area_code, country)``."""
    return areas.filter(F.col("country_code").isin(*cfg.markets)).select(
        "area_code", F.col("country_code").alias("country")
    )


def details_renamed(details: DataFrame) -> DataFrame:
    return details.withColumnsRenamed(_DETAIL_RENAMES)


def receipts_renamed(receipts: DataFrame) -> DataFrame:
    return receipts.withColumnsRenamed(_RECEIPT_RENAMES)


def quotes_prefixed(quotes: DataFrame) -> DataFrame:
    """Every quote column as ``pc_<name>``, plus the case-blind service key."""
    cols = [F.col(c).alias(f"pc_{c}") for c in quotes.columns if c != "rideid"]
    return quotes.filter(F.col("rideid").isNotNull()).select(
        "rideid", *cols, F.lower(F.col("servicefilter")).alias("svc_key")
    )


def market_rides(
    tables: RideTables,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
    boarded_only: bool = True,
) -> DataFrame:
    """Rides of the markets in scope over a date range, with their country.

    The area match is exact (no trimming or case folding): a ride whose area
    code is unknown to the catalogue is out of scope.
    """
    d = in_window(details_renamed(tables.details), start, end)
    if boarded_only:
        d = d.filter(F.col("boarded").isNotNull())
    return d.join(market_areas(tables.areas, cfg), "area_code")


def ride_spine(
    tables: RideTables,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per in-scope ride with its upfront and receipt rows (inner joins on ``rideid``).

    In scope: boarded, a known market area, an original estimate fare, an
    upfront row and a receipt.
    """
    upfront = tables.upfront.filter(F.col("originalestimatefare").isNotNull())
    return (
        market_rides(tables, start, end, cfg)
        .join(upfront, "rideid")
        .join(receipts_renamed(tables.receipts), "rideid")
    )


def matching_quotes(rides: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every quote of each ride whose service equals the requested one, ignoring case.

    ``rides`` needs ``rideid`` and ``request_service``.  Repeated quote rows
    each give a row; a ride with a NULL service matches nothing.

    The join key is ``rideid`` alone and the service match is a join filter
    (not a second key), so the join's output stays hash-partitioned by ride
    id: the latest-quote window and the later joins to the ride spine reuse
    that partitioning instead of shuffling again.  Ride ids are unique on the
    ride side, so a one-key join cannot skew.
    """
    keys = rides.select(F.col("rideid").alias("_rid"), F.lower(F.col("request_service")).alias("_svc"))
    q = quotes_prefixed(quotes)
    same_service = F.coalesce(q["svc_key"] == keys["_svc"], F.lit(False))
    return keys.join(q, (keys["_rid"] == q["rideid"]) & same_service).drop("_rid", "_svc")


def latest_quote(rides: DataFrame, quotes: DataFrame) -> DataFrame:
    """The quote each ride was charged against: latest time (NULL counts earliest), ties to the smallest id.

    Exact repeated quote rows are identical, so which copy survives does not
    matter.  ``row_number() = 1`` is planned as a per-partition group limit
    before the final window.
    """
    w = Window.partitionBy("rideid").orderBy(
        F.col("pc_actualdatetime").desc_nulls_last(), F.col("pc_uniqueid").asc_nulls_last()
    )
    return (
        matching_quotes(rides, quotes)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "svc_key")
    )


def rides_with_quote(
    tables: RideTables,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
    dedupe: bool = True,
) -> DataFrame:
    """The spine joined to its quote: the latest one (``dedupe``) or every matching one.

    The quote is chosen from a narrow projection of the in-scope rides, so the
    window sorts only ride keys and quote columns; the chosen quote is already
    partitioned by ride id and joins the spine without another shuffle.
    """
    spine = ride_spine(tables, start, end, cfg)
    keys = market_rides(tables, start, end, cfg)
    if dedupe:
        chosen = latest_quote(keys, tables.quotes)
    else:
        chosen = matching_quotes(keys, tables.quotes).drop("svc_key")
    return spine.join(chosen, "rideid")
