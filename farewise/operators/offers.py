"""Driver offers from the event log, and the quoted pickup pin checked against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.functions.geo import haversine_m, valid_coordinates


def offer_events(
    events: DataFrame, start: dt.date | None, end: dt.date | None, cfg: FareConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``ride_offered`` events (exact name) with valid coordinates, in ``[start, end + grace days)``."""
    t = F.col("triggered_at")
    cond = (F.col("event_name") == "ride_offered") & t.isNotNull() & valid_coordinates("location_lat", "location_lng")
    if start is not None:
        cond = cond & (t >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))
    if end is not None:
        stop = dt.datetime.combine(end + dt.timedelta(days=cfg.offer_grace_days), dt.time())
        cond = cond & (t < F.lit(stop).cast("timestamp_ntz"))
    return events.filter(cond)


def first_offer(offers: DataFrame) -> DataFrame:
    """Earliest valid offer per ride id; ties go to the smaller latitude, then longitude.

    The minimum of the struct (time, lat, lng) is exactly that rule, and as an
    aggregate it combines map-side: repeated identical events collapse before
    the shuffle.
    """
    first = F.min(F.struct("triggered_at", "location_lat", "location_lng")).alias("_first")
    return offers.groupBy("id").agg(first).select(
        "id",
        F.col("_first.triggered_at").alias("triggered_at"),
        F.col("_first.location_lat").alias("location_lat"),
        F.col("_first.location_lng").alias("location_lng"),
    )


def with_pickup_check(rides: DataFrame, first: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach ``distance_m`` (quote pin to first offer) and ``pickup_mismatch`` (> 100 m).

    The distance is NULL when the pin is invalid or the ride has no offer;
    a NULL distance is never a mismatch.
    """
    offer = first.select(
        F.col("id").alias("rideid"),
        F.col("location_lat").alias("offer_lat"),
        F.col("location_lng").alias("offer_lng"),
    )
    df = rides.join(offer, "rideid", "left")
    pin_ok = valid_coordinates("pc_pickuplat", "pc_pickuplong")
    dist = F.when(
        pin_ok & F.col("offer_lat").isNotNull(),
        haversine_m(F.col("pc_pickuplat"), F.col("pc_pickuplong"), F.col("offer_lat"), F.col("offer_lng"), cfg.earth_radius_m),
    )
    df = df.withColumn("distance_m", dist)
    return df.withColumn("pickup_mismatch", F.coalesce(F.col("distance_m") > cfg.pickup_metres, F.lit(False)))


def first_offers_by_day(offers: DataFrame) -> DataFrame:
    """Per ride id, its first valid offer of each day, as an array in order of days."""
    first = F.min(F.struct("triggered_at", "location_lat", "location_lng")).alias("_first")
    daily = offers.groupBy("id", F.to_date("triggered_at").alias("day")).agg(first)
    offer = F.struct("day", F.col("_first.location_lat").alias("lat"), F.col("_first.location_lng").alias("lng"))
    return daily.groupBy("id").agg(F.array_sort(F.collect_list(offer)).alias("offers"))


def with_offer_days(rides: DataFrame, offers: DataFrame, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach ``offer_days``: for each day with an offer, whether its first one was far from the quoted pin.

    A report only sees the offers of its own days.  With this column the pickup check can be
    made for any of them (:func:`pickup_mismatch_within`) without reading the event log again.
    """
    pin_ok = valid_coordinates("pc_pickuplat", "pc_pickuplong")

    def seen(offer):
        metres = haversine_m(F.col("pc_pickuplat"), F.col("pc_pickuplong"), offer["lat"], offer["lng"], cfg.earth_radius_m)
        return F.struct(offer["day"].alias("day"), F.coalesce(pin_ok & (metres > cfg.pickup_metres), F.lit(False)).alias("far"))

    found = first_offers_by_day(offers).withColumnRenamed("id", "rideid")
    return rides.join(found, "rideid", "left").withColumn("offer_days", F.transform("offers", seen)).drop("offers")


def pickup_mismatch_within(start: Column, end: Column, cfg: FareConfig = DEFAULT_CONFIG) -> Column:
    """The pickup check of a report on ``[start, end]``, from ``offer_days``."""
    own = F.filter("offer_days", lambda offer: offer["day"].between(start, F.date_add(end, cfg.offer_grace_days - 1)))
    return F.coalesce(F.get(own, F.lit(0))["far"], F.lit(False))
