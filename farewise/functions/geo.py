"""Coordinate checks and great-circle distance as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewise.config import DEFAULT_CONFIG


def valid_coordinates(lat: Column | str, lng: Column | str) -> Column:
    """Both present, latitude in [-90, 90], longitude in [-180, 180], and not the (0, 0) placeholder."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    return F.coalesce(
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
        & ~((la == 0.0) & (lo == 0.0)),
        F.lit(False),
    )


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_m: float = DEFAULT_CONFIG.earth_radius_m) -> Column:
    """Great-circle distance in metres on a sphere (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
