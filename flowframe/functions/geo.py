"""Great-circle distance as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_lat_lon(lat: Column, lon: Column) -> Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 decimals: int | None = 3) -> Column:
    """Haversine distance in km, rounded half-even (None: not rounded); null on missing or
    out-of-range coordinates.  The ``asin`` argument is clamped to 1 so that
    antipodal points round cleanly."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    d = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    ok = valid_lat_lon(lat1, lon1) & valid_lat_lon(lat2, lon2)
    return F.when(ok, d if decimals is None else F.bround(d, decimals))
