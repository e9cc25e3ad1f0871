"""Great-circle distance and position masking as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km and metres per degree of latitude, as the detection job uses them.
EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111320.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is taken as 1 when rounding pushes it above 1 (antipodes), so the
    result is never NaN; a NULL input gives NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def _uniform(seed: int, key: Column, salt: str) -> Column:
    """A uniform draw on [0, 1) fixed by (seed, key): 52 bits of SHA-256."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")), 256)
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return bits.cast("double") / F.lit(float(1 << 52))


def jitter_position(lat: Column, lon: Column, key: Column, radius_m: float, seed: int) -> tuple[Column, Column]:
    """Move a point to a uniform random point of the disc of ``radius_m`` around it.

    ``w = radius / 111320 * sqrt(u)`` and ``theta = 2 pi v``; the latitude moves by
    ``w cos theta`` and the longitude by ``w sin theta / cos(latitude)``. The draws
    depend on (seed, key) only, so a rerun on any partitioning gives the same
    rows. The latitude is clamped to [-90, 90] and the longitude wrapped to
    [-180, 180).
    """
    u = _uniform(seed, key, "u")
    v = _uniform(seed, key, "v")
    w = F.lit(radius_m / METRES_PER_DEGREE) * F.sqrt(u)
    theta = F.lit(2.0 * math.pi) * v
    new_lat = lat + w * F.cos(theta)
    new_lon = lon + w * F.sin(theta) / F.cos(F.radians(lat))
    clamped = F.greatest(F.lit(-90.0), F.least(F.lit(90.0), new_lat))
    wrapped = F.pmod(new_lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return clamped, wrapped
