"""Geometry as JVM-side column expressions: planar distance, grid keys,
geohash and point-in-polygon.  None of these leave whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude and of longitude used by the planar
# distance (the longitude figure holds near 55.75 degrees north).
KM_PER_DEG_LAT = 111.32
KM_PER_DEG_LON = 62.65

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def planar_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> Column:
    """sqrt((dlat * km_lat)^2 + (dlon * km_lon)^2), in kilometres."""
    return F.sqrt(F.pow((lat1 - lat2) * km_lat, 2) + F.pow((lon1 - lon2) * km_lon, 2))


def grid_cell(lat: Column, lon: Column, cell_km: float,
              km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> tuple[Column, Column]:
    """Integer grid coordinates of square cells ``cell_km`` wide.

    Two points within ``cell_km`` of each other lie in the same or
    adjacent cells, so a 3x3 neighbourhood equi-join finds every pair
    within that distance without comparing all pairs.
    """
    gy = F.floor(lat * km_lat / cell_km).cast("long")
    gx = F.floor(lon * km_lon / cell_km).cast("long")
    return gy, gx


def neighbour_offsets() -> Column:
    """The nine (dy, dx) offsets of a 3x3 grid neighbourhood, as an array."""
    return F.array(*[
        F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
        for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    ])


def geohash(lat: Column, lon: Column, precision: int) -> Column:
    """Standard base-32 geohash of (lat, lon) with ``precision`` characters.

    Bits alternate starting with longitude; each coordinate's bits are the
    binary digits of its position in the halved interval, i.e.
    floor((lon + 180) / 360 * 2^k) for k longitude bits.
    """
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    lon_idx = F.least(F.floor((lon + 180.0) / 360.0 * float(2 ** lon_bits)),
                      F.lit(2 ** lon_bits - 1)).cast("long")
    lat_idx = F.least(F.floor((lat + 90.0) / 180.0 * float(2 ** lat_bits)),
                      F.lit(2 ** lat_bits - 1)).cast("long")
    # Interleave: bit position p (0 = most significant) takes longitude when p is even.
    code = F.lit(0).cast("long")
    for p in range(total):
        if p % 2 == 0:
            src, k, nbits = lon_idx, p // 2, lon_bits
        else:
            src, k, nbits = lat_idx, p // 2, lat_bits
        bit = F.shiftright(src, nbits - 1 - k).bitwiseAND(1)
        code = code + F.shiftleft(bit, total - 1 - p)
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET),
                    (F.shiftright(code, 5 * (precision - 1 - i)).bitwiseAND(31) + 1).cast("int"), 1)
        for i in range(precision)
    ]
    return F.concat(*chars)


def ray_crosses(lat: Column, lon: Column, a: Column, b: Column) -> Column:
    """Whether a ray from (lat, lon) to the east crosses the side from ``a`` to ``b``, structs (lat, lon)."""
    x_cross = a["lon"] + F.try_divide((lat - a["lat"]) * (b["lon"] - a["lon"]), b["lat"] - a["lat"])
    return ((a["lat"] > lat) != (b["lat"] > lat)) & (lon < x_cross)


__all__ = [
    "KM_PER_DEG_LAT", "KM_PER_DEG_LON", "GEOHASH_ALPHABET", "planar_km", "grid_cell",
    "neighbour_offsets", "geohash", "ray_crosses",
]
