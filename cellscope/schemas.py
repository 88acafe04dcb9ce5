"""Explicit schemas of the input tables.

Every reader applies one of these instead of trusting the files, and
fails when a required column is missing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BASE_STATIONS = _s(
    ("id", IntegerType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("code", IntegerType()),
    ("lac", IntegerType()),
    ("cellid", IntegerType()),
)

ZONES = _s(
    ("zone_id", IntegerType()),
    ("name", StringType()),
    ("kind", StringType()),
    ("center_lat", DoubleType()),
    ("center_lon", DoubleType()),
    ("radius_km", DoubleType()),
    ("polygon", ArrayType(_s(("lat", DoubleType()), ("lon", DoubleType())))),
    ("priority", IntegerType()),
)

GPRS_DATA = _s(
    ("timestamp", TimestampType()),
    ("identificator", StringType()),
    ("code", IntegerType()),
    ("lac", IntegerType()),
    ("cellid", IntegerType()),
)

CONNECTIONS = _s(
    ("conn_id", LongType()),
    ("imsi", LongType()),
    ("ts", TimestampType()),
    ("type", StringType()),
    ("peer", LongType()),
    ("apn", StringType()),
    ("duration_s", LongType()),
    ("bytes", LongType()),
)

POSITIONS = _s(
    ("event_id", LongType()),
    ("imsi", LongType()),
    ("ts", TimestampType()),
    ("cgi", IntegerType()),
    ("code", IntegerType()),
    ("lac", IntegerType()),
    ("cellid", IntegerType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

STATION_HOURLY = _s(
    ("station_id", IntegerType()),
    ("hour_ts", TimestampType()),
    ("dow", IntegerType()),
    ("hour", IntegerType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("x", LongType()),
)

CDR_LINES = _s(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

TABLES: dict[str, StructType] = {
    "base_stations": BASE_STATIONS,
    "zones": ZONES,
    "gprs_data": GPRS_DATA,
    "connections": CONNECTIONS,
    "positions": POSITIONS,
    "station_hourly": STATION_HOURLY,
    "cdr_lines": CDR_LINES,
}
