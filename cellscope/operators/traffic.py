"""Station and cell load: counts, distinct owners, top lists and densities.

All aggregations run before any join with the station dimension, so the
shuffle carries one partial row per cell key and task rather than raw hits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import calendar, geo

CELL_KEY = ["code", "lac", "cellid"]


def time_slice(df: DataFrame, start, end, ts_col: str = "ts", ids: DataFrame | None = None,
               id_col: str = "imsi") -> DataFrame:
    """Rows with ``start <= ts < end`` (half-open, UTC), optionally only for seed ids.

    The time bounds are pushed down to the scan; seeds are a semi-join.
    """
    out = df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
    if ids is not None:
        out = out.join(ids.select(id_col).distinct(), id_col, "left_semi")
    return out


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def cell_load(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Hit rows and exact distinct non-null identificators per cell key, and per columns ``by``."""
    return events.groupBy(*(by or []), *CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_gprs"),
        F.count_distinct("identificator").alias("uniq_ident"),
    )


def station_load(stations: DataFrame, events: DataFrame, start, end) -> DataFrame:
    """Per-station hits and distinct owners in ``[start, end)``.

    Aggregates the window's hits per cell key first, then inner-joins the
    stations on all three key columns: silent stations and unknown keys
    drop out, and two stations sharing a key both get its row.
    """
    load = cell_load(time_slice(events, start, end, "timestamp"))
    return (stations.select("id", "lat", "lon", *CELL_KEY)
            .join(load, CELL_KEY, "inner")
            .select("id", "lat", "lon", "n_gprs", "uniq_ident"))


def station_load_approx(stations: DataFrame, events: DataFrame, start, end, log_entries: int = 14) -> DataFrame:
    """As :func:`station_load`, with distinct owners from one theta sketch per cell key.

    A sketch of ``2 ** log_entries`` entries is exact up to about that many
    owners and within one or two percent beyond.
    """
    owner = F.concat(F.lit("="), "identificator")  # sketches ignore empty text
    load = time_slice(events, start, end, "timestamp").groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_gprs"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(owner, log_entries)), F.lit(0)).alias("uniq_ident"))
    return (stations.select("id", "lat", "lon", *CELL_KEY)
            .join(load, CELL_KEY, "inner")
            .select("id", "lat", "lon", "n_gprs", "uniq_ident"))


def station_preview(stations: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with the smallest id, six columns, ordered by id."""
    return stations.select("id", "lat", "lon", "code", "lac", "cellid").orderBy("id").limit(n)


def cell_traffic(events: DataFrame, n: int = 15) -> DataFrame:
    """Busiest cell keys over all hits (known or not), ties to the smaller key."""
    return (events.groupBy(*CELL_KEY)
            .agg(F.count(F.lit(1)).alias("gprs_rows"),
                 F.count_distinct("identificator").alias("uniq_ident"))
            .orderBy(F.desc("gprs_rows"), *CELL_KEY)
            .limit(n))


def event_count(events: DataFrame) -> DataFrame:
    """One row: the number of hit rows."""
    return events.agg(F.count(F.lit(1)).alias("gprs_rows"))


def top_cells(positions: DataFrame, n: int = 20) -> DataFrame:
    """Cells ranked by distinct subscribers, ties to more events then smaller cgi.

    ``positions`` must already hold each event once.
    """
    per_cell = positions.groupBy("cgi").agg(
        F.count_distinct("imsi").alias("n_imsi"),
        F.count(F.lit(1)).alias("n_events"),
    )
    w = Window.orderBy(F.desc("n_imsi"), F.desc("n_events"), "cgi")
    top = per_cell.orderBy(F.desc("n_imsi"), F.desc("n_events"), "cgi").limit(n)
    return top.select("cgi", "n_imsi", "n_events", F.row_number().over(w).cast("int").alias("rank"))


def geohash_density(positions: DataFrame, precision: int = 6) -> DataFrame:
    """Events and distinct subscribers per geohash cell of positions with coordinates.

    ``positions`` must already hold each event once.
    """
    return (positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(geo.geohash(F.col("lat"), F.col("lon"), precision).alias("geohash"), "imsi")
            .groupBy("geohash")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("imsi").alias("n_imsi")))


def expand_by_count(df: DataFrame, n_col: str = "x", k_col: str = "k",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per k in 0..n-1 of every row; none when n is 0 or null."""
    keep = keep if keep is not None else [c for c in df.columns if c != n_col]
    return (df.where(F.col(n_col) > 0)
            .select(*keep, F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_col).cast("long") - 1)).alias(k_col)))


def _busy_micros(placed_calls: DataFrame, slot_seconds: int) -> DataFrame:
    """Busy microseconds per cell and slot, with the slot's number since the epoch.

    ``placed_calls`` has ``cgi``, ``ts`` and ``duration_s`` (> 0).  A call
    occupies ``[ts, ts + duration)``; it is exploded into the slots it
    overlaps (few per call) and the overlaps are summed.
    """
    start_us = F.unix_micros("ts")
    end_us = start_us + F.col("duration_s") * 1_000_000
    slot_us = 1_000_000 * slot_seconds
    first = F.floor(start_us / slot_us).cast("long")
    last = F.floor((end_us - 1) / slot_us).cast("long")
    spans = placed_calls.select(
        "cgi", start_us.alias("s_us"), end_us.alias("e_us"),
        F.explode(F.sequence(first, last)).alias("slot"))
    overlap = F.least(F.col("e_us"), (F.col("slot") + 1) * slot_us) - F.greatest(F.col("s_us"), F.col("slot") * slot_us)
    return spans.groupBy("cgi", "slot").agg(F.sum(overlap).alias("busy_us"))


def erlang_load(placed_calls: DataFrame, slot_seconds: int = 900) -> DataFrame:
    """Busy seconds and Erlangs per cell and slot from calls placed on cells."""
    busy_s = F.col("busy_us") / 1e6
    return _busy_micros(placed_calls, slot_seconds).select(
        "cgi", F.timestamp_seconds(F.col("slot") * slot_seconds).alias("slot_start"),
        busy_s.alias("busy_s"), (busy_s / float(slot_seconds)).alias("erlang"))


def erlang_busy_hour(placed_calls: DataFrame) -> DataFrame:
    """The hour with most busy seconds of each cell and UTC day, ties to the earlier one."""
    hours = _busy_micros(placed_calls, 3600)
    best = hours.groupBy("cgi", F.floor(F.col("slot") / 24).alias("day")).agg(
        F.max(F.struct("busy_us", (-F.col("slot")).alias("earliest"))).alias("b"))
    busy_s = F.col("b.busy_us") / 1e6
    return best.select("cgi", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                       F.timestamp_seconds(-F.col("b.earliest") * 3600).alias("busy_hour"),
                       busy_s.alias("busy_s"), (busy_s / 3600.0).alias("erlang"))


def weekly_shares(daily: DataFrame) -> DataFrame:
    """Daily station loads with the total of their week, Monday to Sunday, and the day's share in it."""
    week = Window.partitionBy("id", "week_start")
    return (daily.select("id", "day", F.date_trunc("week", "day").cast("date").alias("week_start"), "n_gprs", "uniq_ident")
            .withColumn("week_n_gprs", F.sum("n_gprs").over(week))
            .withColumn("share", F.col("n_gprs") / F.col("week_n_gprs")))


def hourly_counts(stations: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct non-null identificators per station and UTC hour.

    Hours without hits are absent, never zero; an hour whose hits all lack
    an identificator gives 0.  Aggregated per cell key and hour before the
    join with stations.
    """
    per_key = (events.select(*CELL_KEY, calendar.hour_start(F.col("timestamp")).alias("hour_ts"), "identificator")
               .groupBy(*CELL_KEY, "hour_ts")
               .agg(F.count_distinct("identificator").alias("x")))
    return (stations.select(F.col("id").alias("station_id"), "lat", "lon", *CELL_KEY)
            .join(per_key, CELL_KEY, "inner")
            .select("station_id", "hour_ts",
                    calendar.iso_dow(F.col("hour_ts")).alias("dow"),
                    F.hour("hour_ts").alias("hour"), "lat", "lon", "x"))
