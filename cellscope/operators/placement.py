"""Placing connections on subscriber positions: as-of, forward and nearest joins.

Spark has no as-of join, and a per-subscriber window would put a hot
subscriber's whole history into one task.  Instead both sides are cut into
time buckets one time-to-live wide, keyed ``(imsi, bucket)``; each
position is copied into the neighbouring bucket(s) it can serve, so every
match lies inside one bucket.  One shuffle on that composite key, one
sort per direction, and a running ``last(struct, ignorenulls)`` pick the
match without ever pairing a connection with more than its own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION_PAYLOAD = ["pos_event_id", "pos_ts", "cgi", "lac", "lat", "lon"]


def _bucket(ts_col: str, width_us: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width_us)).cast("long")


def _union(conn: DataFrame, pos: DataFrame, width_us: int, offsets: list[int]) -> DataFrame:
    c = conn.select(
        F.col("imsi").alias("_imsi"), _bucket("ts", width_us).alias("_bucket"),
        F.col("ts").alias("_ts"), F.lit(1).alias("_side"),
        F.struct(*[F.col(x) for x in conn.columns]).alias("_c"))
    b = _bucket("ts", width_us)
    p = pos.select(
        F.col("imsi").alias("_imsi"),
        F.explode(F.array(*[b + o for o in offsets])).alias("_bucket"),
        F.col("ts").alias("_ts"), F.lit(0).alias("_side"),
        F.col("event_id").alias("_eid"),
        F.struct(F.col("event_id").alias("pos_event_id"), F.col("ts").alias("pos_ts"),
                 "cgi", "lac", "lat", "lon").alias("_p"))
    return c.unionByName(p, allowMissingColumns=True)


def _backward(prefer_larger_id: bool = True):
    eid = F.col("_eid").asc() if prefer_larger_id else F.col("_eid").desc()
    return (Window.partitionBy("_imsi", "_bucket")
            .orderBy(F.col("_ts").asc(), F.col("_side").asc(), eid)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _forward(prefer_larger_id: bool = True):
    # Reverse time; positions still sort before the connection at an equal
    # time, and the preferred id among equal times comes last.
    eid = F.col("_eid").asc() if prefer_larger_id else F.col("_eid").desc()
    return (Window.partitionBy("_imsi", "_bucket")
            .orderBy(F.col("_ts").desc(), F.col("_side").asc(), eid)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _check(ttl_seconds: int) -> int:
    if ttl_seconds <= 0:
        raise ValueError("time-to-live must be positive")
    return int(ttl_seconds) * 1_000_000


def _finish(matched: DataFrame, conn: DataFrame, col: str = "_m") -> DataFrame:
    return matched.select(*[F.col("_c")[x].alias(x) for x in conn.columns],
                          *[F.col(col)[x].alias(x) for x in POSITION_PAYLOAD])


def asof_position(conn: DataFrame, pos: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Latest position of the same imsi at or before each connection.

    Among equal times the largest event_id wins; a position older than the
    time-to-live (inclusive bound) gives a hole, never a stale match.
    Exactly one output row per input connection, with the connection's
    columns followed by pos_event_id, pos_ts, cgi, lac, lat, lon.
    Both inputs must already hold each id once.
    """
    width = _check(ttl_seconds)
    u = _union(conn, pos, width, [0, 1])
    m = F.last("_p", ignorenulls=True).over(_backward())
    matched = (u.select("_side", "_ts", "_c", m.alias("_m"))
               .where(F.col("_side") == 1)
               .select("_c", F.when(F.col("_ts") - F.col("_m.pos_ts") <= F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"),
                                    F.col("_m")).alias("_m")))
    return _finish(matched, conn)


def around_positions(conn: DataFrame, pos: DataFrame, ttl_seconds: int = 3600,
                     after_prefers_larger_id: bool = False) -> DataFrame:
    """Both the as-of match (``before``) and the forward match (``after``) of each connection.

    One shuffle on ``(imsi, bucket)`` serves both directions.  Returns the
    connection's columns plus structs ``before`` and ``after`` (null when
    missing), each with the fields of :data:`POSITION_PAYLOAD`.
    """
    width = _check(ttl_seconds)
    u = _union(conn, pos, width, [-1, 0, 1])
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    back = F.last("_p", ignorenulls=True).over(_backward(True))
    fwd = F.last("_p", ignorenulls=True).over(_forward(after_prefers_larger_id))
    matched = (u.select("_side", "_ts", "_c", back.alias("_b"), fwd.alias("_f"))
               .where(F.col("_side") == 1)
               .select(*[F.col("_c")[x].alias(x) for x in conn.columns],
                       F.when(F.col("_ts") - F.col("_b.pos_ts") <= ttl, F.col("_b")).alias("before"),
                       F.when(F.col("_f.pos_ts") - F.col("_ts") <= ttl, F.col("_f")).alias("after")))
    return matched


def nearest_position(conn: DataFrame, pos: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Position of the same imsi closest in time, before or after, within the tolerance.

    An earlier and a later one at equal distance: the earlier wins; among
    equal times the largest event_id wins.
    """
    both = around_positions(conn, pos, tolerance_seconds, after_prefers_larger_id=True)
    d_back = F.unix_micros("ts") - F.unix_micros("before.pos_ts")
    d_fwd = F.unix_micros("after.pos_ts") - F.unix_micros("ts")
    pick = (F.when(F.col("before").isNull(), F.col("after"))
            .when(F.col("after").isNull(), F.col("before"))
            .when(d_back <= d_fwd, F.col("before"))
            .otherwise(F.col("after")))
    return both.select(*conn.columns, pick.alias("_m")).select(
        *conn.columns, *[F.col("_m")[x].alias(x) for x in POSITION_PAYLOAD])


def placed(conn: DataFrame, pos: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Connections with an as-of match only (holes left out)."""
    return asof_position(conn, pos, ttl_seconds).where(F.col("pos_event_id").isNotNull())


def locate_positions(pos: DataFrame, stations: DataFrame) -> DataFrame:
    """Every position with its station's coordinates (null when unknown or missing).

    The station dimension is broadcast only when its size allows.
    """
    from cellscope.session import broadcast_if_small

    st = broadcast_if_small(stations.select(F.col("id").alias("cgi"),
                                            F.col("lat").alias("st_lat"), F.col("lon").alias("st_lon")))
    return pos.select("event_id", "imsi", "ts", "cgi").join(st, "cgi", "left").select(
        "event_id", "imsi", "ts", "cgi", "st_lat", "st_lon")
