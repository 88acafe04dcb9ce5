"""Edge rules stated by the analyses: ties, inclusive bounds, estimates within bounds, repeatable buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellscope.functions import keys
from cellscope.operators import anomaly, placement
from cellscope.plans import jobs
from tests.conftest import data_dir

T = dt.datetime(2026, 12, 21, 12, 0, 0)


def conns(spark, rows):
    return spark.createDataFrame(rows, "conn_id long, imsi long, ts timestamp, type string")


def poss(spark, rows):
    return spark.createDataFrame(
        [(e, i, ts, c, 1, 1, c, lat, lon) for e, i, ts, c, lat, lon in rows],
        "event_id long, imsi long, ts timestamp, cgi int, code int, lac int, cellid int, lat double, lon double")


def test_asof_ties_and_inclusive_ttl(spark):
    # Made-up subscribers and times.
    c = conns(spark, [(1, 7, T, "GSM"), (2, 8, T, "GSM"), (3, 9, T, "GSM"), (4, 10, T, "GSM")])
    p = poss(spark, [
        (100, 7, T, 1, 55.0, 49.0), (101, 7, T, 2, None, None),            # equal times: larger id wins
        (200, 8, T - dt.timedelta(hours=1), 3, 55.0, 49.0),               # exactly the TTL: kept
        (300, 9, T - dt.timedelta(hours=1, microseconds=1000), 4, 55.0, 49.0),  # just older: hole
        (400, 10, T + dt.timedelta(seconds=1), 5, 55.0, 49.0),            # only later: hole
    ])
    got = {r.conn_id: (r.pos_event_id, r.lat) for r in placement.asof_position(c, p, 3600).collect()}
    assert got == {1: (101, None), 2: (200, 55.0), 3: (None, None), 4: (None, None)}


def test_nearest_prefers_earlier_on_equal_distance(spark):
    c = conns(spark, [(1, 7, T, "GSM"), (2, 8, T, "GSM")])
    p = poss(spark, [
        (10, 7, T - dt.timedelta(minutes=5), 1, 55.0, 49.0), (11, 7, T + dt.timedelta(minutes=5), 2, 55.0, 49.0),
        (20, 8, T - dt.timedelta(minutes=9), 1, 55.0, 49.0), (21, 8, T + dt.timedelta(minutes=2), 2, 55.0, 49.0),
        (22, 8, T + dt.timedelta(minutes=2), 3, 55.0, 49.0),
    ])
    got = {r.conn_id: r.pos_event_id for r in placement.nearest_position(c, p, 3600).collect()}
    assert got == {1: 10, 2: 22}


def test_station_load_approx_within_bounds(spark):
    exact = {r.id: r.uniq_ident for r in jobs.station_load_daily(spark, data_dir("sf0.1")).collect()}
    approx = {r.id: r.uniq_ident for r in jobs.station_load_approx(spark, data_dir("sf0.1")).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v <= 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approx_thresholds_rank_law(spark):
    scores = jobs._calibration_scores(spark, data_dir("sf0.01"))
    approx = {r.station_id: r for r in anomaly.calibrate_thresholds_approx(scores).collect()}
    by_station = {}
    for r in scores.select("station_id", "z_mad").collect():
        by_station.setdefault(r.station_id, []).append(r.z_mad)
    assert approx.keys() == by_station.keys()
    for sid, zs in by_station.items():
        zs.sort()
        n = len(zs)
        for p, v in ((0.01, approx[sid].lo), (0.99, approx[sid].hi)):
            ranks = [i + 1 for i, z in enumerate(zs) if z == v]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_hash_bucket_is_repeatable(spark):
    a = spark.createDataFrame([(i,) for i in range(1000)], "imsi long").repartition(7)
    b = spark.createDataFrame([(i,) for i in reversed(range(1000))], "imsi long").repartition(3)
    ba = {r.imsi: r.b for r in a.select("imsi", keys.hash_bucket([F.col("imsi")], 42, 16).alias("b")).collect()}
    bb = {r.imsi: r.b for r in b.select("imsi", keys.hash_bucket([F.col("imsi")], 42, 16).alias("b")).collect()}
    assert ba == bb and set(ba.values()) == set(range(16))


def test_format_keys_example(spark):
    df = spark.createDataFrame([(99901, 1003, 42, 1234567)], "code int, lac int, cellid int, big int")
    r = df.select(keys.cell_key(F.col("code"), F.col("lac"), F.col("cellid")).alias("k"),
                  keys.padded(F.col("big"), 5).alias("cut")).first()
    assert r.k == "99901-01003-00042" and r.cut == "12345"


def test_unusual_apns_count_sessions_without_apn_as_history(spark):
    from datetime import datetime

    from cellscope.operators import usage

    rows = [(1, 7, datetime(2026, 1, 1), "GPRS", None), (2, 7, datetime(2026, 3, 1), "GPRS", "new")]
    conn = spark.createDataFrame(rows, "conn_id long, imsi long, ts timestamp, type string, apn string")
    assert [tuple(r) for r in usage.unusual_apns(conn, datetime(2026, 2, 1)).collect()] == [(7, "new", 1, 0.0)]


def test_k_core_of_a_long_chain(spark):
    from cellscope.operators import graph

    edges = spark.range(24).selectExpr("id AS src", "id + 1 AS dst")
    cores = graph.k_core(graph.Graph(spark.range(25), edges)).collect()
    assert len(cores) == 25 and {r.kcore for r in cores} == {1}


def test_filters_reach_the_scan_of_tables_with_copies(spark):
    from cellscope.sources import tables

    df = tables.connections(spark, data_dir("sf0.001")).where("imsi = 1 AND type = 'GSM'")
    assert "EqualTo(imsi,1)" in df._jdf.queryExecution().executedPlan().toString()
