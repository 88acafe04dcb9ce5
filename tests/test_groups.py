"""Searches from many vertices at once, incidents, saved daily loads and zones, against hand-written or plain results."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cellscope.functions import geo
from cellscope.operators import anomaly, graph, mobility, spatial, traffic
from cellscope.plans import jobs
from cellscope.sources import daily, ingest, tables
from tests import bruteforce as bf
from tests.conftest import data_dir
from tests.helpers import normalise
from tests.test_graph import make_graph
from tests.test_spatial_mining import py_geohash, py_inside

UTC = dt.timezone.utc


def test_paths_between_conditions(spark):
    rng = random.Random(3)
    edges = sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(110)})
    g = make_graph(spark, edges, extra_vertices=[99])
    starts, ends = {1, 2, 3, 99}, set(range(40, 60)) | {2, 99}
    rows = graph.paths_between(g, F.col("id").isin(*starts), "id >= 40 OR id = 2", 4).collect()
    links = [e for e in edges if e[0] != e[1]]
    want = set()
    for end in ends:
        found = [p for s in starts for p in (bf.bfs_paths(links, s, end, 4) if s != end else {(s,)})]
        want |= {p for p in found if len(p) == min(map(len, found))}
    assert {tuple(r.path) for r in rows} == want and len(rows) == len(want)
    assert all((r.from_id, r.to_id, r.hops) == (r.path[0], r.path[-1], len(r.path) - 1) for r in rows)
    assert {(2,), (99,)} < want and max(map(len, want)) > 2


def test_paths_from_bulk_callers_to_new_ones(spark):
    conn = tables.connections(spark, data_dir("sf0.01"))
    g = graph.call_graph(conn)
    edges = [(r.src, r.dst) for r in g.edges.collect()]
    gsm = [(r.imsi, r.peer, r.ts) for r in conn.where("type = 'GSM'").select("imsi", "peer", "ts").collect()]
    split = jobs.SPLIT_TS.replace(tzinfo=None)
    old = {x for a, b, t in gsm if t < split for x in (a, b)}
    ends = {a for a, _, _ in gsm} - old
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    level = {v: 0 for v in out if len(out[v]) >= 20}
    frontier = set(level)
    for hops in range(1, 6):
        frontier = {b for a in frontier for b in out.get(a, ())} - level.keys()
        level |= dict.fromkeys(frontier, hops)
    into = {}
    for a, b in edges:
        if a in level and level.get(b) == level[a] + 1:
            into.setdefault(b, []).append(a)

    def paths(v):
        return [(v,)] if level[v] == 0 else [p + (v,) for u in into[v] for p in paths(u)]

    want = {p for v in ends & level.keys() for p in paths(v)}
    assert {tuple(r.path) for r in jobs.paths_between_groups(spark, data_dir("sf0.01")).collect()} == want


def test_ego_networks_of_several_seeds(spark):
    both_ways = [(1, 2), (2, 3), (3, 4), (5, 6)]
    edges = both_ways + [(b, a) for a, b in both_ways] + [(1, 3), (4, 1), (7, 1)]
    e = make_graph(spark, edges).edges
    seeds = spark.createDataFrame([(1,), (1,), (5,), (7,), (8,)], "id long")
    for hops, members in ((1, {1: {1, 2}, 5: {5, 6}}), (2, {1: {1, 2, 3}, 5: {5, 6}})):
        got = [tuple(r) for r in graph.ego_networks(e, seeds, hops).collect()]
        assert sorted(got) == sorted((s, a, b) for s, m in members.items() for a, b in edges if a in m and b in m)


def test_search_ignores_unknown_sources_and_keeps_lonely_landmarks(spark):
    g = make_graph(spark, [(1, 2), (2, 1)], extra_vertices=[9])
    assert graph.personalized_pagerank(g, 77).count() == 0
    assert {tuple(r) for r in graph.landmark_hops(g.edges, [9, 77], g.vertices).collect()} == {(9, 9, 0)}


def test_incidents_by_hand(spark):
    start = dt.datetime(2026, 12, 7, tzinfo=UTC)

    def at(h):
        return start + dt.timedelta(hours=h)

    # Station 1 misses hours 2 and 3, and its counter failed at 4; station 2 reported only before the window.
    hourly = spark.createDataFrame([(1, at(h), x) for h, x in ((-1, 5), (0, 9), (1, 9), (4, None), (5, 0), (6, 7), (7, 7), (8, 7))]
                                   + [(2, at(-5), 3)], "station_id int, hour_ts timestamp, x long")
    z = {0: 3.0, 1: 4.0, 5: -5.0, 6: 2.0 + 1e-12, 7: 2.5, 8: 0.0, -1: 9.0}
    scores = spark.createDataFrame([(1, at(h), 9, 0.0, s) for h, s in z.items()], "station_id int, hour_ts timestamp, x long, m double, z_mad double")
    limits = spark.createDataFrame([(1, -2.0, 2.0)], "station_id int, lo double, hi double")
    got = sorted(tuple(r) for r in anomaly.incidents(hourly, scores, limits, start, at(9)).collect())
    naive = [at(h).replace(tzinfo=None) for h in range(10)]
    assert got == [(1, naive[0], naive[2], "high", 2, 4.0, 18.0), (1, naive[2], naive[5], "silent", 3, None, None),
                   (1, naive[5], naive[6], "low", 1, -5.0, 9.0), (1, naive[7], naive[8], "high", 1, 2.5, 9.0),
                   (2, naive[0], naive[9], "silent", 9, None, None)]


def written(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_saved_daily_loads_are_replaced_only_where_hits_changed(spark, scratch_dir):
    stations = tables.read_table(spark, data_dir("odd"), "base_stations")
    hits = tables.read_table(spark, data_dir("odd"), "gprs_data")
    table = f"{scratch_dir}/load"
    first = normalise(daily.refresh_daily_loads(stations, hits, table).collect())
    files = written(table)
    assert first and normalise(daily.refresh_daily_loads(stations, hits, table).collect()) == first and written(table) == files
    known = stations.select("code", "lac", "cellid").first()
    late = spark.createDataFrame([(dt.datetime(2026, 12, 9, 1, tzinfo=UTC), "ID1", *known)], hits.schema)
    daily.refresh_daily_loads(stations, hits.unionByName(late), table)
    assert {f.split("/")[-2] for f in written(table) ^ files} == {"day=2026-12-09"}
    daily.refresh_daily_loads(stations, hits.limit(0), f"{scratch_dir}/none").count()


def test_polygon_grid_agrees_with_ray_casting(spark):
    rng = random.Random(5)
    rings = [[(rng.uniform(52, 52.2), rng.uniform(13, 13.3)) for _ in range(9)] for _ in range(4)]  # they cross themselves
    rings.append([(52.0, 13.0), (52.0, 13.1), (52.1, 13.1), (52.1, 13.0)])
    zones = spark.createDataFrame([(i, "polygon", r) for i, r in enumerate(rings)],
                                  "zone_id int, kind string, polygon array<struct<lat double, lon double>>")
    points = [(i, i, rng.uniform(51.98, 52.22), rng.uniform(12.98, 13.32)) for i in range(1500)]
    df = spark.createDataFrame(points, "event_id long, imsi long, lat double, lon double")
    polygons = [[type("P", (), {"lat": a, "lon": b, "__getitem__": lambda s, k: getattr(s, k)})() for a, b in r] for r in rings]
    want = {(i, z) for i, _, lat, lon in points for z, ring in enumerate(polygons) if py_inside(lat, lon, ring)}
    assert {(r.event_id, r.zone_id) for r in spatial.within_polygon(df, zones, 0.5).collect()} == want
    cells = spatial.polygon_cells(zones, 0.5)
    assert cells.where("size(sides) = 0").count() > cells.where("size(sides) > 0").count() / 10


def test_commute_flows_match(spark):
    st = {r.id: r for r in tables.read_table(spark, data_dir("sf0.01"), "base_stations").collect()}
    want = {}
    for r in jobs.home_work(spark, data_dir("sf0.01")).where("home_cgi IS NOT NULL AND work_cgi IS NOT NULL").collect():
        ends = [st.get(c) for c in (r.home_cgi, r.work_cgi)]
        ends = [e if e and e.lat is not None and e.lon is not None else None for e in ends]
        key = tuple(e and py_geohash(e.lat, e.lon, 5) for e in ends)
        far = [((ends[0].lat - ends[1].lat) * 111.32) ** 2 + ((ends[0].lon - ends[1].lon) * 62.65) ** 2] if all(ends) else []
        want.setdefault(key, []).append(far[0] ** 0.5 if far else None)
    got = jobs.commute_flows(spark, data_dir("sf0.01")).collect()
    assert normalise(got) == normalise([(*k, len(v), None if None in v else sum(v) / len(v)) for k, v in want.items()])


def test_companions_agree_with_co_travel(spark):
    pairs = jobs.co_travel(spark, data_dir("sf0.01"))
    met = jobs.seed_companions(spark, data_dir("sf0.01"))
    seeds = {r.imsi for r in tables.positions(spark, data_dir("sf0.01")).groupBy("imsi").agg(F.min("ts").alias("t"))
             .where(F.col("t") >= F.lit(jobs.SPLIT_TS)).collect()}
    want = {(s, o, r.n_cells, r.n_days) for r in pairs.collect() for s, o in ((r.a, r.b), (r.b, r.a)) if s in seeds}
    assert {(r.seed, r.companion, r.n_cells, r.n_days) for r in met.where("together").collect()} == want and want


def test_equal_cell_sets_are_compared_once(spark):
    left = spark.range(300).select("id", F.lit(1).alias("item"))
    right = spark.createDataFrame([(1000, 1), (1001, 1), (1002, 1), (1002, 2), (1003, 3)], "id long, item int")
    rows = mobility.jaccard_pairs(left, right, 0.5).collect()
    assert len(rows) == 900 and {(r.r, r.shared, r.jaccard) for r in rows} == {(1000, 1, 1.0), (1001, 1, 1.0), (1002, 1, 0.5)}


def test_approximate_load_counts_an_empty_owner(spark):
    t = dt.datetime(2026, 12, 21, 5, tzinfo=UTC)
    hits = spark.createDataFrame([(t, "", 1, 2, 3), (t, "ID1", 1, 2, 3), (t, None, 1, 2, 3)],
                                 "timestamp timestamp, identificator string, code int, lac int, cellid int")
    st = spark.createDataFrame([(1, 0.0, 0.0, 1, 2, 3)], "id int, lat double, lon double, code int, lac int, cellid int")
    r = traffic.station_load_approx(st, hits, *traffic.day_bounds(t.date())).first()
    assert (r.n_gprs, r.uniq_ident) == (3, 2)


def test_ingest_refuses_a_line_break_after_an_id_and_takes_an_empty_table(spark, scratch_dir):
    t = dt.datetime(2026, 12, 21, 5, tzinfo=UTC)
    hits = spark.createDataFrame([(t, "ID12", 1, 2, 3), (t, "ID12\n", 1, 2, 3)],
                                 "timestamp timestamp, identificator string, code int, lac int, cellid int")
    out = ingest.ingest_gprs_by_day(hits, f"{scratch_dir}/a", f"{scratch_dir}/b")
    assert [r.identificator for r in out.collect()] == ["ID12"]
    assert ingest.ingest_gprs_by_day(hits.limit(0), f"{scratch_dir}/c", f"{scratch_dir}/d").count() == 0


def test_ray_to_the_east(spark):
    side = "struct<lat double, lon double>"
    df = spark.createDataFrame([((0.0, 1.0), (2.0, 1.0))], f"a {side}, b {side}")
    crossed = [geo.ray_crosses(F.lit(lat), F.lit(lon), F.col("a"), F.col("b")) for lat, lon in ((1.0, 0.0), (1.0, 2.0), (3.0, 0.0))]
    assert tuple(df.select(*crossed).first()) == (True, False, False)
