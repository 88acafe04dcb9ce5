"""Geometry, density clusters and pattern mining against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellscope.functions import geo
from cellscope.operators import mining, spatial
from cellscope.plans import jobs
from cellscope.sources import tables
from tests.conftest import data_dir

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def py_geohash(lat, lon, precision):
    lat_r, lon_r = [-90.0, 90.0], [-180.0, 180.0]
    bits, out, even, ch, n = 0, [], True, 0, 0
    while len(out) < precision:
        rng, v = (lon_r, lon) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            ch = (ch << 1) | 1
            rng[0] = mid
        else:
            ch = ch << 1
            rng[1] = mid
        even = not even
        n += 1
        if n == 5:
            out.append(ALPHABET[ch])
            ch, n = 0, 0
    return "".join(out)


def py_inside(lat, lon, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        yi, xi = ring[i]["lat"], ring[i]["lon"]
        yj, xj = ring[(i + 1) % n]["lat"], ring[(i + 1) % n]["lon"]
        if (yi > lat) != (yj > lat) and lon < xi + (lat - yi) * (xj - xi) / (yj - yi):
            inside = not inside
    return inside


def km(a, b):
    return math.sqrt(((a[0] - b[0]) * 111.32) ** 2 + ((a[1] - b[1]) * 62.65) ** 2)


@pytest.fixture(scope="module")
def positions(spark):
    return tables.positions(spark, data_dir("sf0.01"))


def test_geohash_known_value(spark):
    df = spark.createDataFrame([(57.64911, 10.40744)], "lat double, lon double")
    assert df.select(geo.geohash(F.col("lat"), F.col("lon"), 11)).first()[0] == "u4pruydqqvj"


def test_geohash_density_matches(spark, positions):
    got = {r.geohash: (r.n_events, r.n_imsi) for r in jobs.geohash_density(spark, data_dir("sf0.01")).collect()}
    ev, im = Counter(), defaultdict(set)
    for r in positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).collect():
        h = py_geohash(r.lat, r.lon, 6)
        ev[h] += 1
        im[h].add(r.imsi)
    assert got == {h: (ev[h], len(im[h])) for h in ev}


def test_within_polygon_matches(spark, positions):
    zones = tables.read_table(spark, data_dir("sf0.01"), "zones").where("kind = 'polygon'").collect()
    got = {(r.event_id, r.zone_id) for r in jobs.within_polygon(spark, data_dir("sf0.01")).collect()}
    want = set()
    for r in positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).collect():
        for z in zones:
            if py_inside(r.lat, r.lon, z.polygon):
                want.add((r.event_id, z.zone_id))
    assert got == want and want


def test_dbscan_matches_brute_force(spark, positions):
    got = {r.event_id: r.cluster for r in jobs.dbscan_clusters(spark, data_dir("sf0.01")).collect()}
    pts = defaultdict(list)
    for r in positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).collect():
        pts[r.imsi].append((r.event_id, (r.lat, r.lon)))
    want = {}
    for imsi, ps in pts.items():
        nb = {e: [f for f, q in ps if km(p, q) <= 0.5] for e, p in ps}
        core = {e for e in nb if len(nb[e]) >= 5}
        label = {}
        for c in sorted(core):
            if c in label:
                continue
            comp, stack = {c}, [c]
            while stack:
                x = stack.pop()
                for y in nb[x]:
                    if y in core and y not in comp:
                        comp.add(y)
                        stack.append(y)
            for x in comp:
                label[x] = min(comp)
        for e in nb:
            if e in core:
                want[e] = label[e]
            else:
                cands = [label[f] for f in nb[e] if f in core]
                want[e] = min(cands) if cands else None
    assert got == want
    assert any(v is not None for v in want.values())


def test_frequent_cell_sets_match_apriori(spark, positions):
    got = {tuple(r.items): r.freq for r in mining.frequent_cell_sets(positions, 0.01).collect()}
    baskets = [frozenset(r.items) for r in mining.cell_baskets(positions).collect()]
    need = math.ceil(0.01 * len(baskets))
    want, level = {}, [frozenset([c]) for c in {c for b in baskets for c in b}]
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        freq = [s for s, n in counts.items() if n >= need]
        want.update({tuple(sorted(s)): counts[s] for s in freq})
        level = list({a | b for a, b in combinations(freq, 2) if len(a | b) == len(a) + 1})
    assert got == want


def is_subseq(p, s):
    it = iter(s)
    return all(any(x == y for y in it) for x in p)


def test_frequent_routes_match_brute_force(spark, positions):
    got = {tuple(r.sequence): r.freq for r in mining.frequent_routes(positions, 0.01, 5).collect()}
    routes = [[x[0] for x in r.sequence] for r in mining.daily_routes(positions).collect()]
    need = math.ceil(0.01 * len(routes))
    cells = sorted({c for r in routes for c in r})
    single = {c for c in cells if sum(1 for r in routes if c in r) >= need}
    want, level = {}, [(c,) for c in sorted(single)]
    while level:
        nxt = []
        for p in level:
            n = sum(1 for r in routes if is_subseq(p, r))
            if n >= need:
                want[p] = n
                if len(p) < 5:
                    nxt.extend(p + (c,) for c in sorted(single))
        level = nxt
    assert got == want


def test_landmark_distance_takes_any_number_of_landmarks(spark):
    pts = spark.createDataFrame([(1, 55.7, 37.6)], "id int, lat double, lon double")
    lm = spark.range(10_500).select(
        F.col("id").cast("int").alias("zone_id"), F.lit(55.7).alias("center_lat"), F.lit(37.6).alias("center_lon"))
    assert spatial.landmark_distance(pts, lm).where("dist_km = 0").count() == 10_500
