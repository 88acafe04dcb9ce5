"""Graph algorithms against small stated examples and plain-Python versions on the call graph."""

from __future__ import annotations

import random

import pytest

from cellscope.operators import graph
from cellscope.plans import jobs
from cellscope.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir

TWO_CIRCLES = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (3, 4)]


def make_graph(spark, edges, extra_vertices=()):
    e = spark.createDataFrame(edges, "src long, dst long")
    ids = sorted({x for p in edges for x in p} | set(extra_vertices))
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    return graph.Graph(v, e)


def as_dict(df, key="id", value=None):
    value = value or [c for c in df.columns if c != key][0]
    return {r[key]: r[value] for r in df.collect()}


def test_pagerank_two_circles_and_bridge(spark):
    pr = as_dict(graph.pagerank(make_graph(spark, TWO_CIRCLES)))
    assert pr[4] == pytest.approx(1.607878, abs=1e-6)
    assert pr[1] == pytest.approx(0.392122, abs=1e-6)
    assert sum(pr.values()) == pytest.approx(6.0)


def test_personalized_pagerank_two_circles(spark):
    pr = as_dict(graph.personalized_pagerank(make_graph(spark, TWO_CIRCLES), 1))
    assert pr[5] == pytest.approx(0.247480, abs=1e-6)
    assert pr[1] == pytest.approx(0.214545, abs=1e-6)
    assert sum(pr.values()) == pytest.approx(1.0)


def test_components_two_circles(spark):
    g = make_graph(spark, TWO_CIRCLES, extra_vertices=[9])
    assert set(as_dict(graph.connected_components(g)).items()) == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (9, 9)}
    scc = as_dict(graph.strongly_connected_components(g))
    assert scc == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 9: 9}


def test_k_core_stated_example(spark):
    # Triangle a-b-c, pendant d on c, isolated e: cores 2, 2, 2, 1, 0.
    g = make_graph(spark, [(1, 2), (2, 3), (3, 1), (3, 4)], extra_vertices=[5])
    assert as_dict(graph.k_core(g)) == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}


def test_k_core_reciprocal_pair_counts_once(spark):
    g = make_graph(spark, [(1, 2), (2, 1)])
    assert as_dict(graph.k_core(g)) == {1: 1, 2: 1}


def test_strong_components_of_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(1, 1000)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    # A loop through a chain: 3000 -> 3001 -> ... -> 3020 -> 3000, with a shortcut and a way out.
    loop = [(3000 + i, 3000 + (i + 1) % 21) for i in range(21)] + [(3000, 3010), (3010, 2500), (2500, 2499)]
    edges = chain + ring + loop
    ids = {x for e in edges for x in e}
    got = as_dict(graph.strongly_connected_components(make_graph(spark, edges), small_rows=10))
    assert got == bf.strong_components(ids, edges)
    assert got[500] == 500 and got[2049] == 2000 and got[3015] == 3000


def test_strong_components_of_random_graphs(spark):
    rnd = random.Random(5)
    # Ten separate graphs in one.
    edges = sorted({(n + rnd.randrange(40), n + rnd.randrange(40)) for n in range(0, 1000, 100) for _ in range(50)})
    ids = {x for e in edges for x in e}
    assert as_dict(graph.strongly_connected_components(make_graph(spark, edges))) == bf.strong_components(
        ids, [e for e in edges if e[0] != e[1]])


@pytest.mark.parametrize("max_length", [2, 5])
def test_cycles_of_random_graphs(spark, max_length):
    rnd = random.Random(max_length)
    edges = sorted({(rnd.randrange(14), rnd.randrange(14)) for _ in range(60)})
    found = graph.simple_cycles(spark.createDataFrame(edges, "src long, dst long"), max_length).collect()
    assert sorted(tuple(r.cycle) for r in found) == sorted(bf.simple_cycles([e for e in edges if e[0] != e[1]], max_length))
    assert all(r.length == len(r.cycle) for r in found)


def test_cycles_pass_no_hub_on_their_way(spark):
    hub = [(i, 0) for i in range(1, 3001)] + [(0, i) for i in range(3001, 6001)] + [(3001, 7000), (7000, 1)]
    edges = spark.createDataFrame(hub, "src long, dst long")
    assert [tuple(r.cycle) for r in graph.simple_cycles(edges, 4).collect()] == [(0, 3001, 7000, 1)]
    halves = graph._half_paths(edges.selectExpr("named_struct('degree', IF(src = 0, 6000, 1), 'id', src) AS near",
                                                "named_struct('degree', IF(dst = 0, 6000, 1), 'id', dst) AS far"), 2)
    assert halves[1].count() < 10


def test_cycles_two_circles(spark):
    e = make_graph(spark, TWO_CIRCLES).edges
    got = {tuple(r.cycle) for r in graph.simple_cycles(e, 4).collect()}
    assert got == {(1, 2, 3), (4, 5, 6)}


def test_bfs_paths_small(spark):
    # Two shortest paths of length 2 from 1 to 4, and a longer one.
    e = make_graph(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (1, 5), (5, 6), (6, 4)]).edges
    got = {tuple(r.path) for r in graph.bfs_paths(e, 1, 4, 5).collect()}
    assert got == {(1, 2, 4), (1, 3, 4)}
    assert graph.bfs_paths(e, 4, 1, 5).count() == 0


@pytest.fixture(scope="module")
def call_graph(spark):
    conn = tables.connections(spark, data_dir("sf0.01"))
    g = graph.call_graph(conn)
    vertices = [r.id for r in g.vertices.collect()]
    edges = [(r.src, r.dst) for r in g.edges.select("src", "dst").collect()]
    return g, vertices, edges


def test_pagerank_matches_power_iteration(call_graph):
    g, v, e = call_graph
    want = bf.pagerank(v, e)
    got = as_dict(graph.pagerank(g))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)


def test_personalized_pagerank_matches(call_graph):
    g, v, e = call_graph
    want = bf.personalized_pagerank(v, e, jobs.SEED)
    got = as_dict(graph.personalized_pagerank(g, jobs.SEED))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-15) for k in want)


def test_weak_components_match_union_find(call_graph):
    g, v, e = call_graph
    assert as_dict(graph.connected_components(g)) == bf.weak_components(v, e)


def test_strong_components_match_tarjan(call_graph):
    g, v, e = call_graph
    assert as_dict(graph.strongly_connected_components(g)) == bf.strong_components(v, e)


def test_label_propagation_matches(call_graph):
    g, v, e = call_graph
    assert as_dict(graph.label_propagation(g)) == bf.label_propagation(v, e)


def test_triangles_match(call_graph):
    g, v, e = call_graph
    got = as_dict(graph.triangle_count(g))
    assert got == bf.triangles(v, e)
    assert sum(got.values()) % 3 == 0


def test_k_core_matches_peeling(call_graph):
    g, v, e = call_graph
    assert as_dict(graph.k_core(g)) == bf.k_core(v, e)


def test_cycles_match(call_graph):
    g, v, e = call_graph
    got = {tuple(r.cycle) for r in graph.simple_cycles(g.edges, 4).collect()}
    assert got == bf.simple_cycles(e, 4)


def test_landmark_hops_match(call_graph):
    g, v, e = call_graph
    got = {(r.id, r.landmark): r.hops for r in graph.landmark_hops(g.edges, jobs.LANDMARKS).collect()}
    assert got == bf.hops_to(e, jobs.LANDMARKS)


def test_bfs_matches(call_graph):
    g, v, e = call_graph
    got = {tuple(r.path) for r in graph.bfs_paths(g.edges, 999010999000001, 999010000000002, 5).collect()}
    assert got == bf.bfs_paths(e, 999010999000001, 999010000000002, 5)


def test_component_tail_excludes_giant(spark, call_graph):
    g, v, e = call_graph
    comp = bf.weak_components(v, e)
    sizes = {}
    for x, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    giant = min(sizes, key=lambda c: (-sizes[c], c))
    tail = {r.component: r.size for r in graph.component_tail(graph.connected_components(g)).collect()}
    assert tail == {c: n for c, n in sizes.items() if c != giant}


def test_apn_pagerank_matches_power_iteration(spark):
    from cellscope.operators import usage

    conn = tables.connections(spark, data_dir("sf0.01"))
    e = [(f"s:{r.src}", f"a:{r.dst}") for r in usage.apn_edges(conn).collect()]
    v = sorted({x for p in e for x in p})
    want = {k[2:]: x for k, x in bf.pagerank(v, e).items() if k.startswith("a:")}
    got = {r.apn: r.pagerank for r in usage.apn_pagerank(conn).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)
