"""Call-graph algorithms written as DataFrame joins and aggregations.

A graph is a pair of DataFrames: ``vertices(id)`` and ``edges(src, dst,
...)``.  Iterative algorithms run a short driver loop in which each round
is one or two shuffles; state is checkpointed every round so plans stay
small and a lost executor recomputes from the last round, not the first.
Only convergence counts ever reach the driver.

Ids may be any orderable type (bigint subscribers, or strings for
bipartite graphs), as long as both columns share it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators import skew
from cellscope.session import cut_lineage


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame  # id
    edges: DataFrame     # src, dst, attributes

    def filter_edges(self, condition) -> "Graph":
        """Subgraph by an edge predicate (Column or SQL string); every vertex stays."""
        return Graph(self.vertices, self.edges.where(condition))

    def drop_isolated(self) -> "Graph":
        """Only vertices that are an endpoint of some edge."""
        ends = self.edges.select(F.col("src").alias("id")).unionByName(self.edges.select(F.col("dst").alias("id")))
        return Graph(self.vertices.join(ends, "id", "left_semi"), self.edges)


# ---------------------------------------------------------------- construction

def call_edges(conn: DataFrame) -> DataFrame:
    """Directed call graph: one edge per (caller, callee) with call count and total seconds.

    ``conn`` holds each conn_id once.  Only GSM rows with a known callee
    other than the caller form edges.
    """
    return (conn.where((F.col("type") == "GSM") & F.col("peer").isNotNull() & (F.col("peer") != F.col("imsi")))
            .groupBy(F.col("imsi").alias("src"), F.col("peer").alias("dst"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.coalesce(F.sum("duration_s"), F.lit(0)).cast("long").alias("duration_s")))


def call_vertices(conn: DataFrame) -> DataFrame:
    """Every caller of a GSM row and every known callee, once."""
    gsm = conn.where(F.col("type") == "GSM")
    return (gsm.select(F.col("imsi").alias("id"))
            .unionByName(gsm.where(F.col("peer").isNotNull()).select(F.col("peer").alias("id")))
            .distinct())


def new_callers(conn: DataFrame, since) -> DataFrame:
    """(id) of every caller of a GSM row that no GSM row before ``since`` names, as caller or callee."""
    gsm = conn.where(F.col("type") == "GSM")
    seen = gsm.select(F.col("imsi").alias("id"), "ts", F.lit(1).alias("calls")).unionByName(
        gsm.where(F.col("peer").isNotNull()).select(F.col("peer").alias("id"), "ts", F.lit(0).alias("calls")))
    return (seen.groupBy("id").agg(F.min("ts").alias("first"), F.max("calls").alias("calls"))
            .where((F.col("first") >= F.lit(since)) & (F.col("calls") == 1)).select("id"))


def call_graph(conn: DataFrame) -> Graph:
    return Graph(call_vertices(conn), call_edges(conn))


def undirected(edges: DataFrame) -> DataFrame:
    """Simple undirected edges ``(a, b)`` with a < b: one per pair joined either way."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


# ---------------------------------------------------------------- local measures

def degrees(g: Graph) -> DataFrame:
    """In, out and total degree of every vertex, zeros included."""
    e = g.edges.select("src", "dst").distinct()
    outd = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (g.vertices.join(ind, "id", "left").join(outd, "id", "left")
            .select("id",
                    (F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))).cast("long").alias("degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs with edges both ways, as (a, b) with a < b."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (e.where(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("a"), F.col("dst").alias("b")))


def reciprocity(edges: DataFrame) -> DataFrame:
    """Per vertex with out-edges: callees, callees calling back, and their ratio."""
    e = edges.select("src", "dst").distinct()
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_back"))
    return (e.join(back, ["src", "dst"], "left")
            .groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("n_out"), F.count("_back").alias("n_mutual"))
            .select("id", "n_out", "n_mutual", (F.col("n_mutual") / F.col("n_out")).alias("ratio")))


# ---------------------------------------------------------------- PageRank

def _scalar(df: DataFrame):
    return df.first()[0]


def pagerank(g: Graph, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """Unweighted PageRank: r = 1 at start, r'(v) = reset + (1 - reset) * sum r(u)/out(u).

    Rank of vertices without out-edges is not passed on.  After the last
    round the values are rescaled to sum to the vertex count.  Edges are
    cached once, partitioned by source, so each round shuffles only the
    per-destination partial sums.
    """
    e = g.edges.select("src", "dst").distinct()
    outd = e.groupBy("src").agg((1.0 / F.count(F.lit(1))).alias("w"))
    ew = e.join(outd, "src").repartition("src").persist()
    v = g.vertices.select("id").distinct().persist()
    ranks = v.select("id", F.lit(1.0).alias("r"))
    for _ in range(max_iter):
        contrib = (ew.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("w")).alias("c")))
        ranks = cut_lineage(v.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("c", F.lit(0.0))).alias("r")))
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("r")).first()
    ew.unpersist()
    v.unpersist()
    scale = (n / total) if total else 0.0
    return ranks.select("id", (F.col("r") * F.lit(scale)).alias("pagerank"))


def personalized_pagerank(g: Graph, source, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank restarted at ``source``; values rescaled to sum to 1; only vertices above 0.

    A source that is no vertex gives no rows.

    The rank table stays sparse: only vertices that received mass are kept.
    """
    e = g.edges.select("src", "dst").distinct()
    outd = e.groupBy("src").agg((1.0 / F.count(F.lit(1))).alias("w"))
    ew = e.join(outd, "src").repartition("src").persist()
    seed = cut_lineage(g.vertices.where(F.col("id") == F.lit(source)).select("id").distinct())
    ranks = seed.select("id", F.lit(1.0).alias("r"))
    for _ in range(max_iter):
        spread = (ew.join(ranks.withColumnRenamed("id", "src"), "src")
                  .select(F.col("dst").alias("id"), (F.lit(1.0 - reset) * F.col("r") * F.col("w")).alias("r")))
        ranks = cut_lineage(spread.unionByName(seed.select("id", F.lit(reset).alias("r")))
                            .groupBy("id").agg(F.sum("r").alias("r")))
    total = _scalar(ranks.agg(F.sum("r")))
    ew.unpersist()
    return ranks.where(F.col("r") > 0).select("id", (F.col("r") / F.lit(total)).alias("pagerank"))


# ---------------------------------------------------------------- components

def connected_components(g: Graph, small_rows: int = skew.SMALL_ROWS) -> DataFrame:
    """Weak components, label = smallest member id; isolated vertices alone.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component into a star around its minimum in
    O(log^2 n) rounds.  Edges are kept as (u, v) with u > v.  The centre of
    a giant component ends up with an edge to every member; its edges are
    dealt to several parts (see :mod:`cellscope.operators.skew`) unless
    there are no more than ``small_rows`` edges altogether.
    """
    e = (g.edges.where(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    e = cut_lineage(e)
    n_prev = e.count()
    while True:
        e2 = cut_lineage(_small_star(_large_star(e, n_prev, small_rows), n_prev, small_rows))
        n2 = e2.count()
        if n2 == n_prev and e2.join(e, ["u", "v"], "left_anti").isEmpty():
            labels = e2.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
            return (g.vertices.select("id").distinct().join(labels, "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        e, n_prev = e2, n2


def _large_star(e: DataFrame, n_edges: int, small_rows: int) -> DataFrame:
    # Neighbourhoods in both directions; every larger neighbour links to the local minimum.
    both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))
    mins = both.groupBy("a").agg(F.min("b").alias("mb"), F.count(F.lit(1)).alias("n_rows"))
    return (skew.join_hot(both.where(F.col("b") > F.col("a")), mins, ["a"], 2 * n_edges, small_rows=small_rows)
            .select(F.col("b").alias("u"), F.least("a", "mb").alias("v")).distinct())


def _small_star(e: DataFrame, n_edges: int, small_rows: int) -> DataFrame:
    # Each vertex and its smaller neighbours link to the smallest of them.
    mins = e.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n_rows"))
    others = (skew.join_hot(e, mins, ["u"], n_edges, small_rows=small_rows)
              .where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
    self_link = mins.select("u", F.col("m").alias("v"))
    return others.unionByName(self_link).distinct()


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_members(components: DataFrame) -> DataFrame:
    """Sorted member list and size per component."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("size"))


def component_tail(components: DataFrame) -> DataFrame:
    """Components other than the giant one (most vertices, ties to the smaller label)."""
    sizes = component_sizes(components)
    giant = sizes.orderBy(F.desc("size"), "component").limit(1).select("component")
    return sizes.join(giant, "component", "left_anti")


def strongly_connected_components(g: Graph, small_rows: int = skew.SMALL_ROWS) -> DataFrame:
    """Strong components, label = smallest member id.

    Each round first shrinks the graph.  Vertices without in- or out-edges
    are components of their own.  Chains, whose inner vertices have one edge
    in and one out, become a single edge; when both ends turn out to lie in
    one component, so does the chain between them.  Long chains and deep
    trees thus take a logarithmic number of rounds.  What can shrink no
    further spreads its minimum id forward to a fixed point (colouring,
    Orzan 2004), then walks backward from every colour's root within its
    colour: those vertices form the root's component and leave the graph.
    """
    left = cut_lineage(g.vertices.select("id").distinct())
    edges = g.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    found = left.where(F.lit(False)).select("id", F.col("id").alias("component"))
    folded: list[tuple[DataFrame, DataFrame]] = []
    while not left.isEmpty():
        edges = cut_lineage(edges.join(left.withColumnRenamed("id", "src"), "src", "left_semi")
                            .join(left.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        ends = edges.select(F.col("src").alias("id"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out")).unionByName(
            edges.select(F.col("dst").alias("id"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out")))
        degrees = cut_lineage(left.join(ends.groupBy("id").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")), "id", "left")
                              .na.fill(0, ["n_in", "n_out"]))
        outer = degrees.where("n_in = 0 OR n_out = 0").select("id", F.col("id").alias("component"))
        inner = degrees.where("n_in = 1 AND n_out = 1").select("id")
        left = degrees.where("n_in > 0 AND n_out > 0 AND n_in + n_out > 2").select("id")
        found = found.unionByName(outer)
        if not inner.isEmpty():
            links = _follow_chains(edges, inner)
            found = found.unionByName(links.where("open").select("id", F.col("least").alias("component")))
            members = links.where("NOT open").select("id", F.col("to").alias("last"))
            chains = cut_lineage(_chain_ends(edges, inner, members))
            folded.append((members, chains))
            edges = edges.unionByName(chains.where("head != tail").select(F.col("head").alias("src"), F.col("tail").alias("dst"))).distinct()
        elif outer.isEmpty():
            component = _backward_from_roots(_forward_min(left, edges), edges)
            found = found.unionByName(component)
            left = cut_lineage(left.join(component, "id", "left_anti"))
    for members, chains in reversed(folded):
        found = found.unionByName(cut_lineage(_unfold(members, chains, found, small_rows)))
    sizes = found.groupBy("component").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("n_rows"))
    return skew.join_hot(found, sizes, ["component"], found.count(), small_rows=small_rows).select(
        "id", F.col("smallest").alias("component"))


def _follow_chains(edges: DataFrame, inner: DataFrame) -> DataFrame:
    """Per inner vertex: ``to``, the last inner vertex of its chain, by pointer doubling.

    A ring of inner vertices has no last one: its rows stay ``open``, and
    ``least`` is the smallest id of the ring.
    """
    onward = inner.select(F.col("id").alias("dst"), F.lit(True).alias("open"))
    jumps = cut_lineage(edges.join(inner.withColumnRenamed("id", "src"), "src", "left_semi").join(onward, "dst", "left").select(
        F.col("src").alias("id"), F.when(F.col("open"), F.col("dst")).otherwise(F.col("src")).alias("to"),
        F.coalesce("open", F.lit(False)).alias("open"), F.least("src", "dst").alias("least")))
    while True:
        ahead = jumps.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("open").alias("next_open"),
                             F.col("least").alias("next_least"))
        moved = jumps.where("open").join(ahead, "to").select(
            "id", F.col("next").alias("to"), F.col("next_open").alias("open"), F.least("least", "next_least").alias("least"),
            (~F.col("next_open") | (F.col("next_least") < F.col("least"))).alias("news"))
        # A union adds up partitions, so they would double every time.
        both = cut_lineage(moved.unionByName(jumps.where("NOT open").withColumn("news", F.lit(False))).repartition("id"))
        jumps = both.drop("news")
        if both.where("news").isEmpty():
            return jumps


def _chain_ends(edges: DataFrame, inner: DataFrame, members: DataFrame) -> DataFrame:
    """Per chain, named by its ``last`` inner vertex: the vertices before and after it, and its length."""
    def join(df: DataFrame, end: str, how: str) -> DataFrame:
        return df.join(inner.withColumnRenamed("id", end), end, how)

    heads = join(join(edges, "dst", "left_semi"), "src", "left_anti").select(F.col("src").alias("head"), F.col("dst").alias("id"))
    tails = join(join(edges, "src", "left_semi"), "dst", "left_anti").select(F.col("src").alias("last"), F.col("dst").alias("tail"))
    lengths = members.groupBy("last").agg(F.count(F.lit(1)).alias("n_rows"))
    return heads.join(members, "id").drop("id").join(tails, "last").join(lengths, "last")


def _unfold(members: DataFrame, chains: DataFrame, found: DataFrame, small_rows: int) -> DataFrame:
    """Components of the inner vertices of chains whose ends have theirs."""
    known = (chains.join(found.toDF("head", "of_head"), "head").join(found.toDF("tail", "of_tail"), "tail")
             .select("last", "n_rows", F.when(F.col("of_head") == F.col("of_tail"), F.col("of_head")).alias("component")))
    return skew.join_hot(members, known, ["last"], members.count(), small_rows=small_rows).select(
        "id", F.coalesce("component", "id").alias("component"))


def _forward_min(active: DataFrame, edges: DataFrame) -> DataFrame:
    colour = active.select("id", F.col("id").alias("c"))
    while True:
        pushed = (edges.join(colour.withColumnRenamed("id", "src"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("pc")))
        nxt = cut_lineage(colour.join(pushed, "id", "left")
                          .select("id", F.least("c", F.coalesce("pc", "c")).alias("c"), (F.col("pc") < F.col("c")).alias("chg")))
        if nxt.where(F.col("chg")).isEmpty():
            return nxt.select("id", "c")
        colour = nxt.select("id", "c")


def _backward_from_roots(colour: DataFrame, edges: DataFrame) -> DataFrame:
    # Edges inside one colour only, reversed: dst -> src.
    ce = (edges.join(colour.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
          .join(colour.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
          .where(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("c")))
    ce = cut_lineage(ce)
    reached = cut_lineage(colour.where(F.col("id") == F.col("c")).select("id", F.col("c").alias("component")))
    frontier = reached
    while True:
        nxt = (ce.join(frontier.withColumnRenamed("id", "dst"), "dst")
               .where(F.col("c") == F.col("component"))
               .select(F.col("src").alias("id"), "component").distinct()
               .join(reached, "id", "left_anti"))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt


# ---------------------------------------------------------------- communities

def label_propagation(g: Graph, max_iter: int = 5) -> DataFrame:
    """Synchronous label propagation, direction ignored, ties to the smallest label.

    Every edge u->v gives v a vote for u's label and u a vote for v's, so a
    mutual pair votes twice each way.  Vertices without neighbours keep
    their label.  Votes are counted per (vertex, label) with map-side
    partial aggregation, so a hub's votes never gather in one row list.
    """
    e = g.edges.select("src", "dst").distinct().persist()
    labels = g.vertices.select("id", F.col("id").alias("label"))
    for _ in range(max_iter):
        lab = labels.select(F.col("id").alias("_i"), F.col("label").alias("_l"))
        votes = (e.join(lab, e.src == lab._i).select(F.col("dst").alias("id"), F.col("_l").alias("label"))
                 .unionByName(e.join(lab, e.dst == lab._i).select(F.col("src").alias("id"), F.col("_l").alias("label"))))
        best = (votes.groupBy("id", "label").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("label"))).alias("b"))
                .select("id", F.col("b.label").alias("new")))
        labels = cut_lineage(labels.join(best, "id", "left")
                             .select("id", F.coalesce("new", "label").alias("label")))
    e.unpersist()
    return labels


# ---------------------------------------------------------------- triangles and cores

def _oriented(und: DataFrame, by: list[str]) -> DataFrame:
    """Orient every undirected edge from lower to higher (degree, id).

    Each vertex then keeps at most O(sqrt(E)) out-edges, which bounds the
    wedges of a hub (Suri and Vassilvitskii, 2011).
    """
    ends = und.select(*by, F.col("a").alias("id")).unionByName(und.select(*by, F.col("b").alias("id")))
    deg = ends.groupBy(*by, "id").agg(F.count(F.lit(1)).alias("d"))
    j = (und.join(deg.select(*by, F.col("id").alias("a"), F.col("d").alias("da")), [*by, "a"])
         .join(deg.select(*by, F.col("id").alias("b"), F.col("d").alias("db")), [*by, "b"]))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return j.select(*by, F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"))


def triangles(und: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every triangle once as (t1, t2, t3) ascending, from undirected edges (a < b).

    With ``by``, the edges of many graphs come in one table, told apart by
    these columns, and so do their triangles.
    """
    by = by or []
    o = _oriented(und, by)
    w = (o.withColumnRenamed("y", "y1").join(o.withColumnRenamed("y", "y2"), [*by, "x"])
         .where(F.col("y1") < F.col("y2")))
    third = w.select(*by, "x", F.col("y1").alias("a"), F.col("y2").alias("b"))
    closed = third.join(und, [*by, "a", "b"], "left_semi")
    corners = F.array_sort(F.array("x", "a", "b"))
    return closed.select(*by, corners[0].alias("t1"), corners[1].alias("t2"), corners[2].alias("t3"))


def triangle_count(g: Graph) -> DataFrame:
    """Triangles through every vertex of the undirected simple graph, zeros kept."""
    tri = triangles(undirected(g.edges))
    per = (tri.select(F.explode(F.array("t1", "t2", "t3")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("count")))
    return (g.vertices.select("id").distinct().join(per, "id", "left")
            .select("id", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def undirected_degree(g: Graph) -> DataFrame:
    und = undirected(g.edges)
    ends = und.select(F.col("a").alias("id")).unionByName(und.select(F.col("b").alias("id")))
    d = ends.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    return g.vertices.select("id").distinct().join(d, "id", "left").select(
        "id", F.coalesce("d", F.lit(0)).cast("long").alias("degree"))


def k_core(g: Graph, dedupe: bool = True) -> DataFrame:
    """Core number of every vertex of the undirected graph; 0 when isolated.

    Iterates core(v) <- min(core(v), h-index of neighbours' cores) to its
    fixed point (Montresor et al., 2013).  Neighbour values are capped at
    the vertex's own value and counted per distinct value, so a hub's work
    is bounded by its core number, not its degree; after the first round
    only neighbours of vertices whose value dropped are recomputed.  ``dedupe=False`` counts
    a reciprocal pair as two edges.
    """
    if dedupe:
        und = undirected(g.edges)
    else:
        und = (g.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
               .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")))
    adj = und.select(F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
        und.select(F.col("b").alias("v"), F.col("a").alias("u")))
    adj = cut_lineage(adj)
    deg = adj.groupBy("v").agg(F.count(F.lit(1)).alias("core"))
    core = cut_lineage(deg.select(F.col("v").alias("id"), F.col("core").cast("long")))
    changed = core.select("id")
    while True:
        # Only vertices next to a vertex whose value dropped can change.
        affected = adj.join(changed.withColumnRenamed("id", "u"), "u", "left_semi").select("v").distinct()
        nb = (adj.join(affected, "v", "left_semi")
              .join(core.select(F.col("id").alias("u"), F.col("core").alias("cu")), "u")
              .join(core.select(F.col("id").alias("v"), F.col("core").alias("cv")), "v")
              .select("v", "cv", F.least("cu", "cv").alias("c")))
        per_val = nb.groupBy("v", "cv", "c").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("v").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        h = (per_val.select("v", "cv", "c", F.sum("k").over(w).alias("atleast"))
             .groupBy("v", "cv").agg(F.max(F.least("c", "atleast")).alias("h")))
        # One checkpoint per round: new values plus a flag for those that dropped.
        nxt = cut_lineage(core.join(h.select(F.col("v").alias("id"), "h"), "id", "left")
                          .select("id", F.least("core", F.coalesce("h", "core")).alias("core"),
                                  F.coalesce(F.col("h") < F.col("core"), F.lit(False)).alias("chg")))
        changed = nxt.where(F.col("chg")).select("id")
        core = nxt.select("id", "core")
        if changed.isEmpty():
            return (g.vertices.select("id").distinct().join(core, "id", "left")
                    .select("id", F.coalesce("core", F.lit(0)).cast("int").alias("kcore")))


# ---------------------------------------------------------------- paths and cycles

def simple_cycles(edges: DataFrame, max_length: int = 4) -> DataFrame:
    """Directed simple cycles of 2..max_length vertices, each once from its smallest vertex.

    A cycle is put together from two halves that leave and reach its vertex
    of highest degree.  Halves only pass vertices of lower degree than that
    one, so paths that cross a hub on their way are never formed.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    ends = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    ranks = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).select("id", F.struct("degree", "id").alias("rank"))
    # From here on a vertex is the pair (degree, id), which orders vertices.
    e = cut_lineage(e.join(ranks.toDF("src", "s"), "src").join(ranks.toDF("dst", "d"), "dst").select("s", "d"))
    away, back = [_half_paths(e.toDF(*ends), n) for ends, n in ((("near", "far"), (max_length + 1) // 2), (("far", "near"), max_length // 2))]
    found = None
    for k in range(2, max_length + 1):
        out, home = away[(k + 1) // 2 - 1], back[k // 2 - 1].withColumnRenamed("via", "rest")
        ring = F.concat(F.array("start"), "via", F.array("at"), F.reverse("rest"))["id"]
        cycles = out.join(home, ["start", "at"]).where(~F.arrays_overlap("via", "rest")).select(ring.alias("ring"))
        first = F.array_position("ring", F.array_min("ring")).cast("int")
        cycles = cycles.select(F.concat(F.slice("ring", first, F.lit(k)), F.slice("ring", F.lit(1), first - 1)).alias("cycle"),
                               F.lit(k).alias("length"))
        found = cycles if found is None else found.unionByName(cycles)
    return found


def _half_paths(steps: DataFrame, n: int) -> list[DataFrame]:
    """Simple paths of 1..n steps (near, far) from a ``start`` above all others to ``at``, with the vertices between."""
    paths = [steps.where("far < near").select(F.col("near").alias("start"), F.col("far").alias("at"), F.expr("slice(array(far), 1, 0)").alias("via"))]
    while len(paths) < n:
        longer = (paths[-1].join(steps, F.col("at") == F.col("near"))
                  .where((F.col("far") < F.col("start")) & ~F.array_contains("via", F.col("far")))
                  .select("start", F.col("far").alias("at"), F.concat("via", F.array("at")).alias("via")))
        paths.append(cut_lineage(longer))
    return paths


def paths_between(g: Graph, start: Column | str, end: Column | str, max_path_length: int = 5) -> DataFrame:
    """All shortest directed paths from any start vertex to each end vertex, up to the length bound.

    ``start`` and ``end`` are conditions on the columns of ``g.vertices``.
    Each end vertex has one distance, to the start nearest to it; an end
    that is also a start is a path of its own.  One search runs from all
    starts at once: a level keeps every edge by which it was reached, so
    paths are put together backwards from the ends and none is a dead end.
    """
    e = cut_lineage(g.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    starts = cut_lineage(g.vertices.where(start).select("id").distinct())
    ends = cut_lineage(g.vertices.where(end).select("id").distinct())
    reached = frontier = starts
    waiting = ends.join(starts, "id", "left_anti")
    levels: list[tuple[DataFrame, DataFrame]] = []  # edges into each level, and its vertices
    while len(levels) < max_path_length and not waiting.isEmpty():
        into = cut_lineage(e.join(frontier.withColumnRenamed("id", "src"), "src", "left_semi")
                           .join(reached.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"))
        if into.isEmpty():
            break
        frontier = cut_lineage(into.select(F.col("dst").alias("id")).distinct())
        levels.append((into, frontier))
        reached = reached.unionByName(frontier)
        waiting = cut_lineage(waiting.join(frontier, "id", "left_anti"))

    def ending_at(vertices: DataFrame) -> DataFrame:
        return ends.join(vertices, "id", "left_semi").select(F.col("id").alias("at"), F.array("id").alias("path"))

    paths = None  # paths from a vertex of the current level to an end
    for into, vertices in reversed(levels):
        here = ending_at(vertices)
        paths = here if paths is None else paths.unionByName(here)
        paths = paths.join(into.withColumnRenamed("dst", "at"), "at").select(
            F.col("src").alias("at"), F.concat(F.array("src"), "path").alias("path"))
    paths = ending_at(starts) if paths is None else paths.unionByName(ending_at(starts))
    return paths.select(F.col("at").alias("from_id"), F.element_at("path", -1).alias("to_id"),
                        (F.size("path") - 1).alias("hops"), "path")


def bfs_paths(edges: DataFrame, from_id, to_id, max_path_length: int = 5) -> DataFrame:
    """All shortest directed paths from one vertex to another, up to the length bound."""
    id_type = edges.schema["src"].dataType
    ids = edges.sparkSession.range(1).select(F.explode(F.array_distinct(F.array(
        F.lit(from_id).cast(id_type), F.lit(to_id).cast(id_type)))).alias("id"))
    return paths_between(Graph(ids, edges), F.col("id") == from_id, F.col("id") == to_id, max_path_length)


def landmark_hops(edges: DataFrame, landmarks: list, vertices: DataFrame | None = None) -> DataFrame:
    """Shortest directed hop count from every vertex to each reachable landmark.

    A landmark is at distance 0 from itself if it is one of ``vertices`` (by default, of the ends of edges).

    A multi-source breadth-first search over reversed edges, one join per
    level, carrying only the newly reached (vertex, landmark) pairs.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().persist()
    spark = edges.sparkSession
    id_type = edges.schema["src"].dataType
    verts = vertices or e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
    lm = spark.createDataFrame([(x,) for x in landmarks], "landmark long").select(
        F.col("landmark").cast(id_type).alias("landmark"))
    start = lm.join(verts, lm.landmark == verts.id, "left_semi").select(
        F.col("landmark").alias("id"), "landmark", F.lit(0).alias("hops"))
    reached = cut_lineage(start)
    frontier = reached
    for h in count(1):
        nxt = (e.join(frontier.select(F.col("id").alias("dst"), "landmark"), "dst")
               .select(F.col("src").alias("id"), "landmark").distinct()
               .join(reached.select("id", "landmark"), ["id", "landmark"], "left_anti")
               .select("id", "landmark", F.lit(h).alias("hops")))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt


# ---------------------------------------------------------------- ego networks

def ego_vertices(edges: DataFrame, seed, min_duration: int = 60) -> DataFrame:
    """The seed, its mutual contacts, and their mutual contacts over long calls both ways.

    Returns (id, hop) with hop 0, 1 or 2.
    """
    e = edges.select("src", "dst", "duration_s")
    spark = edges.sparkSession
    id_type = edges.schema["src"].dataType
    s = F.lit(seed).cast(id_type)
    out1 = e.where(F.col("src") == s).select(F.col("dst").alias("id"))
    in1 = e.where(F.col("dst") == s).select(F.col("src").alias("id"))
    hop1 = out1.join(in1, "id", "left_semi").distinct()
    long_e = e.where(F.col("duration_s") >= min_duration).select("src", "dst")
    long_mutual = long_e.join(long_e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
    hop2 = (long_mutual.join(hop1.withColumnRenamed("id", "src"), "src", "left_semi")
            .select(F.col("dst").alias("id")).distinct()
            .join(hop1, "id", "left_anti").where(F.col("id") != s))
    seed_df = spark.range(1).select(s.alias("id"), F.lit(0).alias("hop"))
    return (seed_df.unionByName(hop1.select("id", F.lit(1).alias("hop")))
            .unionByName(hop2.select("id", F.lit(2).alias("hop"))))


def ego_graph(edges: DataFrame, seed, min_duration: int = 60) -> DataFrame:
    """Edges with both ends in the two-hop mutual ego network; empty without a mutual contact."""
    vs = ego_vertices(edges, seed, min_duration)
    if vs.where(F.col("hop") == 1).isEmpty():
        return edges.limit(0)
    ids = vs.select("id")
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*edges.columns))


def ego_networks(edges: DataFrame, seeds: DataFrame, hops: int = 1) -> DataFrame:
    """Every edge within the network of each seed, as (seed, ...): who it reaches over at most ``hops`` mutual contacts.

    ``seeds`` has a column ``id``.  All seeds are searched at once; a level
    holds the vertices that are new to their seed.
    """
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    mutual = pairs.join(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
    if hops > 1:
        mutual = cut_lineage(mutual)
    members = frontier = seeds.select(F.col("id").alias("seed"), "id").distinct()
    for _ in range(hops):
        frontier = cut_lineage(frontier.join(mutual, F.col("id") == F.col("src")).select("seed", F.col("dst").alias("id"))
                               .distinct().join(members, ["seed", "id"], "left_anti"))
        members = members.unionByName(frontier)
    members = cut_lineage(members)
    return (edges.join(members.withColumnRenamed("id", "src"), "src")
            .join(members.withColumnRenamed("id", "dst"), ["seed", "dst"], "left_semi").select("seed", *edges.columns))


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Directed 3-cycles u->v->w->u, once each, listed from the smallest vertex."""
    cyc = simple_cycles(edges, 3).where(F.col("length") == 3)
    return cyc.select("cycle")
