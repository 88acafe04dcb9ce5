"""Analyses that combine placed connections with positions, graphs and set operations.

``placed`` arguments are connections already placed on a cell by
:func:`cellscope.operators.placement.asof_position` with holes removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import calendar, geo, stats
from cellscope.operators import graph, mobility, usage


def connection_cell_profile(placed: DataFrame, pos: DataFrame) -> DataFrame:
    """Per (imsi, cgi): share of its placed connections there against share of its positions there."""
    w = Window.partitionBy("imsi")
    c = (placed.groupBy("imsi", "cgi").agg(F.count(F.lit(1)).alias("nc"))
         .select("imsi", "cgi", (F.col("nc") / F.sum("nc").over(w)).alias("conn_share")))
    t = (pos.groupBy("imsi", "cgi").agg(F.count(F.lit(1)).alias("nt"))
         .select("imsi", "cgi", (F.col("nt") / F.sum("nt").over(w)).alias("trace_share")))
    return (c.join(t, ["imsi", "cgi"], "full")
            .select("imsi", "cgi", F.coalesce("conn_share", F.lit(0.0)).alias("conn_share"),
                    F.coalesce("trace_share", F.lit(0.0)).alias("trace_share")))


def top_cells_per_imsi(pos: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` cells with most positions per imsi, ties to the smaller cgi."""
    counts = pos.groupBy("imsi", "cgi").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("imsi").orderBy(F.desc("k"), "cgi")
    return counts.select("imsi", "cgi", F.row_number().over(w).alias("r")).where(F.col("r") <= n).select("imsi", "cgi")


def off_pattern_connections(placed: DataFrame, pos: DataFrame, top_n: int = 3) -> DataFrame:
    """Placed connections on a cell outside the subscriber's top cells."""
    top = top_cells_per_imsi(pos, top_n)
    return placed.join(top, ["imsi", "cgi"], "left_anti").select("conn_id", "imsi", "ts", "type", "cgi")


def contact_graph(call_edges: DataFrame, coloc: DataFrame) -> DataFrame:
    """Call edges (direction kept) and co-location pairs in one edge list tagged by kind.

    ``call_edges`` holds each edge once, so only pairs are made distinct.
    """
    calls = call_edges.select("src", "dst", F.lit("call").alias("type"))
    near = coloc.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    return calls.unionByName(near.withColumn("type", F.lit("colocation")))


def star_or_clique(g: graph.Graph, min_degree: int = 20, max_coefficient: float = 0.01,
                   min_circle_degree: int = 3, min_circle_coefficient: float = 0.5) -> DataFrame:
    """Undirected degree, triangles, local clustering and a kind per vertex.

    'star': many neighbours that never call each other (a dialler or a
    SIM bank); 'circle': neighbours that mostly know each other.
    """
    d = graph.undirected_degree(g)
    t = graph.triangle_count(g)
    j = d.join(t, "id")
    coef = F.when(F.col("degree") >= 2,
                  2.0 * F.col("count") / (F.col("degree") * (F.col("degree") - 1)))
    kind = (F.when((F.col("degree") >= min_degree) & (F.col("coefficient") <= max_coefficient), "star")
            .when((F.col("degree") >= min_circle_degree) & (F.col("coefficient") >= min_circle_coefficient), "circle")
            .otherwise("other"))
    return (j.select("id", "degree", F.col("count").alias("triangles"), coef.alias("coefficient"))
            .select("id", "degree", "triangles", "coefficient", kind.alias("kind")))


def dialer_sites(stars: DataFrame, placed: DataFrame, pos: DataFrame, min_imsi: int = 50) -> DataFrame:
    """Stars whose placed connections concentrate on a cell that many subscribers share.

    ``stars`` holds the ids of bulk-calling vertices.  The dominant cell is
    the one with most of the star's placed connections (ties to the smaller cgi).
    """
    sc = (placed.join(stars.select(F.col("id").alias("imsi")), "imsi", "left_semi")
          .groupBy("imsi", "cgi").agg(F.count(F.lit(1)).alias("n")))
    dom = sc.groupBy("imsi").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("cgi"))).alias("b")).select(
        "imsi", F.col("b.cgi").alias("cgi"), (-F.col("b.k")).alias("n_on_cell"))
    occ = pos.join(dom.select("cgi").distinct(), "cgi", "left_semi").groupBy("cgi").agg(
        F.count_distinct("imsi").alias("n_imsi"))
    return dom.join(occ, "cgi").where(F.col("n_imsi") >= min_imsi).select("imsi", "cgi", "n_on_cell", "n_imsi")


def sim_change_evidence(candidates: DataFrame, conn: DataFrame, split_ts) -> DataFrame:
    """Shared called numbers and APNs of each (old, new) candidate, before and after the split."""
    before = conn.where(F.col("ts") < F.lit(split_ts))
    after = conn.where(F.col("ts") >= F.lit(split_ts))

    def items(df: DataFrame, kind: str) -> DataFrame:
        if kind == "peer":
            x = df.where((F.col("type") == "GSM") & F.col("peer").isNotNull()).select("imsi", F.col("peer").cast("string").alias("item"))
        else:
            x = usage.gprs(df).select("imsi", F.col("apn").alias("item"))
        return x.distinct()

    out = candidates.select("old", "new", "jaccard")
    for kind, col in (("peer", "shared_peers"), ("apn", "shared_apns")):
        o = items(before, kind).join(candidates.select(F.col("old").alias("imsi"), "new").distinct(), "imsi")
        n = items(after, kind).select(F.col("imsi").alias("new"), "item")
        shared = (o.join(n, ["new", "item"]).groupBy(F.col("imsi").alias("old"), "new")
                  .agg(F.count(F.lit(1)).alias(col)))
        out = out.join(shared, ["old", "new"], "left").withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("long"))
    return out


def session_teleports(around: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Per connection: 'hole', 'teleport' or 'ok' from the positions just before and after it.

    ``around`` is the output of :func:`cellscope.operators.placement.around_positions`.
    """
    b, a = F.col("before"), F.col("after")
    hole = (b.isNull() | a.isNull() | b["lat"].isNull() | b["lon"].isNull() | a["lat"].isNull() | a["lon"].isNull())
    km = geo.planar_km(b["lat"], b["lon"], a["lat"], a["lon"])
    hours = (F.unix_micros(a["pos_ts"]) - F.unix_micros(b["pos_ts"])) / 3.6e9
    return around.select(
        "conn_id", "imsi",
        F.when(hole, "hole").when(km > F.lit(max_kmh) * hours, "teleport").otherwise("ok").alias("kind"),
        F.when(~hole, km).alias("km"), F.when(~hole, hours).alias("hours"))


def single_site_callers(placed_calls: DataFrame, pos: DataFrame, min_calls: int = 2, min_imsi: int = 20) -> DataFrame:
    """Subscriber-days whose placed calls all come from one crowded cell."""
    per = (placed_calls.groupBy("imsi", F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_calls"), F.min("cgi").alias("cgi"), F.max("cgi").alias("_mx"))
           .where((F.col("n_calls") >= min_calls) & (F.col("cgi") == F.col("_mx"))).drop("_mx"))
    occ = (pos.select("cgi", F.to_date("ts").alias("day"), "imsi")
           .join(per.select("cgi", "day").distinct(), ["cgi", "day"], "left_semi")
           .groupBy("cgi", "day").agg(F.count_distinct("imsi").alias("n_imsi")))
    return (per.join(occ, ["cgi", "day"]).where(F.col("n_imsi") >= min_imsi)
            .select("imsi", "day", "cgi", "n_calls", "n_imsi"))


def subscriber_items(conn: DataFrame, pos: DataFrame) -> DataFrame:
    """(imsi, kind, item) for called numbers, APNs and night cells, items as text."""
    peers = usage.gsm_calls(conn).select("imsi", F.lit("peer").alias("kind"), F.col("peer").cast("string").alias("item"))
    apns = usage.gprs(conn).select("imsi", F.lit("apn").alias("kind"), F.col("apn").alias("item"))
    nights = mobility.night_cells(pos).select("imsi", F.lit("night_cell").alias("kind"), F.col("cgi").cast("string").alias("item"))
    return peers.unionByName(apns).unionByName(nights)


def window_diff(conn: DataFrame, pos: DataFrame, previous: tuple, current: tuple) -> DataFrame:
    """Items of each subscriber present in the current window and absent from the previous one."""
    def cut(df: DataFrame, w: tuple) -> DataFrame:
        return df.where((F.col("ts") >= F.lit(w[0])) & (F.col("ts") < F.lit(w[1])))

    cur = subscriber_items(cut(conn, current), cut(pos, current))
    prev = subscriber_items(cut(conn, previous), cut(pos, previous))
    return cur.subtract(prev)


def joint_surges(placed: DataFrame, pos: DataFrame, slot_seconds: int = 3600, threshold: float = 3.0,
                 min_history: int = 5) -> DataFrame:
    """Cells and slots where both connections and distinct subscribers surge together.

    Per cell, each slot's connection count and distinct-subscriber count
    are scored against the cell's median/MAD over all its slots
    (log scale, as the station score); a joint surge has both scores at or
    above ``threshold``.  A cell with fewer than ``min_history`` slots of
    connections, or of positions, has no baseline to surge from and no rows.
    """
    conn_slot = (placed.groupBy("cgi", calendar.bin_start(F.col("ts"), slot_seconds).alias("slot_start"))
                 .agg(F.count(F.lit(1)).alias("n_conn")))
    imsi_slot = (pos.groupBy("cgi", calendar.bin_start(F.col("ts"), slot_seconds).alias("slot_start"))
                 .agg(F.count_distinct("imsi").alias("n_imsi")))

    def scored(df: DataFrame, col: str) -> DataFrame:
        base = df.groupBy("cgi").agg(F.collect_list(col).alias("xs"))
        b = (stats.with_robust_baseline(base, "xs", ["cgi"])
             .select("cgi", F.col("n").alias("_n"), F.col("m").alias("_m"), F.col("s").alias("_s"))
             .where(F.col("_n") >= min_history))
        return df.join(b, "cgi").select("cgi", "slot_start", col,
                                        stats.z_score(F.col(col), F.col("_m"), F.col("_s")).alias("z_" + col[2:]))

    j = scored(conn_slot, "n_conn").join(scored(imsi_slot, "n_imsi"), ["cgi", "slot_start"])
    return j.where((F.col("z_conn") >= threshold) & (F.col("z_imsi") >= threshold)).select(
        "cgi", "slot_start", "n_conn", "n_imsi", "z_conn", "z_imsi")
