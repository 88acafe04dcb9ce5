"""Connection analyses: bulk dialling, households, APN profiles and data-volume anomalies.

Inputs are connections holding each conn_id once.  APNs are
case-insensitive and compared lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import calendar, stats
from cellscope.operators import graph


def gprs(conn: DataFrame) -> DataFrame:
    """Data sessions with a known APN, APN lower-cased."""
    return (conn.where((F.col("type") == "GPRS") & F.col("apn").isNotNull())
            .withColumn("apn", F.lower("apn")))


def gsm_calls(conn: DataFrame) -> DataFrame:
    """Voice rows with a known callee other than the caller."""
    return conn.where((F.col("type") == "GSM") & F.col("peer").isNotNull() & (F.col("peer") != F.col("imsi")))


def apn_edges(conn: DataFrame) -> DataFrame:
    """Subscriber -> APN edges weighted by sessions and summed non-null bytes."""
    return _sessions_by_apn(gprs(conn))


def _sessions_by_apn(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy(F.col("imsi").alias("src"), F.col("apn").alias("dst"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


def apn_pagerank(conn: DataFrame, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank of the subscriber -> APN graph, reported for APN vertices.

    Vertex ids are tagged by kind so a subscriber and an APN never collide.
    """
    e = apn_edges(conn).select(
        F.concat(F.lit("s:"), F.col("src").cast("string")).alias("src"),
        F.concat(F.lit("a:"), F.col("dst")).alias("dst"))
    v = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
    pr = graph.pagerank(graph.Graph(v, e), reset, max_iter)
    return pr.where(F.col("id").startswith("a:")).select(F.expr("substring(id, 3)").alias("apn"), "pagerank")


def top_apns(conn: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` APNs per subscriber by sessions, ties to more bytes then the smaller name.

    Sessions without a recorded APN are ranked as one entry with a null name.
    """
    e = _sessions_by_apn(conn.where(F.col("type") == "GPRS").withColumn("apn", F.lower("apn")))
    w = Window.partitionBy("src").orderBy(F.desc("sessions"), F.desc("bytes"), F.asc_nulls_last("dst"))
    return (e.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
            .select(F.col("src").alias("imsi"), F.col("rank").cast("int").alias("rank"),
                    F.col("dst").alias("apn"), "sessions", "bytes"))


def apn_fanout(conn: DataFrame, min_apns: int = 5) -> DataFrame:
    """(imsi, clock hour) with sessions to at least ``min_apns`` distinct APNs.

    ``n_sessions`` counts all data sessions of the hour, also those without a recorded APN.
    """
    g = conn.where(F.col("type") == "GPRS").select("imsi", F.lower("apn").alias("apn"), calendar.hour_start(F.col("ts")).alias("window_start"))
    return (g.groupBy("imsi", "window_start")
            .agg(F.count_distinct("apn").alias("n_apns"), F.count(F.lit(1)).alias("n_sessions"))
            .where(F.col("n_apns") >= min_apns))


def unusual_apns(conn: DataFrame, split_ts, max_share: float = 0.01) -> DataFrame:
    """APNs used at or after ``split_ts`` whose share of the subscriber's earlier sessions is below ``max_share``."""
    g = gprs(conn)
    hist = g.where(F.col("ts") < F.lit(split_ts))
    cur = g.where(F.col("ts") >= F.lit(split_ts))
    per = hist.groupBy("imsi", "apn").agg(F.count(F.lit(1)).alias("h"))
    # Sessions without an APN belong to the history too.
    tot = (conn.where((F.col("type") == "GPRS") & (F.col("ts") < F.lit(split_ts)))
           .groupBy("imsi").agg(F.count(F.lit(1)).alias("ht")))
    now = cur.groupBy("imsi", "apn").agg(F.count(F.lit(1)).alias("n_current"))
    return (now.join(tot, "imsi").join(per, ["imsi", "apn"], "left")
            .select("imsi", "apn", "n_current",
                    (F.coalesce("h", F.lit(0)) / F.col("ht")).alias("hist_share"))
            .where(F.col("hist_share") < max_share))


def volume_deviation(conn: DataFrame, split_ts, min_days: int = 5) -> DataFrame:
    """Daily bytes per subscriber scored against the median/MAD of its days before ``split_ts``."""
    daily = (conn.where(F.col("type") == "GPRS")
             .groupBy("imsi", F.to_date("ts").alias("day"))
             .agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))
    split_day = F.to_date(F.lit(split_ts))
    hist = (daily.where(F.col("day") < split_day).groupBy("imsi")
            .agg(F.collect_list("bytes").alias("xs")))
    base = (stats.with_robust_baseline(hist, "xs", ["imsi"])
            .select("imsi", F.col("n").alias("n_hist"), "m", "s").where(F.col("n_hist") >= min_days))
    return (daily.where(F.col("day") >= split_day).join(base, "imsi")
            .select("imsi", "day", "bytes", "n_hist", "m", "s",
                    stats.z_score(F.col("bytes"), F.col("m"), F.col("s")).alias("z")))


def mass_dialers(conn: DataFrame, min_peers: int = 50, max_reciprocity: float = 0.1) -> DataFrame:
    """Callers of many distinct numbers at night who are hardly ever called back."""
    calls = gsm_calls(conn)
    night = calls.where(calendar.is_night(F.col("ts"))).select("imsi", "peer").distinct()
    back = calls.select(F.col("peer").alias("imsi"), F.col("imsi").alias("peer"), F.lit(1).alias("_b")).distinct()
    return (night.join(back, ["imsi", "peer"], "left")
            .groupBy("imsi").agg(F.count(F.lit(1)).alias("n_peers_night"), F.count("_b").alias("n_call_back"))
            .select("imsi", "n_peers_night", "n_call_back",
                    (F.col("n_call_back") / F.col("n_peers_night")).alias("ratio"))
            .where((F.col("n_peers_night") >= min_peers) & (F.col("ratio") <= max_reciprocity)))


def household_triples(conn: DataFrame, night: DataFrame) -> DataFrame:
    """Triples a < b < c, all pairs mutual callers, sharing at least one night cell.

    ``night`` holds distinct (imsi, cgi) night cells.  Triangles come from
    the degree-oriented wedge join over the mutual-pair graph.
    """
    mutual = graph.mutual_pairs(graph.call_edges(conn))
    tri = graph.triangles(mutual)
    cells = night.groupBy("imsi").agg(F.collect_set("cgi").alias("cells"))
    j = (tri.join(cells.select(F.col("imsi").alias("t1"), F.col("cells").alias("c1")), "t1")
         .join(cells.select(F.col("imsi").alias("t2"), F.col("cells").alias("c2")), "t2")
         .join(cells.select(F.col("imsi").alias("t3"), F.col("cells").alias("c3")), "t3"))
    shared = F.size(F.array_intersect(F.array_intersect("c1", "c2"), "c3")).cast("long")
    return (j.select(F.col("t1").alias("a"), F.col("t2").alias("b"), F.col("t3").alias("c"), shared.alias("shared"))
            .where(F.col("shared") >= 1))


def home_and_night(pos: DataFrame) -> tuple[DataFrame, DataFrame]:
    from cellscope.operators import mobility

    return mobility.home_work(pos), mobility.night_cells(pos)


def sessions_away_from_home(placed_sessions: DataFrame, pos: DataFrame) -> DataFrame:
    """Each placed data session as 'home', 'never_night' or 'other'."""
    home, night = home_and_night(pos)
    nf = night.select("imsi", "cgi", F.lit(True).alias("_night"))
    j = (placed_sessions.select("conn_id", "imsi", "cgi")
         .join(home.select("imsi", "home_cgi"), "imsi", "left")
         .join(nf, ["imsi", "cgi"], "left"))
    kind = (F.when(F.col("cgi") == F.col("home_cgi"), "home")
            .when(F.col("_night").isNull(), "never_night").otherwise("other"))
    return j.select("conn_id", "imsi", "cgi", kind.alias("kind"))


def foreign_session_bursts(placed_sessions: DataFrame, conn: DataFrame, pos: DataFrame, split_ts,
                           min_sessions: int = 3) -> DataFrame:
    """Hours with at least ``min_sessions`` sessions from an unknown LAC on a never-used APN.

    ``placed_sessions`` are data sessions at or after the split with the
    matched position's ``lac``; history is everything before the split.  A
    session without a recorded APN matches no APN used before.
    """
    known_lac = pos.where(F.col("ts") < F.lit(split_ts)).select("imsi", "lac").distinct()
    known_apn = gprs(conn).where(F.col("ts") < F.lit(split_ts)).select("imsi", "apn").distinct()
    s = placed_sessions.withColumn("apn", F.lower("apn"))
    foreign = (s.join(known_lac, ["imsi", "lac"], "left_anti")
               .join(known_apn, ["imsi", "apn"], "left_anti"))
    return (foreign.groupBy("imsi", calendar.hour_start(F.col("ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_sessions"))
            .where(F.col("n_sessions") >= min_sessions))


def shared_apn_pairs(conn: DataFrame, slot_seconds: int = 900, max_bin: int = 200, min_bins: int = 2) -> DataFrame:
    """(a, b, apn, n_bins): subscribers on one APN in the same slot, in at least ``min_bins`` slots."""
    from cellscope.operators.mobility import uncrowded

    pres = gprs(conn).select("imsi", "apn", calendar.bin_start(F.col("ts"), slot_seconds).alias("time_bin")).distinct()
    kept = uncrowded(pres, max_bin, ("apn", "time_bin"))
    l = kept.select(F.col("imsi").alias("a"), "apn", "time_bin")
    r = kept.select(F.col("imsi").alias("b"), "apn", "time_bin")
    return (l.join(r, ["apn", "time_bin"]).where(F.col("a") < F.col("b"))
            .groupBy("a", "b", "apn").agg(F.count(F.lit(1)).alias("n_bins"))
            .where(F.col("n_bins") >= min_bins))


def daily_screen(conn: DataFrame) -> DataFrame:
    """One row per UTC day and subscriber with a connection: contacts, triangles, data volume, new APNs.

    The call graphs of all days are searched for triangles at once, keyed
    by day.  An APN is new on the first day on which the subscriber uses it.
    """
    day, data = F.to_date("ts").alias("day"), F.col("type") == "GPRS"
    call = (F.col("type") == "GSM") & (F.col("peer") != F.col("imsi"))
    used = conn.groupBy(day, "imsi", F.when(data, F.lower("apn")).alias("apn")).agg(
        F.count_if(call).alias("n_calls"), F.count_if(data).alias("n_sessions"),
        F.sum(F.when(data, F.col("bytes"))).alias("bytes"))
    active = used.groupBy("day", "imsi").agg(
        *[F.sum(c).alias(c) for c in ("n_calls", "n_sessions", "bytes")], F.count("apn").alias("n_apns"))
    new = (used.where(F.col("apn").isNotNull()).groupBy("imsi", "apn").agg(F.min("day").alias("day"))
           .groupBy("day", "imsi").agg(F.count(F.lit(1)).alias("n_new_apns")))

    pairs = gsm_calls(conn).groupBy(day, F.least("imsi", "peer").alias("a"), F.greatest("imsi", "peer").alias("b")).agg(
        F.max(F.col("imsi") < F.col("peer")).alias("up"), F.max(F.col("imsi") > F.col("peer")).alias("down"))
    ends = pairs.select("day", F.inline(F.array(
        F.struct(F.col("a").alias("imsi"), F.col("up").alias("called"), F.col("down").alias("was_called")),
        F.struct(F.col("b").alias("imsi"), F.col("down").alias("called"), F.col("up").alias("was_called")))))
    contacts = ends.groupBy("day", "imsi").agg(
        F.count_if("called").alias("n_callees"), F.count_if("was_called").alias("n_callers"),
        F.count_if(F.col("called") & F.col("was_called")).alias("n_mutual"))
    corners = graph.triangles(pairs.select("day", "a", "b"), ["day"]).select("day", F.explode(F.array("t1", "t2", "t3")).alias("imsi"))
    triangles = corners.groupBy("day", "imsi").agg(F.count(F.lit(1)).alias("n_triangles"))

    out = active
    for part in (contacts, triangles, new):
        out = out.join(part, ["day", "imsi"], "left")
    counts = ["n_calls", "n_callees", "n_callers", "n_mutual", "n_triangles", "n_sessions", "bytes", "n_apns", "n_new_apns"]
    return out.select("day", "imsi", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
