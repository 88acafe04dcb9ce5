"""Single-subscriber workflow: one summary table for a seed over a time window.

Every step cuts the inputs to the seed first (a pushed-down filter or a
semi-join on the seed's own cells and bins), so the report costs work
proportional to the seed's activity, not to the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators import combined, graph, mobility, placement, usage


def _rows(df: DataFrame, section: str, item, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"))


def subscriber_report(conn: DataFrame, pos: DataFrame, seed: int, window: tuple, previous: tuple,
                      ttl_seconds: int = 3600, max_kmh: float = 200.0, top_n: int = 3) -> DataFrame:
    """(imsi, section, item, value) rows summarising one subscriber.

    Sections: placed connections and holes, top cells by hour pattern,
    teleports, ego network size, APN profile, co-travellers and items new
    since the previous window.
    """
    s = F.lit(seed).cast("long")
    cw = (F.col("ts") >= F.lit(window[0])) & (F.col("ts") < F.lit(window[1]))
    my_conn = conn.where(cw & (F.col("imsi") == s))
    my_pos = pos.where(cw & (F.col("imsi") == s))
    # A connection just after the window's start may be placed by a position just before it.
    placing = pos.where((F.col("imsi") == s) & (F.col("ts") < F.lit(window[1]))
                        & (F.col("ts") >= F.lit(window[0]) - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")))
    out = []

    asof = placement.asof_position(my_conn.select("conn_id", "imsi", "ts", "type"), placing, ttl_seconds)
    out.append(_rows(asof.groupBy(F.col("pos_event_id").isNull().alias("hole")).count(), "connections",
                     F.when(F.col("hole"), "holes").otherwise("placed"), F.col("count")))

    top = mobility.pattern_of_life(my_pos, top_n).groupBy("cgi").agg(F.sum("n").alias("n"))
    out.append(_rows(top, "top_cells", F.col("cgi"), F.col("n")))

    tp = mobility.teleports(my_pos, max_kmh)
    out.append(_rows(tp.agg(F.count(F.lit(1)).alias("n")), "teleports", F.lit("count"), F.col("n")))

    edges = graph.call_edges(conn.where(cw))
    ego = graph.ego_vertices(edges, seed)
    out.append(_rows(ego.groupBy("hop").count(), "ego_graph", F.concat(F.lit("hop"), F.col("hop")), F.col("count")))

    apns = usage.top_apns(my_conn, top_n)
    out.append(_rows(apns, "apn_profile", F.col("apn"), F.col("sessions")))

    # Co-travellers: only the seed's own (cell, bin) groups are read, however crowded; one seed makes no pairs.
    win_pos = pos.where(cw)
    mine = mobility.presence(my_pos).select("cgi", "time_bin")
    near = mobility.presence(win_pos.join(my_pos.select("cgi").distinct(), "cgi", "left_semi")).join(
        mine, ["cgi", "time_bin"], "left_semi")
    others = near.where(F.col("imsi") != s).select(F.col("imsi").alias("other"), "cgi", "time_bin")
    mates = (others.groupBy("other")
             .agg(F.count_distinct("cgi").alias("n_cells"), F.count_distinct(F.to_date("time_bin")).alias("n_days"))
             .where((F.col("n_cells") >= 2) & (F.col("n_days") >= 2)))
    out.append(_rows(mates, "co_travellers", F.col("other"), F.col("n_days")))

    pc = (F.col("ts") >= F.lit(previous[0])) & (F.col("ts") < F.lit(previous[1]))
    new_items = combined.subscriber_items(my_conn, my_pos).subtract(
        combined.subscriber_items(conn.where(pc & (F.col("imsi") == s)), pos.where(pc & (F.col("imsi") == s))))
    out.append(_rows(new_items.groupBy("kind").count(), "new_items", F.col("kind"), F.col("count")))

    report = out[0]
    for part in out[1:]:
        report = report.unionByName(part)
    return report.select(s.alias("imsi"), "section", "item", "value")
