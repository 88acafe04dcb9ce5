"""Runnable jobs: read the tables under a data folder and run one analysis.

Each job is ``job(spark, data_dir, ...) -> DataFrame`` with the analysis
parameters as keyword defaults.  Jobs that write (partitions, round
trips, ingests) take an output folder and default to a fresh folder on the
shared storage the session names (see :mod:`cellscope.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import anomaly, combined, graph, mining, mobility, placement, spatial, traffic, usage
from cellscope.session import cut_lineage, ensure_utc, fresh_dir, path_exists
from cellscope.sources import daily, files, ingest, tables

UTC = dt.timezone.utc
LOAD_DAY = dt.date(2026, 12, 21)
SPLIT_TS = dt.datetime(2026, 12, 21, tzinfo=UTC)
AS_OF = dt.datetime(2026, 12, 28, tzinfo=UTC)
CALIBRATION = (dt.datetime(2026, 1, 5, tzinfo=UTC), dt.datetime(2027, 1, 4, tzinfo=UTC))
FLAG_WINDOW = (dt.datetime(2026, 12, 7, tzinfo=UTC), dt.datetime(2027, 1, 4, tzinfo=UTC))
PREVIOUS_WINDOW = (dt.datetime(2026, 12, 7, tzinfo=UTC), dt.datetime(2026, 12, 21, tzinfo=UTC))
CURRENT_WINDOW = (dt.datetime(2026, 12, 21, tzinfo=UTC), dt.datetime(2027, 1, 4, tzinfo=UTC))
SEED = 999010000000001
LANDMARKS = [999010000000001, 999010000000002, 999010000000003]
TTL_S = 3600


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return tables.read_table(spark, data_dir, name)


def _conn(spark, data_dir, where=None):
    ensure_utc(spark)
    return tables.connections(spark, data_dir, where)


def _pos(spark, data_dir, where=None):
    ensure_utc(spark)
    return tables.positions(spark, data_dir, where)


def _repeated_pos(spark, data_dir):
    """Positions as delivered, for analyses in which repeated ones change nothing."""
    return _t(spark, data_dir, "positions")


def _hourly(spark, data_dir):
    ensure_utc(spark)
    return tables.station_hourly(spark, data_dir)


def _call_graph(spark, data_dir) -> graph.Graph:
    return graph.call_graph(_conn(spark, data_dir, "type = 'GSM'"))


def _call_edges(spark, data_dir) -> DataFrame:
    return graph.call_edges(_conn(spark, data_dir, "type = 'GSM'"))


def _placed(spark, data_dir, ttl_s: int = TTL_S) -> DataFrame:
    return placement.placed(_conn(spark, data_dir), _pos(spark, data_dir), ttl_s)


# ---------------------------------------------------------------- load and traffic

def station_load_daily(spark: SparkSession, data_dir: str, day: dt.date = LOAD_DAY,
                       table_uri: str | None = None) -> DataFrame:
    """Hits and distinct owners per station for one UTC day, saved as that day's partition."""
    start, end = traffic.day_bounds(day)
    load = traffic.station_load(_t(spark, data_dir, "base_stations"), _t(spark, data_dir, "gprs_data"), start, end)
    table_uri = table_uri or fresh_dir(spark, "station_load")
    path = files.write_day_partition(load, table_uri, day.isoformat())
    return spark.read.schema(load.schema).parquet(path)


def station_load_week_rollup(spark, data_dir, table_uri: str | None = None):
    """Each day's share in its station's week, from daily loads that are saved first where they changed."""
    saved = daily.refresh_daily_loads(_t(spark, data_dir, "base_stations"), _t(spark, data_dir, "gprs_data"),
                                      table_uri or fresh_dir(spark, "station_load"))
    return traffic.weekly_shares(saved)


def station_load_approx(spark, data_dir, day: dt.date = LOAD_DAY):
    start, end = traffic.day_bounds(day)
    return traffic.station_load_approx(_t(spark, data_dir, "base_stations"), _t(spark, data_dir, "gprs_data"), start, end)


def station_preview(spark, data_dir, n: int = 20):
    return traffic.station_preview(_t(spark, data_dir, "base_stations"), n)


def cell_traffic_top(spark, data_dir, n: int = 15):
    return traffic.cell_traffic(_t(spark, data_dir, "gprs_data"), n)


def gprs_event_count(spark, data_dir):
    return traffic.event_count(_t(spark, data_dir, "gprs_data"))


def top_cells(spark, data_dir, n: int = 20):
    return traffic.top_cells(_pos(spark, data_dir, "TRUE"), n)


def erlang_load(spark, data_dir, slot_seconds: int = 900):
    calls = _conn(spark, data_dir).where((F.col("type") == "GSM") & (F.col("duration_s") > 0))
    placed = placement.placed(calls, _pos(spark, data_dir), TTL_S)
    return traffic.erlang_load(placed, slot_seconds)


def erlang_busy_hour(spark, data_dir):
    calls = _conn(spark, data_dir, "type = 'GSM' AND duration_s > 0")
    return traffic.erlang_busy_hour(placement.placed(calls, _pos(spark, data_dir), TTL_S))


def geohash_density(spark, data_dir, precision: int = 6):
    return traffic.geohash_density(_pos(spark, data_dir), precision)


def expand_by_count(spark, data_dir):
    h = _hourly(spark, data_dir).select("station_id", "hour_ts", "x")
    return traffic.expand_by_count(h, "x", "k", ["station_id", "hour_ts"])


def time_features(spark, data_dir):
    from cellscope.functions.calendar import time_features as tf

    return tf(_pos(spark, data_dir), "ts", 900).select(
        "event_id", "imsi", "day", "dow", "hour", "time_bin", "is_night", "is_office")


def hash_bucket(spark, data_dir, seed: int = 42, n: int = 16):
    from cellscope.functions.keys import hash_bucket as hb

    ids = _t(spark, data_dir, "connections").select("imsi").distinct()
    return ids.select("imsi", hb([F.col("imsi")], seed, n).alias("bucket"))


def format_keys(spark, data_dir):
    from cellscope.functions.keys import cell_key

    st = _t(spark, data_dir, "base_stations")
    return st.select("id", cell_key(F.col("code"), F.col("lac"), F.col("cellid")).alias("cell_key"))


# ---------------------------------------------------------------- anomaly score

def hourly_station_counts(spark, data_dir):
    return traffic.hourly_counts(_t(spark, data_dir, "base_stations"), _t(spark, data_dir, "gprs_data"))


def mad_baseline(spark, data_dir, as_of: dt.datetime = AS_OF):
    return anomaly.mad_baseline(_hourly(spark, data_dir), as_of)


def _scored_week(spark, data_dir, as_of: dt.datetime = AS_OF) -> DataFrame:
    h = _hourly(spark, data_dir)
    base = anomaly.mad_baseline(h, as_of)
    week = traffic.time_slice(h, as_of, as_of + dt.timedelta(days=7), "hour_ts")
    return anomaly.mad_score(week, base)


def mad_score(spark, data_dir, as_of: dt.datetime = AS_OF):
    return _scored_week(spark, data_dir, as_of).drop("m", "s")


def recover_counts(spark, data_dir, as_of: dt.datetime = AS_OF):
    stored = _scored_week(spark, data_dir, as_of).drop("x_new")
    return anomaly.recover_counts(stored)


def rolling_mad_scores(spark, data_dir):
    return anomaly.rolling_mad_scores(_hourly(spark, data_dir))


def _calibration_scores(spark, data_dir):
    s = anomaly.rolling_mad_scores(_hourly(spark, data_dir))
    return traffic.time_slice(s, CALIBRATION[0], CALIBRATION[1], "hour_ts")


def calibrate_thresholds(spark, data_dir, lo: float = 0.01, hi: float = 0.99):
    return anomaly.calibrate_thresholds(_calibration_scores(spark, data_dir), lo, hi)


def calibrate_thresholds_approx(spark, data_dir, lo: float = 0.01, hi: float = 0.99):
    return anomaly.calibrate_thresholds_approx(_calibration_scores(spark, data_dir), lo, hi)


def anomaly_flags(spark, data_dir):
    scores = cut_lineage(_calibration_scores(spark, data_dir))
    thr = anomaly.calibrate_thresholds(scores)
    recent = traffic.time_slice(scores, FLAG_WINDOW[0], FLAG_WINDOW[1], "hour_ts")
    return anomaly.anomaly_flags(recent, thr)


def station_incidents(spark, data_dir, window: tuple[dt.datetime, dt.datetime] = FLAG_WINDOW):
    scores = cut_lineage(_calibration_scores(spark, data_dir))
    return anomaly.incidents(_hourly(spark, data_dir), scores, anomaly.calibrate_thresholds(scores), *window)


# ---------------------------------------------------------------- call graph

def call_graph_edges(spark, data_dir):
    return _call_edges(spark, data_dir)


def graph_degrees(spark, data_dir):
    return graph.degrees(_call_graph(spark, data_dir))


def bfs_shortest_paths(spark, data_dir, from_id: int = 999010999000001, to_id: int = 999010000000002,
                       max_path_length: int = 5):
    return graph.bfs_paths(_call_edges(spark, data_dir), from_id, to_id, max_path_length)


def paths_between_groups(spark, data_dir, min_callees: int = 20, since: dt.datetime = SPLIT_TS, max_path_length: int = 5):
    """Shortest call chains from bulk callers to subscribers who first appear at or after ``since``."""
    conn = _conn(spark, data_dir, "type = 'GSM'")
    g = graph.call_graph(conn)
    new = graph.new_callers(conn, since).withColumn("is_new", F.lit(True))
    vertices = graph.degrees(g).join(new, "id", "left")
    return graph.paths_between(graph.Graph(vertices, g.edges), F.col("out_degree") >= min_callees, "is_new", max_path_length)


def landmark_hops(spark, data_dir, landmarks: list[int] | None = None):
    g = _call_graph(spark, data_dir)
    return graph.landmark_hops(g.edges, landmarks or LANDMARKS, g.vertices)


def mutual_call_pairs(spark, data_dir):
    return graph.mutual_pairs(_call_edges(spark, data_dir))


def pagerank(spark, data_dir, reset: float = 0.15, max_iter: int = 10):
    return graph.pagerank(_call_graph(spark, data_dir), reset, max_iter)


def weak_components(spark, data_dir):
    return graph.connected_components(_call_graph(spark, data_dir))


def component_members(spark, data_dir):
    return graph.component_members(weak_components(spark, data_dir))


def component_tail(spark, data_dir):
    return graph.component_tail(weak_components(spark, data_dir))


def strong_components(spark, data_dir):
    return graph.strongly_connected_components(_call_graph(spark, data_dir))


def label_propagation(spark, data_dir, max_iter: int = 5):
    return graph.label_propagation(_call_graph(spark, data_dir), max_iter)


def triangle_count(spark, data_dir):
    return graph.triangle_count(_call_graph(spark, data_dir))


def k_core(spark, data_dir):
    return graph.k_core(_call_graph(spark, data_dir))


def simple_cycles(spark, data_dir, max_length: int = 4):
    return graph.simple_cycles(_call_edges(spark, data_dir), max_length)


def personalized_pagerank(spark, data_dir, source: int = SEED, reset: float = 0.15, max_iter: int = 10):
    return graph.personalized_pagerank(_call_graph(spark, data_dir), source, reset, max_iter)


def reciprocity(spark, data_dir):
    return graph.reciprocity(_call_edges(spark, data_dir))


def long_call_subgraph(spark, data_dir, min_duration: int = 60):
    return _call_graph(spark, data_dir).filter_edges(F.col("duration_s") >= min_duration).edges


def non_isolated_vertices(spark, data_dir, min_duration: int = 60):
    g = _call_graph(spark, data_dir).filter_edges(F.col("duration_s") >= min_duration).drop_isolated()
    d = graph.degrees(g)
    return d.select("id", "in_degree", "out_degree")


def ego_graph(spark, data_dir, seed: int = SEED, min_duration: int = 60):
    return graph.ego_graph(_call_edges(spark, data_dir), seed, min_duration)


def seed_ego_networks(spark, data_dir, seeds: DataFrame | None = None, hops: int = 1):
    """Networks of mutual contacts of ``seeds`` (a column ``id``), by default of newly seen callers."""
    conn = _conn(spark, data_dir, "type = 'GSM'")
    return graph.ego_networks(graph.call_edges(conn), graph.new_callers(conn, SPLIT_TS) if seeds is None else seeds, hops)


def ego_motifs(spark, data_dir, seed: int = SEED, min_duration: int = 60):
    e = _call_edges(spark, data_dir)
    ego = graph.ego_graph(e, seed, min_duration).persist()
    s = F.lit(seed).cast("long")
    ret = (graph.mutual_pairs(ego).where((F.col("a") == s) | (F.col("b") == s))
           .select(F.lit("return").alias("kind"),
                   F.array(s, F.when(F.col("a") == s, F.col("b")).otherwise(F.col("a"))).alias("members")))
    rings = graph.directed_triangles(ego).select(F.lit("ring").alias("kind"), F.col("cycle").alias("members"))
    return ret.unionByName(rings)


def star_or_clique(spark, data_dir):
    return combined.star_or_clique(_call_graph(spark, data_dir))


def apn_edges(spark, data_dir):
    return usage.apn_edges(_conn(spark, data_dir))


def apn_pagerank(spark, data_dir):
    return usage.apn_pagerank(_conn(spark, data_dir))


def shared_apn_pairs(spark, data_dir):
    return usage.shared_apn_pairs(_conn(spark, data_dir))


def cell_edges(spark, data_dir):
    p = _placed(spark, data_dir)
    return (p.groupBy(F.col("imsi").alias("src"), F.col("cgi").alias("dst"), "type")
            .agg(F.count(F.lit(1)).alias("n")))


def contact_graph(spark, data_dir):
    return combined.contact_graph(_call_edges(spark, data_dir), mobility.colocation_by_pair(_repeated_pos(spark, data_dir)))


# ---------------------------------------------------------------- placement and geometry

def asof_position(spark, data_dir, ttl_s: int = TTL_S):
    c = _conn(spark, data_dir).select("conn_id", "imsi", "ts", "type")
    return placement.asof_position(c, _pos(spark, data_dir), ttl_s).drop("lac")


def nearest_position(spark, data_dir, tolerance_s: int = TTL_S):
    c = _conn(spark, data_dir).select("conn_id", "imsi", "ts", "type")
    return placement.nearest_position(c, _pos(spark, data_dir), tolerance_s).drop("lac")


def locate_positions(spark, data_dir):
    return placement.locate_positions(_pos(spark, data_dir), _t(spark, data_dir, "base_stations"))


def colocation(spark, data_dir):
    return mobility.colocation(_repeated_pos(spark, data_dir))


def colocation_neighbors(spark, data_dir, km: float = 1.0):
    return mobility.colocation_neighbors(_repeated_pos(spark, data_dir), _t(spark, data_dir, "base_stations"), km)


def landmark_distance(spark, data_dir):
    return spatial.landmark_distance(_t(spark, data_dir, "base_stations"),
                                     spatial.circle_zones(_t(spark, data_dir, "zones")))


def classify_zone(spark, data_dir):
    return spatial.classify_zone(_t(spark, data_dir, "base_stations"), _t(spark, data_dir, "zones"))


def within_radius(spark, data_dir):
    return spatial.within_radius(_pos(spark, data_dir), _t(spark, data_dir, "zones"))


def within_polygon(spark, data_dir):
    return spatial.within_polygon(_pos(spark, data_dir), _t(spark, data_dir, "zones"))


def zone_footfall(spark, data_dir):
    return spatial.zone_footfall(_t(spark, data_dir, "positions"), _t(spark, data_dir, "zones"))


def getis_ord_hotspots(spark, data_dir, day: dt.date = LOAD_DAY, radius_km: float = 1.0):
    st = _t(spark, data_dir, "base_stations")
    start, end = traffic.day_bounds(day)
    load = traffic.station_load(st, _t(spark, data_dir, "gprs_data"), start, end)
    return spatial.getis_ord(load.select("id", F.col("n_gprs").alias("x")), st, radius_km)


def dbscan_clusters(spark, data_dir, eps_km: float = 0.5, min_pts: int = 5):
    return spatial.dbscan(_pos(spark, data_dir), eps_km, min_pts)


def frequent_cell_sets(spark, data_dir, min_support: float = 0.01):
    return mining.frequent_cell_sets(_pos(spark, data_dir), min_support)


def frequent_routes(spark, data_dir, min_support: float = 0.01, max_len: int = 5):
    return mining.frequent_routes(_pos(spark, data_dir), min_support, max_len)


# ---------------------------------------------------------------- mobility

def compress_trace(spark, data_dir):
    return mobility.compress_trace(_pos(spark, data_dir))


def pattern_of_life(spark, data_dir, k: int = 3):
    return mobility.pattern_of_life(_pos(spark, data_dir), k)


def home_work(spark, data_dir):
    return mobility.home_work(_pos(spark, data_dir))


def teleports(spark, data_dir, max_kmh: float = 200.0):
    return mobility.teleports(_pos(spark, data_dir), max_kmh)


def co_travel(spark, data_dir, seeds: DataFrame | None = None):
    """Co-travelling pairs; with ``seeds`` (a column ``imsi``), only those that hold a seed."""
    pos = _repeated_pos(spark, data_dir)
    return mobility.co_travel(mobility.colocation_by_pair(pos) if seeds is None else mobility.colocation(pos, seeds=seeds))


def co_travel_without_calls(spark, data_dir):
    calls = usage.gsm_calls(_t(spark, data_dir, "connections"))  # repeated ones change nothing
    return mobility.co_travel(mobility.colocation_by_pair(_repeated_pos(spark, data_dir), calls=calls))


def seed_companions(spark, data_dir, seeds: DataFrame | None = None):
    """Who was near each of ``seeds`` (a column ``imsi``), by default of subscribers first seen after the split."""
    pos = _pos(spark, data_dir)
    if seeds is None:
        seeds = pos.groupBy("imsi").agg(F.min("ts").alias("first")).where(F.col("first") >= F.lit(SPLIT_TS))
    return mobility.companions(pos, seeds)


def commute_flows(spark, data_dir):
    return mobility.commute_flows(_pos(spark, data_dir), _t(spark, data_dir, "base_stations"))


def convening(spark, data_dir):
    return mobility.convening(_repeated_pos(spark, data_dir))


def sim_change(spark, data_dir, split_ts: dt.datetime = SPLIT_TS, min_jaccard: float = 0.6):
    return mobility.sim_change(_pos(spark, data_dir), split_ts, min_jaccard)


def same_night_cells(spark, data_dir):
    return mobility.same_night_cells(_pos(spark, data_dir))


# ---------------------------------------------------------------- connection analyses

def mass_dialers(spark, data_dir):
    return usage.mass_dialers(_conn(spark, data_dir))


def daily_subscriber_screen(spark, data_dir):
    return usage.daily_screen(_conn(spark, data_dir))


def household_triples(spark, data_dir):
    return usage.household_triples(_conn(spark, data_dir), mobility.night_cells(_pos(spark, data_dir)))


def top_apns(spark, data_dir, k: int = 3):
    return usage.top_apns(_conn(spark, data_dir), k)


def unusual_apns(spark, data_dir, split_ts: dt.datetime = SPLIT_TS, max_share: float = 0.01):
    return usage.unusual_apns(_conn(spark, data_dir), split_ts, max_share)


def volume_deviation(spark, data_dir, split_ts: dt.datetime = SPLIT_TS):
    return usage.volume_deviation(_conn(spark, data_dir), split_ts)


def apn_fanout(spark, data_dir, min_apns: int = 5):
    return usage.apn_fanout(_conn(spark, data_dir), min_apns)


def sessions_away_from_home(spark, data_dir):
    conn = _conn(spark, data_dir).where(F.col("type") == "GPRS")
    pos = _pos(spark, data_dir)
    return usage.sessions_away_from_home(placement.placed(conn, pos, TTL_S), pos)


def foreign_session_bursts(spark, data_dir, split_ts: dt.datetime = SPLIT_TS, min_sessions: int = 3):
    conn = _conn(spark, data_dir)
    pos = _pos(spark, data_dir)
    sessions = conn.where((F.col("type") == "GPRS") & (F.col("ts") >= F.lit(split_ts)))
    placed = placement.placed(sessions, pos, TTL_S)
    return usage.foreign_session_bursts(placed, conn, pos, split_ts, min_sessions)


# ---------------------------------------------------------------- combined

def connection_cell_profile(spark, data_dir):
    return combined.connection_cell_profile(_placed(spark, data_dir), _pos(spark, data_dir))


def off_pattern_connections(spark, data_dir, top_n: int = 3):
    return combined.off_pattern_connections(_placed(spark, data_dir), _pos(spark, data_dir), top_n)


def dialer_sites(spark, data_dir, min_imsi: int = 50):
    stars = star_or_clique(spark, data_dir).where(F.col("kind") == "star").select("id")
    return combined.dialer_sites(stars, _placed(spark, data_dir), _pos(spark, data_dir), min_imsi)


def sim_change_evidence(spark, data_dir, split_ts: dt.datetime = SPLIT_TS):
    cand = sim_change(spark, data_dir, split_ts)
    return combined.sim_change_evidence(cand, _conn(spark, data_dir), split_ts)


def session_teleports(spark, data_dir, max_kmh: float = 200.0):
    c = _conn(spark, data_dir).select("conn_id", "imsi", "ts")
    around = placement.around_positions(c, _pos(spark, data_dir), TTL_S, after_prefers_larger_id=False)
    return combined.session_teleports(around, max_kmh)


def single_site_callers(spark, data_dir, min_imsi: int = 20):
    calls = _conn(spark, data_dir).where(F.col("type") == "GSM")
    pos = _pos(spark, data_dir)
    return combined.single_site_callers(placement.placed(calls, pos, TTL_S), pos, 2, min_imsi)


def window_diff(spark, data_dir):
    return combined.window_diff(_conn(spark, data_dir), _pos(spark, data_dir), PREVIOUS_WINDOW, CURRENT_WINDOW)


def joint_surges(spark, data_dir, slot_seconds: int = 3600, threshold: float = 3.0):
    return combined.joint_surges(_placed(spark, data_dir), _pos(spark, data_dir), slot_seconds, threshold)


def subscriber_report(spark, data_dir, seed: int = SEED):
    from cellscope.operators.report import subscriber_report as report

    return report(_conn(spark, data_dir), _pos(spark, data_dir), seed, CURRENT_WINDOW, PREVIOUS_WINDOW)


# ---------------------------------------------------------------- sources and sinks

def parquet_roundtrip(spark, data_dir, uri: str | None = None):
    """Overwrite a Parquet folder with the station table and read it back."""
    return files.parquet_roundtrip(_t(spark, data_dir, "base_stations"), uri or fresh_dir(spark, "parquet_roundtrip"))


def csv_roundtrip(spark, data_dir, uri: str | None = None):
    return files.csv_roundtrip(_t(spark, data_dir, "base_stations"), uri or fresh_dir(spark, "csv_roundtrip"))


def text_lines_head(spark, data_dir, n: int = 10, uri: str | None = None):
    uri = uri or fresh_dir(spark, "cdr_text")
    files.write_text_files(_t(spark, data_dir, "cdr_lines"), uri)
    return files.head_lines(files.read_text_lines(spark, uri), n)


def connections_ingest(spark, data_dir, table_uri: str | None = None):
    lines = _t(spark, data_dir, "cdr_lines")
    table_uri = table_uri or fresh_dir(spark, "connections_table")
    ingest.cdr_rejects(lines).write.mode("overwrite").parquet(
        ingest.load_folder(lines, table_uri.rstrip("/") + "_rejects"))
    return ingest.upsert_by_key(ingest.parse_cdr_lines(lines), table_uri, ["conn_id"])


def cdr_line_rejects(spark, data_dir):
    return ingest.cdr_rejects(_t(spark, data_dir, "cdr_lines"))


def gprs_ingest_by_day(spark, data_dir, store_uri: str | None = None):
    base = store_uri or fresh_dir(spark, "gprs_store")
    return ingest.ingest_gprs_by_day(_t(spark, data_dir, "gprs_data"), base, base.rstrip("/") + "_quarantine")


# ---------------------------------------------------------------- streams

def positions_stream_dedup(spark, data_dir, out_uri: str | None = None):
    from cellscope.streaming import jobs as streams

    ensure_utc(spark)
    out = out_uri or fresh_dir(spark, "positions_stream")
    # Every batch looks up its rows in the table, so a backlog of many files is taken as one batch.
    return streams.positions_stream_dedup(spark, tables.table_path(data_dir, "positions"),
                                          out + "/table", out + "/checkpoint", max_files_per_trigger=None)


def gprs_hourly_load_stream(spark, data_dir, out_uri: str | None = None):
    from cellscope.streaming import jobs as streams

    ensure_utc(spark)
    out = out_uri or fresh_dir(spark, "gprs_hourly_stream")
    return streams.gprs_hourly_load_stream(spark, tables.table_path(data_dir, "gprs_data"),
                                           out + "/table", out + "/checkpoint", max_files_per_trigger=None)


def anomaly_score_stream(spark, data_dir, as_of: dt.datetime = AS_OF, out_uri: str | None = None):
    from cellscope.streaming import jobs as streams

    out = out_uri or fresh_dir(spark, "anomaly_stream")
    # The baseline is computed once and stored, so it stays fixed while the stream runs and when it restarts.
    if not path_exists(spark, out + "/baseline/_SUCCESS"):
        anomaly.mad_baseline(_hourly(spark, data_dir), as_of).write.mode("overwrite").parquet(out + "/baseline")
    baseline = spark.read.parquet(out + "/baseline")
    return streams.anomaly_score_stream(spark, tables.table_path(data_dir, "station_hourly"), baseline, as_of,
                                        out + "/table", out + "/checkpoint")
