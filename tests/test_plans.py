"""Physical plans: filters reach the scan, columns are pruned, no Python and no all-pairs joins."""

from __future__ import annotations

import pytest

from cellscope.plans import jobs
from tests.conftest import data_dir

PAIR_JOBS = ["colocation", "colocation_neighbors", "co_travel", "within_radius", "within_polygon",
             "classify_zone", "dbscan_clusters", "sim_change", "shared_apn_pairs", "asof_position",
             "nearest_position", "triangle_count", "getis_ord_hotspots", "convening"]
ALL_PLAIN = ["station_load_approx", "top_cells", "erlang_load", "geohash_density", "mad_score",
             "rolling_mad_scores", "call_graph_edges", "graph_degrees", "home_work", "compress_trace",
             "teleports", "window_diff", "connection_cell_profile", "session_teleports", "volume_deviation"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PAIR_JOBS)
def test_no_all_pairs_join(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", PAIR_JOBS + ALL_PLAIN)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_day_filter_reaches_scan(spark):
    from cellscope.operators import traffic
    from cellscope.sources import tables
    import datetime as dt

    start, end = traffic.day_bounds(dt.date(2026, 12, 21))
    df = traffic.station_load(tables.read_table(spark, data_dir("sf0.001"), "base_stations"),
                              tables.read_table(spark, data_dir("sf0.001"), "gprs_data"), start, end)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in p


def test_columns_pruned_at_scan(spark):
    p = plan(jobs.top_cells(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line]
    assert scan and all("ReadSchema: struct<event_id:bigint,imsi:bigint,cgi:int>" in line for line in scan)


def test_call_filter_reaches_scan(spark):
    p = plan(jobs.call_graph_edges(spark, data_dir("sf0.001")))
    assert "EqualTo(type,GSM)" in p


@pytest.mark.parametrize("name", ["colocation", "co_travel", "co_travel_without_calls", "contact_graph"])
def test_colocation_shuffles_positions_once(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "event_id" not in p
    assert p.count("Exchange hashpartitioning(cgi") == 1


@pytest.mark.parametrize("name", ["contact_graph", "co_travel", "co_travel_without_calls"])
def test_pairs_are_grouped_where_they_are_made(spark, name):
    lines = plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    made = next(i for i, line in enumerate(lines) if "Generate explode(smaller" in line)
    above = [line for line in lines[:made] if "Exchange" in line or "Aggregate(keys=" in line]
    assert "Aggregate(keys=" in above[-1] and "Aggregate(keys=" in above[-2]


def test_pairs_are_not_shuffled_to_find_their_calls(spark):
    p = plan(jobs.co_travel_without_calls(spark, data_dir("sf0.001")))
    assert "explode(smaller" in p and "Join" not in p
