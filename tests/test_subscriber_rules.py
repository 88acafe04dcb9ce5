"""Results of subscriber analyses on small hand-written tables; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cellscope.operators import combined, mobility, usage
from cellscope.operators.report import subscriber_report
from cellscope.plans import jobs
from cellscope.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import rows_made

T = dt.datetime(2026, 12, 21)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def connections(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "conn_id long, imsi long, ts timestamp, type string, peer long, apn string, bytes long, duration_s int")


def positions(spark, rows):
    return spark.createDataFrame(
        [(i, imsi, ts, cgi, 1, 1, cgi, 55.0, 49.0) for i, (imsi, ts, cgi) in enumerate(rows)],
        "event_id long, imsi long, ts timestamp, cgi int, code int, lac int, cellid int, lat double, lon double")


def session(imsi, ts, apn, size=1):
    return imsi, ts, "GPRS", None, apn, size, None


def test_sessions_without_apn_are_an_entry_of_their_own(spark):
    c = connections(spark, [session(1, T, "Web", 5), session(1, T, "web", None), session(1, T, None, 7),
                            session(1, T, "mms", 7)])
    got = [tuple(r) for r in usage.top_apns(c).orderBy("rank").collect()]
    assert got == [(1, 1, "web", 2, 5), (1, 2, "mms", 1, 7), (1, 3, None, 1, 7)]


def test_fanout_counts_sessions_without_apn_but_no_apn_for_them(spark):
    c = connections(spark, [session(1, T, "a"), session(1, T, "B"), session(1, T, None), session(2, T, "a"),
                            session(2, T, None)])
    assert [tuple(r)[2:] for r in usage.apn_fanout(c, min_apns=2).collect()] == [(2, 3)]


def test_work_of_neighbour_colocation_does_not_grow_with_cells_close_together(spark):
    hours = [T + i * HOUR for i in range(300)]
    pos = positions(spark, [(i, hour, i) for i, hour in enumerate(hours)] + [(500, hours[7], 8), (500, hours[7], 9), (501, hours[9], 999), (502, hours[9], 999)])
    stations = spark.createDataFrame([(i, 55.5 + i * 1e-6, 49.2) for i in range(300)], "id int, lat double, lon double")
    met = mobility.colocation_neighbors(pos, stations)
    assert rows_made(met) < 3000  # all 300 cells are neighbours of each other
    assert sorted((r.a, r.b) for r in met.collect()) == [(7, 500), (501, 502)]


def test_neighbour_colocation_equals_all_pairs(spark):
    def km(p, q):
        return ((p[0] - q[0]) * 111.32) ** 2 + ((p[1] - q[1]) * 62.65) ** 2

    places = {i: (55.5 + i % 7 * 0.0061, 49.2 + i // 7 * 0.0107) for i in range(49)}
    seen = [(i % 60, i * 11 % 50) for i in range(150)]  # cell 49 has no coordinates
    stations = spark.createDataFrame([(i, *p) for i, p in places.items()] + [(49, None, None)], "id int, lat double, lon double")
    want = {(a, b) for a, i in seen for b, j in seen if a < b and (i == j or (i in places and j in places and km(places[i], places[j]) <= 1))}
    got = [(r.a, r.b) for r in mobility.colocation_neighbors(positions(spark, [(imsi, T, cell) for imsi, cell in seen]), stations).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_repeated_positions_neither_crowd_a_cell_nor_pair_twice(spark):
    pos = positions(spark, [(imsi, T, 1) for imsi in (1, 2, 2, 3, 3, 3)])
    assert sorted((r.a, r.b) for r in mobility.colocation(pos, max_bin=3).collect()) == [(1, 2), (1, 3), (2, 3)]
    assert mobility.colocation(pos, max_bin=2).count() == 0


def test_colocation_and_co_travel_for_seeds(spark):
    rows = [(imsi, T + day * DAY, cell) for day, cell in ((0, 10), (1, 11)) for imsi in (1, 2, 3)] + [(4, T, 10)]
    pos = positions(spark, rows)
    seeds = spark.createDataFrame([(2,), (2,), (3,)], "imsi long")
    every = {tuple(r) for r in mobility.colocation(pos).collect()}
    some = [tuple(r) for r in mobility.colocation(pos, seeds=seeds).collect()]
    assert len(some) == len(set(some)) and set(some) == {r for r in every if {r[0], r[1]} & {2, 3}}
    travel = {tuple(r) for r in mobility.co_travel(mobility.colocation(pos, seeds=seeds)).collect()}
    assert travel == {(1, 2, 2, 2), (1, 3, 2, 2), (2, 3, 2, 2)}


def test_joint_surges_need_both_counts_to_peak(spark):
    calls, seen = [], []
    for cell in (1, 2):
        for slot in range(8):
            busy = slot == 7
            calls += [(cell, T + slot * HOUR)] * (50 if busy else 1)
            seen += [(imsi, T + slot * HOUR, cell) for imsi in range(50 if busy and cell == 1 else 1)]
    placed = spark.createDataFrame(calls, "cgi int, ts timestamp")
    got = combined.joint_surges(placed, positions(spark, seen)).select("cgi", "slot_start", "n_conn", "n_imsi").collect()
    assert [(r.cgi, r.n_conn, r.n_imsi) for r in got] == [(1, 50, 50)]


def test_report_places_a_connection_by_a_position_before_the_window(spark):
    c = connections(spark, [session(1, T + dt.timedelta(minutes=5), "web"), session(1, T + 9 * HOUR, "web"),
                            (1, T + HOUR, "GSM", 2, None, None, 60), session(3, T, "web")])
    p = positions(spark, [(1, T - dt.timedelta(minutes=2), 10), (1, T + 20 * HOUR, 11)])
    got = {(r.section, r.item): r.value for r in subscriber_report(c, p, 1, (T, T + DAY), (T - DAY, T)).collect()}
    assert got["connections", "placed"] == 1 and got["connections", "holes"] == 2
    assert got["apn_profile", "web"] == 2


def test_report_counts_co_travellers_in_crowded_cells(spark):
    seen = [(imsi, T + day * DAY, 10 + day) for imsi in range(1, 251) for day in range(2)]
    c = connections(spark, [session(1, T, "web")])
    report = subscriber_report(c, positions(spark, seen), 1, (T, T + 2 * DAY), (T - DAY, T))
    assert {r.item for r in report.where("section = 'co_travellers'").collect()} == {str(i) for i in range(2, 251)}


def test_batches_read_only_their_own_days(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    rows = positions(spark, [(1, T, 1), (1, T + DAY, 1), (1, T + 2 * DAY, 1)])
    write = streams.positions_dedup_batch(table)
    write(rows, 0)
    late = rows.where(F.col("event_id") == 1)
    write(late, 1)
    assert spark.read.parquet(table).count() == 3
    read = streams._same_days(spark, table, late.withColumn("day", F.to_date("ts")))
    assert len(read.inputFiles()) >= 1 and [r.event_id for r in read.collect()] == [1]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_restarted_score_stream_keeps_its_baseline_and_scores(spark, scratch_dir):
    first = jobs.anomaly_score_stream(spark, data_dir("sf0.001"), out_uri=scratch_dir).count()
    files = sorted(os.listdir(os.path.join(scratch_dir, "baseline")))
    assert jobs.anomaly_score_stream(spark, data_dir("sf0.001"), out_uri=scratch_dir).count() == first
    assert sorted(os.listdir(os.path.join(scratch_dir, "baseline"))) == files
