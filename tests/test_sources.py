"""Sources and sinks: record parsing, quarantine laws, round trips, partitioned writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellscope.plans import jobs
from cellscope.sources import files, ingest, tables
from tests.conftest import data_dir
from tests.helpers import normalise

# Made-up raw record lines for the parser tests (not real subscribers).
LINES = [
    ("a.csv", 1, "conn_id;imsi;ts;type;peer;apn;duration_s;bytes"),
    ("a.csv", 2, "1;100000000000001;2026-12-21 10:00:00.000;GSM;100000000000002;;30;"),
    ("a.csv", 3, "  2;100000000000001;2026-12-21 10:05:00.250;gprs;;Internet;;500\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "3;100000000000001;2026-12-21 25:00:00.000;GSM;100000000000002;;30;"),
    ("a.csv", 6, "4;100000000000001;2026-12-21 10:00:00.000;GSM;100000000000002;;abc;"),
    ("a.csv", 7, "5;100000000000001;2026-12-21 10:00:00.000;FAX;100000000000002;;1;"),
    ("a.csv", 8, "6;100000000000001;2026-12-21 10:00:00.000;GSM;100000000000002"),
    ("a.csv", 9, "   \r"),
    ("b.csv", 1, "conn_id;imsi;ts;type;peer;apn;duration_s;bytes"),
    ("b.csv", 2, "1;100000000000009;2026-12-22 10:00:00.000;GSM;100000000000002;;0;"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_parse_keeps_valid_lines_last_copy_wins(lines):
    rows = {r.conn_id: r for r in ingest.parse_cdr_lines(lines).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].imsi == 100000000000009  # b.csv line 2 comes after a.csv line 2
    assert rows[2].type == "GPRS" and rows[2].apn == "Internet" and rows[2].bytes == 500
    assert rows[2].ts == dt.datetime(2026, 12, 21, 10, 5, 0, 250000)
    assert rows[2].duration_s is None and rows[2].peer is None


def test_rejects_law(lines):
    rejects = {(r.file_name, r.line_no): r for r in ingest.cdr_rejects(lines).collect()}
    assert set(rejects) == {("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("a.csv", 8)}
    assert rejects[("a.csv", 5)].line == LINES[4][2]


def test_rejects_and_valid_partition_all_lines(spark):
    lines = tables.read_table(spark, data_dir("sf0.01"), "cdr_lines")
    parsed = ingest._parse(lines)
    n_valid = parsed.where(F.col("_kind").isNull() & F.col("reason").isNull()).count()
    n_rej = ingest.cdr_rejects(lines).count()
    n_skip = parsed.where(F.col("_kind").isNotNull()).count()
    assert n_valid + n_rej + n_skip == lines.count()
    assert n_rej > 0


def test_upsert_rerun_adds_no_duplicates(spark, lines, scratch_dir):
    first = ingest.upsert_by_key(ingest.parse_cdr_lines(lines), f"{scratch_dir}/conn", ["conn_id"])
    second = ingest.upsert_by_key(ingest.parse_cdr_lines(lines), f"{scratch_dir}/conn", ["conn_id"])
    assert normalise(first.collect()) == normalise(second.collect())
    assert second.count() == 2


def test_connections_ingest_job(spark, scratch_dir):
    out = jobs.connections_ingest(spark, data_dir("sf0.01"), f"{scratch_dir}/conn")
    assert out.count() == out.select("conn_id").distinct().count() > 0
    assert out.where(~F.col("type").isin("GSM", "GPRS")).count() == 0


def test_csv_roundtrip(spark, scratch_dir):
    st = tables.read_table(spark, data_dir("odd"), "base_stations")
    back = files.csv_roundtrip(st, f"{scratch_dir}/csv")
    assert back.count() == st.count()
    assert all(t == "string" for _, t in back.dtypes)
    got = {r.id: r for r in back.collect()}
    for r in st.collect():
        g = got[str(r.id)]
        for field in ("lat", "lon"):
            text, value = g[field], r[field]
            assert (text is None) == (value is None)
            if value is not None:
                assert float(text) == value


def test_text_lines_head(spark, scratch_dir):
    out = jobs.text_lines_head(spark, data_dir("sf0.01"), 10, f"{scratch_dir}/txt")
    src = tables.read_table(spark, data_dir("sf0.01"), "cdr_lines")
    want = (src.where(F.col("line_no") <= 10)
            .select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line")))
    assert normalise(out.collect()) == normalise(want.collect())


def test_station_load_partition_rerun(spark, scratch_dir):
    table = f"{scratch_dir}/load"
    a = jobs.station_load_daily(spark, data_dir("sf0.01"), table_uri=table)
    first = normalise(a.collect())
    other = jobs.station_load_daily(spark, data_dir("sf0.01"), dt.date(2026, 12, 22), table_uri=table)
    again = jobs.station_load_daily(spark, data_dir("sf0.01"), table_uri=table)
    assert normalise(again.collect()) == first
    assert other.count() > 0
    days = {r.day for r in spark.read.parquet(table).select("day").distinct().collect()}
    assert days == {dt.date(2026, 12, 21), dt.date(2026, 12, 22)}


def test_gprs_ingest_by_day(spark, scratch_dir):
    g = tables.read_table(spark, data_dir("odd"), "gprs_data")
    store = f"{scratch_dir}/store"
    out = ingest.ingest_gprs_by_day(g, store, f"{scratch_dir}/quarantine")
    q = spark.read.parquet(f"{scratch_dir}/quarantine")
    first = normalise(out.collect())
    assert len(first) + q.count() == g.count()
    assert out.where(F.to_date("timestamp") != F.col("day")).count() == 0
    again = ingest.ingest_gprs_by_day(g, store, f"{scratch_dir}/quarantine")
    assert normalise(again.collect()) == first


def test_missing_column_fails_fast(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/base_stations.parquet")
    with pytest.raises(tables.MissingColumnsError):
        tables.read_table(spark, scratch_dir, "base_stations")
