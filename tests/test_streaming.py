"""Streaming jobs equal their batch counterparts, across batches and after a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.operators import anomaly
from cellscope.plans import jobs
from cellscope.sources import tables
from cellscope.streaming import jobs as streams
from tests.conftest import data_dir
from tests.helpers import normalise


def split_into_files(spark, df, folder, n=3):
    """Write ``df`` as ``n`` files in arrival order, repeating a slice of rows in a later file."""
    rows = df.collect()
    step = max(1, len(rows) // n)
    for i in range(n):
        chunk = rows[i * step:(i + 1) * step] if i < n - 1 else rows[i * step:]
        if i > 0:
            chunk = chunk + rows[:5]  # copies delivered again in a later batch
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(n)]


def flatten_source(spark, folders, target):
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(folders):
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(target, f"{i:03d}-{name}"))


def test_positions_stream_keeps_each_event_once(spark, scratch_dir):
    pos = tables.read_table(spark, data_dir("odd"), "positions")
    src = f"{scratch_dir}/src"
    flatten_source(spark, split_into_files(spark, pos, f"{scratch_dir}/parts"), src)
    out = streams.positions_stream_dedup(spark, src, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    want = pos.distinct().withColumn("day", F.to_date("ts"))
    assert normalise(out.collect()) == normalise(want.select(*out.columns).collect())
    # A restart on the same checkpoint adds nothing.
    again = streams.positions_stream_dedup(spark, src, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    assert again.count() == want.count()


def test_gprs_hourly_stream_equals_batch(spark, scratch_dir):
    g = tables.read_table(spark, data_dir("odd"), "gprs_data")
    src = f"{scratch_dir}/src"
    flatten_source(spark, split_into_files(spark, g, f"{scratch_dir}/parts"), src)
    out = streams.gprs_hourly_load_stream(spark, src, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    every = spark.read.schema(schemas.GPRS_DATA).parquet(src)
    want = (every.groupBy("code", "lac", "cellid", F.date_trunc("hour", "timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_gprs"), F.count_distinct("identificator").alias("uniq_ident")))
    assert normalise(out.collect()) == normalise(want.select(*out.columns).collect())


def test_anomaly_stream_equals_batch_score(spark):
    out = jobs.anomaly_score_stream(spark, data_dir("sf0.01"))
    want = jobs.mad_score(spark, data_dir("sf0.01"))
    assert normalise(out.collect()) == normalise(want.select(*out.columns).collect())


def test_mad_score_stated_example(spark):
    # m = 6.9088, s = 0.08, x_new = 1300 give x_base 1000.045, delta 299.955, ratio 1.29964, z 3.2761.
    cur = spark.createDataFrame([(17, dt.datetime(2026, 12, 28, 18), 1, 18, 1300)],
                                "station_id int, hour_ts timestamp, dow int, hour int, x long")
    base = spark.createDataFrame([(17, 1, 18, 6.9088, 0.08, "ok")],
                                 "station_id int, dow int, hour int, m double, s double, status string")
    r = anomaly.mad_score(cur, base).first()
    assert round(r.x_base, 3) == 1000.045
    assert round(r.delta, 3) == 299.955
    assert round(r.ratio, 5) == 1.29964
    assert round(r.z_mad, 4) == 3.2761
    rec = anomaly.recover_counts(anomaly.mad_score(cur, base)).first()
    assert round(rec.x_recovered, 6) == 1300.0


def test_anomaly_stream_goes_on_after_a_file_without_scored_hours(spark, scratch_dir):
    hours = [dt.datetime(2026, 12, d, 5, tzinfo=dt.timezone.utc) for d in (14, 28)]
    for i, hour in enumerate(hours):
        rows = spark.createDataFrame([(1, hour, 1, 5, 0.0, 0.0, 10)], "station_id int, hour_ts timestamp, dow int, hour int, lat double, lon double, x long")
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.STATION_HOURLY.fields]).coalesce(1).write.parquet(f"{scratch_dir}/parts/{i}")
    flatten_source(spark, [f"{scratch_dir}/parts/{i}" for i in range(2)], f"{scratch_dir}/src")
    base = spark.createDataFrame([(1, 1, 5, 1.0, 0.5, "ok")], "station_id int, dow int, hour int, m double, s double, status string")
    out = streams.anomaly_score_stream(spark, f"{scratch_dir}/src", base, jobs.AS_OF, f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    assert [r.x_new for r in out.collect()] == [10]


def arrived_files(spark, rows, schema, folder):
    """One Parquet file a row, as a backlog of small deliveries."""
    spark.createDataFrame(rows, schema).repartition(len(rows)).write.option("maxRecordsPerFile", 1).parquet(folder)


def batches_done(out):
    return [name for name in os.listdir(f"{out}/checkpoint/commits") if name.isdigit()]


def test_backlog_of_positions_is_looked_up_once(spark, scratch_dir):
    at = dt.datetime(2026, 12, 21, 5, tzinfo=dt.timezone.utc)
    rows = [(event, 7, at + event * dt.timedelta(days=1), 1, 1, 1, 1, 55.0, None) for event in (1, 2, 2, 3)]
    arrived_files(spark, rows, schemas.POSITIONS, f"{scratch_dir}/positions.parquet")
    out = jobs.positions_stream_dedup(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(r.event_id for r in out.collect()) == [1, 2, 3]
    assert len(batches_done(f"{scratch_dir}/out")) == 1


def test_backlog_of_hits_updates_its_windows_once(spark, scratch_dir):
    at = dt.datetime(2026, 12, 21, 5, tzinfo=dt.timezone.utc)
    rows = [(at, owner, 1, 1, 1) for owner in ("ID1", "ID1", "ID2", None)]  # made-up owners
    arrived_files(spark, rows, schemas.GPRS_DATA, f"{scratch_dir}/gprs_data.parquet")
    out = jobs.gprs_hourly_load_stream(spark, scratch_dir, f"{scratch_dir}/out")
    assert [(r.n_gprs, r.uniq_ident) for r in out.collect()] == [(4, 2)]
    assert len(batches_done(f"{scratch_dir}/out")) == 1
