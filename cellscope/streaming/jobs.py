"""Structured Streaming jobs: deduplicating position ingest, hourly cell load, live anomaly scores.

Each job reads a folder of Parquet files (or one file) as a stream with an explicit
schema and writes through ``foreachBatch`` into a table on shared storage.
Progress is checkpointed, and every batch write is idempotent (an
anti-join against the table, or an overwrite of the batch's own folder),
so a restart after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from cellscope import schemas
from cellscope.operators import anomaly
from cellscope.session import path_exists

DAY = StructField("day", DateType())


def _source(spark: SparkSession, schema, source_uri: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet stream over a folder, or over one file by a name filter on its folder.

    Without ``max_files_per_trigger`` all files that have arrived are one batch.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source_uri)


def _same_days(spark: SparkSession, table_uri: str, batch: DataFrame) -> DataFrame:
    """The table's rows of the few days that a batch holds; other day partitions are not read."""
    days = [r.day for r in batch.select("day").distinct().collect()]
    return spark.read.schema(batch.schema).parquet(table_uri).where(F.col("day").isin(days))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- positions ingest

def positions_dedup_batch(table_uri: str):
    """foreachBatch writer: keep each event_id once across batches, partitioned by day.

    Rows already in the table are removed by an anti-join restricted to the
    days present in the batch (partition pruning), so a replayed batch
    appends nothing twice; lateness never drops a row.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.dropDuplicates(["event_id"]).withColumn("day", F.to_date("ts"))
        if path_exists(spark, table_uri):
            seen = _same_days(spark, table_uri, b).select("day", "event_id")
            b = b.join(seen, ["day", "event_id"], "left_anti")
        # Rows of a day lie together, so a batch adds few files to each day, however many tasks it has.
        b.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table_uri)

    return write


def positions_stream_dedup(spark: SparkSession, source_uri: str, table_uri: str, checkpoint_uri: str,
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Ingest positions as a stream into a day-partitioned table, each event once."""
    stream = _source(spark, schemas.POSITIONS, source_uri, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(positions_dedup_batch(table_uri))
         .option("checkpointLocation", checkpoint_uri).trigger(availableNow=True).start())
    _run(q)
    table = StructType([*schemas.POSITIONS.fields, DAY])  # a table without rows has no schema of its own
    return spark.read.schema(table).parquet(table_uri)


# ---------------------------------------------------------------- hourly cell load

def gprs_hourly_load_stream(spark: SparkSession, source_uri: str, table_uri: str, checkpoint_uri: str,
                            late_limit: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Hourly hits and exact distinct owners per cell key, late hits updating their hour.

    A stateful streaming aggregation keeps, per (cell key, hour), the row
    count and the set of owners; each batch emits the updated windows,
    written as that batch's change folder (overwritten on replay).  The
    table is the newest change of every window.  Without ``late_limit`` no
    hit is ever too late; with it, a watermark bounds the state.
    """
    stream = _source(spark, schemas.GPRS_DATA, source_uri, max_files_per_trigger)
    if late_limit:
        stream = stream.withWatermark("timestamp", late_limit)
    agg = (stream.groupBy("code", "lac", "cellid", F.window("timestamp", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_gprs"), F.collect_set("identificator").alias("owners")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("code", "lac", "cellid", F.col("w.start").alias("window_start"), "n_gprs",
                      F.size("owners").cast("long").alias("uniq_ident"))
         .write.mode("overwrite").parquet(f"{table_uri}/changes/batch_id={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint_uri).trigger(availableNow=True).start())
    _run(q)
    return latest_windows(spark, table_uri)


def latest_windows(spark: SparkSession, table_uri: str) -> DataFrame:
    """Current state of the hourly load table: the newest change per window."""
    ch = spark.read.parquet(f"{table_uri}/changes")
    key = ["code", "lac", "cellid", "window_start"]
    return (ch.groupBy(*key)
            .agg(F.max_by(F.struct("n_gprs", "uniq_ident"), "batch_id").alias("r"))
            .select(*key, F.col("r.n_gprs").alias("n_gprs"), F.col("r.uniq_ident").alias("uniq_ident")))


# ---------------------------------------------------------------- anomaly scores

def anomaly_score_stream(spark: SparkSession, source_uri: str, baseline: DataFrame, as_of: dt.datetime,
                         table_uri: str, checkpoint_uri: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Score arriving hourly counters against a fixed seasonal baseline.

    ``baseline`` is read once and held fixed (materialised by the caller);
    the stream-static join needs no state.  A station-hour already in the
    result table is never scored again, also across batches and restarts.
    """
    ok = baseline.where(F.col("status") == "ok").select(*anomaly.KEY, "m", "s")
    stream = _source(spark, schemas.STATION_HOURLY, source_uri, max_files_per_trigger)
    scored = anomaly.mad_score(stream.where(F.col("hour_ts") >= F.lit(as_of)), ok.withColumn("status", F.lit("ok")))
    cols = ["station_id", "hour_ts", "x_new", "x_base", "delta", "ratio", "z_mad"]

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*cols, F.to_date("hour_ts").alias("day")).dropDuplicates(["station_id", "hour_ts"])
        if path_exists(spark, table_uri):
            scored_before = _same_days(spark, table_uri, b).select("station_id", "hour_ts")
            b = b.join(scored_before, ["station_id", "hour_ts"], "left_anti")
        b.write.mode("append").partitionBy("day").parquet(table_uri)

    q = (scored.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint_uri).trigger(availableNow=True).start())
    _run(q)
    table = StructType([*[scored.schema[c] for c in cols], DAY])
    return spark.read.schema(table).parquet(table_uri).select(*cols)
