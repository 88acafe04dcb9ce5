"""Daily station loads, saved as one partition a day and kept up to date day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.traffic import CELL_KEY, cell_load, time_slice
from cellscope.session import path_exists

SAVED = "id int, lat double, lon double, n_gprs bigint, uniq_ident bigint, source bigint, day date"


def refresh_daily_loads(stations: DataFrame, events: DataFrame, table_uri: str) -> DataFrame:
    """Save the load of every station and UTC day of ``events``, and return the saved table.

    Each partition remembers, as ``source``, how many hits its day had and
    which stations there were.  Only days for which this changed are
    computed again, so late hits replace one partition and a rerun none.
    Days without a hit on a known cell have no partition.
    """
    spark = events.sparkSession
    known = stations.agg(F.coalesce(F.sum(F.xxhash64("id", "lat", "lon", *CELL_KEY) % 1_000_003), F.lit(0))).first()[0]
    source = F.xxhash64(F.count(F.lit(1)), F.lit(known)).alias("source")
    days = events.groupBy(F.to_date("timestamp").alias("day")).agg(source)
    if path_exists(spark, table_uri):
        saved = spark.read.schema(SAVED).parquet(table_uri).select("day", "source").distinct()
        days = days.join(saved, ["day", "source"], "left_anti")
    changed = sorted((r["day"], r["source"]) for r in days.collect())  # a few numbers a day
    if changed or not path_exists(spark, table_uri):
        sources = spark.createDataFrame(changed, "day date, source bigint")
        hits = events.withColumn("day", F.to_date("timestamp")).join(F.broadcast(sources), "day")
        if changed:
            midnight = [dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (changed[0][0], changed[-1][0] + dt.timedelta(1))]
            hits = time_slice(hits, *midnight, "timestamp")
        load = cell_load(hits, ["day", "source"])
        (stations.select("id", "lat", "lon", *CELL_KEY).join(load, CELL_KEY)
         .select("id", "lat", "lon", "n_gprs", "uniq_ident", "source", "day")
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_uri))
    return spark.read.schema(SAVED).parquet(table_uri).drop("source")
