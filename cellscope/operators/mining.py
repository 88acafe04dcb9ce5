"""Frequent cell sets and routes with Spark's distributed FP-Growth and PrefixSpan."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cell_baskets(pos: DataFrame) -> DataFrame:
    """One basket per (imsi, UTC day): its distinct cells."""
    return pos.groupBy("imsi", F.to_date("ts").alias("day")).agg(F.collect_set("cgi").alias("items"))


def frequent_cell_sets(pos: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every cell set contained in at least ``min_support`` of the baskets (FP-Growth, Han et al. 2000)."""
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(cell_baskets(pos))
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def daily_routes(pos: DataFrame) -> DataFrame:
    """One route per (imsi, UTC day): cells in time order with consecutive repeats merged."""
    w = Window.partitionBy("imsi", "day").orderBy("ts", "event_id")
    p = pos.select("imsi", F.to_date("ts").alias("day"), "ts", "event_id", "cgi")
    steps = p.select("imsi", "day", "ts", "event_id", "cgi", F.lag("cgi").over(w).alias("_prev")).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("cgi")))
    return (steps.groupBy("imsi", "day")
            .agg(F.sort_array(F.collect_list(F.struct("ts", "event_id", "cgi"))).alias("_s"))
            .select("imsi", "day", F.transform("_s", lambda x: F.array(x["cgi"])).alias("sequence")))


def frequent_routes(pos: DataFrame, min_support: float = 0.01, max_len: int = 5) -> DataFrame:
    """Ordered cell chains (gaps allowed) in at least ``min_support`` of the daily routes (PrefixSpan, Pei et al. 2001)."""
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_len, sequenceCol="sequence")
    pat = ps.findFrequentSequentialPatterns(daily_routes(pos))
    return pat.select(F.flatten("sequence").alias("sequence"), F.col("freq").cast("long").alias("freq"))
