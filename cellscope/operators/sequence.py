"""Ordered per-key scans that never put one key's whole history in one task.

A window partitioned by subscriber alone would sort a hot subscriber's
entire history in a single task.  Here rows are cut into time buckets and
each (key, bucket) is scanned on its own; a tiny per-bucket summary table
(one row per key and bucket) is then scanned per key to carry the state
across bucket boundaries: the previous row for ``lag``, and the running
count for run numbering.  Both levels are bounded: a bucket holds a short
span of one key, and the summary holds one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def _bucketed(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(1_000_000 * bucket_seconds)).cast("long"))


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add struct ``prev`` holding ``carry`` of the previous row of the same key.

    Rows are ordered by ``order`` (first column a timestamp); ``prev`` is
    null for a key's first row.  Equivalent to ``lag(struct(carry))`` over
    ``partitionBy(key).orderBy(order)``.
    """
    ts = order[0]
    b = _bucketed(df, ts, bucket_seconds)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    local = b.select("*", F.lag(F.struct(*carry)).over(w).alias("_lp"))
    last = (b.groupBy(key, "_b")
            .agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(key).orderBy("_b")
    carried = last.select(key, "_b", F.lag("_last").over(wb).alias("_cp"))
    return (local.join(carried, [key, "_b"], "left")
            .select(*df.columns, F.coalesce("_lp", "_cp").alias("prev")))


def run_numbers(df: DataFrame, key: str, order: list[str], value: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``seq``: 1, 2, ... numbering maximal runs of equal ``value`` per key in ``order``."""
    ts = order[0]
    p = with_previous(df, key, order, [value], bucket_seconds)
    flagged = _bucketed(p.withColumn("_new", F.when(F.col("prev").isNull() | (F.col("prev")[value] != F.col(value)), 1)
                                     .otherwise(0)), ts, bucket_seconds)
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.select("*", F.sum("_new").over(w).alias("_local"))
    per_bucket = flagged.groupBy(key, "_b").agg(F.sum("_new").alias("_runs"))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_b", F.coalesce(F.sum("_runs").over(wb), F.lit(0)).alias("_off"))
    return (local.join(offsets, [key, "_b"], "left")
            .select(*df.columns, (F.col("_off") + F.col("_local")).cast("long").alias("seq")))
