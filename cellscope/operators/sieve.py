"""Keep large rows, such as texts, out of shuffles when a short list of keys picks or drops some of them.

A bitmap of hashed keys takes four bytes a key, so it can be sent to every
task where the list itself or the rows are too large to move.  It may let a
few other keys pass, and never misses one of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.session import cut_lineage

BITS = 32              # of the bitmap for each key; one in so many other keys passes
BUCKET_BITS = 32_768   # in one row of the bitmap, as Spark's bitmap functions have it
MOST_BUCKETS = 32_768  # 128 MB; for more than 33 million keys, more other keys pass


def _with_likely(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` and ``_likely``, which is false only where ``column`` is surely not in the one column of ``keys``."""
    n_bits = min(keys.count() * BITS // BUCKET_BITS + 1, MOST_BUCKETS) * BUCKET_BITS

    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_bits))

    bitmap = (keys.select(place(F.col(keys.columns[0])).alias("place"))
              .select(F.bitmap_bucket_number("place").alias("_bucket"), F.bitmap_bit_position("place").alias("bit"))
              .repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("bit").alias("_bits")))
    bit = F.bitmap_bit_position(place(F.col(column))).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("_bucket", F.bitmap_bucket_number(place(F.col(column)))).join(F.broadcast(bitmap), "_bucket", "left")
            .withColumn("_likely", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("_bucket", "_bits"))


def likely_among(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` is in the one column of ``keys``, and a few others, without a shuffle of ``df``."""
    return _with_likely(df, keys, column).where("_likely").select(df.columns)


def leave_out(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not in the one column of ``keys``; of ``df``, only rows that may be are shuffled.

    ``df`` is read twice, so it should be a stored table.
    """
    keys = cut_lineage(keys.toDF(column))
    marked = _with_likely(df, keys, column)
    unsure = marked.where("_likely").join(keys, column, "left_anti")
    return marked.where("NOT _likely").select(df.columns).unionByName(unsure.select(df.columns))
