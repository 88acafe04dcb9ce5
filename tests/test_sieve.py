"""Picking and dropping large rows by a list of keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellscope.operators import sieve


def test_keys_pick_and_drop_rows_like_joins(spark, monkeypatch):
    rows = spark.range(20_000).unionByName(spark.range(50)).select(F.when(F.col("id") != 9, F.col("id")).alias("k"), F.hash("id").alias("x"))
    for most in (sieve.MOST_BUCKETS, 1):  # the second bitmap is too small for the keys
        monkeypatch.setattr(sieve, "MOST_BUCKETS", most)
        for kind in ("bigint", "string"):
            df = rows.withColumn("k", F.col("k").cast(kind))
            keys = df.where("k % 3 = 0 OR k IS NULL").select(F.col("k").alias("key"))
            for listed in (keys, keys.where("false")):
                kept = df.join(listed, df.k == listed.key, "left_anti")
                assert sorted(map(str, sieve.leave_out(df, listed, "k").collect())) == sorted(map(str, kept.collect()))
                likely = sieve.likely_among(df, listed, "k")
                assert df.where("k IS NOT NULL").exceptAll(kept).exceptAll(likely).isEmpty()
                if most > 1:
                    assert likely.count() <= df.count() - kept.count() + df.count() / 20
