"""Joins and components with a key that holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellscope.operators import graph, skew


def test_hot_keys_join_like_any_other(spark):
    left = spark.range(3000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 50).alias("k"), "id")
    left = left.unionByName(spark.createDataFrame([(None, -1)], "k long, id long"))
    right = left.groupBy("k").agg(F.max("id").alias("top"), F.count(F.lit(1)).alias("n_rows")).where("k != 7")
    for how in ("inner", "left"):
        plain = left.join(right.drop("n_rows"), "k", how)
        split = skew.join_hot(left, right, ["k"], 3001, how=how, small_rows=0)
        assert split.columns == plain.columns
        assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))


def test_hot_key_is_dealt_to_many_parts(spark):
    left = spark.range(20_000).select(F.lit(1).alias("k"), "id")
    right = left.groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = skew.join_hot(left, right, ["k"], 20_000, small_rows=0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(rows) == 20_000 and max(rows) < 6_000  # eight partitions; one would hold all without parts


def test_components_of_a_star_and_a_chain_with_split_keys(spark):
    star = spark.range(1, 3000).selectExpr("id AS src", "0L AS dst")
    chain = spark.range(5000, 5040).selectExpr("id AS src", "id + 1 AS dst")
    edges = star.unionByName(chain)
    ids = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    found = graph.connected_components(graph.Graph(ids, edges), small_rows=0)
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(0, 3000), (5000, 41)}
