"""Tables that a job of several steps writes on shared storage between them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellscope.session import fresh_dir, remove_dir

BATCH_BYTES = 4 << 20  # handed to a Python worker at once, unless one row is larger
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of the queries that run meanwhile; the session gets its own setting back.

    Rows that hold many texts' word runs are large.  By default a batch of
    them takes up to 64 MB, and several times that outside the heap while it is built and sent.
    """
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


class Steps:
    """Results of steps as Parquet, so that a lost executor repeats one step and plans stay short.

    ``drop`` removes a step's table once no later step reads it;
    ``result`` writes the last table and removes all others.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, fresh_dir(spark, name)
        self.tables: list[tuple[DataFrame, str]] = []
        self.written = 0

    def _write(self, df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
        writer = df.write.partitionBy(split_by) if split_by else df.write
        with small_batches(self.spark):
            writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write a step; rows with equal ``split_by`` lie in files of their own."""
        self.written += 1
        path = f"{self.folder}/steps/{self.written}"
        out = self._write(df, path, split_by)
        self.tables.append((out, path))
        return out

    def drop(self, *tables: DataFrame) -> None:
        for df, path in [t for t in self.tables if any(t[0] is x for x in tables)]:
            remove_dir(self.spark, path)
        self.tables = [t for t in self.tables if not any(t[0] is x for x in tables)]

    def result(self, df: DataFrame) -> DataFrame:
        out = self._write(df, f"{self.folder}/result")
        remove_dir(self.spark, f"{self.folder}/steps")
        self.tables = []
        return out
