"""File sinks and round trips: Parquet, CSV with a header, gzip text, day partitions.

Every function takes a Hadoop URI (local path, ``s3a://``, ``abfs://``,
``gs://``); object-store credentials and committers are session settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def parquet_roundtrip(df: DataFrame, uri: str) -> DataFrame:
    """Overwrite a Parquet folder with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def csv_roundtrip(df: DataFrame, uri: str) -> DataFrame:
    """Overwrite a CSV folder (with a header line) and read it back by header, every column as text.

    A null is written as an empty field and read back as null.
    """
    df.write.mode("overwrite").option("header", True).csv(uri)
    text_schema = StructType([StructField(f.name, StringType(), True) for f in df.schema.fields])
    return (df.sparkSession.read.option("header", True).option("enforceSchema", False)
            .schema(text_schema).csv(uri))


def write_day_partition(df: DataFrame, table_uri: str, day: str, column: str = "day") -> str:
    """Replace only partition ``column=day`` of a partitioned table with ``df``.

    Writing straight into the partition folder is a static overwrite: other
    days are untouched and a rerun for the same day leaves the same data.
    """
    path = f"{table_uri.rstrip('/')}/{column}={day}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_text_files(lines: DataFrame, uri: str, key: str = "file_name", order: str = "line_no",
                     text: str = "line", compression: str = "gzip") -> None:
    """Write one compressed text file per value of ``key``, its lines in ``order``.

    Each source file goes to one task (a file is written by one writer in
    any case); lines are sorted within it.
    """
    (lines.select(key, order, text)
     .repartition(key)
     .sortWithinPartitions(key, order)
     .select(key, text)
     .write.mode("overwrite").partitionBy(key).option("compression", compression).text(uri))


def read_text_lines(spark: SparkSession, uri: str, key: str = "file_name") -> DataFrame:
    """Lines of text files under ``uri`` with their 1-based position in their file.

    Compressed files are read whole by one task, in order, so the row
    position within a file is its line number.  A trailing carriage return
    is removed.
    """
    raw = spark.read.schema(f"value string, {key} string").text(uri).select(
        key,
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        F.regexp_replace("value", "\r$", "").alias("line"))
    w = Window.partitionBy("_file").orderBy("_pos")
    return raw.select(key, "_file", F.row_number().over(w).cast("long").alias("line_no"), "line")


def head_lines(lines: DataFrame, n: int = 10, key: str = "file_name") -> DataFrame:
    """The first ``n`` lines of each file."""
    return lines.where(F.col("line_no") <= n).select(key, "line_no", "line")
