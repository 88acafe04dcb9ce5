"""Reading the input tables with explicit schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a
folder of files).  The reader checks the file schema against the expected
one first, so a missing column fails fast instead of coming back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellscope import schemas


class MissingColumnsError(ValueError):
    """The stored table lacks columns the job needs."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the columns exist.

    The check reads only the file footers; the data scan then uses the
    explicit schema, so filters and column pruning still reach the files.
    """
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables (see :mod:`cellscope.schemas`) under ``root``."""
    return read_parquet_checked(spark, table_path(root, name), schemas.TABLES[name])


def _once(rows: DataFrame, id_col: str, filtered_later: list[str], where: Column | str | None) -> DataFrame:
    # Copies are identical, so a filter may come before or after they are removed.  Columns of
    # the key let later filters pass to the scan, at the price of reading those columns.
    if where is None:
        return rows.dropDuplicates([id_col, *filtered_later])
    return rows.where(where).dropDuplicates([id_col])


def connections(spark: SparkSession, root: str, where: Column | str | None = None) -> DataFrame:
    """Connections with each delivered-twice ``conn_id`` kept once.

    Give a filter known beforehand as ``where`` (``"TRUE"`` for all rows):
    then nothing beside the columns in use is read.
    """
    return _once(read_table(spark, root, "connections"), "conn_id", ["imsi", "ts", "type"], where)


def positions(spark: SparkSession, root: str, where: Column | str | None = None) -> DataFrame:
    """Positions with each delivered-twice ``event_id`` kept once; ``where`` as in :func:`connections`."""
    return _once(read_table(spark, root, "positions"), "event_id", ["imsi", "ts", "cgi"], where)


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly station counters with repeated deliveries kept once."""
    return read_table(spark, root, "station_hourly").dropDuplicates(["station_id", "hour_ts"])
