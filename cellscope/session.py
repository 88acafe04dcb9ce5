"""Session-level helpers shared by the operators and jobs.

Operators never create a session; these helpers only read settings of the
session they are given, and set UTC or a checkpoint folder where the
caller left them unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast; above it the plan
# falls back to a shuffle join chosen by Catalyst and AQE.
DEFAULT_BROADCAST_ROWS = 200_000


def ensure_utc(spark: SparkSession) -> None:
    """All calendar logic of the library is in UTC (hours, days, bins)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder under the SQL warehouse.  A cluster whose warehouse is a local
    folder has no shared storage to fall back to, which is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        base = configured.rstrip("/")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        base = warehouse.rstrip("/") + "/_cellscope"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base + "/rdd")
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, uri: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def remove_dir(spark: SparkSession, uri: str) -> None:
    """Delete a folder; only for folders that the caller made itself with :func:`fresh_dir` in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage.

    Iterative algorithms call this every round so plans stay small and a
    lost executor recomputes from the checkpoint, not from the first round.
    The rows are cached while the checkpoint is written, so the round is
    computed once rather than once for the count and again for the write.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    Counting a dimension is one cheap job; above ``max_rows`` the DataFrame
    is returned unchanged and the join shuffles instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
