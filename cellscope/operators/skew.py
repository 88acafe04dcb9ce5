"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000           # a key is hot when it holds more than this fraction of all rows
SMALL_ROWS = 500_000   # rows that one task joins without trouble, whatever their keys


def join_hot(left: DataFrame, right: DataFrame, keys: list[str], n_rows: int, rows_col: str = "n_rows",
             how: str = "inner", small_rows: int = SMALL_ROWS) -> DataFrame:
    """Join ``left`` to ``right``, which has one row per key and in ``rows_col`` how many left rows hold it.

    ``n_rows`` is the number of left rows, or an upper bound.  Rows of a hot
    key are dealt to more parts the more rows it has, and its one row on the
    right is copied to each part.  Fewer than ``PARTS`` keys can be hot, so
    their list is small enough to broadcast at any size.  Null keys match
    nothing.  ``rows_col`` is not part of the result.
    """
    part = max(n_rows // PARTS, 1)
    if n_rows <= small_rows:
        return left.join(right.drop(rows_col), keys, how)
    n_parts = F.ceil(F.col(rows_col) / part).cast("int")
    hot = right.where(F.col(rows_col) > part).select(*keys, n_parts.alias("_parts"))
    dealt = (left.join(F.broadcast(hot), keys, "left")
             .withColumn("_part", F.pmod(F.xxhash64(*left.columns), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts"))
    copied = right.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(n_parts, F.lit(1)) - 1))).drop(rows_col)
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")
