"""Bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows_per_class`` labelled documents of either class.

    Rows are taken in the order of a hash of their id, so the same tables
    give the same sample.  Ids are chosen first; only chosen texts are read.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("y"))
    chosen = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64(id_col), id_col).limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), id_col).select(id_col, "text", "y").collect())
    rows.sort(key=lambda r: (r[0], r["y"], r["text"]))
    return [r["text"] for r in rows], [r["y"] for r in rows]
