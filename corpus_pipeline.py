"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``, so a
lost executor repeats at most one stage.  All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontaminate, neardup, packing, secrets, toxicity
from cellscope.llm.queries import table, vocabulary_path
from cellscope.operators.sieve import leave_out
from cellscope.session import fresh_dir, remove_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on all labels, does not reject."""
    model = toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of every near-duplicate class."""
    classes = neardup.near_duplicates(docs)
    return leave_out(docs, classes.where("doc_id != class_id").select("doc_id"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no considerable share of benchmark passages."""
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    return leave_out(docs, found.where("contaminated").select("doc_id"), "doc_id")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents in sequences of 1024."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``.

    Each stage's result goes to a new folder on shared storage, which is
    removed once the next stage is done; the last one stays.
    """
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_dir(spark, before)
        before = path
    return docs
