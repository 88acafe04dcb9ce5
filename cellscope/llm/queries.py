"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document, page or piece.

The folder holds ``documents`` (doc_id, text, ...), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (bit_planes, decontaminate, html_text, licenses, neardup, packing, quality, secrets, simhash,
                           toxicity, vector_codes)
from cellscope.operators.skew import join_hot


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(parts: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to one of ``parts`` folds, dealt by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == fold


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, each with a checksum of its token ids."""
    return packing.pack(table(spark, folder, "documents"), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    known = ("assign", "access", "hex")
    found = secrets.scan(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in known],
        F.sha2(secrets.span_list(F.col("spans"), known).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans"), secrets.KINDS).alias("spans"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).select("page_id", "url", "text", "n_chars")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of one fold in three are held out from training."""
    docs, held_out = table(spark, folder, "documents"), in_fold(3, 1)
    model = quality.train(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of one fold in five are held out from training."""
    docs, held_out = table(spark, folder, "documents"), in_fold(5, 0)
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_offending")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    found = licenses.detect(table(spark, folder, "documents"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), "score")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether it is contaminated."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the class of documents linked by similar ones."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with the same label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    found = vector_codes.encode(vectors)
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.hex(entry), 2, "0")), "")
    rows = found.rows.join(vectors.select("vec_id", "label"), "vec_id").select(
        "vec_id", F.lower(code).alias("code"), "error", F.coalesce("label", F.lit(0)).alias("group"), F.isnull("label").alias("no_label"))
    by_label = rows.groupBy("group", "no_label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n_rows"))
    return join_hot(rows, by_label, ["group", "no_label"], found.rows.count()).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(found.codebooks.ravel().tolist())).alias("codebooks_sha256"))


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, sums of distances, and a digest of its centroid."""
    found = bit_planes.cluster(table(spark, folder, "embeddings"))
    sums = {r["cluster"]: r["s"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    n = max(len(found.centroids), 1)
    inertia = F.array(*[F.lit(sums.get(i, 0)).cast("long") for i in range(n)])
    digests = F.array(*[F.lit(_digest(c.tolist())) for c in found.centroids] or [F.lit("")])
    return found.rows.select(
        "vec_id", "cluster", "distance", inertia[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), digests[F.col("cluster")].alias("centroid_sha256"))
