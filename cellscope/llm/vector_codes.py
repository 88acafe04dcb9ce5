"""Compression of vectors to one short code per part, by codebooks that are learnt where the parts lie.

Vectors are cut into equal parts, and each part position has a codebook of
entries.  The parts that belong to an entry lie together, at the entry's
owner: they are partitioned by position, entry and a salt that splits
entries with many members.  In each round the owners sum up their resident
parts, the entries become the means, and every part looks for its nearest
entry.  Parts that keep their entry stay in the files where they lie; only
those that change it are shuffled, to their new owner.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.steps import Steps
from cellscope.llm.text import record_batch, type_of
from cellscope.llm.vectors import group_sums, lists, matrix, whole_vectors

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
OWNER_ROWS = 1_000_000     # parts that one owner should hold at most
_EXACT = 1 << 22           # products of smaller components add up exactly as doubles
_CELLS = 1 << 20           # distances held at once


@dataclass(frozen=True)
class Codes:
    rows: DataFrame        # id, codes (an entry per part), error (squared distance)
    codebooks: np.ndarray  # part position x entry x component


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the first, and its squared distance."""
    entry, distance = np.zeros(len(parts), dtype=np.int32), np.zeros(len(parts), dtype=np.int64)
    exact = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0)) < _EXACT
    rows = max(1, _CELLS // (len(book) * (1 if exact else book.shape[1])))
    for at in range(0, len(parts), rows):
        x = parts[at:at + rows]
        if exact:
            a, b = x.astype(np.float64), book.astype(np.float64)
            d = ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
        else:
            d = ((x[:, None, :] - book) ** 2).sum(axis=2)
        entry[at:at + rows] = d.argmin(axis=1)
        distance[at:at + rows] = d.min(axis=1)
    return entry, distance


def _first_parts(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """A row per part of each vector, with its nearest entry."""
    n_parts, _, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column(2)).reshape(len(batch), n_parts, width) if len(batch) else np.zeros((0, n_parts, width), np.int64)
            for position in range(n_parts):
                entry, distance = nearest(whole[:, position], books[position])
                yield record_batch({
                    "id": batch.column(0), "row": batch.column(1), "position": np.full(len(batch), position, np.int32),
                    "entry": entry, "distance": distance, "part": lists(whole[:, position].astype(np.int32)),
                    "moved": np.ones(len(batch), dtype=bool)})

    return vectors.select("id", F.xxhash64("vector").alias("row"), "vector").mapInArrow(
        run, f"id {type_of(vectors, 'id')}, row bigint, position int, entry int, distance bigint, part array<int>, moved boolean")


def _at_owners(parts: DataFrame, n_salts: int) -> DataFrame:
    """Parts that kept their entry as they lie, and the others at the owner of their new entry."""
    salt = F.pmod(F.xxhash64("id", "row"), F.lit(n_salts))
    return parts.where("NOT moved").unionByName(parts.where("moved").repartition("position", "entry", salt))


def _means(residents: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the mean of its parts, rounded down."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(n_parts * n_entries, np.int64), np.zeros((n_parts * n_entries, width), np.int64)
        for batch in batches:
            if len(batch):
                owner = batch.column(0).to_numpy().astype(np.int64) * n_entries + batch.column(1).to_numpy()
                more = group_sums(owner, matrix(batch.column(2)).astype(np.int64), len(n))
                n, total = n + more[0], total + more[1]
        used = np.flatnonzero(n)
        yield record_batch({"owner": used, "n": n[used], "total": lists(total[used])})

    sums = (residents.select("position", "entry", "part").mapInArrow(run, "owner bigint, n bigint, total array<bigint>")
            .groupBy("owner").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect())
    out = books.reshape(-1, width).copy()
    for owner, n, *total in sums:
        out[owner] = np.array(total, dtype=np.int64) // n
    return out.reshape(books.shape)


def _reassigned(residents: DataFrame, books: np.ndarray) -> DataFrame:
    """The same parts with their entry in new codebooks, marked if it is another one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, before = (batch.column(c).to_numpy() for c in ("position", "entry"))
            entry, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            parts = matrix(batch.column("part")).astype(np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], distance[at] = nearest(parts[at], books[p])
            yield record_batch({c: batch.column(c) for c in ("id", "row", "position")} | {
                "entry": entry, "distance": distance, "part": batch.column("part"), "moved": entry != before})

    return residents.mapInArrow(run, residents.schema)


def encode(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
           rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """A code of ``parts`` entry numbers and the squared error of each vector, and the codebooks.

    Components count as floor(``scale`` * x).  A codebook starts as the
    parts of the ``entries`` vectors of smallest id and takes ``rounds``
    rounds.  Left out are null vectors, those with null, NaN or infinite
    components, and those of another length than the first one, or of a
    length that is no multiple of ``parts``.  Ties go to the lower entry.
    Repeated rows get a result each.  Without vectors there are no rows and
    no entries.
    """
    spark, vectors = df.sparkSession, whole_vectors(df, id_col, vector_col, scale)
    first = vectors.orderBy("id", "vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else 0
    if length == 0 or length % parts:
        empty = spark.createDataFrame([], f"id {type_of(vectors, 'id')}, codes array<int>, error bigint")
        return Codes(empty.withColumnRenamed("id", id_col), np.zeros((parts, 0, 0), dtype=np.int64))
    vectors = vectors.where(F.size("vector") == length)
    start = np.array([r["vector"] for r in vectors.orderBy("id", "vector").limit(entries).collect()], dtype=np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)

    steps = Steps(spark, "vector_codes")
    table = steps.save(_first_parts(vectors, books), split_by="moved")
    n_salts = -(-table.count() // OWNER_ROWS)
    for _ in range(rounds):
        residents = _at_owners(table, n_salts).persist(StorageLevel.MEMORY_AND_DISK)
        books = _means(residents, books)
        after = steps.save(_reassigned(residents, books), split_by="moved")
        residents.unpersist()
        steps.drop(table)
        table = after
    per_part = [F.max(F.when(F.col("position") == p, F.struct("entry", "distance"))) for p in range(parts)]
    whole = table.groupBy("id", "row").agg(F.array(*per_part).alias("found"), (F.count(F.lit(1)) / parts).cast("int").alias("copies"))
    error = F.aggregate("found.distance", F.lit(0).cast("long"), lambda total, d: total + d)
    rows = whole.select("id", F.col("found.entry").alias("codes"), error.alias("error"), F.explode(F.sequence(F.lit(1), "copies")))
    return Codes(steps.result(rows.select(F.col("id").alias(id_col), "codes", "error")), books)
