"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in few of them.

A fingerprint takes each bit by majority over the hashes of all runs of
words.  Fingerprints are linked when they differ in at most ``radius``
bits, and every such pair is found:

1. equal fingerprints collapse to one with the smallest document id;
2. cut into ``radius + 2`` blocks of bits, two linked fingerprints are equal
   in at least two blocks, so only those that share two blocks meet;
3. they meet in tiles: each tile is compared with itself and with tiles of
   its group by exclusive-or and bit counts.  Tiles of large groups hold one
   population count each, and pairs of tiles whose population counts differ
   by more than ``radius`` are skipped, since they can hold no link.

Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.steps import Steps
from cellscope.llm.text import id_and_text, record_batch, type_of
from cellscope.operators.graph import Graph, connected_components
from cellscope.operators.skew import join_hot

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 4096                # fingerprints compared at once with as many others
WORDS_AT_ONCE = 1 << 18    # words of a long text held at once
_CELLS = 1 << 20           # comparisons held at once


# ---------------------------------------------------------------- fingerprints

def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words joined by spaces, in pieces of bounded size.

    Words are what white space separates, with A-Z lower-cased.  A text of
    fewer words is one run; a text without words has none.
    """
    rest, before, first = text.lower(), [], True
    while rest or first:
        found = rest.split(None, WORDS_AT_ONCE)
        rest = found.pop() if len(found) > WORDS_AT_ONCE else b""
        found = before + found
        if first and not rest and 0 < len(found) < words:
            yield np.array([xxhash.xxh64_intdigest(b" ".join(found), SEED)], dtype=np.uint64)
        elif len(found) >= words:
            joined = b" ".join(found)
            ends = np.cumsum([len(w) + 1 for w in found]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            spans = zip(starts[:len(found) - words + 1].tolist(), ends[words - 1:].tolist())
            yield np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
        before, first = found[max(0, len(found) - words + 1):], False


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's hashes; 0 without words."""
    ones, n = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, words):
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row, the 64 bits as a long; null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(1).cast(pa.binary())], dtype=np.uint64)
            yield record_batch({id_col: batch.column(0), "fingerprint": prints.view(np.int64)})

    return id_and_text(df, id_col, text_col).mapInArrow(run, f"`{id_col}` {type_of(df, id_col)}, fingerprint bigint")


# ---------------------------------------------------------------- links

def _masks(radius: int) -> np.ndarray:
    """The bits of every two of ``radius + 2`` blocks."""
    n = radius + 2
    blocks = [sum(1 << bit for bit in range(64 * i // n, 64 * (i + 1) // n)) for i in range(n)]
    return np.array([a | b for a, b in combinations(blocks, 2)], dtype=np.uint64)


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that differ in at most ``radius`` bits."""
    rows, found = max(1, _CELLS // max(1, len(b))), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count(a[at:at + rows, None] ^ b) <= radius)
        found.append((i + at, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def links(prints: DataFrame, n_prints: int, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``radius`` bits, each once.

    ``prints`` holds ``n_prints`` rows (id, fingerprint), no fingerprint twice.
    """
    masks = _masks(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(int(m))).alias("key"))
                     for i, m in enumerate(masks.view(np.int64))])
    placed = prints.select("id", "fingerprint", F.inline(keys))
    sizes = placed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").withColumn("n_rows", F.col("size"))
    met = join_hot(placed, sizes, ["part", "key"], n_prints * len(masks))
    members = F.collect_list(F.struct("id", "fingerprint"))
    small = met.where(F.col("size") <= tile).groupBy("part", "key").agg(members.alias("x")).select(
        "part", F.lit(True).alias("same"), "x", F.col("x").alias("y"))
    n_slices = F.ceil(F.col("size") / tile)
    tiles = (met.where(F.col("size") > tile)
             .withColumn("ones", F.bit_count("fingerprint"))
             .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), n_slices))
             .groupBy("part", "key", "ones", "slice").agg(members.alias("y"), F.first(n_slices).alias("n_slices")))
    left = tiles.select("part", "key", F.col("y").alias("x"), F.col("slice").alias("own"), "n_slices", F.col("ones").alias("own_ones"),
                        F.explode(F.sequence(F.col("ones"), F.col("ones") + radius)).alias("ones"))
    left = left.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)).alias("slice"))
    again = (F.col("ones") == F.col("own_ones")) & (F.col("slice") < F.col("own"))  # met from the other side
    large = left.where(~again).drop("n_slices").join(tiles.drop("n_slices"), ["part", "key", "ones", "slice"]).select(
        "part", ((F.col("ones") == F.col("own_ones")) & (F.col("slice") == F.col("own"))).alias("same"), "x", "y")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([], batch.schema.field("x").type.value_type.field("id").type)
            a_ids, b_ids = [ids], [ids]
            for part, same, x, y in zip(*[batch.column(c) for c in ("part", "same", "x", "y")]):
                x, y = x.values, y.values
                a, b = (v.field("fingerprint").to_numpy().view(np.uint64) for v in (x, y))
                i, j = _near(a, b, radius)
                # A pair that shares several keys counts under the first of them.
                first = ((a[i] ^ b[j])[:, None] & masks == 0).argmax(axis=1) == part.as_py()
                if same.as_py():
                    first &= a[i] < b[j]  # the two lists may differ in order
                a_ids.append(x.field("id").take(pa.array(i[first])))
                b_ids.append(y.field("id").take(pa.array(j[first])))
            yield record_batch({"a": pa.concat_arrays(a_ids), "b": pa.concat_arrays(b_ids)})

    id_type = type_of(prints, "id")
    return small.unionByName(large).mapInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """One row per document: its ``fingerprint`` as a long and ``component_id``, the smallest id of its class.

    Null and empty texts, and texts of white space only, have the
    fingerprint 0, which is linked like any other.  Very long texts are
    hashed piece by piece.  Rows that repeat an id keep a row each.
    """
    steps = Steps(df.sparkSession, "simhash")
    prints = steps.save(fingerprints(df, id_col, text_col, words).toDF("id", "fingerprint"))
    distinct = steps.save(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_rows")))
    pairs = steps.save(links(distinct.select("id", "fingerprint"), distinct.count(), radius, tile))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    classes = connected_components(Graph(ends, pairs.toDF("src", "dst")))
    named = distinct.join(classes, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"), "n_rows")
    return steps.result(join_hot(prints, named, ["fingerprint"], prints.count()).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"))
