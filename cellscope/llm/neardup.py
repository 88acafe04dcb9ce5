"""Near-duplicate documents by weighted min-hashing with darts.

Each distinct run of five words of a text is an element of weight 1, however
often it occurs there; the signatures take any weights.  A fixed random set of darts falls on the plane of weight and rank above every element; a
text sees the darts below its weights, and for each signature coordinate
keeps the dart of lowest rank.  Only darts of low rank are ever generated,
so a signature costs little more than one hash per element.  Two texts
agree on a coordinate with the probability of their weighted Jaccard
similarity.

Signatures are cut into bands.  Texts that share a band are compared without
forming all pairs of a band's members:

1. texts with equal elements collapse to the first of them;
2. every member of a band is compared with its most central one, the leader;
3. members that are not in the group of the leader are compared with the
   members of other groups in their band.

For pairs with a leader, signatures decide where the estimated similarity
lies far from the limit, and only the texts of all others are compared
exactly.  All other members are compared exactly, a block of them at a time,
and only links that join two groups become rows: a large group of copies that
are almost alike enough has a number of pairs that no table could hold.
Classes are the connected components of the links found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.steps import Steps
from cellscope.llm.text import find_words, id_and_text, mix, record_batch, text_blocks, type_of, word_hashes
from cellscope.operators.graph import Graph, connected_components
from cellscope.operators.sieve import likely_among
from cellscope.operators.skew import join_hot

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # a pair at 0.8 shares a band with probability 0.9999
SALTS = 16           # parts a hot key is split into
FINE = 600           # coordinates by which pairs are compared, a byte each
SETS_AT_ONCE = 48    # sets whose darts are thrown together; each takes some 300 KB
BLOCK = 256          # members of a band compared at once
BLOCK_RUNS = 2 ** 18 # word runs that they hold together, unless one text has more
AT_ONCE = 4096       # word runs looked up in all texts of a block at once
TOO_LOW, SURE = 4, 5 # standard deviations below and above the limit beyond which an estimate decides

FIRST_RANKS = 2.0 ** -9  # lowest rank band; each next one is as wide as all before
_UNIT = 2.0 ** -53


# ---------------------------------------------------------------- signatures

@lru_cache(maxsize=256)
def _poisson(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities."""
    n = np.arange(int(mean + 12 * math.sqrt(mean) + 20))
    logs = n * math.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(logs))


def _uniform(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)).astype(np.float64) * _UNIT


def _throw(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, limits: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Darts below each element's weight and its owner's rank limit: their slots (owner, coordinate) and ranks."""
    slots, ranks = [], []
    strip, low, high = 0, 0.0, 1.0  # strips of the weight axis: 0-1, 1-2, 2-4, ...
    while (tall := np.flatnonzero(weights > low)).size:
        band, start, end = 0, 0.0, FIRST_RANKS
        while (at := tall[limits[owner[tall]] > start]).size:
            seed = mix(np.array([strip * 1000 + band + 1], dtype=np.uint64))
            h = mix(elements[at] ^ seed)
            n = np.searchsorted(_poisson(k * (end - start) * (high - low)), _uniform(h), side="right")
            hit = np.flatnonzero(n)
            n = n[hit]
            number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, h = np.repeat(at[hit], n), np.repeat(h[hit], n)
            h = mix(h + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            rank = start + (end - start) * _uniform(h)
            keep = rank < limits[owner[at]]
            h = mix(h)
            keep &= low + (high - low) * _uniform(h) < weights[at]
            slots.append(owner[at[keep]] * k + (mix(h[keep]) % np.uint64(k)).astype(np.int64))
            ranks.append(rank[keep])
            band, start, end = band + 1, end, 2 * end
        strip, low, high = strip + 1, high, 2 * high
    return np.concatenate(slots or [np.zeros(0, np.int64)]), np.concatenate(ranks or [np.zeros(0)])


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """``n`` x ``k`` signature values of ``n`` weighted sets; each element belongs to the set ``owner``.

    Two sets agree on a coordinate with the probability of their weighted
    Jaccard similarity.  Sets without elements get the largest value everywhere.
    """
    total = np.bincount(owner, weights, n)
    out = np.full(n * k, np.inf)
    limits = np.where(total > 0, (math.log(k) + 2) / np.maximum(total, 1e-300), 0.0)
    while True:
        slots, ranks = _throw(elements, weights, owner, limits, k)
        np.minimum.at(out, slots, ranks)
        short = np.isinf(out.reshape(n, k)).any(axis=1) & (total > 0)
        if not short.any():
            return out.view(np.uint64).reshape(n, k)
        limits = np.where(short, 2 * limits, 0.0)  # more darts for sets with an empty coordinate


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes of the runs of ``size`` words of each text, and their weights; a shorter text is one run."""
    low, starts, ends = find_words(data, bounds)
    words = word_hashes(low, starts, ends)
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x100000001B3) + words[i:i + len(runs)]
    first = np.searchsorted(starts, bounds)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            distinct = np.unique(runs[a:b - size + 1])
            out.append((distinct, np.ones(len(distinct), dtype=np.int64)))
        else:
            h = np.zeros(min(1, b - a), dtype=np.uint64)
            for w in words[a:b]:
                h = h * np.uint64(0x100000001B3) + w
            out.append((h, np.ones(len(h), dtype=np.int64)))
    return out


def document_signatures(df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS,
                        bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: weight of its shingles, a 128-bit key of them, a hash per band, and a byte per coordinate."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches):
            sets = shingle_hashes(data, bounds, words)
            elements, weights = (np.concatenate([s[i] for s in sets]) for i in (0, 1))
            owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
            ends = np.concatenate([[0], np.cumsum([len(s[0]) for s in sets])])
            keys = []
            for seed in (1, 2):
                sums = np.concatenate([[0], np.cumsum(mix(elements + np.uint64(seed)) * weights.astype(np.uint64))]).astype(np.uint64)
                keys.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
            hashes = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), 1))
            fine = np.empty((len(sets), FINE), dtype=np.uint8)
            for a in range(0, len(sets), SETS_AT_ONCE):  # whole signatures take eight times the memory of what is kept
                b = min(a + SETS_AT_ONCE, len(sets))
                own = slice(ends[a], ends[b])
                sig = signatures(mix(elements[own]), weights[own].astype(np.float64), owner[own] - a, b - a, max(FINE, bands * rows))
                for i in range(rows):
                    hashes[a:b] = mix(hashes[a:b] ^ sig[:, i:bands * rows:rows])
                fine[a:b] = mix(sig[:, :FINE]).astype(np.uint8)
            at = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands)
            yield record_batch({
                id_col: ids, "n": np.bincount(owner, weights, len(sets)).astype(np.int64), "k1": keys[0], "k2": keys[1],
                "bands": pa.ListArray.from_arrays(at, pa.array(hashes.ravel().view(np.int64))),
                "sig": pa.array([row.tobytes() for row in fine], pa.binary())})

    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, n bigint, k1 bigint, k2 bigint, bands array<bigint>, sig binary")


def shingle_sets(df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its shingles as 32-bit hashes, each as often as its weight says, hashed apart.

    Common elements and sizes of such sets give the weighted similarity.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches):
            sets = []
            for elements, weights in shingle_hashes(data, bounds, words):
                nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                apart = mix(np.repeat(elements, weights) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sets.append((apart >> np.uint64(32)).astype(np.uint32).view(np.int32))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield record_batch({id_col: ids, "shingles": pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(sets)))})

    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, shingles array<int>")


# ---------------------------------------------------------------- links

def _join_hot(left: DataFrame, right: DataFrame, keys: list[str], spread: str, how: str = "inner") -> DataFrame:
    """Join a table with hot keys to one with few rows a key, each hot key in SALTS parts."""
    left = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def _limits(similarity: float) -> tuple[float, float]:
    """Numbers of equal coordinates below which a pair is too unlike, and from which it is surely alike."""
    deviation = math.sqrt(similarity * (1 - similarity) * FINE)
    return similarity * FINE - TOO_LOW * deviation, similarity * FINE + SURE * deviation


def _judged(pairs: DataFrame, sigs: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, lead_weight) that look alike by their signatures, and whether that is sure."""
    sigs = likely_among(sigs, pairs.select(F.explode(F.array("a", "b"))).distinct(), "id")
    leads = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n_rows")).join(
        sigs.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sig").alias("sig_a")), "a")
    both = join_hot(pairs, leads, ["a"], pairs.count()).join(
        sigs.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sig").alias("sig_b")), "b")
    low, sure = _limits(similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, FINE) for c in ("sig_a", "sig_b"))
            equal = pa.array((x == y).sum(axis=1))
            yield record_batch({c: batch.column(c) for c in ("a", "b", "lead_weight")} | {"equal": equal})

    near = both.where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")).select("a", "b", "lead_weight", "sig_a", "sig_b")
    id_type = type_of(pairs, "a")
    return (near.mapInArrow(run, f"a {id_type}, b {id_type}, lead_weight double, equal bigint")
            .where(F.col("equal") >= low).withColumn("sure", F.col("equal") >= sure).drop("equal"))


def _similar(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose exact weighted Jaccard similarity is high enough."""
    taking_part = pairs.select(F.explode(F.array("a", "b"))).distinct()
    sets = shingle_sets(likely_among(texts, taking_part, "id"), "id", "text", words)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    sizes = F.size("x") + F.size("y")
    # Jaccard = common / (sizes - common)
    return (both.withColumn("common", F.size(F.array_intersect("x", "y")))
            .where(F.col("common") * (1 + similarity) >= similarity * sizes - 1e-9).select(pairs.columns))


def _led_bands(firsts: DataFrame, steps: Steps) -> DataFrame:
    """A row for each document in each band that it shares, with its own weight and the band's size and leader.

    The original of many copies shares more bands with them than they do
    with each other, so the member with the most company leads.
    """
    members = firsts.where("bands IS NOT NULL").select("id", "n", F.explode("bands").alias("band"))
    n_members = members.count()
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").withColumn("n_rows", F.col("size"))
    company = steps.save(join_hot(members, sizes, ["band"], n_members).groupBy("id").agg(
        F.first("n").alias("n"), F.collect_set(F.struct("band", "size")).alias("own")))
    weight = F.aggregate("own.size", F.lit(0).cast("long"), lambda total, size: total + size) + F.abs(F.hash("id") / 2.0 ** 31)
    members = company.select("id", "n", weight.alias("weight"), F.inline("own"))
    leads = members.groupBy("band").agg(
        F.max_by("id", "weight").alias("lead"), F.max("weight").alias("lead_weight"), F.count("*").alias("n_rows"))
    out = steps.save(join_hot(members.drop("weight"), leads, ["band"], n_members))
    steps.drop(company)
    return out


def _groups(links: DataFrame) -> DataFrame:
    """A group for each linked document: its weightiest leader, that one's own leader, and so on for a few steps.

    Documents of one group are in one class; a class may have several groups.
    """
    groups = links.groupBy(F.col("b").alias("id")).agg(F.max_by("a", "lead_weight").alias("group"))
    for _ in range(2):
        up = groups.select(F.col("id").alias("group"), F.col("group").alias("next"))
        groups = _join_hot(groups, up, ["group"], "id", "left").select("id", F.coalesce("next", "group").alias("group"))
    return groups


def common_elements(x: pa.ListArray, y: pa.ListArray) -> np.ndarray:
    """How many elements each set of ``x`` shares with each set of ``y``, as a matrix."""
    flat = [s.flatten().to_numpy() for s in (x, y)]
    shared = np.intersect1d(*flat)
    places = []
    for s, elements in zip((x, y), flat):
        known = np.isin(elements, shared)
        owner = np.repeat(np.arange(len(s)), pc.list_value_length(s).to_numpy())
        places.append((owner[known], np.searchsorted(shared, elements[known])))
    common = np.zeros((len(x), len(y)), dtype=np.int64)
    for start in range(0, len(shared), AT_ONCE):
        holds = []
        for s, (owner, at) in zip((x, y), places):
            here = (at >= start) & (at < start + AT_ONCE)
            holds.append(np.zeros((len(s), min(AT_ONCE, len(shared) - start)), dtype=np.float32))
            holds[-1][owner[here], at[here] - start] = 1
        common += (holds[0] @ holds[1].T).astype(np.int64)
    return common


def joining_links(alike: np.ndarray, groups_a: list, groups_b: list) -> list[tuple[int, int]]:
    """Of the links in the matrix ``alike``, only as many as join the same groups."""
    number = {g: i for i, g in enumerate(dict.fromkeys([*groups_a, *groups_b]))}
    a, b = (np.array([number[g] for g in groups]) for groups in (groups_a, groups_b))
    links = []
    for i in np.flatnonzero(alike.any(axis=1)):
        while (at := np.flatnonzero(alike[i] & (b != a[i]))).size:
            links.append((i, at[0]))
            joined = b[at[0]]
            a[a == joined] = b[b == joined] = a[i]
    return links


def _across_groups(members: DataFrame, groups: DataFrame, texts: DataFrame, words: int, similarity: float,
                   steps: Steps) -> DataFrame:
    """Links (a, b) that join different groups within a band.

    Members outside the leader's group meet all other groups.  Bands are
    dealt into blocks of bounded size, and two blocks at a time are compared
    exactly inside a task.
    """
    placed = members.where("size > 2").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = placed.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n").alias("runs"),
        F.max(F.when(F.col("id") == F.col("lead"), F.col("group"))).alias("main")).where("low != high")
    n_blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("runs") / BLOCK_RUNS))
    places = steps.save(_join_hot(placed, mixed.select("band", "main", "runs"), ["band"], "id").select(
        "id", "group", "band", (F.col("group") != F.col("main")).alias("stray"), F.pmod(F.xxhash64("id"), n_blocks).alias("block")))
    sets = shingle_sets(likely_among(texts, places.select("id").distinct(), "id"), "id", "text", words)
    columns = ("id", "group", "shingles")
    blocks = steps.save(places.join(sets, "id").groupBy("band", "stray", "block").agg(
        *[F.collect_list(c).alias(c) for c in columns]))
    a = blocks.where("stray").select("band", "block", *[F.col(c).alias(f"{c}_a") for c in columns])
    b = blocks.select("band", F.col("block").alias("block_b"), "stray", *columns)
    both = a.join(b, "band").where(~F.col("stray") | (F.col("block") <= F.col("block_b"))).select(
        *[f"{c}_a" for c in columns], *columns)
    id_type = type_of(texts, "id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for id_a, group_a, sets_a, id_b, group_b, sets_b in zip(*batch.columns):
                x, y = sets_a.values, sets_b.values
                sizes = np.add.outer(*[pc.list_value_length(s).to_numpy().astype(np.int64) for s in (x, y)])
                # Jaccard = common / (sizes - common)
                alike = common_elements(x, y) * (1 + similarity) >= similarity * sizes - 1e-9
                found |= {(id_a[int(i)].as_py(), id_b[int(j)].as_py())
                          for i, j in joining_links(alike, group_a.as_py(), group_b.as_py())}
            kind = batch.schema.field(0).type.value_type
            yield record_batch({"a": pa.array([x for x, _ in found], kind), "b": pa.array([y for _, y in found], kind)})

    return both.mapInArrow(compare, f"a {id_type}, b {id_type}").distinct()


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: ``class_id``, the smallest id of its near-duplicate class, and ``n_shingles``,
    the weight of its word runs.  Documents are linked when the weighted Jaccard similarity of their word
    runs is at least ``similarity``; classes are connected components.
    A text of fewer than ``words`` words is one run.  Null texts and texts
    without words are alone in their class.  Ids should be unique: rows
    that repeat an id repeat its result.
    """
    steps = Steps(df.sparkSession, "near_duplicates")
    texts = id_and_text(df, id_col, text_col).toDF("id", "text")
    sigs = steps.save(document_signatures(texts, "id", "text", words, bands, rows))
    equal = (sigs.where("n > 0").groupBy("k1", "k2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    firsts = steps.save(_join_hot(sigs.drop("sig"), equal, ["k1", "k2"], "id", "left").withColumn("first", F.coalesce("first", "id"))
                        .select("id", "n", "first", F.expr("IF(n > 0 AND id = first, bands, NULL)").alias("bands")))
    members = _led_bands(firsts, steps)
    pairs = steps.save(members.where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b"), "lead_weight").distinct())
    judged = steps.save(_judged(pairs, sigs, similarity))
    led = steps.save(judged.where("sure").drop("sure").unionByName(
        _similar(judged.where("NOT sure").drop("sure"), texts, words, similarity)))
    steps.drop(pairs, judged, sigs)
    links = steps.save(led.drop("lead_weight").unionByName(
        _across_groups(members, _groups(led), texts, words, similarity, steps)))
    steps.drop(members)
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    classes = connected_components(Graph(ends, links.toDF("src", "dst")))
    named = classes.where("id != component").select(F.col("id").alias("first"), "component")
    return steps.result(_join_hot(firsts.drop("bands"), named, ["first"], "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id"), F.col("n").alias("n_shingles")))
