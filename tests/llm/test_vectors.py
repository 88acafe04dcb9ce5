"""Vector codes and centroid clusters against plain versions with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cellscope.llm import bit_planes, vector_codes

INF, NAN = float("inf"), float("nan")


def vectors(spark, n=300, length=64):
    """Clustered vectors, repeated ones, ties, and some that must be left out; two extra columns with clashing names."""
    rng = random.Random(7)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(9)]
    rows = [[rng.choice(centres)[i] + rng.gauss(0, 0.05) for i in range(length)] for _ in range(n)]
    rows += [rows[0], rows[1], [0.0] * length, [0.0] * length]
    rows += [None, [], [1.0] * (length - 1), rows[2][:-1] + [NAN], rows[2][:-1] + [INF], rows[2][:-1] + [None]]
    table = [(3 * i, v, i, 0) for i, v in enumerate(rows)]
    random.Random(8).shuffle(table)
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, id int, entry int")


def kept(df, scale, length=64):
    usable = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding and len(r.embedding) == length
              and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return {i: [math.floor(scale * x) for x in v] for i, v in sorted(usable)}


def closest(x, book):
    return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(book))


def moved(book, members):
    return [[sum(column) // len(m) for column in zip(*m)] if (m := members.get(i)) else c for i, c in enumerate(book)]


def plain_rounds(rows, book, rounds):
    for _ in range(rounds):
        members = {}
        for x in rows:
            members.setdefault(closest(x, book)[1], []).append(x)
        book = moved(book, members)
    return book


def test_codes_match_plain_rounds(spark):
    df = vectors(spark)
    whole = kept(df, 1024)
    found = vector_codes.encode(df, entries=20)
    codes, errors = {i: [] for i in whole}, dict.fromkeys(whole, 0)
    for p in range(4):
        part = {i: v[16 * p:16 * p + 16] for i, v in whole.items()}
        book = plain_rounds(part.values(), list(part.values())[:20], 4)
        assert found.codebooks[p].tolist() == book
        for i, x in part.items():
            error, entry = closest(x, book)
            codes[i].append(entry)
            errors[i] += error
    assert {r.vec_id: (list(r.codes), r.error) for r in found.rows.collect()} == {i: (codes[i], errors[i]) for i in whole}


def test_clusters_match_plain_rounds(spark):
    df = vectors(spark)
    whole = kept(df, 64)
    found = bit_planes.cluster(df)
    start = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    book = plain_rounds(whole.values(), [whole[i] for i in start], 3)
    assert found.centroids.tolist() == book
    assert {r.vec_id: (r.distance, r.cluster) for r in found.rows.collect()} == {i: closest(x, book) for i, x in whole.items()}


def test_repeated_rows_and_large_components(spark):
    rows = [(1, [1e300, -1e300] * 32), (1, [1e300, -1e300] * 32), (2, [0.5] * 64)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in vector_codes.encode(df).rows.collect()) == [1, 1, 2]
    assert sorted((r.vec_id, r.distance) for r in bit_planes.cluster(df).rows.collect()) == [(1, 0), (1, 0), (2, 0)]


def test_no_vectors(spark):
    df = vectors(spark).where("embedding IS NULL")
    assert vector_codes.encode(df).rows.collect() == [] and bit_planes.cluster(df).rows.collect() == []


@pytest.mark.parametrize("n_planes", [2, 7, 27])
def test_products_of_packed_vectors_are_exact(n_planes):
    low = -(1 << n_planes - 1)
    x, y = np.random.default_rng(n_planes).integers(low, -low, (2, 50, 64))
    x[0], y[0] = low, low
    packed = [bit_planes.pack(v, n_planes) for v in (x, y)]
    assert np.array_equal(bit_planes.products(packed[0][:, None], packed[1][None]), x @ y.T)
