"""Key-building column expressions: hash buckets and printable cell keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(cols: list[Column], seed: int, n: int) -> Column:
    """Repeatable bucket in 0..n-1 from a seeded 64-bit hash of ``cols``.

    Depends only on the values, the seed and ``n``: never on row order or
    partitioning, so the same key lands in the same bucket in every table.
    """
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), *cols), F.lit(n)).cast("int")


def padded(c: Column, width: int) -> Column:
    """Decimal text left-padded with '0' to ``width``; longer text is cut to its first ``width``."""
    return F.lpad(c.cast("string"), width, "0")


def cell_key(code: Column, lac: Column, cellid: Column, width: int = 5) -> Column:
    """Printable global cell key ``code-lac-cellid`` with zero-padded parts."""
    return F.concat(code.cast("string"), F.lit("-"), padded(lac, width), F.lit("-"), padded(cellid, width))
