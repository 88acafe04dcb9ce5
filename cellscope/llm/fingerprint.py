"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first n characters, kept for every n, gives the hash
of any span by one subtraction: two spans are equal when their hashes are,
and the longest common extension of two positions is found by binary
search.  A fingerprint keeps the smallest hashes of all windows of a fixed
length, so the share of common entries estimates how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.text import mix, record_batch, strings, type_of

# Each prime with its base; hashes are kept modulo both.
MODULI = ((2147483647, 911382323), (2147483629, 972663749))
WINDOW = 8    # characters
ENTRIES = 64  # hashes kept

_TABLES: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``, kept from call to call."""
    table = _TABLES.get((base, prime), np.ones(1, dtype=np.uint64))
    while len(table) < n:  # the next stretch is all before it times one power
        step = np.uint64(pow(base, len(table), prime))
        table = np.concatenate([table, table * step % np.uint64(prime)])
    _TABLES[base, prime] = table
    return table


class PrefixHash:
    """Hashes of all prefixes of a text; positions count code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = []
        for prime, base in MODULI:
            sums = np.zeros(self.n + 1, dtype=np.uint64)  # terms stay below 2**31, so sums cannot overflow
            np.cumsum(codes * _powers(base, prime, self.n)[:self.n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of spans, equal for equal spans of any two texts."""
        out = np.zeros(len(starts), dtype=np.uint64)
        for (prime, base), sums in zip(MODULI, self.sums):
            p = np.uint64(prime)
            back = _powers(pow(base, -1, prime), prime, self.n + 1)[starts]
            out = out << np.uint64(31) | (sums[ends] + p - sums[starts]) % p * back % p
        return out

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def common_extension(self, start: int, other: PrefixHash, other_start: int) -> int:
        """How many characters from the two positions on are equal."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


@lru_cache(maxsize=4)
def fingerprint(text: str) -> str:
    """The smallest scrambled window hashes in hexadecimal, joined by dashes; empty for an empty text."""
    if not text:
        return ""
    prefix = PrefixHash(text)
    starts = np.arange(max(1, prefix.n - WINDOW + 1))
    hashes = mix(prefix.spans(starts, np.minimum(starts + WINDOW, prefix.n)))
    most = 4 * ENTRIES  # repeated windows may fill the first places
    while most < len(hashes):
        least = np.unique(np.partition(hashes, most)[:most])
        if len(least) > ENTRIES:
            break
        most *= 4
    else:
        least = np.unique(hashes)
    return "-".join([f"{h:016x}" for h in least[:ENTRIES].tolist()])


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` without the text columns named in ``columns``, each replaced by its fingerprint under the given name.

    Equal texts have equal fingerprints; null texts count as empty.
    """
    rest = [c for c in df.columns if c not in columns and c not in columns.values()]
    fields = ", ".join([f"`{c}` {type_of(df, c)}" for c in rest] + [f"`{c}` string" for c in columns.values()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*[strings(c) for c in batch.columns[len(rest):]])
            made = zip(*[[fingerprint(t) for t in row] for row in texts]) if len(batch) else [[]] * len(columns)
            yield record_batch(dict(zip(rest, batch.columns))
                               | {c: pa.array(v, pa.string()) for c, v in zip(columns.values(), made)})

    return df.select(*rest, *columns).mapInArrow(run, fields)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common windows of the texts of two fingerprints, from 0 to 1."""
    x, y = F.split(a, "-"), F.split(b, "-")
    least = F.slice(F.array_sort(F.array_union(x, y)), 1, ENTRIES)
    return F.size(F.array_intersect(F.array_intersect(least, x), y)) / F.size(least)
