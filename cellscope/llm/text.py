"""Byte-level helpers: words of many texts at once, as numpy arrays over Arrow buffers.

A word is a longest run of letters, digits and non-ASCII characters, with
A-Z lower-cased.  In UTF-8 that is a run of bytes, so whole batches of
texts are cut into words and hashed without a Python loop per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20  # texts worked on at once, unless one text is longer

# The same words as a regular expression, for Python and Java.
WORD_CHARS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP_CHARS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0"):ord("9") + 1] = True
_IS_WORD[ord("a"):ord("z") + 1] = True
_IS_WORD[128:] = True
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)  # masks for n leading bytes


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, so that scans read nothing else; null text counts as empty."""
    return df.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias(text_col))


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Cut (id, text) batches into blocks of bounded size: ids, UTF-8 bytes, text bounds in them."""
    for batch in batches:
        text = batch.column(1).cast(pa.large_string())
        n = len(text)
        if not n:
            continue
        _, offsets, data = text.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[text.offset:text.offset + n + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        lo = 0
        while lo < n:
            hi = int(np.searchsorted(bounds, bounds[lo] + limit, side="right")) - 1
            hi = min(max(hi, lo + 1), n)
            yield batch.column(0).slice(lo, hi - lo), raw[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
            lo = hi


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and where each word starts and ends; no word spans two texts."""
    low = _LOWER[data]
    inside = _IS_WORD[low]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:len(data)]
    last[:-1] &= ~inside[1:] | cut[1:len(data)]
    return low, np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def leading_bytes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = 8) -> np.ndarray:
    """The first ``most`` (at most 8) bytes of each word as one integer."""
    padded = np.concatenate([low, np.zeros(8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts].view(np.uint64).ravel()
    return eight & _FIRST_BYTES[np.minimum(ends - starts, most)]


def word_hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from chunks of eight bytes."""
    out = mix(leading_bytes(low, starts, ends) + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at, left = starts + 8, np.flatnonzero(ends - starts > 8)
    while len(left):
        out[left] = mix(out[left] * np.uint64(31) + leading_bytes(low, at[left], ends[left]))
        at = at + 8
        left = left[ends[left] > at[left]]
    return out


def record_batch(columns: dict[str, object]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def strings(column: pa.Array) -> list[str]:
    return pc.fill_null(column, "").to_pylist()
