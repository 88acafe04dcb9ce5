"""Find and remove credentials in texts.

Three known forms are found by pattern: assignments to a password-like
name, access key ids, and long lower-case hex strings.  Other credentials
look random: over each long unbroken string, a window of fixed length
slides while character counts, and from them the Shannon entropy, are
updated step by step.  Strings whose entropy passes the limit of their
character class are reported unless an allow-list knows them as harmless.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.text import id_and_text, record_batch, strings, type_of

KINDS = ("assign", "access", "hex", "entropy")  # order among spans with the same start

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")
# Character class of a candidate, and the entropy in bits from which a window looks random.
# Fewer characters to draw from repeat sooner, so their limits are lower.
CLASSES = ((re.compile(r"[0-9A-Fa-f]+"), 3.0), (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.3),
           (re.compile(r"[A-Za-z0-9]+"), 3.6), (re.compile(r"[A-Za-z0-9+/=_-]+"), 3.8))
PART = re.compile(r"[A-Za-z0-9]{20,}")  # a key inside a longer candidate, as in id=KEY
# Random-looking strings that are no credentials.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"     # UUID
    r"|[0-9+/=_-]+"                                           # numbers, dates, phone numbers, rules
    r"|[A-Za-z+/=_-]+"                                        # letters alone: words, names and paths
    r"|.*(?i:example|placeholder|abcdefgh|0123456789|xxxx).*" # samples in manuals
    r"|([a-z0-9_-]*/)+[a-z0-9_-]*"                            # lower-case paths
    r"|([a-z]+[_-]|[0-9]{1,4}[_-])*([a-z]+|[0-9]{1,4})")      # lower-case names joined by dashes
_XLOGX = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(s: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits a character, of any window of ``s``; of all of it if it is shorter."""
    window = min(window, len(s))
    if not window:
        return 0.0
    xlogx = _XLOGX if window <= WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the window's characters
    least = math.inf
    for i, c in enumerate(s):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += xlogx[n + 1] - xlogx[n] if n < window else 0.0
        if i >= window - 1:
            least = min(least, total)
            gone = s[i - window + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += xlogx[n - 1] - xlogx[n]
    return math.log2(window) - least / window


def looks_random(s: str) -> bool:
    limit = next(limit for chars, limit in CLASSES if chars.fullmatch(s))
    return highest_entropy(s) >= limit and not ALLOWED.fullmatch(s)


def random_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The candidate at [start, end) if it looks random as a whole, or else its parts that do."""
    s = text[start:end]
    if looks_random(s):
        return [(start, end)]
    if s.isalnum() or ALLOWED.fullmatch(s):
        return []
    return [(start + m.start(), start + m.end()) for m in PART.finditer(s) if looks_random(m[0])]


def _without_joints(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in "+/=_-":
        start += 1
    while start < end and text[end - 1] in "+/=_-":
        end -= 1
    return start, end


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind as index in KINDS, end) in code points, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, at, reach = sorted(found), 0, 0  # reach: how far the known spans seen so far go
    for m in CANDIDATE.finditer(text):
        free = []  # what known spans leave of the candidate
        while at < len(known) and known[at][0] < m.end():
            free.append((max(m.start(), reach), known[at][0]))
            reach = max(reach, known[at][2])
            at += 1
        free.append((max(m.start(), reach), m.end()))
        for start, end in free:
            if end - start < m.end() - m.start():  # a rest: without what joined it to the known span
                start, end = _without_joints(text, start, end)
            if end - start >= WINDOW:
                found += [(a, 3, b) for a, b in random_spans(text, start, end)]
    return sorted(found)


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id and ``spans``, an array of (kind, start, end).

    Positions count code points, ends are exclusive.  Null and empty texts
    have no spans; repeated rows give repeated results.  Of a random-looking
    string that overlaps spans found by pattern, only the rest is reported.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t)]
                     for t in strings(batch.column(1))]
            yield record_batch({id_col: batch.column(0), "spans": pa.array(found, spans)})

    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def blank(text: str, mark: str = "[REDACTED]") -> str:
    """``text`` with every secret replaced by ``mark``; touching secrets share one mark."""
    out, at = [], 0
    for start, _, end in find_secrets(text):
        if start > at or not out:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with secrets in its texts replaced by a mark; other columns, and null texts, stay."""
    at = df.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [t if t is None else blank(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(text, batch.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def span_list(spans, kinds: tuple[str, ...]):
    """Column ``kind:start:end,...`` of the spans of the given kinds, in their order."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.concat_ws(",", F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
