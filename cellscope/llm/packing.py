"""Pack tokenised documents into fixed-length training sequences.

Bounded-space online packing: every partition keeps a fixed number of open
sequences.  The rest of a document that fills no sequence alone goes where
it fits best; when it fits nowhere, the fullest open sequence is topped up
with a cut of it and closed.  At the end, what the open sequences hold is
merged.  Memory is bounded by the open sequences, nothing is shuffled, and
a lost task repeats only its own partition.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cellscope.llm.text import id_and_text, record_batch, type_of

END_ID = 0            # follows the last token of every document
OUTPUT_BYTES = 8 << 20

# Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """Printable stand-ins that byte-level vocabulary files use for the 256 bytes."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """Encoder for a byte-level BPE vocabulary file (``.json``, or ``.tiktoken`` ranks).

    Merge order equals id order in such a vocabulary, so its tokens serve as
    ranks; tiktoken then gives the ids of the tokenizers library at several
    times its speed.  The file's added tokens, such as an end-of-text mark, are
    one id wherever they stand in a text; ``.tiktoken`` ranks have none.
    """
    import tiktoken

    special: dict[str, int] = {}
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
    else:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text by a vocabulary file.

    tiktoken refuses texts with several hundred thousand white-space
    characters in a row; these go to the slower tokenizers library, which
    reads ``.json`` files only.
    """
    try:
        return load_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        if not path.endswith(".json"):
            raise
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class Packer:
    """Places pieces (document, start, ids) into sequences of at most ``length`` ids."""

    def __init__(self, length: int, n_open: int, first_id: int):
        self.length = length
        self.open: list[list] = [[] for _ in range(n_open)]
        self.used = [0] * n_open
        self.next_id = first_id
        self.done: list[tuple] = []  # (document, start, ids, document tokens, sequence, offset)

    def close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def put(self, at: int, piece: tuple) -> None:
        self.open[at].append(piece)
        self.used[at] += len(piece[2])
        if self.used[at] == self.length:
            self.close(self.open[at])
            self.open[at], self.used[at] = [], 0

    def add(self, doc, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.length:
            self.close([(doc, start, ids[start:start + self.length], total)])
            start += self.length
        if start == total:
            return
        need = total - start
        fits = [u for u in self.used if u + need <= self.length]
        if not fits:  # the fullest is topped up and leaves; an empty one takes its place
            at = self.used.index(max(self.used))
            cut = start + self.length - self.used[at]
            self.put(at, (doc, start, ids[start:cut], total))
            start = cut
            fits = [u for u in self.used if u + total - start <= self.length]
        self.put(self.used.index(max(fits)), (doc, start, ids[start:], total))

    def finish(self) -> None:
        """Merge what is left; the last ids go to sequences whose lengths are powers of two."""
        rest = [p for pieces in self.open for p in pieces]
        left = sum(self.used)
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc, start, ids, total = rest.pop(0)
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc, start, ids, total))
                room -= len(ids)
            self.close(pieces)


def pack(df: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, n_open: int = 32) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, with its token ids.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Each token of a
    document, and the end id after them, lies in exactly one piece.  Full
    sequences have ``length`` ids; each partition ends with a few shorter
    ones whose lengths are powers of two, so none needs padding.  A null or
    empty text gives one piece with the end id alone; repeated rows are
    packed once each; an empty table gives no rows.  Sequence ids carry the
    partition number: read ``df`` from a table, so that a repeated task sees
    the same rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, n_open, TaskContext.get().partitionId() << 40)
        id_type, size = None, 0

        def out() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            doc, start, ids, total, sequence, offset = zip(*rows)
            return record_batch({
                id_col: pa.array(doc, id_type), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(x) for x in ids], pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64()),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary())})

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), vocabulary)
                packer.add(doc, np.append(ids, END_ID).astype("<u4"))
                size += 4 * len(ids)
                if size > OUTPUT_BYTES and packer.done:
                    size = 0
                    yield out()
        packer.finish()
        if packer.done:
            yield out()

    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, start bigint, length bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint, ids binary")
