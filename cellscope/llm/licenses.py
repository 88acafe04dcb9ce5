"""Detect license notices in texts.

An ordered list of rules, each a regular expression with the words it
cannot match without.  A text is searched for these words first, so most
texts meet few expressions or none.  Where detections overlap, one that lies
inside another of at least its priority is dropped: "general public license"
inside a full notice of version 3 says nothing new.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellscope.llm.text import GAP_CHARS, WORD_CHARS, find_words, id_and_text, record_batch, text_blocks, type_of

# Phrases that always count, wherever their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses: label, how notices name it (words, | between alternatives), and its versions.
LICENSES = (
    ("apache", "apache", ("1.0", "1.1", "2.0")),
    ("gpl", "gnu general public|gnu gpl|gpl", ("1", "2", "3")),
    ("lgpl", "gnu lesser general public|gnu library general public|gnu lgpl|lgpl", ("2", "2.1", "3")),
    ("agpl", "gnu affero general public|affero general public|gnu agpl|agpl", ("1", "3")),
    ("gfdl", "gnu free documentation|gfdl", ("1.1", "1.2", "1.3")),
    ("mozilla", "mozilla public|mpl", ("1.0", "1.1", "2.0")),
    ("eclipse", "eclipse public|epl", ("1.0", "2.0")),
    ("cddl", "common development and distribution|cddl", ("1.0", "1.1")),
    ("eupl", "european union public|eupl", ("1.0", "1.1", "1.2")),
    ("artistic", "artistic", ("1.0", "2.0")),
    ("boost", "boost software", ("1.0",)),
    ("academic-free", "academic free", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("open-software", "open software", ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("python", "python software foundation|python", ("2",)),
    ("php", "php", ("3.0", "3.01")),
    ("zope", "zope public", ("1.1", "2.0", "2.1")),
    ("openssl", "openssl", ()),
    ("ofl", "sil open font|open font", ("1.0", "1.1")),
    ("odbl", "open database|open data commons open database|odbl", ("1.0",)),
    ("mit", "mit|expat|x11", ()),
    ("bsd", "bsd|berkeley software distribution", ("2", "3", "4")),
    ("isc", "isc", ()),
    ("zlib", "zlib|zlib libpng", ()),
    ("unlicense", "unlicense", ()),
    ("wtfpl", "do what the fuck you want to public|wtfpl", ("2",)),
    ("ms-pl", "microsoft public|ms pl", ()),
    ("ms-rl", "microsoft reciprocal|ms rl", ()),
    ("postgresql", "postgresql", ()),
    ("cecill", "cecill", ("1.0", "2.0", "2.1")),
    ("cc0", "cc0|creative commons zero", ("1.0",)),
    ("cc-by", "cc by|creative commons attribution", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "cc by sa|creative commons attribution share alike|creative commons attribution sharealike",
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "cc by nd|creative commons attribution no derivatives|creative commons attribution noderivatives",
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "cc by nc|creative commons attribution non commercial|creative commons attribution noncommercial",
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution noncommercial sharealike",
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution noncommercial noderivatives",
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
)
# Names that also stand for software: with a version, they mean a license only beside that word.
SOFTWARE = ("python", "php", "bsd", "berkeley software distribution", "boost software", "open software", "open database", "open font")
# Sentences that identify a license without naming it.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("zlib", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("reserved", "no part of this publication may be reproduced"),
)
# How a notice speaks of the license it names: words before and after the name, and the priority.
NOTICES = (
    (r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?", "", 3),
    (r"spdx license identifier ", "", 4),
    ("", r" licen[sc]e", 2),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: frozenset[str]  # lower-case words without which the expression cannot match
    pattern: re.Pattern
    priority: int


def _words(pattern: str) -> re.Pattern:
    """An expression over words for lower-cased text: spaces stand for any gap, words match whole."""
    return re.compile(f"{pattern.replace(' ', GAP_CHARS + '+')}(?!{WORD_CHARS})")


def _fixed_words(pattern: str) -> list[str]:
    """Words that every match of an expression over words holds: those outside its brackets."""
    return re.sub(r"\(.*?\)\??", "", pattern).split()


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, highest priority first, versions before the bare name."""
    out = [Rule(label, frozenset(text.split()), _words(text), 5) for label, text in SENTENCES]
    for label, names, versions in LICENSES:
        for name in names.split("|"):
            for version in (*versions, ""):
                number = version.replace(".", " ")
                tail = rf"(?: licen[sc]e)?(?: version| v)? v?{number}(?: 0)?(?!\.[0-9])" if number else ""
                full = f"{label}-{version}" if version else label
                beside = (rf" (?:licen[sc]e(?: version| v)? v?{number}(?: 0)?(?!\.[0-9])|v?{number}(?: 0)?(?: clause)? licen[sc]e)"
                          if number and name in SOFTWARE else "")
                for before, after, priority in NOTICES:
                    keywords = frozenset([*name.split(), *_fixed_words(before)])
                    out.append(Rule(full, keywords, _words(before + name + (not before and beside or tail or after)), priority + bool(number)))
    return sorted(out, key=lambda r: -r.priority)


@lru_cache(maxsize=1)
def _by_keywords() -> dict[frozenset[str], list[Rule]]:
    groups: dict[frozenset[str], list[Rule]] = {}
    for rule in rules():
        groups.setdefault(rule.keywords, []).append(rule)
    return groups


_BASE = [(label, _words(phrase)) for phrase, label in PHRASES.items()]
_BASE_KEYWORDS = ("cc", "general", "rights")
_WORD = re.compile(WORD_CHARS + "+")
_IN_WORD = re.compile(WORD_CHARS)
_UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def _find(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        if not m.start() or not _IN_WORD.match(text[m.start() - 1]):
            yield m.span()


def phrases_in(text: str) -> list[tuple[str, int, int]]:
    """Places (label, start, end) of the phrases that always count, in lower-cased text."""
    return [(label, *span) for (label, pattern), keyword in zip(_BASE, _BASE_KEYWORDS) if keyword in text
            for span in _find(pattern, text)]


def notices_in(text: str) -> list[tuple[str, int, int, int]]:
    """Detections (label, start, end, priority) that no other one contains, in lower-cased text."""
    words = set(_WORD.findall(text))
    found = [(rule.label, *span, rule.priority) for keywords, group in _by_keywords().items() if keywords <= words
             for rule in group for span in _find(rule.pattern, text)]
    found.sort(key=lambda d: (d[1], -d[2], -d[3], d[0]))
    kept: list[tuple[str, int, int, int]] = []
    open_: list[tuple[str, int, int, int]] = []  # kept ones that may still contain the next
    for d in found:
        open_ = [k for k in open_ if k[2] > d[1]]
        if not any(k[2] >= d[2] and k[3] >= d[3] for k in open_):
            kept.append(d)
            open_.append(d)
    return kept


def detect(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: word count, phrase places, notices found, and a score.

    ``phrases`` and ``notices`` are arrays of (label, word), where ``word``
    is the place of the first word, from 0.  ``score`` is the priority of the
    strongest notice as a share of the highest, 0.4 for a phrase alone, and
    0 for neither.  Null and empty texts have no words.
    """
    places = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    top = max(rule.priority for rule in rules())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches):
            _, starts, _ = find_words(data, bounds)
            first = np.searchsorted(starts, bounds)
            raw = data.tobytes()
            phrases, notices, scores = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                text = raw[a:b].decode().translate(_UPPER)
                base, more = phrases_in(text), notices_in(text)
                number = {}
                if base or more:  # number the words up to the places found
                    wanted = {d[1] for d in [*base, *more]}
                    number = {m.start(): i for i, m in enumerate(_WORD.finditer(text)) if m.start() in wanted}
                phrases.append([{"label": d[0], "word": number[d[1]]} for d in base])
                notices.append([{"label": d[0], "word": number[d[1]]} for d in more])
                scores.append(max([0.4 * bool(base), *(d[3] / top for d in more)]))
            yield record_batch({id_col: ids, "n_words": np.diff(first).astype(np.int64),
                                "phrases": pa.array(phrases, places), "notices": pa.array(notices, places),
                                "score": np.array(scores, dtype=np.float64)})

    one = "array<struct<label:string,word:bigint>>"
    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, n_words bigint, phrases {one}, notices {one}, score double")
