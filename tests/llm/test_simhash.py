"""SimHash classes against a version that compares all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cellscope.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints, radius):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_within_a_large_group_in_tiles(spark):
    rng = random.Random(6)
    base, prints = rng.getrandbits(64), set()
    while len(prints) < 400:  # all share their upper half, so they meet in one group
        prints.add(base ^ rng.getrandbits(7) ^ (1 << rng.randrange(32)))
    prints = sorted(prints)
    df = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)], "id long, fingerprint long")
    got = [tuple(sorted(r)) for r in simhash.links(df, len(prints), tile=30).collect()]
    want = {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 2}
    assert len(got) == len(set(got)) and set(got) == want
