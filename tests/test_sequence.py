"""Bucketed scans equal plain per-key windows, whatever the bucket width."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellscope.operators import sequence
from tests.helpers import normalise


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 12, 7)
    data = []
    eid = 0
    for key in (1, 2, 3):
        n = 400 if key == 1 else 30  # key 1 is the hot one
        for _ in range(n):
            eid += 1
            # Repeated instants and long gaps on purpose.
            ts = t0 + dt.timedelta(minutes=rnd.choice([0, 5, 5, 59, 61, 300, 3000]) * rnd.randint(0, 40))
            data.append((key, ts, eid, rnd.choice([10, 11, 12])))
    return spark.createDataFrame(data, "k long, ts timestamp, eid long, cell int")


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_previous_matches_lag(rows, bucket):
    w = Window.partitionBy("k").orderBy("ts", "eid")
    want = rows.select("*", F.lag(F.struct("eid", "cell")).over(w).alias("prev"))
    got = sequence.with_previous(rows, "k", ["ts", "eid"], ["eid", "cell"], bucket)
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_run_numbers_match_window(rows, bucket):
    w = Window.partitionBy("k").orderBy("ts", "eid")
    flag = F.coalesce(F.lag("cell").over(w) != F.col("cell"), F.lit(True)).cast("long")
    want = rows.select("*", flag.alias("f")).select("k", "ts", "eid", "cell", F.sum("f").over(w).alias("seq"))
    got = sequence.run_numbers(rows, "k", ["ts", "eid"], "cell", bucket)
    assert normalise(got.collect()) == normalise(want.collect())
