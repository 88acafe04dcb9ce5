"""Robust statistics on bounded, sorted arrays, as column expressions.

The seasonal baseline holds at most one value per week of a year, so the
values of one key fit in a small array and both medians (of the values and
of their absolute deviations) come from one aggregation without a second
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower bound of the MAD used as the score's scale.
MAD_FLOOR = 0.05


def sorted_median(arr: Column) -> Column:
    """Median of an ascending array; an even count averages the two middle values.

    Null for an empty array.
    """
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def median(arr: Column) -> Column:
    return sorted_median(F.array_sort(arr))


def with_robust_baseline(df: DataFrame, values: str, keep: list[str]) -> DataFrame:
    """Add n, m, mad and s of log1p-transformed counts in array column ``values``.

    v = ln(1 + x); m = median(v); mad = median(|v - m|); s = max(mad, 0.05).
    The sorted log array and the median are separate projections, so each
    is computed once per row and the deviation lambda reads plain columns.
    """
    v = df.select(*keep, F.size(values).cast("long").alias("n"),
                  F.array_sort(F.transform(values, lambda x: F.log1p(x.cast("double")))).alias("_v"))
    with_m = v.select(*keep, "n", "_v", sorted_median(F.col("_v")).alias("m"))
    with_mad = with_m.select(*keep, "n", "m",
                             median(F.transform("_v", lambda x: F.abs(x - F.col("m")))).alias("mad"))
    return with_mad.select(*keep, "n", "m", "mad", F.greatest(F.col("mad"), F.lit(MAD_FLOOR)).alias("s"))


def z_score(x: Column, m: Column, s: Column) -> Column:
    """Signed robust score (ln(1 + x) - m) / s."""
    return (F.log1p(x.cast("double")) - m) / s
