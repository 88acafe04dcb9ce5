"""Seasonal median/MAD anomaly scores of hourly station counters.

For every station, ISO weekday and hour the baseline is the previous year
(52 same-weekday hours) of v = ln(1 + x): m = median(v),
mad = median(|v - m|), s = max(mad, 0.05).  A new value scores
z = (ln(1 + x) - m) / s.  Missing hours are gaps, not zeros; null counters
do not count.  Each key holds at most 52 values, so both medians come from
one bounded, sorted array per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import stats

KEY = ["station_id", "dow", "hour"]
YEAR_DAYS = 364
MIN_WEEKS = 40


def mad_baseline(hourly: DataFrame, as_of: dt.datetime, days: int = YEAR_DAYS,
                 min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Baseline per (station_id, dow, hour) from ``[as_of - days, as_of)``.

    ``hourly`` holds each (station_id, hour_ts) once.  status is 'ok' when
    n >= min_weeks, else 'insufficient_history'.
    """
    start = as_of - dt.timedelta(days=days)
    vals = hourly.where((F.col("hour_ts") >= F.lit(start)) & (F.col("hour_ts") < F.lit(as_of))
                        & F.col("x").isNotNull())
    agg = vals.groupBy(*KEY).agg(F.collect_list("x").alias("xs"))
    return stats.with_robust_baseline(agg, "xs", KEY).select(
        *KEY, "n", "m", "mad", "s",
        F.when(F.col("n") >= min_weeks, "ok").otherwise("insufficient_history").alias("status"))


def mad_score(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score current rows against the usable ('ok') baseline of their key.

    x_base = e^m - 1, delta = x - x_base, ratio = (1 + x)/(1 + x_base),
    z_mad = (ln(1 + x) - m)/s.  Rows without a usable baseline are not scored.
    """
    ok = baseline.where(F.col("status") == "ok").select(*KEY, "m", "s")
    j = current.where(F.col("x").isNotNull()).join(ok, KEY, "inner")
    x_base = F.expm1("m")
    return j.select(
        "station_id", "hour_ts", F.col("x").alias("x_new"),
        x_base.alias("x_base"),
        (F.col("x") - x_base).alias("delta"),
        ((1 + F.col("x")) / (1 + x_base)).alias("ratio"),
        stats.z_score(F.col("x"), F.col("m"), F.col("s")).alias("z_mad"),
        "m", "s")


def recover_counts(scores: DataFrame) -> DataFrame:
    """Counts back from z, m and s: ratio = e^(z s), x = e^(m + z s) - 1."""
    zs = F.col("z_mad") * F.col("s")
    return scores.select("station_id", "hour_ts", F.exp(zs).alias("ratio_rec"),
                         F.expm1(F.col("m") + zs).alias("x_recovered"))


def rolling_mad_scores(hourly: DataFrame, days: int = YEAR_DAYS, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Score every station-hour against its own previous year of the same weekday and hour.

    History is the non-null x with hour_ts - days <= earlier < hour_ts (the
    scored hour excluded).  A range frame over the key's timeline collects
    at most 52 values per row; rows with fewer than ``min_weeks`` are not scored.
    """
    vals = hourly.where(F.col("x").isNotNull()).select(
        *KEY, "hour_ts", "x", F.unix_seconds("hour_ts").alias("_t"))
    w = Window.partitionBy(*KEY).orderBy("_t").rangeBetween(-days * 86400, -1)
    hist = vals.select("station_id", "hour_ts", "x", F.collect_list("x").over(w).alias("xs"))
    return (stats.with_robust_baseline(hist, "xs", ["station_id", "hour_ts", "x"])
            .where(F.col("n") >= min_weeks)
            .select("station_id", "hour_ts", "x", "n", "m", "s",
                    stats.z_score(F.col("x"), F.col("m"), F.col("s")).alias("z_mad")))


def calibrate_thresholds(scores: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Per-station low and high empirical quantiles of z_mad (exact, linear interpolation)."""
    q = F.percentile("z_mad", F.array(F.lit(lo), F.lit(hi)))
    return (scores.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
            .select("station_id", "n_scores", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi")))


def calibrate_thresholds_approx(scores: DataFrame, lo: float = 0.01, hi: float = 0.99,
                                accuracy: int = 10_000) -> DataFrame:
    """As :func:`calibrate_thresholds` with a streaming quantile sketch per station."""
    q = F.percentile_approx("z_mad", [lo, hi], accuracy)
    return (scores.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
            .select("station_id", "n_scores", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi")))


def anomaly_flags(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Station-hours whose score lies above hi ('high') or below lo ('low')."""
    j = scores.join(thresholds.select("station_id", "lo", "hi"), "station_id")
    flag = F.when(F.col("z_mad") > F.col("hi"), "high").when(F.col("z_mad") < F.col("lo"), "low")
    return (j.select("station_id", "hour_ts", "x", "z_mad", flag.alias("flag"),
                     F.when(F.col("z_mad") > F.col("hi"), F.col("hi")).otherwise(F.col("lo")).alias("threshold"))
            .where(F.col("flag").isNotNull()))


def incidents(hourly: DataFrame, scores: DataFrame, thresholds: DataFrame, start: dt.datetime, end: dt.datetime,
              margin: float = 1e-9) -> DataFrame:
    """Longest runs of hours in which a station was silent, unusually high or unusually low, in ``[start, end)``.

    Silent hours have no row or no counter; they are found as gaps between
    counted hours, so a station that never reported is one incident.  High
    and low hours have a score beyond the station's thresholds by more than
    ``margin``; ``delta`` sums up what they differ from the expected count.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    in_window = (F.col("hour_ts") >= F.lit(start)) & (F.col("hour_ts") < F.lit(end))
    counted = hourly.where(in_window & F.col("x").isNotNull()).select("station_id", "hour_ts")
    closing = hourly.select("station_id").distinct().select("station_id", F.lit(end).alias("hour_ts"))
    by_time = Window.partitionBy("station_id").orderBy("hour_ts")
    silent = (counted.unionByName(closing)
              .select("station_id", F.coalesce(F.lag("hour_ts").over(by_time) + hour, F.lit(start)).alias("start_ts"),
                      F.col("hour_ts").alias("end_ts"))
              .where("start_ts < end_ts")
              .select("*", F.lit("silent").alias("state"),
                      F.expr("timestampdiff(HOUR, start_ts, end_ts)").alias("n_hours"),
                      F.lit(None).cast("double").alias("peak_z"), F.lit(None).cast("double").alias("delta")))
    state = (F.when(F.col("z_mad") - F.col("hi") > margin, "high")
             .when(F.col("lo") - F.col("z_mad") > margin, "low"))
    unusual = (scores.where(in_window).join(thresholds.select("station_id", "lo", "hi"), "station_id")
               .withColumn("state", state).where(F.col("state").isNotNull()))
    # Hours of one run keep the same distance to their place among the station's hours of that state.
    place = F.row_number().over(Window.partitionBy("station_id", "state").orderBy("hour_ts"))
    runs = unusual.withColumn("run", F.floor(F.unix_seconds("hour_ts") / 3600) - place).groupBy("station_id", "state", "run").agg(
        F.min("hour_ts").alias("start_ts"), (F.max("hour_ts") + hour).alias("end_ts"), F.count(F.lit(1)).alias("n_hours"),
        F.when(F.col("state") == "high", F.max("z_mad")).otherwise(F.min("z_mad")).alias("peak_z"),
        F.sum(F.col("x") - F.expm1("m")).alias("delta")).drop("run")
    columns = ["station_id", "start_ts", "end_ts", "state", "n_hours", "peak_z", "delta"]
    return silent.select(columns).unionByName(runs.select(columns))
