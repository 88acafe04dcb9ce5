"""Subscriber mobility: traces, habits, impossible moves, co-location and SIM changes.

All inputs are positions holding each event_id once.  Pair-producing
operators only pair subscribers inside one (cell, time bin) after crowded
bins are dropped, so no group ever emits more than max_bin^2 pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellscope.functions import calendar, geo
from cellscope.operators import sequence

SLOT_SECONDS = 900
MAX_BIN = 200
TASK_ROWS = 100_000  # positions whose company one task gathers by subscriber


# ---------------------------------------------------------------- traces and habits

def compress_trace(pos: DataFrame, bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Ordered cell trace per imsi with consecutive repeats of a cell merged into one visit.

    Runs are numbered by a bucketed two-level scan (see
    :mod:`cellscope.operators.sequence`), so a very active subscriber is
    spread over many tasks.
    """
    runs = sequence.run_numbers(pos.select("imsi", "ts", "event_id", "cgi"), "imsi", ["ts", "event_id"], "cgi",
                                bucket_seconds)
    return (runs.groupBy("imsi", "seq")
            .agg(F.first("cgi").alias("cgi"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n"))
            .select("imsi", "seq", "cgi", "first_ts", "last_ts", "n"))


def pattern_of_life(pos: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` cells per imsi, ISO weekday and hour, ties to the smaller cgi."""
    counts = (pos.select("imsi", calendar.iso_dow(F.col("ts")).alias("dow"), F.hour("ts").alias("hour"), "cgi")
              .groupBy("imsi", "dow", "hour", "cgi").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("imsi", "dow", "hour").orderBy(F.desc("n"), "cgi")
    return (counts.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
            .select("imsi", "dow", "hour", F.col("rank").cast("int").alias("rank"), "cgi", "n"))


def home_work(pos: DataFrame) -> DataFrame:
    """Commonest night cell (home) and office-hours cell (work) per imsi, ties to the smaller cgi."""
    flagged = pos.select("imsi", "cgi", calendar.is_night(F.col("ts")).alias("night"),
                         calendar.is_office(F.col("ts")).alias("office"))
    per = flagged.groupBy("imsi", "cgi").agg(
        F.count(F.when(F.col("night"), 1)).alias("nn"), F.count(F.when(F.col("office"), 1)).alias("no"))
    best = per.groupBy("imsi").agg(
        F.min(F.when(F.col("nn") > 0, F.struct((-F.col("nn")).alias("k"), F.col("cgi").alias("cgi")))).alias("h"),
        F.min(F.when(F.col("no") > 0, F.struct((-F.col("no")).alias("k"), F.col("cgi").alias("cgi")))).alias("w"),
        F.sum("nn").alias("n_night"), F.sum("no").alias("n_office"))
    return best.select("imsi", F.col("h.cgi").alias("home_cgi"), F.col("w.cgi").alias("work_cgi"),
                       F.col("n_night").cast("long").alias("n_night"), F.col("n_office").cast("long").alias("n_office"))


def night_cells(pos: DataFrame) -> DataFrame:
    """Distinct (imsi, cgi) seen at night."""
    return pos.where(calendar.is_night(F.col("ts"))).select("imsi", "cgi").distinct()


def teleports(pos: DataFrame, max_kmh: float = 200.0,
              bucket_seconds: int = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive positions on different cells further apart than ``max_kmh`` allows.

    km > max_kmh * hours needs no division, so two cells at the same
    instant with km > 0 count.  The previous position comes from a
    bucketed two-level scan, not a window over a subscriber's whole history.
    """
    p = pos.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("imsi", "event_id", "cgi", "ts", "lat", "lon")
    prev = sequence.with_previous(p, "imsi", ["ts", "event_id"], ["event_id", "cgi", "ts", "lat", "lon"],
                                  bucket_seconds).withColumnRenamed("prev", "p")
    km = geo.planar_km(F.col("lat"), F.col("lon"), F.col("p.lat"), F.col("p.lon"))
    hours = (F.unix_micros("ts") - F.unix_micros(F.col("p.ts"))) / 3.6e9
    return (prev.where(F.col("p").isNotNull() & (F.col("p.cgi") != F.col("cgi")))
            .select("imsi", F.col("p.event_id").alias("from_event_id"), F.col("event_id").alias("to_event_id"),
                    F.col("p.cgi").alias("from_cgi"), F.col("cgi").alias("to_cgi"), km.alias("km"), hours.alias("hours"))
            .where(F.col("km") > F.lit(max_kmh) * F.col("hours")))


# ---------------------------------------------------------------- co-location

def presence(pos: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Distinct (imsi, cgi, time_bin) with time_bin the start of the UTC slot."""
    return _slots(pos, slot_seconds).distinct()


def _slots(pos: DataFrame, slot_seconds: int) -> DataFrame:
    return pos.select("imsi", "cgi", calendar.bin_start(F.col("ts"), slot_seconds).alias("time_bin"))


def uncrowded(pres: DataFrame, max_bin: int = MAX_BIN, key: tuple[str, str] = ("cgi", "time_bin")) -> DataFrame:
    """Presence rows of (cell, bin) groups with at most ``max_bin`` distinct subscribers.

    Occupancy is a partial aggregate; a crowded group is dropped before any
    pairing, so the pair join never sees more than max_bin rows per key.
    """
    occ = pres.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_bin).select(*key)
    return pres.join(occ, list(key), "left_semi")


def _by_imsi() -> WindowSpec:
    return Window.partitionBy("cgi", "time_bin").orderBy("imsi")


def small_company(pos: DataFrame, slot_seconds: int = SLOT_SECONDS, max_bin: int = MAX_BIN) -> DataFrame:
    """:func:`presence` in cells and bins with at most ``max_bin`` distinct subscribers; repeated positions change nothing.

    Positions are shuffled and sorted once; repeats are dropped and
    subscribers counted in that order, without tables in memory.
    """
    n = F.count(F.lit(1)).over(_by_imsi().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (_slots(pos, slot_seconds).where(F.col("cgi").isNotNull() & F.col("time_bin").isNotNull())
            .select("*", F.row_number().over(_by_imsi()).alias("_row"), F.lag("imsi").over(_by_imsi()).alias("_before"))
            .where((F.col("_row") == 1) | ~F.col("_before").eqNullSafe(F.col("imsi")))
            .withColumn("_n", n).where(F.col("_n") <= max_bin).select("imsi", "cgi", "time_bin"))


def _with_smaller(kept: DataFrame) -> DataFrame:
    """Each presence row with the smaller subscribers in its cell and bin."""
    return kept.withColumn("smaller", F.collect_list("imsi").over(_by_imsi().rowsBetween(Window.unboundedPreceding, -1)))


def _pairs(company: DataFrame) -> DataFrame:
    return company.select(F.explode("smaller").alias("a"), F.col("imsi").alias("b"), "cgi", "time_bin")


def colocation_by_pair(pos: DataFrame, slot_seconds: int = SLOT_SECONDS, max_bin: int = MAX_BIN,
                       calls: DataFrame | None = None) -> DataFrame:
    """:func:`colocation` with all rows of a pair in one partition, for grouping by pair.

    Lists of company are shuffled instead of pairs, so a pair takes one
    number there.  The more positions, the more partitions, so that the
    pairs of one task stay few.

    ``calls`` (columns imsi and peer) add a row without cell and bin for each
    call, in the partition of its pair, so that neither has to be shuffled
    again to find the other.
    """
    company = _with_smaller(small_company(pos, slot_seconds, max_bin)).where(F.size("smaller") > 0)
    if calls is not None:
        company = company.unionByName(calls.select(
            F.greatest("imsi", "peer").alias("imsi"), F.array(F.least("imsi", "peer")).alias("smaller")), allowMissingColumns=True)
    parts = pos.count() // TASK_ROWS
    few = parts <= int(pos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _pairs(company.repartition("imsi") if few else company.repartition(parts, "imsi"))


def colocation(pos: DataFrame, slot_seconds: int = SLOT_SECONDS, max_bin: int = MAX_BIN,
               seeds: DataFrame | None = None) -> DataFrame:
    """(a, b, cgi, time_bin) for subscribers a < b in one uncrowded cell and bin.

    With ``seeds`` (a column ``imsi``), only pairs that hold a seed.
    """
    kept = small_company(pos, slot_seconds, max_bin)
    if seeds is None:
        return _pairs(_with_smaller(kept))
    l = kept.join(seeds.select("imsi").distinct(), "imsi", "left_semi").select(F.col("imsi").alias("seed"), "cgi", "time_bin")
    pairs = l.join(kept, ["cgi", "time_bin"]).where(F.col("seed") != F.col("imsi"))
    return pairs.select(F.least("seed", "imsi").alias("a"), F.greatest("seed", "imsi").alias("b"), "cgi", "time_bin").distinct()


def colocation_neighbors(pos: DataFrame, stations: DataFrame, km: float = 1.0,
                         slot_seconds: int = SLOT_SECONDS, max_bin: int = MAX_BIN) -> DataFrame:
    """(a, b, time_bin) for a < b in one bin on uncrowded cells that are equal or neighbours.

    Cells without coordinates, or missing from the stations, pair only
    with themselves.  Subscribers meet in the squares of a grid, so the rows
    shuffled do not grow with the number of cells that lie close together.
    """
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(F.col("id").alias("cgi"), "lat", "lon")
    kept = small_company(pos, slot_seconds, max_bin).join(located, "cgi", "left")
    # Two subscribers with one place each in a bin can meet there only once.
    moving = F.count(F.lit(1)).over(Window.partitionBy("imsi", "time_bin")) > 1
    places = kept.withColumn("moving", moving)
    side = 2 * km
    dlat, dlon = km * 1.001 / geo.KM_PER_DEG_LAT, km * 1.001 / geo.KM_PER_DEG_LON  # a little more, for rounding

    def square(dy: float = 0.0, dx: float = 0.0) -> list[Column]:
        """The square at a distance from the place; each cell without coordinates has its own."""
        gy, gx = geo.grid_cell(F.col("lat") + dy, F.col("lon") + dx, side)
        return [F.coalesce(gy, F.col("cgi").cast("long")), F.coalesce(gx, F.lit(-2 ** 62))]

    (y0, x0), (y1, x1) = square(-dlat, -dlon), square(dlat, dlon)
    near = (places.select("*", F.explode(F.sequence(y0, y1)).alias("gy"), x0.alias("x0"), x1.alias("x1"))
            .select("time_bin", "gy", F.explode(F.sequence("x0", "x1")).alias("gx"), "moving",
                    F.col("imsi").alias("a"), F.col("cgi").alias("i"), F.col("lat").alias("lat_i"), F.col("lon").alias("lon_i")))
    gy, gx = square()
    there = places.select("time_bin", gy.alias("gy"), gx.alias("gx"), F.col("moving").alias("moving_b"),
                          F.col("imsi").alias("b"), "cgi", "lat", "lon")

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        close = geo.planar_km(F.col("lat_i"), F.col("lon_i"), F.col("lat"), F.col("lon")) <= km
        return left.join(right, ["time_bin", "gy", "gx"]).where((F.col("i") == F.col("cgi")) | close)

    once = met(near.where(~F.col("moving")), there.where(~F.col("moving_b"))).where(F.col("a") < F.col("b")).select("a", "b", "time_bin")
    often = met(near.where("moving"), there).where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "time_bin").distinct()
    return once.unionByName(often)


def co_travel(coloc: DataFrame, min_cells: int = 2, min_days: int = 2) -> DataFrame:
    """Pairs co-located in at least ``min_cells`` distinct cells and ``min_days`` distinct UTC days.

    A pair's cells and days are few, so both are counted as sets in one
    pass; two distinct counts would double the table of pairs.  Pairs with a
    row without a cell, which stands for a call, are left out.
    """
    def n(column) -> Column:
        return F.size(F.collect_set(column)).cast("long")

    return (coloc.groupBy("a", "b")
            .agg(n("cgi").alias("n_cells"), n(F.to_date("time_bin")).alias("n_days"), F.every(F.col("cgi").isNotNull()).alias("_apart"))
            .where((F.col("n_cells") >= min_cells) & (F.col("n_days") >= min_days) & F.col("_apart")).drop("_apart"))


def companions(pos: DataFrame, seeds: DataFrame, slot_seconds: int = SLOT_SECONDS, max_bin: int = MAX_BIN,
               min_cells: int = 2, min_days: int = 2) -> DataFrame:
    """Who met each seed (a column ``imsi``) in an uncrowded cell and bin, how often, and whether they travel together.

    Two seeds that met have a row each.
    """
    kept = small_company(pos, slot_seconds, max_bin)
    own = kept.join(seeds.select("imsi").distinct(), "imsi", "left_semi").withColumnRenamed("imsi", "seed")
    met = own.join(kept.withColumnRenamed("imsi", "companion"), ["cgi", "time_bin"]).where(F.col("seed") != F.col("companion"))
    return (met.groupBy("seed", "companion")
            .agg(F.count(F.lit(1)).alias("n_meetings"), F.size(F.collect_set("cgi")).cast("long").alias("n_cells"),
                 F.size(F.collect_set(F.to_date("time_bin"))).cast("long").alias("n_days"))
            .withColumn("together", (F.col("n_cells") >= min_cells) & (F.col("n_days") >= min_days)))


def commute_flows(pos: DataFrame, stations: DataFrame, precision: int = 5) -> DataFrame:
    """Subscribers by the areas of their home and work cells, with the mean distance between these cells.

    Areas are geohashes; the area of a cell without coordinates is null.
    """
    both = home_work(pos).where(F.col("home_cgi").isNotNull() & F.col("work_cgi").isNotNull())
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    cells = stations.where(located).select("id", "lat", "lon", geo.geohash(F.col("lat"), F.col("lon"), precision).alias("area"))
    for end in ("home", "work"):
        both = both.join(cells.select(F.col("id").alias(f"{end}_cgi"), *[F.col(c).alias(f"{end}_{c}") for c in ("lat", "lon", "area")]),
                         f"{end}_cgi", "left")
    km = geo.planar_km(F.col("home_lat"), F.col("home_lon"), F.col("work_lat"), F.col("work_lon"))
    return both.groupBy("home_area", "work_area").agg(F.count(F.lit(1)).alias("n_imsi"), F.avg(km).alias("mean_km"))


def convening(pos: DataFrame, slot_seconds: int = SLOT_SECONDS, min_size: int = 3, max_bin: int = MAX_BIN) -> DataFrame:
    """Groups of min_size..max_bin distinct subscribers in one cell and slot, members sorted.

    Crowded bins are dropped by count before any member list is built, so
    no list ever exceeds ``max_bin`` ids.
    """
    kept = small_company(pos, slot_seconds, max_bin)
    return (kept.groupBy("cgi", "time_bin")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("imsi")).alias("members"))
            .where(F.col("n") >= min_size)
            .select("cgi", "time_bin", "n", "members"))


# ---------------------------------------------------------------- SIM changes and shared habits

def same_night_cells(pos: DataFrame) -> DataFrame:
    """Subscribers sharing exactly the same non-empty set of night cells (two or more)."""
    sets = night_cells(pos).groupBy("imsi").agg(F.sort_array(F.collect_list("cgi")).alias("cells"))
    return (sets.groupBy("cells")
            .agg(F.sort_array(F.collect_list("imsi")).alias("members"), F.count(F.lit(1)).alias("n_members"))
            .where(F.col("n_members") >= 2))


def jaccard_pairs(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Exact set-similarity join: (l, r, shared, jaccard) with jaccard >= threshold.

    ``left`` and ``right`` hold (id, item) rows.  Prefix filtering: items are
    ordered rarest first; two sets with Jaccard >= t must share an item
    among the first |x| - floor(t |x|) + 1 items of each, so only those
    prefixes are joined and every candidate is then verified exactly.  Hot
    items sort last and rarely enter a prefix.  Ids with equal sets form one
    class on either side; classes are compared, and members added afterwards.
    """
    items = (left.select("item").unionByName(right.select("item"))
             .groupBy("item").agg(F.count(F.lit(1)).alias("_f")))

    def classes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Distinct sets, named by their smallest id, and the class of every id."""
        sets = (df.join(items, "item").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("_f", "item"))).alias("_s"))
                .select("id", F.col("_s.item").alias("items")))
        size = F.size("items")
        plen = F.least(size, size - F.floor(F.lit(threshold) * size).cast("int") + 1)
        named = sets.groupBy("items").agg(F.min("id").alias("class"))
        return (named.select("class", "items", size.alias("n"), F.slice("items", 1, plen).alias("prefix")),
                sets.join(named, "items").select("id", "class"))

    (ls, l_members), (rs, r_members) = classes(left), classes(right)
    lp = ls.select(F.col("class").alias("lc"), F.explode("prefix").alias("item"))
    rp = rs.select(F.col("class").alias("rc"), F.explode("prefix").alias("item"))
    cand = lp.join(rp, "item").select("lc", "rc").distinct()
    ver = (cand.join(ls.select(F.col("class").alias("lc"), F.col("items").alias("li"), F.col("n").alias("ln")), "lc")
           .join(rs.select(F.col("class").alias("rc"), F.col("items").alias("ri"), F.col("n").alias("rn")), "rc")
           .select("lc", "rc", F.size(F.array_intersect("li", "ri")).cast("long").alias("shared"), "ln", "rn"))
    similar = (ver.select("lc", "rc", "shared", (F.col("shared") / (F.col("ln") + F.col("rn") - F.col("shared"))).alias("jaccard"))
               .where(F.col("jaccard") >= threshold))
    return (similar.join(l_members.select(F.col("id").alias("l"), F.col("class").alias("lc")), "lc")
            .join(r_members.select(F.col("id").alias("r"), F.col("class").alias("rc")), "rc").select("l", "r", "shared", "jaccard"))


def sim_change(pos: DataFrame, split_ts, min_jaccard: float = 0.6) -> DataFrame:
    """(old, new, shared, jaccard): an id gone silent at ``split_ts`` and a new one with matching night cells."""
    before = pos.where(F.col("ts") < F.lit(split_ts))
    after = pos.where(F.col("ts") >= F.lit(split_ts))
    ids_before = before.select("imsi").distinct()
    ids_after = after.select("imsi").distinct()
    old = ids_before.join(ids_after, "imsi", "left_anti")
    new = ids_after.join(ids_before, "imsi", "left_anti")
    n_old = night_cells(before).join(old, "imsi", "left_semi").select(F.col("imsi").alias("id"), F.col("cgi").alias("item"))
    n_new = night_cells(after).join(new, "imsi", "left_semi").select(F.col("imsi").alias("id"), F.col("cgi").alias("item"))
    return jaccard_pairs(n_old, n_new, min_jaccard).select(
        F.col("l").alias("old"), F.col("r").alias("new"), "shared", "jaccard")
