"""Recording coverage per station: gaps, daily availability and overlapping files.

One station may hold a large share of all files, so no step groups a whole
station's files into one task.  Intervals are first cut at UTC midnight and
merged per (station, network, day); per-station steps then see at most one
summary row per covered day.  Overlap pairs are searched within
(station, network, channel, day) buckets, so each file meets only the files
recorded near it in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions.parsing import seconds_between

# What coverage needs to know of a file.
RECORDED = ["station", "network", "start_ts", "end_ts"]


def recorded_intervals(current: DataFrame) -> DataFrame:
    """(station, network, start_ts, end_ts) of files with a proper interval."""
    return current.filter(
        F.col("station").isNotNull() & F.col("network").isNotNull() & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
    ).select(*RECORDED)


def day_pieces(intervals: DataFrame) -> DataFrame:
    """Cut each closed interval at UTC midnights into per-day pieces."""
    days = F.sequence(F.to_date("start_ts"), F.to_date("end_ts"), F.expr("INTERVAL 1 DAY"))
    exploded = intervals.select("station", "network", "start_ts", "end_ts", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp")
    return exploded.select(
        "station", "network", "day",
        F.greatest(F.col("start_ts"), day_start).alias("piece_start"),
        F.least(F.col("end_ts"), day_start + F.expr("INTERVAL 1 DAY")).alias("piece_end"))


def merge_islands(pieces: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Merge intervals per ``keys`` into maximal islands of touching or overlapping intervals."""
    order = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    reach = F.max(F.col(end)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn("_new", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0))
    numbered = flagged.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def daily_islands(current: DataFrame) -> DataFrame:
    return merge_islands(day_pieces(recorded_intervals(current)), ["station", "network", "day"],
                         "piece_start", "piece_end")


def daily_availability(current: DataFrame) -> DataFrame:
    """Share of each UTC day covered by a station's recordings."""
    islands = daily_islands(current)
    covered = islands.groupBy("station", "network", "day").agg(
        F.sum(seconds_between(F.col("piece_end"), F.col("piece_start"))).alias("covered_s"))
    return covered.withColumn("availability", F.col("covered_s") / F.lit(86400.0))


def recording_gaps(current: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Uncovered spans longer than ``threshold_s`` between a station's first and last file.

    Gaps inside a day lie between consecutive islands of that day, found
    with a window per (station, network, day).  Gaps across midnight lie
    between the last coverage of one covered day and the first coverage of
    the next; those come from a summary with one row per covered day, so the
    per-station window sees days, never files.
    """
    islands = daily_islands(current)
    in_day = Window.partitionBy("station", "network", "day").orderBy("piece_start")
    within = islands.select("station", "network", F.lag("piece_end").over(in_day).alias("gap_start"),
                            F.col("piece_start").alias("gap_end"))
    days = islands.groupBy("station", "network", "day").agg(F.min("piece_start").alias("first_start"),
                                                            F.max("piece_end").alias("last_end"))
    by_day = Window.partitionBy("station", "network").orderBy("day")
    across = days.select("station", "network", F.lag("last_end").over(by_day).alias("gap_start"),
                         F.col("first_start").alias("gap_end"))
    gaps = within.unionByName(across).filter(F.col("gap_start").isNotNull() & (F.col("gap_end") > F.col("gap_start")))
    gaps = gaps.withColumn("gap_s", seconds_between(F.col("gap_end"), F.col("gap_start")))
    return gaps.filter(F.col("gap_s") > F.lit(threshold_s))


def simultaneous_stations(current: DataFrame) -> DataFrame:
    """How many stations of a network recorded at once: one row per network and span in which that number stays the same.

    A station records from a file's start to just before its end; files that end
    when they start play no part.  Stations are counted within each UTC day, where
    every recording begins and ends anew, so no task holds more than a network's
    day.  Spans that touch at midnight with equal numbers are then joined, among
    the first and last span of each day only.
    """
    proper = recorded_intervals(current).filter("end_ts > start_ts")
    pieces = day_pieces(proper).filter("piece_end > piece_start")
    islands = merge_islands(pieces, ["station", "network", "day"], "piece_start", "piece_end")
    changes = (islands.select("network", "day", F.explode(F.create_map("piece_start", F.lit(1), "piece_end", F.lit(-1))).alias("span_start", "change"))
               .groupBy("network", "day", "span_start").agg(F.sum("change").alias("change")).filter("change != 0"))
    in_day = Window.partitionBy("network", "day").orderBy("span_start")
    spans = (changes.withColumns({"stations": F.sum("change").over(in_day), "span_end": F.lead("span_start").over(in_day)})
             .filter("stations > 0").select("network", "span_start", "span_end", "stations"))

    at_midnight = lambda c: F.col(c) == F.date_trunc("day", c)
    edge = at_midnight("span_start") | at_midnight("span_end")
    by_time = Window.partitionBy("network").orderBy("span_start")
    goes_on = (F.lag("span_end").over(by_time) == F.col("span_start")) & (F.lag("stations").over(by_time) == F.col("stations"))
    joined = (spans.filter(edge).withColumn("begins", F.when(goes_on, 0).otherwise(1))
              .withColumn("run", F.sum("begins").over(by_time)).groupBy("network", "run", "stations")
              .agg(F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")))
    return spans.filter(~edge).unionByName(joined.select(*spans.columns))


def channel_of(filename: Column) -> Column:
    """Fourth '.'-separated field of the file name after its last '/'."""
    base = F.substring_index(filename, "/", -1)
    return F.get(F.split(base, r"\."), 3)


def overlapping_files(current: DataFrame) -> DataFrame:
    """Pairs of different files of one station, network and channel whose intervals overlap.

    Each file is listed under every UTC day it touches; a pair is reported
    only under the day on which its overlap begins, so no pair repeats.
    """
    files = current.filter(
        F.col("station").isNotNull() & F.col("network").isNotNull() & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
    ).select("filename", "station", "network", channel_of(F.col("filename")).alias("channel"), "start_ts", "end_ts")
    files = files.filter(F.col("channel").isNotNull())
    days = F.sequence(F.to_date("start_ts"), F.greatest(F.to_date("end_ts"), F.to_date("start_ts")),
                      F.expr("INTERVAL 1 DAY"))
    bucketed = files.withColumn("day", F.explode(days))
    a = bucketed.select(*[F.col(c).alias(c + "_a") for c in bucketed.columns])
    b = bucketed.select(*[F.col(c).alias(c + "_b") for c in bucketed.columns])
    cond = ((F.col("station_a") == F.col("station_b")) & (F.col("network_a") == F.col("network_b"))
            & (F.col("channel_a") == F.col("channel_b"))
            & (F.col("day_a") == F.col("day_b")) & (F.col("filename_a") < F.col("filename_b"))
            & (F.col("start_ts_a") < F.col("end_ts_b")) & (F.col("start_ts_b") < F.col("end_ts_a")))
    pairs = a.join(b, cond, "inner")
    overlap_start = F.greatest("start_ts_a", "start_ts_b")
    overlap_end = F.least("end_ts_a", "end_ts_b")
    first_day = pairs.filter(F.to_date(overlap_start) == F.col("day_a"))
    return first_day.select(
        F.col("station_a").alias("station"), F.col("network_a").alias("network"),
        F.col("channel_a").alias("channel"), F.col("filename_a").alias("file_a"), F.col("filename_b").alias("file_b"),
        seconds_between(overlap_end, overlap_start).alias("overlap_s"))
