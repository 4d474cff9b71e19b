"""Registry operators: current equipment, as-of matching, overlaps and merges.

The registry has a handful of periods per station, so per-station work is
small.  The as-of match joins the lake to those few periods per station and
keeps the best one per file, which is a bounded fan-out rather than a range
join over all periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions.parsing import utc_date
from starcube.operators.matching import ACTIVE_YES, usable_periods
from starcube.sources.schemas import REGISTRY_COLUMNS

CURRENT_COLUMNS = ["station", "network", "sensor", "sensor_serial", "das", "das_serial", "valid_from", "valid_to",
                   "active"]

# Most recent first: latest start, then latest end with an open end latest of
# all, then equipment serials ascending (nulls first) to break the last ties.
def _recency() -> list:
    return [F.col("valid_from").desc(), F.col("valid_to").isNull().desc(), F.col("valid_to").desc(),
            F.col("sensor").asc_nulls_first(), F.col("sensor_serial").asc_nulls_first(),
            F.col("das").asc_nulls_first(), F.col("das_serial").asc_nulls_first()]


def latest_configuration(registry: DataFrame) -> DataFrame:
    """The most recent usable equipment period of each (station, network)."""
    rows = usable_periods(registry).filter(
        F.col("station").isNotNull() & F.col("network").isNotNull() & F.col("valid_from").isNotNull())
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("station", "network").orderBy(*_recency())))
    return ranked.filter(F.col("_rank") == 1).select(*CURRENT_COLUMNS)


def asof_configuration(current_lake: DataFrame, registry: DataFrame) -> DataFrame:
    """For each file, the usable period that most recently started on or before its UTC start date.

    Periods are first reduced to one per (station, network, valid_from) by
    the recency order; each file then meets only its station's periods, and
    the latest start wins.  Files without such a period keep null columns.
    """
    periods = usable_periods(registry).filter(
        F.col("station").isNotNull() & F.col("network").isNotNull() & F.col("valid_from").isNotNull())
    best = periods.withColumn("_rank", F.row_number().over(
        Window.partitionBy("station", "network", "valid_from").orderBy(*_recency()))).filter(F.col("_rank") == 1)
    reg = best.select(*[F.col(c).alias("r_" + c) for c in ["station", "network", "sensor", "sensor_serial",
                                                           "valid_from", "valid_to"]])
    files = current_lake.filter(F.col("start_ts").isNotNull()).select("filename", "start_ts", "station", "network")
    cond = ((files["station"] == reg["r_station"]) & (files["network"] == reg["r_network"])
            & (reg["r_valid_from"] <= utc_date(files["start_ts"])))
    joined = files.join(reg, cond, "left")
    picked = joined.groupBy("filename", "start_ts").agg(
        F.max_by(F.struct("r_sensor", "r_sensor_serial", "r_valid_from", "r_valid_to"), "r_valid_from").alias("_p"))
    return picked.select("filename", "start_ts", F.col("_p.r_sensor").alias("sensor"),
                         F.col("_p.r_sensor_serial").alias("sensor_serial"),
                         F.col("_p.r_valid_from").alias("valid_from"), F.col("_p.r_valid_to").alias("valid_to"))


def period_overlaps(registry: DataFrame) -> DataFrame:
    """Pairs of distinct periods of one station and network that overlap in time.

    A period's end is open when ``valid_to`` is null or the flag is 'Sim'.
    Periods are ordered by (valid_from, end) with open ends last; b overlaps
    a when it starts on or before a's end.  A shared handover day counts as
    one day of overlap.
    """
    periods = (usable_periods(registry).filter(F.col("valid_from").isNotNull())
               .select("station", "network", "valid_from",
                       F.when(F.col("valid_to").isNull() | (F.col("active") == F.lit(ACTIVE_YES)), F.lit(None))
                       .otherwise(F.col("valid_to")).cast("date").alias("end"))
               .dropDuplicates())
    a = periods.select(*[F.col(c).alias(c + "_a") for c in periods.columns])
    b = periods.select(*[F.col(c).alias(c + "_b") for c in periods.columns])
    end_a_key = F.coalesce(F.col("end_a"), F.lit("9999-12-31").cast("date"))
    end_b_key = F.coalesce(F.col("end_b"), F.lit("9999-12-31").cast("date"))
    a_before_b = ((F.col("valid_from_a") < F.col("valid_from_b"))
                  | ((F.col("valid_from_a") == F.col("valid_from_b"))
                     & ((end_a_key < end_b_key) | ((end_a_key == end_b_key) & F.col("end_a").isNotNull()
                                                    & F.col("end_b").isNull()))))
    cond = ((F.col("station_a") == F.col("station_b")) & (F.col("network_a") == F.col("network_b")) & a_before_b
            & (F.col("end_a").isNull() | (F.col("valid_from_b") <= F.col("end_a"))))
    pairs = a.join(b, cond, "inner")
    last_day = F.when(F.col("end_a").isNull(), F.col("end_b")).when(F.col("end_b").isNull(), F.col("end_a")) \
        .otherwise(F.least("end_a", "end_b"))
    return pairs.select(
        F.col("station_a").alias("station"), F.col("network_a").alias("network"),
        F.col("valid_from_a").alias("from_a"), F.col("end_a"), F.col("valid_from_b").alias("from_b"), F.col("end_b"),
        (F.datediff(last_day, F.col("valid_from_b")) + F.lit(1)).cast("int").alias("overlap_days"))


IDENTITY = ["station", "network", "valid_from"]


def merge_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Registry with later exports merged in: the latest export of a period wins.

    A period is identified by (station, network, valid_from); a null field
    never matches, so such update rows are inserted and such registry rows
    are kept.  Registry rows of other periods stay as they are, repeats
    included.
    """
    latest_time = Window.partitionBy(*IDENTITY)
    newest = (updates.withColumn("_newest", F.max("exported_at").over(latest_time))
              .filter(F.col("exported_at") == F.col("_newest")).select(*REGISTRY_COLUMNS).dropDuplicates())
    identities = newest.select(*IDENTITY).filter(
        F.col("station").isNotNull() & F.col("network").isNotNull() & F.col("valid_from").isNotNull()).dropDuplicates()
    kept = registry.join(identities, IDENTITY, "left_anti")
    return kept.select(*REGISTRY_COLUMNS).unionByName(newest)


def changed_stations(before: DataFrame, after: DataFrame) -> DataFrame:
    """(station, network) pairs whose registry rows differ between two versions."""
    gone = before.exceptAll(after).select("station", "network")
    new = after.exceptAll(before).select("station", "network")
    return gone.unionByName(new).dropDuplicates()


def registry_history(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each period, with the export that began it and the one that replaced it.

    A period is identified by (station, network, valid_from); rows with a null
    there are left out.  A version is a set of rows: first those of ``registry``
    (``recorded_from`` is null), then those of each later export.  An export that
    repeats the version before it starts none.  ``recorded_to`` is null for the
    current version.  Sets are compared by their size and two sums of row hashes,
    so no task has to gather one.
    """
    unknown = F.lit(None).cast("timestamp")
    rows = registry.select(*REGISTRY_COLUMNS, unknown.alias("recorded_from")).unionByName(
        updates.select(*REGISTRY_COLUMNS, F.col("exported_at").alias("recorded_from")))
    rows = rows.dropna(subset=IDENTITY).dropDuplicates()
    content = [*REGISTRY_COLUMNS, *[F.isnull(c) for c in REGISTRY_COLUMNS]]  # hashing skips nulls
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)"))
    sets = rows.groupBy(*IDENTITY, "recorded_from").agg(F.struct(F.count("*"), total(1), total(2)).alias("set"))
    in_time = Window.partitionBy(*IDENTITY).orderBy(F.col("recorded_from").asc_nulls_first())
    versions = (sets.withColumn("before", F.lag("set").over(in_time)).filter(~F.col("set").eqNullSafe(F.col("before")))
                .withColumn("recorded_to", F.lead("recorded_from").over(in_time)))
    started = versions.select(*[F.col(c).alias(f"v_{c}") for c in IDENTITY], F.col("recorded_from").alias("v_from"), "recorded_to")
    same = [rows[c] == started[f"v_{c}"] for c in IDENTITY] + [rows["recorded_from"].eqNullSafe(started["v_from"])]
    return rows.join(started, same).select(*REGISTRY_COLUMNS, "recorded_from", "recorded_to")
