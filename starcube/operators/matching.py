"""Matching lake files to the registry periods valid on their start date.

The registry is small next to the lake and grows only with the number of
stations, so these joins are plain equi-joins on (station, network) with the
date test as a residual condition.  Spark broadcasts the registry when its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join otherwise; adaptive skew handling splits the hot
station's partition in that case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.parsing import utc_date

ACTIVE_YES = "Sim"
ACTIVE_NO = "Não"


def usable_periods(registry: DataFrame) -> DataFrame:
    """Drop open periods flagged inactive or carrying no flag.

    A row is kept unless ``valid_to`` is null and ``active`` is exactly
    'Não' or null; every closed period is kept.
    """
    return registry.filter(
        F.col("valid_to").isNotNull() | (F.col("active").isNotNull() & (F.col("active") != F.lit(ACTIVE_NO)))
    )


def in_period(day: Column, valid_from: Column, valid_to: Column, active: Column) -> Column:
    """Both bounds inclusive; an active ('Sim') period ignores its end date."""
    return (day >= valid_from) & ((day <= valid_to) | (active == F.lit(ACTIVE_YES)))


def _prefixed(registry: DataFrame, prefix: str = "r_") -> DataFrame:
    return registry.select(*[F.col(c).alias(prefix + c) for c in registry.columns])


def _same_station(lake: DataFrame, reg: DataFrame) -> Column:
    return (lake["station"] == reg["r_station"]) & (lake["network"] == reg["r_network"])


def candidates(lake: DataFrame, registry: DataFrame) -> DataFrame:
    """Every (lake row, registry row) pair with equal station and network text."""
    reg = _prefixed(registry)
    return (lake.join(reg, _same_station(lake, reg), "inner")
            .select("filename", "start_ts", F.col("r_station").alias("station"), F.col("r_network").alias("network"),
                    F.col("r_valid_from").alias("valid_from"), F.col("r_valid_to").alias("valid_to"),
                    F.col("r_active").alias("active")))


def validity_pairs(lake: DataFrame, usable: DataFrame) -> DataFrame:
    """Lake rows joined to every usable registry row valid on the UTC start date.

    The result keeps all lake columns and adds the registry columns with an
    ``r_`` prefix.  It is not an as-of join: handover days and overlapping
    periods give several rows per file.
    """
    reg = _prefixed(usable)
    day = utc_date(lake["start_ts"])
    cond = _same_station(lake, reg) & in_period(day, reg["r_valid_from"], reg["r_valid_to"], reg["r_active"])
    return lake.join(reg, cond, "inner")


def validity_matches(lake: DataFrame, usable: DataFrame) -> DataFrame:
    return validity_pairs(lake, usable).select(
        "filename", "start_ts", F.col("r_station").alias("station"), F.col("r_network").alias("network"),
        F.col("r_network_name").alias("network_name"), F.col("r_sensor").alias("sensor"),
        F.col("r_sensor_serial").alias("sensor_serial"), F.col("r_valid_from").alias("valid_from"),
        F.col("r_valid_to").alias("valid_to"), F.col("r_active").alias("active"))


def without_period(lake: DataFrame, registry: DataFrame) -> DataFrame:
    """Lake rows with no valid period, repeats kept."""
    reg = _prefixed(usable_periods(registry).select("station", "network", "valid_from", "valid_to", "active"))
    day = utc_date(lake["start_ts"])
    cond = _same_station(lake, reg) & in_period(day, reg["r_valid_from"], reg["r_valid_to"], reg["r_active"])
    return lake.join(reg, cond, "left_anti")


def recovered_files(lake: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows without a period that have one under the codes in their file name.

    A file name starts with network and station, after any folders.  These
    replace the row's ``station`` and ``network``, which are kept as
    ``given_station`` and ``given_network``; ``matches`` counts the periods.
    Periods are counted once per station and day, not per file.
    """
    fields = F.split(F.substring_index("filename", "/", -1), r"\.")
    missed = (without_period(lake, registry).filter(F.size(fields) >= 2)
              .withColumns({"given_station": F.col("station"), "given_network": F.col("network"),
                            "station": F.get(fields, F.lit(1)), "network": F.get(fields, F.lit(0)),
                            "start day": F.date_trunc("day", "start_ts")}))
    days = missed.select("station", "network", F.col("start day").alias("start_ts")).distinct()
    counted = (validity_pairs(days, usable_periods(registry))
               .groupBy(F.col("r_station").alias("station"), F.col("r_network").alias("network"), F.col("start_ts").alias("start day"))
               .agg(F.count("*").alias("matches")))
    return missed.join(counted, ["station", "network", "start day"]).drop("start day")


def unmatched_files(lake: DataFrame, registry: DataFrame) -> DataFrame:
    """Lake rows with no valid period, each with the first reason that applies."""
    missed = without_period(lake, registry)
    known = (registry.select(F.col("station").alias("k_station"), F.col("network").alias("k_network"))
             .dropDuplicates().withColumn("k_known", F.lit(True)))
    flagged = missed.join(known, (missed["station"] == known["k_station"]) & (missed["network"] == known["k_network"]), "left")
    reason = (F.when(F.col("station").isNull() | F.col("network").isNull(), F.lit("null_key"))
              .when(F.col("k_known").isNull(), F.lit("unknown_station"))
              .when(F.col("start_ts").isNull(), F.lit("null_start"))
              .otherwise(F.lit("no_valid_period")))
    return flagged.select("filename", "station", "network", "start_ts", reason.alias("reason"), "npts")


def handover_fanout(lake: DataFrame, registry: DataFrame, minimum: int = 2) -> DataFrame:
    """Files whose start date lies in several usable periods.

    The match count of a lake row depends only on (station, network, start
    date), so periods are counted once for each of these.  Only files of days
    with enough matches are gathered; repeats of a row give one output row.
    """
    day = utc_date(F.col("start_ts")).alias("day")
    days = lake.select("station", "network", day).distinct().select("station", "network", F.col("day").cast("timestamp").alias("start_ts"))
    counted = (validity_pairs(days, usable_periods(registry)).groupBy("station", "network", utc_date(F.col("start_ts")).alias("day"))
               .agg(F.count("*").alias("matches")).filter(F.col("matches") >= minimum))
    return (lake.select("filename", "start_ts", "station", "network", day).join(counted, ["station", "network", "day"])
            .groupBy("filename", "start_ts").agg(F.max("matches").alias("matches")))


def unmatched_volume(unmatched: DataFrame) -> DataFrame:
    """Files, rows and samples per (station, network, reason) that never reach the fact.

    Ranks the registry gaps by how much recorded data they keep out of the
    warehouse.
    """
    return unmatched.groupBy("station", "network", "reason").agg(
        F.count_distinct("filename").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("npts").cast("bigint").alias("total_npts"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"))
