"""Reports over the lake: current records, repeats, delays and metadata checks.

All of them are aggregations keyed by file or network.  Aggregations are
partial (map-side) first, so a hot station or network only grows the
partial aggregates, never one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.parsing import seconds_between
from starcube.sources.schemas import LAKE_COLUMNS

DAY_SECONDS = 86400.0


def latest_record_per_file(lake: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One cleaned record per filename: the most recently received version, with ``columns`` (default: all).

    Rows tied on (filename, received_at) are identical copies, so taking the
    maximum of the whole row among them is the same as taking any of them.  Most
    files have one record, so rows are dealt out by file before any is compared:
    grouping them where they are read would only sort them once more.
    """
    columns = columns or LAKE_COLUMNS
    others = [c for c in columns if c not in ("filename", "received_at")]
    latest = (lake.select("filename", "received_at", *others).repartition("filename").groupBy("filename")
              .agg(F.max(F.struct("received_at", *others)).alias("_r")))
    return latest.select(*[F.col(c if c == "filename" else f"_r.{c}").alias(c) for c in columns])


def duplicate_records(raw_lake: DataFrame) -> DataFrame:
    """Files delivered more than once: copies, distinct versions, last arrival.

    Grouping by every column treats nulls as equal and NaN as equal to NaN.
    """
    versions = raw_lake.groupBy(*raw_lake.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("filename").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max("received_at").alias("last_received"))
        .filter(F.col("copies") > 1))


def arrival_delays(lake: DataFrame) -> DataFrame:
    """Lake rows with an end instant, with ``delay_s`` = received_at - end_ts in seconds."""
    return (lake.filter(F.col("end_ts").isNotNull())
            .select("network", seconds_between(F.col("received_at"), F.col("end_ts")).alias("delay_s")))


def late_arrivals(lake: DataFrame, late_after_s: float = DAY_SECONDS) -> DataFrame:
    """Per network: rows, rows later than a day, largest and mean delay."""
    return arrival_delays(lake).groupBy("network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > F.lit(late_after_s)).alias("late_rows"),
        F.max("delay_s").alias("max_delay_s"),
        F.avg("delay_s").alias("avg_delay_s"))


def delay_quantiles(lake: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per network.

    ``percentile_approx`` merges per-partition sketches, so its rank error
    is at most n / accuracy whatever the size of a network.
    """
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (arrival_delays(lake).groupBy("network")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("network", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                    F.col("_q")[2].alias("p99_s")))


def sampling_mismatches(current: DataFrame, rate_tolerance: float = 1e-6) -> DataFrame:
    """Files whose delta is not 1 / rate, or whose duration disagrees with npts.

    NaN or null inputs raise no issue (Spark orders NaN above every number,
    so NaN must be excluded explicitly).
    """
    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    product_off = F.abs(F.col("delta") * F.col("sampling_rate") - F.lit(1.0))
    rate_issue = finite("delta") & finite("sampling_rate") & (product_off > F.lit(rate_tolerance))
    duration = seconds_between(F.col("end_ts"), F.col("start_ts"))
    expected = (F.col("npts") - F.lit(1)).cast("double") * F.col("delta")
    duration_issue = (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("npts").isNotNull()
                      & finite("delta") & (F.abs(duration - expected) > F.col("delta")))
    issues = F.array(F.when(rate_issue, F.lit("rate_delta")), F.when(duration_issue, F.lit("duration")))
    return (current.select("filename", F.explode(F.array_compact(issues)).alias("issue"),
                           "delta", "sampling_rate", "npts"))


def approx_distinct(rows: DataFrame, group: list[str], item: str, name: str) -> DataFrame:
    """Distinct ``item`` count per group, by a theta sketch of up to 2^14 hashes.

    Groups with fewer distinct items than the sketch holds are exact; the
    others are within about one percent.
    """
    return rows.groupBy(*group).agg(F.theta_sketch_estimate(F.theta_sketch_agg(item, 14)).cast("double").alias(name))


def distinct_files_per_station_month(lake: DataFrame) -> DataFrame:
    rows = (lake.filter(F.col("start_ts").isNotNull())
            .select("station", "network", F.year("start_ts").alias("year"), F.month("start_ts").alias("month"),
                    "filename"))
    return approx_distinct(rows, ["station", "network", "year", "month"], "filename", "distinct_files_est")


def distinct_stations_per_state(star: DataFrame) -> DataFrame:
    rows = star.select("state", F.to_json(F.struct("station", "network_name")).alias("_station"))
    return approx_distinct(rows, ["state"], "_station", "stations_est")
