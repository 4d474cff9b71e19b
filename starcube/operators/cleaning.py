"""Cleaning of the raw lake and registry, with a quarantine for rejected rows.

Cleaning is a single projection per input: every row is parsed once, and a
reason column says why a row is rejected.  The clean table and the
quarantine are two filters of that projection, so nothing is dropped
silently: clean rows plus rejected rows equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import parsing as P
from starcube.sources.schemas import LAKE_COLUMNS, REGISTRY_COLUMNS


def tag_lake(raw: DataFrame) -> DataFrame:
    """Parse lake timestamps and add ``reason`` (null for a clean row)."""
    start = P.parse_utc_timestamp(F.col("starttime"))
    end = P.parse_utc_timestamp(F.col("endtime"))
    return (raw
            .withColumn("start_ts", start)
            .withColumn("end_ts", end)
            .withColumn("reason",
                        F.when(F.col("starttime").isNotNull() & F.col("start_ts").isNull(), F.lit("bad_starttime"))
                        .when(F.col("endtime").isNotNull() & F.col("end_ts").isNull(), F.lit("bad_endtime"))))


def accepted(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Clean rows of a tagged table: those without a rejection reason."""
    return tagged.filter(F.col("reason").isNull()).select(*columns)


def rejected(tagged: DataFrame) -> DataFrame:
    """Rejected rows of a tagged table, with every column and the reason."""
    return tagged.filter(F.col("reason").isNotNull())


def clean_lake(raw: DataFrame) -> DataFrame:
    """Lake rows whose timestamps parse, with ``start_ts`` and ``end_ts`` in UTC.

    Repeats and resends are kept; station and network keep case and spaces.
    """
    return tag_lake(raw).filter(F.col("reason").isNull()).select(*LAKE_COLUMNS)


def lake_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected lake rows with their raw text and the reason."""
    return (tag_lake(raw).filter(F.col("reason").isNotNull())
            .select("filename", "starttime", "endtime", "received_at", "reason"))


def lake_quarantine_full(raw: DataFrame) -> DataFrame:
    """Rejected lake rows with every raw column, for replay after a fix."""
    return tag_lake(raw).filter(F.col("reason").isNotNull()).drop("start_ts", "end_ts")


_COORDINATES = [("lat_raw", "latitude"), ("long_raw", "longitude"), ("alt_raw", "altitude")]
_DATES = [("from_raw", "valid_from"), ("to_raw", "valid_to")]


def tag_registry(raw: DataFrame) -> DataFrame:
    """Parse registry coordinates and dates and add ``reason``, the first bad field."""
    out = raw
    for source, target in _COORDINATES:
        out = out.withColumn(target, P.parse_decimal_comma(F.col(source)))
    for source, target in _DATES:
        out = out.withColumn(target, P.parse_yyyymmdd(F.col(source)))
    reason = None
    for source, _ in _COORDINATES:
        test = ~P.decimal_comma_is_valid(F.col(source))
        reason = F.when(test, F.lit(source)) if reason is None else reason.when(test, F.lit(source))
    for source, _ in _DATES:
        reason = reason.when(~P.yyyymmdd_is_valid(F.col(source)), F.lit(source))
    return out.withColumn("reason", reason)


def clean_registry(raw: DataFrame) -> DataFrame:
    """Registry rows whose coordinates and dates parse; other text is kept as given."""
    return tag_registry(raw).filter(F.col("reason").isNull()).select(*REGISTRY_COLUMNS)


def registry_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected registry rows: station, network, raw start and the failing field."""
    return (tag_registry(raw).filter(F.col("reason").isNotNull())
            .select("station", "network", "from_raw", "reason"))


def clean_registry_updates(raw: DataFrame) -> DataFrame:
    """Registry exports cleaned like the registry, keeping ``exported_at``."""
    return tag_registry(raw).filter(F.col("reason").isNull()).select(*REGISTRY_COLUMNS, "exported_at")


def registry_updates_quarantine(raw: DataFrame) -> DataFrame:
    return (tag_registry(raw).filter(F.col("reason").isNotNull())
            .select("station", "network", "from_raw", "exported_at", "reason"))
