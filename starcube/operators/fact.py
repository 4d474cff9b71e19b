"""The measurement fact: one row per (lake row, valid registry period) pair.

Pairs come from the validity join.  Pairs whose object size overflows a
32-bit integer are set aside in a quarantine.  The remaining pairs get labels by
their place in a fixed order, and the eleven keys are computed from natural
values with the same hash the dimensions use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions.keys import digest, field_text, key_of_values
from starcube.functions.parsing import fits_int32, size_needed, utc_date
from starcube.operators.matching import usable_periods, validity_pairs
from starcube.operators.positions import (
    BAND_LIMITS, FACT_ORDER, LICENCE_TAIL, STATUS_TAIL, TIE_ORDER, add_labels, label_starts, with_band_starts, with_positions,
)
from starcube.session import materialize

SIZE_FACTOR = 32

PAIR_COLUMNS = ["filename", "station", "network", "start_ts", "end_ts", "npts", "delta", "sampling_rate", "calib",
                "received_at", "network_name", "latitude", "longitude", "altitude", "valid_from", "valid_to"]

FACT_KEYS = ["start_time_key", "end_time_key", "start_date_key", "end_date_key", "provider_key",
             "configuration_key", "status_key", "licence_key", "permissions_key", "collection_date_key",
             "collection_time_key"]
FACT_MEASURES = ["size", "npts", "delta", "sampling_rate", "calibration", "object_id"]
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

# The fact of a streaming or incremental load carries no position-based keys.
CORE_FACT_COLUMNS = FACT_KEYS[:6] + FACT_MEASURES

S, D, DT, TS = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def matched_pairs(lake: DataFrame, registry: DataFrame, factor: int = SIZE_FACTOR, more: tuple[str, ...] = ()) -> DataFrame:
    """Validity-join pairs with the columns the fact needs, ``more`` registry columns and ``size_needed``."""
    pairs = validity_pairs(lake, usable_periods(registry)).select(
        *[F.col(c) for c in ["filename", "station", "network", "start_ts", "end_ts", "npts", "delta",
                             "sampling_rate", "calib", "received_at"]],
        *[F.col("r_" + c).alias(c) for c in ["network_name", "latitude", "longitude", "altitude",
                                             "valid_from", "valid_to", *more]],
    )
    return pairs.withColumn("size_needed", size_needed(F.col("npts"), factor))


def kept_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(fits_int32(F.col("size_needed")))


def overflow_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose object size does not fit a 32-bit integer."""
    return pairs.filter(~fits_int32(F.col("size_needed"))).withColumn("reason", F.lit("size_overflow"))


def key_texts(pairs: DataFrame) -> DataFrame:
    """Render every key field of a pair once, as ``_t_*`` text columns.

    Keys share fields (the provider's five fields also open the
    configuration key), so rendering them once keeps each field's work and
    the generated code small.
    """
    c = F.col
    return pairs.withColumns({
        "_t_start": field_text(c("start_ts"), TS),
        "_t_end": field_text(c("end_ts"), TS),
        "_t_start_date": field_text(utc_date(c("start_ts")), DT),
        "_t_end_date": field_text(utc_date(c("end_ts")), DT),
        "_t_station": field_text(c("station"), S),
        "_t_network_name": field_text(c("network_name"), S),
        "_t_latitude": field_text(c("latitude"), D),
        "_t_longitude": field_text(c("longitude"), D),
        "_t_altitude": field_text(c("altitude"), D),
        "_t_valid_from": field_text(c("valid_from"), DT),
        "_t_valid_to": field_text(c("valid_to"), DT),
    })


_PROVIDER_TEXTS = ["_t_station", "_t_network_name", "_t_latitude", "_t_longitude", "_t_altitude"]


def core_keys() -> dict:
    """The six keys that depend only on the pair's own values (over :func:`key_texts`)."""
    t = F.col
    return {
        "start_time_key": digest([t("_t_start")]),
        "end_time_key": digest([t("_t_end")]),
        "start_date_key": digest([t("_t_start_date")]),
        "end_date_key": digest([t("_t_end_date")]),
        "provider_key": digest([t(n) for n in _PROVIDER_TEXTS]),
        "configuration_key": digest([t(n) for n in _PROVIDER_TEXTS + ["_t_valid_from", "_t_valid_to"]]),
    }


def measures() -> dict:
    return {
        "size": F.col("size_needed").cast("int"),
        "npts": F.col("npts"),
        "delta": F.col("delta"),
        "sampling_rate": F.col("sampling_rate"),
        "calibration": F.col("calib"),
        "object_id": F.col("filename"),
    }


def label_keys() -> dict:
    c = F.col
    return {
        "status_key": key_of_values((c("status"), S)),
        "licence_key": key_of_values((c("licence_type"), S)),
        "permissions_key": key_of_values((c("required_role"), S), (c("anonymize"), S)),
        "collection_date_key": key_of_values((c("collection_date"), DT)),
        "collection_time_key": key_of_values((c("collection_ts"), TS)),
    }


def labelled_pairs(lake: DataFrame, registry: DataFrame, status_tail: int = STATUS_TAIL,
                   licence_tail: int = LICENCE_TAIL, limits: tuple[int, int] = BAND_LIMITS,
                   factor: int = SIZE_FACTOR) -> DataFrame:
    """The file name of each kept pair with the pair's global position, row count n and all labels."""
    positioned = with_positions(kept_pairs(matched_pairs(lake, registry, factor)), FACT_ORDER, keep=["filename"])
    return add_labels(positioned, status_tail, licence_tail, limits)


def stored_pairs(lake: DataFrame, registry: DataFrame, factor: int = SIZE_FACTOR) -> DataFrame:
    """Kept pairs, written once, with a ``row_id`` that tells equal ones apart."""
    return materialize(kept_pairs(matched_pairs(lake, registry, factor)).withColumn("row_id", F.monotonically_increasing_id()), "pairs")


def banded_pairs(pairs: DataFrame, status_tail: int = STATUS_TAIL, licence_tail: int = LICENCE_TAIL,
                 limits: tuple[int, int] = BAND_LIMITS) -> DataFrame:
    """Stored pairs with all labels, but no exact positions, so that the pairs aren't sorted."""
    starts = lambda total: label_starts(total, status_tail, licence_tail, limits)
    return add_labels(with_band_starts(pairs, FACT_ORDER + TIE_ORDER, starts), status_tail, licence_tail, limits)


def fact_from_labelled(labelled: DataFrame) -> DataFrame:
    """Project labelled pairs to the 17 fact columns."""
    columns = {**core_keys(), **label_keys(), **measures()}
    return key_texts(labelled).select(*[columns[name].alias(name) for name in FACT_COLUMNS])


def numbered_fact(labelled: DataFrame) -> DataFrame:
    """The fact columns and ``occurrence``, which numbers rows of one file and equipment period in the fact's order.

    Groups are as small as the repeats of a file.  Rows are brought together by file
    with their own values; the keys, which are several times longer, are made after that.
    """
    by_file = key_texts(labelled.repartition("filename")).withColumn("_configuration", core_keys()["configuration_key"])
    within = Window.partitionBy("filename", "_configuration").orderBy(*[F.col(c).asc_nulls_first() for c in FACT_ORDER + TIE_ORDER])
    numbered = by_file.select(*labelled.columns, "_configuration").withColumn("occurrence", F.row_number().over(within))
    columns = {**core_keys(), **label_keys(), **measures(), "configuration_key": F.col("_configuration")}
    return key_texts(numbered).select(*[columns[name].alias(name) for name in FACT_COLUMNS], "occurrence")


def build_fact(lake: DataFrame, registry: DataFrame, factor: int = SIZE_FACTOR, **params) -> DataFrame:
    """The 17-column measurement fact from cleaned lake and registry rows."""
    return fact_from_labelled(banded_pairs(stored_pairs(lake, registry, factor), **params))


def core_fact(pairs: DataFrame, *more: str) -> DataFrame:
    """Fact columns that need no position (keys of the pair and the measures), and ``more`` columns of the pair."""
    columns = {**core_keys(), **measures()}
    return key_texts(pairs).select(*[columns[name].alias(name) for name in CORE_FACT_COLUMNS], *more)


def known_pairs(lake: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs of lake rows and registry versions, with the span of time in which each was known.

    ``history`` has the columns of the registry and recorded_from and recorded_to.
    A pair is known from when both its sides had arrived (``known_from``) until the
    version was replaced (``known_to``, null for a current one).  Pairs whose version
    was replaced before the lake row arrived were never known and are left out.
    """
    pairs = matched_pairs(lake, history, more=("recorded_from", "recorded_to"))
    return (pairs.withColumns({"known_from": F.greatest("received_at", "recorded_from"), "known_to": F.col("recorded_to")})
            .filter(F.col("known_to").isNull() | (F.col("known_to") > F.col("known_from"))))
