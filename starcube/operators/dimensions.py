"""Dimension builders of the star schema.

Each builder takes cleaned rows and returns one DataFrame.  Members are made
distinct after parsing, so two spellings of one instant give one member.
Every key is a content hash of the member's natural values
(:mod:`starcube.functions.keys`), the same hash the fact computes, so the
fact never looks keys up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions.keys import with_keys
from starcube.functions.parsing import split_place, utc_date

COUNTRY = "Brasil"

# Status labels: active, deleted.
STATUS_ACTIVE = "ativo"
STATUS_DELETED = "apagado"

# Licences with their access URLs and a one-sentence summary in Portuguese.
LICENCE_CC = "Creative Commons BY 2.0 Brasil"
LICENCE_MIT = "MIT License"
LICENCES = [
    (LICENCE_CC,
     "Permite copiar, distribuir e adaptar a obra, inclusive para fins comerciais, desde que o autor original seja creditado.",
     "https://creativecommons.org/licenses/by/2.0/br/"),
    (LICENCE_MIT,
     "Permite usar, copiar, modificar e distribuir o software livremente, desde que o aviso de direitos autorais e esta permissão acompanhem as cópias.",
     "https://opensource.org/licenses/MIT"),
]

# Access permissions: (required role, anonymize) pairs; roles reader and admin.
PERMISSIONS = [("leitor", "sim"), ("admin", "nao"), ("leitor", "nao")]

# Collection labels by band: the date and the UTC instant of each band.
COLLECTION_BANDS = [
    (dt.date(2025, 8, 10), dt.datetime(2025, 8, 10, 23, 59, 59, 995000, tzinfo=dt.timezone.utc)),
    (dt.date(2025, 8, 15), dt.datetime(2025, 8, 15, 12, 30, 33, 995000, tzinfo=dt.timezone.utc)),
    (dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 20, 50, 0, 995000, tzinfo=dt.timezone.utc)),
]

ROLES = ("start", "end")


def _role_column(role: str) -> str:
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}, not {role!r}")
    return f"{role}_ts"


def provider_dimension(registry: DataFrame) -> DataFrame:
    """Distinct cleaned stations with split place, coordinates, country and key."""
    locality, city = split_place(F.col("place"))
    members = registry.select(
        "state", locality.alias("locality"), city.alias("city"), "station", "network_name",
        "latitude", "longitude", "altitude", F.lit(COUNTRY).alias("country"),
    ).dropDuplicates()
    return with_keys(members, {"provider_key": PROVIDER_FIELDS})


PROVIDER_FIELDS = ["station", "network_name", "latitude", "longitude", "altitude"]

CONFIGURATION_FIELDS = ["station", "network_name", "sensor", "sensor_type", "sensor_serial", "das", "das_serial",
                        "valid_from", "valid_to", "active"]


def configuration_dimension(registry: DataFrame) -> DataFrame:
    """Distinct equipment periods with their configuration and provider keys.

    Coordinates feed both keys and are then dropped, so rows may repeat.
    """
    members = registry.select(*CONFIGURATION_FIELDS, "latitude", "longitude", "altitude").dropDuplicates()
    keyed = with_keys(members, {
        "configuration_key": PROVIDER_FIELDS + ["valid_from", "valid_to"],
        "provider_key": PROVIDER_FIELDS,
    })
    return keyed.select(*CONFIGURATION_FIELDS, "configuration_key", "provider_key")


def date_members(dates: DataFrame, key_name: str) -> DataFrame:
    """Date members over a one-column frame of dates named ``date``."""
    distinct = dates.dropDuplicates()
    return with_keys(distinct, {key_name: ["date"]}).select(
        "date", F.dayofmonth("date").alias("day"), F.month("date").alias("month"), F.year("date").alias("year"),
        key_name)


def time_members(instants: DataFrame, key_name: str) -> DataFrame:
    """Time members over a one-column frame of instants named ``ts``."""
    distinct = instants.dropDuplicates()
    return with_keys(distinct, {key_name: ["ts"]}).select(
        "ts", F.hour("ts").alias("hour"), F.minute("ts").alias("minute"),
        F.second("ts").cast("int").alias("second"), key_name)


def date_dimension(lake: DataFrame, role: str = "start") -> DataFrame:
    """Distinct UTC dates of the start or end instants; not a dense calendar."""
    column = _role_column(role)
    return date_members(lake.select(utc_date(F.col(column)).alias("date")), f"{role}_date_key")


def time_dimension(lake: DataFrame, role: str = "start") -> DataFrame:
    """Distinct full start or end instants with hour, minute and whole second."""
    column = _role_column(role)
    return time_members(lake.select(F.col(column).alias("ts")), f"{role}_time_key")


def data_object_dimension(lake: DataFrame) -> DataFrame:
    """One member per distinct file name."""
    return lake.select(F.col("filename").alias("object_id")).dropDuplicates()


def status_dimension(spark: SparkSession, used: DataFrame | None = None) -> DataFrame:
    """The two status members, plus any other status text the fact carries."""
    seeds = spark.createDataFrame([(STATUS_ACTIVE,), (STATUS_DELETED,)], "status string")
    members = seeds if used is None else seeds.unionByName(used.select("status")).dropDuplicates()
    return with_keys(members, {"status_key": ["status"]})


def licence_dimension(spark: SparkSession, used: DataFrame | None = None) -> DataFrame:
    """The two licences with description, access URL and key (type alone)."""
    seeds = spark.createDataFrame(LICENCES, "licence_type string, description string, url string")
    if used is not None:
        extra = (used.select("licence_type").dropDuplicates()
                 .join(seeds.select("licence_type"), "licence_type", "left_anti")
                 .select("licence_type", F.lit(None).cast("string").alias("description"),
                         F.lit(None).cast("string").alias("url")))
        seeds = seeds.unionByName(extra)
    return with_keys(seeds, {"licence_key": ["licence_type"]})


def permissions_dimension(spark: SparkSession, used: DataFrame | None = None) -> DataFrame:
    """Junk dimension of (required role, anonymize) pairs."""
    seeds = spark.createDataFrame(PERMISSIONS, "required_role string, anonymize string")
    members = seeds if used is None else seeds.unionByName(used.select("required_role", "anonymize")).dropDuplicates()
    return with_keys(members, {"permissions_key": ["required_role", "anonymize"]})


def collection_date_dimension(spark: SparkSession, used: DataFrame | None = None) -> DataFrame:
    dates = spark.createDataFrame([(d,) for d, _ in COLLECTION_BANDS], T.StructType([T.StructField("date", T.DateType())]))
    if used is not None:
        dates = dates.unionByName(used.select(F.col("collection_date").alias("date")))
    return date_members(dates, "collection_date_key")


def collection_time_dimension(spark: SparkSession, used: DataFrame | None = None) -> DataFrame:
    instants = spark.createDataFrame([(t,) for _, t in COLLECTION_BANDS],
                                     T.StructType([T.StructField("ts", T.TimestampType())]))
    if used is not None:
        instants = instants.unionByName(used.select(F.col("collection_ts").alias("ts")))
    return time_members(instants, "collection_time_key")
