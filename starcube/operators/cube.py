"""The measurement cube: star joins, roll-ups and integrity checks.

The cube has eight dimensions.  Time, date and provider have hierarchies
(second -> minute -> hour, day -> month -> year, station -> locality -> city
-> state -> country); status, licence, permissions, configuration and data
object have one level.  Measures are two sums (size, number of points) and
three means (delta, sampling rate, calibration), always computed from fact
rows, never from child averages.

Roll-ups use grouping sets, so every level comes out of one aggregation with
map-side partial aggregation; a hot station only adds rows to partial
aggregates, never a skewed task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# --- the cube's declared structure -------------------------------------------------


@dataclass(frozen=True)
class Level:
    name: str            # level name, e.g. 'LevelStation'
    attributes: tuple    # (attribute, column, xsd datatype)


@dataclass(frozen=True)
class Hierarchy:
    dimension: str
    name: str
    levels: tuple        # fine to coarse
    rollups: tuple       # roll-up property between consecutive levels


@dataclass(frozen=True)
class Measure:
    name: str
    column: str
    datatype: str
    aggregate: str       # 'sum' or 'avg'


XSD = "http://www.w3.org/2001/XMLSchema#"

LEVELS = {
    "LevelSecond": Level("LevelSecond", (("secondNum", "second", "integer"), ("timestamp", "ts", "dateTime"))),
    "LevelMinute": Level("LevelMinute", (("minuteNum", "minute", "integer"),)),
    "LevelHour": Level("LevelHour", (("hourNum", "hour", "integer"),)),
    "LevelDay": Level("LevelDay", (("dayNum", "day", "integer"), ("date", "date", "date"))),
    "LevelMonth": Level("LevelMonth", (("monthNum", "month", "integer"),)),
    "LevelYear": Level("LevelYear", (("yearNum", "year", "integer"),)),
    "LevelStation": Level("LevelStation", (("station", "station", "string"), ("network", "network_name", "string"),
                                           ("latitude", "latitude", "decimal"), ("longitude", "longitude", "decimal"),
                                           ("height", "altitude", "decimal"))),
    "LevelLocality": Level("LevelLocality", (("locality", "locality", "string"),)),
    "LevelCity": Level("LevelCity", (("city", "city", "string"),)),
    "LevelState": Level("LevelState", (("state", "state", "string"),)),
    "LevelCountry": Level("LevelCountry", (("country", "country", "string"),)),
    "LevelStatus": Level("LevelStatus", (("statusSource", "status", "string"), ("updateDate", None, "date"))),
    "LevelLicence": Level("LevelLicence", (("licenceType", "licence_type", "string"),
                                           ("description", "description", "string"),
                                           ("licenceURL", "url", "anyURI"))),
    "LevelPermissions": Level("LevelPermissions", (("role", "required_role", "string"),
                                                   ("anom", "anonymize", "boolean"))),
    "LevelConfiguration": Level("LevelConfiguration", (("sensor", "sensor", "string"),
                                                       ("sensorType", "sensor_type", "string"),
                                                       ("sensorNumber", "sensor_serial", "string"),
                                                       ("das", "das", "string"),
                                                       ("dasNumber", "das_serial", "string"))),
    "LevelDataObject": Level("LevelDataObject", (("sourceID", "object_id", "string"), ("tittle", None, "string"),
                                                 ("format", None, "string"), ("channel", None, "string"))),
}

HIERARCHIES = (
    Hierarchy("DimTime", "TimeHier", ("LevelSecond", "LevelMinute", "LevelHour"), ("inMinute", "inHour")),
    Hierarchy("DimDate", "DateHier", ("LevelDay", "LevelMonth", "LevelYear"), ("inMonth", "inYear")),
    Hierarchy("DimProvider", "ProviderHier",
              ("LevelStation", "LevelLocality", "LevelCity", "LevelState", "LevelCountry"),
              ("inLocal", "inCity", "inState", "inCountry")),
    Hierarchy("DimStatus", "StatusHier", ("LevelStatus",), ()),
    Hierarchy("DimLicence", "LicenceHier", ("LevelLicence",), ()),
    Hierarchy("DimPermissions", "PermissionsHier", ("LevelPermissions",), ()),
    Hierarchy("DimConfiguration", "ConfigurationHier", ("LevelConfiguration",), ()),
    Hierarchy("DimDataObject", "DataObjectHier", ("LevelDataObject",), ()),
)

MEASURES = (
    Measure("size", "size", "decimal", "sum"),
    Measure("numberOfPoints", "npts", "integer", "sum"),
    Measure("delta", "delta", "decimal", "avg"),
    Measure("samplingRate", "sampling_rate", "decimal", "avg"),
    Measure("calibration", "calibration", "decimal", "avg"),
)

# Base levels the fact links to, with the fact key that names the member.
FACT_LEVELS = (
    ("LevelSecond", "start_time_key"), ("LevelDay", "start_date_key"), ("LevelStation", "provider_key"),
    ("LevelStatus", "status_key"), ("LevelLicence", "licence_key"), ("LevelPermissions", "permissions_key"),
    ("LevelConfiguration", "configuration_key"), ("LevelDataObject", "object_id"),
)

# --- star joins ----------------------------------------------------------------


def first_member(dimension: DataFrame, key: str) -> DataFrame:
    """One member per non-null key: the first ordered by all columns, nulls first."""
    others = [c for c in dimension.columns if c != key]
    return (dimension.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct(*others)).alias("_m"))
            .select(key, *[F.col("_m." + c).alias(c) for c in others]))


# For each fact key: its dimension and the attributes that the star view and the cube view show.
_VIEWED = {
    "provider_key": ("dim_provider", ("station", "network_name", "city", "state"), ("country", "locality")),
    "start_date_key": ("dim_start_date", ("year", "month"), ("day",)),
    "status_key": ("dim_status", ("status",), ()),
    "licence_key": ("dim_licence", ("licence_type",), ()),
    "permissions_key": ("dim_permissions", ("required_role", "anonymize"), ()),
    "configuration_key": ("dim_configuration", (), ("sensor", "sensor_type", "sensor_serial", "das", "das_serial")),
    "start_time_key": ("dim_start_time", (), ("ts", "hour", "minute", "second")),
}


def _with_members(fact: DataFrame, dims: dict, whole: bool) -> DataFrame:
    """``fact`` with the attributes of the members it links to, for the keys it has.

    Each key has one member, so Spark leaves out the joins whose attributes a
    report doesn't use.  Join strategies are left to Spark's size estimates.
    """
    for key, (name, shown, more) in _VIEWED.items():
        columns = shown + more if whole else shown
        if key in fact.columns and columns:
            dimension = dims[name]
            dimension = dimension.drop("provider_key") if name == "dim_configuration" else dimension
            fact = fact.join(first_member(dimension, key).select(key, *columns), key, "left")
    return fact.withColumnRenamed("ts", "start_ts")


def star_view(fact: DataFrame, dims: dict) -> DataFrame:
    """Each fact row with its provider, start date, status, licence and permissions attributes, as far as it has their keys."""
    shown = [c for key, (_, columns, _) in _VIEWED.items() if key in fact.columns for c in columns]
    return _with_members(fact, dims, whole=False).select(*shown, "npts", "size", "sampling_rate", "object_id")


def cube_view(fact: DataFrame, dims: dict) -> DataFrame:
    """Each fact row with the attributes of every level of the dimensions it has keys of."""
    return _with_members(fact, dims, whole=True)


# --- aggregation -----------------------------------------------------------------


def configuration_usage(view: DataFrame) -> DataFrame:
    """Fact rows, files, samples and first and last recording per equipment period."""
    return view.groupBy("configuration_key", "sensor", "sensor_type", "sensor_serial", "das", "das_serial").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("object_id").alias("files"),
        F.sum("npts").cast("bigint").alias("total_npts"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"))


def measure_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.sum("npts").cast("bigint").alias("total_npts"),
        F.avg("delta").alias("avg_delta"),
        F.avg("sampling_rate").alias("avg_sampling_rate"),
        F.avg("calibration").alias("avg_calibration"),
    ]


def aggregate(view: DataFrame, levels: list[str], where: Column | None = None) -> DataFrame:
    """Group the cube at any choice of level attributes, with an optional filter."""
    rows = view if where is None else view.filter(where)
    return rows.groupBy(*levels).agg(*measure_columns())


def rollup_levels(view: DataFrame, path: list[str], names: list[str], grain: list[str] | None = None) -> DataFrame:
    """Aggregate a hierarchy at every prefix of ``path`` plus the grand total.

    ``names[i]`` names the level whose group is ``path[:len(path) - i]``;
    ``grain`` lists extra columns grouped with the finest level only.
    The level of a row is read from ``grouping_id()``, so a real null is
    never confused with a subtotal.
    """
    grain = grain or []
    columns = path + grain
    first_prefix = len(path) if grain else len(path) - 1
    sets = [columns] + [path[:k] for k in range(first_prefix, -1, -1)]
    return rollup_groups(view, columns, dict(zip(names, sets)))


def rollup_groups(view: DataFrame, columns: list[str], groups: dict[str, list[str]], measures: list[Column] | None = None) -> DataFrame:
    """Aggregate by each of ``groups`` (level name -> its columns) in one pass; columns outside a group are null."""
    agg = view.groupingSets(list(groups.values()), *columns).agg(F.grouping_id().alias("_gid"), *(measures or measure_columns()))
    level = None
    for name, group in groups.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in group)
        test = F.col("_gid") == F.lit(gid)
        level = F.when(test, F.lit(name)) if level is None else level.when(test, F.lit(name))
    return agg.select(level.alias("level"), *columns, *[c for c in agg.columns if c not in columns and c != "_gid"])


def rollup_groups_within(view: DataFrame, within: list[str], columns: list[str], groups: dict[str, list[str]], measures: list[Column]) -> DataFrame:
    """The result of :func:`rollup_groups` for groups that all hold the columns ``within``, by which ``view`` is partitioned.

    Every group then lies in one partition, so totals are finished where the rows are and never shuffled.
    """
    others = [c for c in columns if c not in within]
    copies = F.inline(F.array(*[F.struct(F.lit(name).alias("level"), *[F.when(F.lit(c in group), F.col(c)).alias(c) for c in others])
                                for name, group in groups.items()]))
    rows = view.select(*[c for c in view.columns if c not in others], copies)
    return rows.groupBy("level", *columns).agg(*measures)


def rollup_time(view: DataFrame) -> DataFrame:
    return rollup_levels(view, ["hour", "minute", "second"], ["second", "minute", "hour", "all"])


def rollup_date(view: DataFrame) -> DataFrame:
    return rollup_levels(view, ["year", "month", "day"], ["day", "month", "year", "all"])


def rollup_instants(rows: DataFrame, instant: str) -> DataFrame:
    """Aggregate up both the date and the time hierarchy of ``instant``, a column of measured rows.

    Date and time parts are taken from the instant itself, so no dimension is joined.
    """
    at = F.col(instant)
    parts = {"year": F.year(at), "month": F.month(at), "day": F.dayofmonth(at),
             "hour": F.hour(at), "minute": F.minute(at), "second": F.second(at).cast("int")}
    date, time = list(parts)[:3], list(parts)[3:]
    groups = {"day": date, "month": date[:2], "year": date[:1], "second": time, "minute": time[:2], "hour": time[:1], "all": []}
    return rollup_groups(rows.withColumns(parts), list(parts), groups)


def rollup_provider(view: DataFrame) -> DataFrame:
    return rollup_levels(view, ["country", "state", "city", "locality"],
                         ["station", "locality", "city", "state", "country", "all"],
                         grain=["station", "network_name"])


def one_level_totals(view: DataFrame) -> DataFrame:
    """Totals per member of status, licence, permissions, configuration and data object.

    One pass groups the fact by each of the five and by nothing; the grand total
    is then shown once per dimension, with a null member.
    """
    members = {
        "status": F.col("status"), "licence": F.col("licence_type"),
        "permissions": F.concat_ws("|", F.coalesce("required_role", F.lit("")), F.coalesce("anonymize", F.lit(""))),
        "configuration": F.coalesce(F.col("configuration_key"), F.lit("null")), "data_object": F.col("object_id"),
    }
    rows = view.select(*[member.alias(f"{name}_member") for name, member in members.items()],
                       "size", "npts", "delta", "sampling_rate", "calibration")
    columns = [f"{name}_member" for name in members]
    totals = rollup_groups(rows, columns, {**{name: [f"{name}_member"] for name in members}, "all": []})
    shown = F.when(F.col("level") == "all", F.array(*[F.lit(name) for name in members])).otherwise(F.array("level"))
    return totals.select(F.explode(shown).alias("dimension"), F.coalesce(*columns).alias("member"),
                         *[c for c in totals.columns if c not in columns and c != "level"])


# --- integrity ---------------------------------------------------------------------

FACT_KEY_DIMENSIONS = {
    "start_time_key": "dim_start_time", "end_time_key": "dim_end_time", "start_date_key": "dim_start_date",
    "end_date_key": "dim_end_date", "provider_key": "dim_provider", "configuration_key": "dim_configuration",
    "status_key": "dim_status", "licence_key": "dim_licence", "permissions_key": "dim_permissions",
    "collection_date_key": "dim_collection_date", "collection_time_key": "dim_collection_time",
}


def cardinality_breaches(fact: DataFrame, dims: dict) -> DataFrame:
    """Orphan fact keys, keys with several members, stations with several parents.

    The eleven key columns of the fact and the keys of every dimension are
    unpivoted into (column, key) rows and counted side by side, in one aggregation.
    """
    used = fact.select(F.inline(F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).alias("key"), F.lit(0).alias("member"))
                                          for k in FACT_KEY_DIMENSIONS])))
    for key_col, dim_name in FACT_KEY_DIMENSIONS.items():
        used = used.unionByName(dims[dim_name].select(F.lit(key_col).alias("dimension"), F.col(key_col).alias("key"), F.lit(1).alias("member")))
    counts = (used.filter(F.col("key").isNotNull()).groupBy("dimension", "key")
              .agg(F.count("*").alias("rows"), F.sum("member").alias("members")).filter("members != 1"))
    table = F.create_map(*[F.lit(name) for pair in FACT_KEY_DIMENSIONS.items() for name in pair])[F.col("dimension")]
    orphan = F.col("members") == 0
    keys = counts.select(F.when(orphan, "orphan_fact_key").otherwise("duplicate_member_key").alias("check"),
                         F.when(orphan, F.col("dimension")).otherwise(table).alias("dimension"), "key",
                         F.when(orphan, F.col("rows")).otherwise(F.col("members")).alias("n"))
    parents = (dims["dim_provider"].filter(F.col("provider_key").isNotNull())
               .select("provider_key", "locality", "city", "state").dropDuplicates()
               .groupBy("provider_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    return (keys
            .unionByName(parents.select(F.lit("several_parents").alias("check"), F.lit("dim_provider").alias("dimension"),
                                        F.col("provider_key").alias("key"), "n")))


def null_audit(tables: dict) -> DataFrame:
    """Per table and column, the number of nulls, for columns that have any.

    One aggregation per table counts the nulls of all its columns; NaN is
    not null.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("nulls")) for c in df.columns])))
        parts.append(stacked.select(F.lit(name).alias("table"), "column", "nulls").filter(F.col("nulls") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
