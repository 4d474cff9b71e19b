"""The full warehouse build: cleaned inputs -> dimensions, labels, fact.

:class:`Warehouse` holds the lazily built tables of one load.  The matched
pairs are written once (repeats must be labelled alike in the fact and the
label dimensions), and every other table is a plan over the cleaned inputs.  :func:`write_warehouse` writes all tables as one commit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators import cleaning, cube, dimensions as dims
from starcube.operators import fact as fact_ops
from starcube.sources import tables
from starcube.sources.store import TableSet, row_count_table
from starcube.session import configure, materialize
from starcube.sources.schemas import LAKE_COLUMNS, LAKE_RAW, REGISTRY_COLUMNS, REGISTRY_CSV_HEADERS, REGISTRY_RAW

DIMENSION_TABLES = ["dim_provider", "dim_configuration", "dim_start_date", "dim_end_date", "dim_start_time",
                    "dim_end_time", "dim_collection_date", "dim_collection_time", "dim_status", "dim_licence",
                    "dim_permissions"]
ALL_TABLES = DIMENSION_TABLES + ["dim_data_object", "fact_measurement"]


class _BuiltTables(dict):
    """Tables built on first use and written to the shared folder once."""

    def __init__(self, builders: dict):
        super().__init__()
        self._builders = builders

    def __missing__(self, name: str) -> DataFrame:
        table = materialize(self._builders[name](), name.replace("_", "-"))
        self[name] = table
        return table

    def keys(self):
        return self._builders.keys()

    def write(self, name: str, write: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        """One table as ``write`` stores it; if it wasn't built yet, it is read from there from now on."""
        written = write(name, self[name] if name in self else self._builders[name]())
        return self.setdefault(name, written)


@dataclass
class Warehouse:
    """One load of the warehouse over cleaned lake and registry rows.

    Every table is built at most once per load and written to the shared
    folder, so reports over the same load read tables instead of
    recomputing their plans.
    """

    spark: SparkSession
    read_lake: Callable[[], DataFrame]
    read_registry: Callable[[], DataFrame]
    params: dict = field(default_factory=dict)

    @cached_property
    def lake(self) -> DataFrame:
        return self.read_lake()

    @cached_property
    def registry(self) -> DataFrame:
        return self.read_registry()

    @cached_property
    def labelled(self) -> DataFrame:
        return fact_ops.labelled_pairs(self.lake, self.registry, **self.params)

    @cached_property
    def pairs(self) -> DataFrame:
        return fact_ops.stored_pairs(self.lake, self.registry, self.params.get("factor", fact_ops.SIZE_FACTOR))

    @cached_property
    def banded(self) -> DataFrame:
        """Pairs with their labels, for tables that show no positions."""
        return fact_ops.banded_pairs(self.pairs, **{k: v for k, v in self.params.items() if k != "factor"})

    @cached_property
    def labels(self) -> DataFrame:
        """The few distinct labels that the fact carries, shared by the label dimensions."""
        columns = ["status", "licence_type", "required_role", "anonymize", "collection_date", "collection_ts"]
        return materialize(self.banded.select(*columns).distinct(), "labels")

    @cached_property
    def measured(self) -> DataFrame:
        """Fact rows without labels, which need no order over the whole fact."""
        return fact_ops.core_fact(fact_ops.kept_pairs(fact_ops.matched_pairs(self.lake, self.registry)))

    @cached_property
    def fact(self) -> DataFrame:
        return materialize(fact_ops.fact_from_labelled(self.banded), "fact-measurement")

    @cached_property
    def numbered_fact(self) -> DataFrame:
        """Fact rows with the numbers that their observations have in the graph."""
        return fact_ops.numbered_fact(self.banded)

    @cached_property
    def overflow(self) -> DataFrame:
        return fact_ops.overflow_pairs(fact_ops.matched_pairs(self.lake, self.registry))

    @cached_property
    def dims(self) -> dict:
        s = self.spark
        return _BuiltTables({
            "dim_provider": lambda: dims.provider_dimension(self.registry),
            "dim_configuration": lambda: dims.configuration_dimension(self.registry),
            "dim_start_date": lambda: dims.date_dimension(self.lake, "start"),
            "dim_end_date": lambda: dims.date_dimension(self.lake, "end"),
            "dim_start_time": lambda: dims.time_dimension(self.lake, "start"),
            "dim_end_time": lambda: dims.time_dimension(self.lake, "end"),
            "dim_collection_date": lambda: dims.collection_date_dimension(s, self.labels),
            "dim_collection_time": lambda: dims.collection_time_dimension(s, self.labels),
            "dim_status": lambda: dims.status_dimension(s, self.labels),
            "dim_licence": lambda: dims.licence_dimension(s, self.labels),
            "dim_permissions": lambda: dims.permissions_dimension(s, self.labels),
            "dim_data_object": lambda: dims.data_object_dimension(self.lake),
        })

    def write_tables(self, write: Callable[[str, DataFrame], DataFrame]) -> None:
        """Store every table with ``write``, which returns the stored rows.  Tables that weren't built yet are written only there."""
        for name in ALL_TABLES[:-1]:
            self.dims.write(name, write)
        built = "fact" in vars(self)
        fact = write("fact_measurement", self.fact if built else fact_ops.fact_from_labelled(self.banded))
        if not built:
            self.fact = fact

    def star(self, labels: bool = True) -> DataFrame:
        """Fact rows with provider, date, status, licence and permission attributes; without ``labels``, the first two only."""
        return cube.star_view(self.fact if labels else self.measured, self.dims)

    def cube(self, labels: bool = True) -> DataFrame:
        """Fact rows with the attributes of every level; without ``labels``, of those that need none."""
        return cube.cube_view(self.fact if labels else self.measured, self.dims)

    def null_audit(self) -> DataFrame:
        return cube.null_audit({name: self.dims[name] for name in DIMENSION_TABLES})


_TAGGED: dict = {}
_LOADS: dict = {}


def _input_signature(spark: SparkSession, path: str) -> tuple:
    """(path, length, modification time) of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files, out = hpath.getFileSystem(conf).listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def _tagged(spark: SparkSession, data_dir: str, name: str, parse: Callable[[], DataFrame]) -> DataFrame:
    """One raw input, parsed and written on first use in a session, and again only when its files change."""
    key = (spark.sparkContext.applicationId, _input_signature(spark, tables.table_path(data_dir, name)))
    if key not in _TAGGED:
        _TAGGED[key] = materialize(parse(), f"tagged-{name}")
    return _TAGGED[key]


def tagged_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lake rows, parsed, with their rejection reason (null when clean)."""
    return _tagged(spark, data_dir, "metadatalake", lambda: cleaning.tag_lake(tables.read_lake_raw(spark, data_dir)))


def tagged_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw registry rows, parsed, with their rejection reason (null when clean)."""
    return _tagged(spark, data_dir, "data_provider", lambda: cleaning.tag_registry(tables.read_registry_raw(spark, data_dir)))


def load(spark: SparkSession, data_dir: str, **params) -> Warehouse:
    """The warehouse load over ``data_dir``; each input is read when a table first needs it.

    Loads are kept per session, input version and parameters.
    """
    configure(spark)
    versions = tuple(_input_signature(spark, tables.table_path(data_dir, n)) if tables.exists(spark, data_dir, n) else None
                     for n in ("metadatalake", "data_provider"))
    key = (spark.sparkContext.applicationId, data_dir, versions, tuple(sorted(params.items())))
    if key not in _LOADS:
        _LOADS[key] = Warehouse(spark, lambda: cleaning.accepted(tagged_lake(spark, data_dir), LAKE_COLUMNS),
                                lambda: cleaning.accepted(tagged_registry(spark, data_dir), REGISTRY_COLUMNS), params)
    return _LOADS[key]


def write_warehouse(warehouse: Warehouse, out_dir: str, raw_lake: DataFrame | None = None,
                    raw_registry: DataFrame | None = None, quarantines: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write every table, the quarantines (``quarantines`` too) and the null audit as one commit.

    Tables of a run go to a fresh run folder; the commit record written last
    makes them the current warehouse, so a failed run changes nothing.
    Returns one row per warehouse table with its row count, read back from
    the written files.
    """
    spark = warehouse.spark
    store = TableSet(spark, out_dir)
    run = store.new_run()
    written = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        written[name] = spark.read.parquet(store.write(run, name, rows))
        return written[name]

    warehouse.write_tables(write)
    store.write(run, "null_audit", warehouse.null_audit())
    store.write(run, "quarantine_fact_overflow", warehouse.overflow)
    if raw_lake is not None:
        store.write(run, "quarantine_lake", cleaning.lake_quarantine_full(raw_lake))
    if raw_registry is not None:
        store.write(run, "quarantine_registry", cleaning.registry_quarantine(raw_registry))
    for name, rows in (quarantines or {}).items():
        store.write(run, name, rows)
    store.commit(run, tables=sorted(written) + ["null_audit"])
    return row_count_table(written)


def build_from_csv(spark: SparkSession, lake_path: str, registry_path: str, out_dir: str) -> DataFrame:
    """Build the warehouse from folders of CSV deliveries and return its measurement fact.

    The lake keeps its own column names; the registry has the headers of
    :data:`~starcube.sources.schemas.REGISTRY_CSV_HEADERS`.  Rows with a field
    that can't be read are quarantined with their raw text and the reason, beside
    the quarantines and tables of :func:`write_warehouse`.
    """
    configure(spark)
    lake = materialize(tables.read_csv_deliveries(spark, lake_path, LAKE_RAW), "csv-lake")
    registry = materialize(tables.read_csv_deliveries(spark, registry_path, REGISTRY_RAW, REGISTRY_CSV_HEADERS), "csv-registry")
    raw_lake, raw_registry = (cleaning.accepted(rows, schema.names) for rows, schema in ((lake, LAKE_RAW), (registry, REGISTRY_RAW)))
    warehouse = Warehouse(spark, lambda: materialize(cleaning.clean_lake(raw_lake), "lake"),
                          lambda: materialize(cleaning.clean_registry(raw_registry), "registry"))
    unreadable = {"quarantine_csv_lake": lake, "quarantine_csv_registry": registry}
    write_warehouse(warehouse, out_dir, raw_lake, raw_registry,
                    {name: cleaning.rejected(rows).select("line", "reason") for name, rows in unreadable.items()})
    return TableSet(spark, out_dir).read_latest("fact_measurement")
