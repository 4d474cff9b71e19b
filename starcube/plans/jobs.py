"""Warehouse jobs, each a function of (session, input folder) returning a DataFrame.

The input folder holds the raw tables as ``<name>.parquet``: ``metadatalake``
(lake), ``data_provider`` (registry), ``provider_updates`` (later registry
exports) and ``weather_features`` (input of the table-to-RDF mapping).
Jobs that must persist something write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.functions.parsing import INT32_MAX, size_needed, utc_date
from starcube.functions.terms import escape_literal
from starcube.operators import cleaning, components, cube, graph_checks, intervals, lake_reports, matching, triples
from starcube.operators import fact as fact_ops
from starcube.operators import registry as registry_ops
from starcube.plans import graph_sync, incremental, totals
from starcube.plans.warehouse import load, tagged_lake, tagged_registry, write_warehouse
from starcube.session import configure, fresh_path, materialize, shared_dir
from starcube.sources import graph_files, tables
from starcube.sources.schemas import LAKE_COLUMNS, REGISTRY_COLUMNS
from starcube.sources.store import TableSet
from starcube.streaming import fact as fact_stream
from starcube.streaming import hourly
from starcube.streaming import lake as lake_stream


# --- ingest --------------------------------------------------------------------


def ingest_lake_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lake, store it with its quarantine, and return the clean rows."""
    configure(spark)
    tagged = tagged_lake(spark, data_dir)
    store = TableSet(spark, fresh_path(spark, "lake"))
    run = store.new_run()
    store.write(run, "lake", cleaning.accepted(tagged, LAKE_COLUMNS))
    store.write(run, "quarantine", cleaning.rejected(tagged).drop("start_ts", "end_ts"))
    store.commit(run, tables=["lake", "quarantine"])
    return store.read_latest("lake")


def ingest_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw registry, store it with its quarantine, and return the clean rows."""
    configure(spark)
    tagged = tagged_registry(spark, data_dir)
    store = TableSet(spark, fresh_path(spark, "registry"))
    run = store.new_run()
    store.write(run, "registry", cleaning.accepted(tagged, REGISTRY_COLUMNS))
    store.write(run, "quarantine", cleaning.rejected(tagged).select("station", "network", "from_raw", "reason"))
    store.commit(run, tables=["registry", "quarantine"])
    return store.read_latest("registry")


def quarantine_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    tagged = tagged_lake(spark, data_dir)
    return cleaning.rejected(tagged).select("filename", "starttime", "endtime", "received_at", "reason")


def quarantine_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    tagged = tagged_registry(spark, data_dir)
    return cleaning.rejected(tagged).select("station", "network", "from_raw", "reason")


def preview_lake_files(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n raw lake rows by filename, received_at, then the other columns."""
    configure(spark)
    raw = tables.read_lake_raw(spark, data_dir)
    order = ["filename", "received_at"] + [c for c in raw.columns if c not in ("filename", "received_at")]
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# --- registry matching -----------------------------------------------------------


def usable_registry_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.usable_periods(load(spark, data_dir).registry)


def lake_registry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return matching.candidates(w.lake, w.registry)


def validity_join_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return matching.validity_matches(w.lake, matching.usable_periods(w.registry))


def unmatched_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return matching.unmatched_files(w.lake, w.registry).drop("npts")


def unmatched_volume_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded data kept out of the fact, per station, network and reason."""
    w = load(spark, data_dir)
    return matching.unmatched_volume(matching.unmatched_files(w.lake, w.registry))


def recover_unmatched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files kept out of the fact by wrong codes, matched by those in their names.

    The repaired lake rows are written to the shared folder, ready to be replayed into the fact.
    """
    w = load(spark, data_dir)
    repaired = materialize(matching.recovered_files(w.lake, w.registry), "recovered-lake")
    return repaired.select("filename", "start_ts", "given_station", "given_network", "station", "network", "matches")


def handover_fanout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return matching.handover_fanout(w.lake, w.registry)


# --- dimensions and fact ------------------------------------------------------------


def build_dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_provider"]


def build_dim_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_configuration"]


def build_dim_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_start_date"]


def build_dim_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_end_date"]


def build_dim_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_start_time"]


def build_dim_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_end_time"]


def build_dim_collection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_collection_date"]


def build_dim_collection_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_collection_time"]


def build_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_status"]


def build_dim_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_licence"]


def build_dim_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_permissions"]


def build_dim_data_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).dims["dim_data_object"]


def build_fact_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).fact


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the warehouse of ``data_dir``; one row per table with its row count.

    Each input folder has one warehouse folder, whose newest commit replaces the earlier ones.
    """
    configure(spark)
    raw_lake = tables.read_lake_raw(spark, data_dir)
    raw_registry = tables.read_registry_raw(spark, data_dir)
    w = load(spark, data_dir)
    name = sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return write_warehouse(w, f"{shared_dir(spark)}/starcube/warehouse/{name}", raw_lake, raw_registry)


def audit_dimension_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).null_audit()


# --- labels ------------------------------------------------------------------


def label_status_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).labelled.select("position", F.col("filename").alias("object_id"), "status")


def label_licence_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).labelled.select("position", F.col("filename").alias("object_id"), "licence_type")


def label_permission_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).labelled.select("position", F.col("filename").alias("object_id"),
                                                 "required_role", "anonymize")


def label_collection_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).labelled.select("position", F.col("filename").alias("object_id"),
                                                 "collection_date", "collection_ts")


# --- cube ------------------------------------------------------------------------


def fact_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir).star()


def volume_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded volume and mean sampling rate per state and start month."""
    star = load(spark, data_dir).star(labels=False)
    return star.groupBy("state", "year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.sum("npts").cast("bigint").alias("total_npts"),
        F.avg("sampling_rate").alias("avg_sampling_rate"))


def monthly_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, fact rows, volume and mean sampling rate per network and start month."""
    star = load(spark, data_dir).star(labels=False)
    return star.groupBy("network_name", "year", "month").agg(
        F.count_distinct("object_id").alias("files"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("size").cast("bigint").alias("total_size"),
        F.sum("npts").cast("bigint").alias("total_npts"),
        F.avg("sampling_rate").alias("avg_sampling_rate"))


def top_stations_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with the most recorded samples, ranked."""
    star = load(spark, data_dir).star(labels=False)
    per_station = star.groupBy("station", "network_name").agg(
        F.sum("npts").cast("bigint").alias("total_npts"), F.count_distinct("object_id").alias("files"))
    order = [F.col("total_npts").desc_nulls_last(), F.col("station").asc_nulls_last(),
             F.col("network_name").asc_nulls_last()]
    top = per_station.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station", "network_name", "total_npts", "files")


def cube_aggregate_any_levels(spark: SparkSession, data_dir: str, levels: list[str] | None = None,
                              where=None) -> DataFrame:
    """The cube grouped at the chosen levels (default: state, year, month, status); no levels give the grand total."""
    view = load(spark, data_dir).cube()
    return cube.aggregate(view, ["state", "year", "month", "status"] if levels is None else levels, where)


def rollup_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.rollup_time(load(spark, data_dir).cube(labels=False))


def rollup_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.rollup_date(load(spark, data_dir).cube(labels=False))


def rollup_measurement_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures by day, month and year, and by second, minute and hour, in which measurements end."""
    w = load(spark, data_dir)
    rows = fact_ops.kept_pairs(fact_ops.matched_pairs(w.lake, w.registry))
    return cube.rollup_instants(rows.select("end_ts", *[c.alias(name) for name, c in fact_ops.measures().items()]), "end_ts")


def rollup_provider_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.rollup_provider(load(spark, data_dir).cube(labels=False))


def maintain_cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals for every pair of a date and a provider level, one delivery per UTC day of arrival.

    All days but the newest are loaded first.  The whole lake follows, of which only the newest day is new.
    """
    w = load(spark, data_dir)
    pairs = fact_ops.kept_pairs(fact_ops.matched_pairs(w.lake, w.registry)).withColumn("delivery", utc_date(F.col("received_at")))
    # Totals show neither start times nor equipment, so those dimensions aren't built.
    facts = cube.cube_view(fact_ops.core_fact(pairs, "delivery").drop("start_time_key", "configuration_key"), w.dims)
    newest = w.lake.agg(F.max(utc_date(F.col("received_at")))).first()[0]
    store = TableSet(spark, fresh_path(spark, "cube-totals"))
    totals.add_deliveries(store, facts.filter(F.col("delivery") < F.lit(newest)))
    totals.add_deliveries(store, facts)
    return totals.stored_totals(store)


def one_level_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.one_level_totals(load(spark, data_dir).cube())


def configuration_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much recorded data each equipment period carries, and when."""
    return cube.configuration_usage(load(spark, data_dir).cube(labels=False))


def check_cube_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return cube.cardinality_breaches(w.fact, w.dims)


def size_overflow_files(spark: SparkSession, data_dir: str, factor: int = fact_ops.SIZE_FACTOR) -> DataFrame:
    """Lake files whose object size overflows a 32-bit integer."""
    lake = load(spark, data_dir).lake
    return (lake.select("filename", "npts", size_needed(F.col("npts"), factor).alias("size_needed"))
            .filter(F.col("size_needed") > INT32_MAX).dropDuplicates(["filename", "npts"]))


# --- lake reports ---------------------------------------------------------------------



def _current_lake(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return lake_reports.latest_record_per_file(load(spark, data_dir).lake, columns)


def latest_lake_record_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_lake(spark, data_dir)


def duplicate_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return lake_reports.duplicate_records(tables.read_lake_raw(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.late_arrivals(load(spark, data_dir).lake)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.delay_quantiles(load(spark, data_dir).lake)


def approx_distinct_files_per_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.distinct_files_per_station_month(load(spark, data_dir).lake)


def approx_distinct_stations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.distinct_stations_per_state(load(spark, data_dir).star(labels=False))


def sampling_metadata_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.sampling_mismatches(_current_lake(spark, data_dir))


def recording_gaps_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.recording_gaps(_current_lake(spark, data_dir, intervals.RECORDED))


def overlapping_files_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.overlapping_files(_current_lake(spark, data_dir))


def simultaneous_stations_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """When stations of a network recorded at the same time, and how many; locating an event takes several."""
    return intervals.simultaneous_stations(_current_lake(spark, data_dir, intervals.RECORDED))


def daily_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.daily_availability(_current_lake(spark, data_dir, intervals.RECORDED))


# --- registry reports -------------------------------------------------------------------


def latest_configuration_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_ops.latest_configuration(load(spark, data_dir).registry)


def asof_configuration_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    w = load(spark, data_dir)
    return registry_ops.asof_configuration(lake_reports.latest_record_per_file(w.lake), w.registry)


def registry_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_ops.period_overlaps(load(spark, data_dir).registry)


def equipment_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.sharing_components(load(spark, data_dir).registry)


def _clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_registry_updates(tables.read_registry_updates_raw(spark, data_dir))


def upsert_registry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later exports into a stored copy of the registry, in one commit."""
    w = load(spark, data_dir)
    store = TableSet(spark, fresh_path(spark, "registry-versions"))
    run = store.new_run()
    store.write(run, "registry", w.registry)
    store.write(run, "quarantine_updates",
                cleaning.registry_updates_quarantine(tables.read_registry_updates_raw(spark, data_dir)))
    store.commit(run, tables=["registry"])
    return incremental.merge_registry(store, store.read_latest("registry"), _clean_updates(spark, data_dir))


def build_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each equipment period, stored with the rows that can't be read."""
    w = load(spark, data_dir)
    raw_updates = tables.read_registry_updates_raw(spark, data_dir)
    store = TableSet(spark, fresh_path(spark, "registry-history"))
    run = store.new_run()
    store.write(run, "history", registry_ops.registry_history(w.registry, cleaning.clean_registry_updates(raw_updates)))
    store.write(run, "quarantine_registry", cleaning.rejected(tagged_registry(spark, data_dir)).select("station", "network", "from_raw", "reason"))
    store.write(run, "quarantine_updates", cleaning.registry_updates_quarantine(raw_updates))
    store.commit(run, tables=["history"])
    return store.read_latest("history")


def build_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the span of time in which each row was known, so that any report can be repeated as of an earlier date.

    Stored beside it are the rows that can't be read and the pairs whose size overflows.
    """
    w = load(spark, data_dir)
    raw_updates = tables.read_registry_updates_raw(spark, data_dir)
    history = materialize(registry_ops.registry_history(w.registry, cleaning.clean_registry_updates(raw_updates)), "registry-versions")
    pairs = fact_ops.known_pairs(w.lake, history)
    store = TableSet(spark, fresh_path(spark, "fact-history"))
    run = store.new_run()
    store.write(run, "history", fact_ops.core_fact(fact_ops.kept_pairs(pairs), "known_from", "known_to"))
    store.write(run, "quarantine_fact_overflow", fact_ops.overflow_pairs(pairs))
    store.write(run, "quarantine_lake", cleaning.rejected(tagged_lake(spark, data_dir)).drop("start_ts", "end_ts"))
    store.write(run, "quarantine_registry", cleaning.rejected(tagged_registry(spark, data_dir)).select("station", "network", "from_raw", "reason"))
    store.write(run, "quarantine_updates", cleaning.registry_updates_quarantine(raw_updates))
    store.commit(run, tables=["history"])
    return store.read_latest("history")


def refresh_fact_for_changed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact over the original registry, then only changed stations recomputed after the merge."""
    w = load(spark, data_dir)
    merged = registry_ops.merge_updates(w.registry, _clean_updates(spark, data_dir))
    store = TableSet(spark, fresh_path(spark, "fact-versions"))
    refreshed = incremental.refresh_fact(store, w.lake, w.registry, merged)
    return refreshed.select(*fact_ops.CORE_FACT_COLUMNS)


def incremental_fact_append(spark: SparkSession, data_dir: str, cutoffs: list | None = None) -> DataFrame:
    """Append the fact in runs by arrival time: yearly cutoffs, then the newest arrival.

    The last run is repeated to show that a rerun adds nothing.
    """
    w = load(spark, data_dir)
    if cutoffs is None:
        first, last = w.lake.agg(*[F.unix_micros(f("received_at")) for f in (F.min, F.max)]).first()
        cutoffs = []
        if last is not None:
            oldest, newest = (dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=t) for t in (first, last))
            years = (dt.datetime(y, 1, 1, tzinfo=dt.UTC) for y in range(oldest.year + 1, newest.year + 1))
            cutoffs = [*(year for year in years if year < newest), newest]
    store = TableSet(spark, fresh_path(spark, "fact-appends"))
    for cutoff in cutoffs + cutoffs[-1:]:
        incremental.append_since(store, w.lake, w.registry, cutoff)
    out = incremental.appended_fact(store)
    return out if out is not None else fact_ops.core_fact(fact_ops.kept_pairs(
        fact_ops.matched_pairs(w.lake.limit(0), w.registry)))


# --- streaming ------------------------------------------------------------------------


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake into the current-lake table and return its final state."""
    configure(spark)
    root = fresh_path(spark, "stream-lake")
    store = lake_stream.run_lake_ingest(spark, tables.lake_stream(spark, data_dir), f"{root}/table",
                                        f"{root}/checkpoint")
    current = lake_stream.read_current(store)
    return current if current is not None else spark.createDataFrame([], tables.schemas.LAKE)


def stream_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake through the registry match and return the appended fact."""
    w = load(spark, data_dir)
    root = fresh_path(spark, "stream-fact")
    fact_stream.run_fact_stream(spark, tables.lake_stream(spark, data_dir), w.registry, f"{root}/out",
                                f"{root}/checkpoint")
    return fact_stream.read_output(spark, f"{root}/out")


def stream_hourly_volume_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake into hourly volumes; the rows that came too late are counted in a table beside them."""
    configure(spark)
    root = fresh_path(spark, "stream-hourly")
    hourly.run_hourly_stream(spark, tables.lake_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    late = spark.read.schema(hourly.TOO_LATE).parquet(f"{root}/out/too_late")
    hourly.late_counts(late).write.parquet(f"{root}/out/late_counts")
    return hourly.hourly_volume(spark.read.parquet(f"{root}/out/counted"))


# --- RDF -------------------------------------------------------------------------------


def _features_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return triples.feature_triples(tables.read_weather_features(spark, data_dir))


def export_csv_to_rdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map weather features to typed IRIs and write the graph as Turtle."""
    graph = _features_graph(spark, data_dir)
    graph_files.write_turtle(graph, fresh_path(spark, "features-ttl"))
    return graph


def write_ntriples_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _features_graph(spark, data_dir)
    path = fresh_path(spark, "features-nt")
    graph_files.write_ntriples(graph, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_turtle_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _features_graph(spark, data_dir)
    path = fresh_path(spark, "features-turtle")
    graph_files.write_turtle(graph, path)
    return spark.read.option("lineSep", "\n\n").text(path).withColumnRenamed("value", "block")


GEO = "http://www.w3.org/2003/01/geo/wgs84_pos#"
FEATURE_MAP = triples.TableMap(triples.WEATHER_BASE + "{name}", (triples.FEATURE_CLASS,),
                               ((GEO + "lat", "lat", "decimal"), (GEO + "long", "lon", "decimal")))
STATION_MAP = triples.TableMap("http://example.org/station/{network}/{station}/{from_raw}",
                               (triples.FEATURE_CLASS, GEO + "SpatialThing"),
                               ((triples.DW + "sensor", "sensor", "string"), (triples.DW + "sensorNumber", "sensor_serial", "string")))


def map_tables_to_graph(spark: SparkSession, data_dir: str, features: triples.TableMap = FEATURE_MAP,
                        stations: triples.TableMap = STATION_MAP) -> DataFrame:
    """Weather features and station periods as one graph by declared maps, written as Turtle."""
    configure(spark)
    graph = materialize(triples.graph_union([
        triples.mapped_triples(tables.read_weather_features(spark, data_dir), features),
        triples.mapped_triples(tables.read_registry_raw(spark, data_dir), stations)]), "mapped-graph")
    graph_files.write_turtle(graph, fresh_path(spark, "mapped-turtle"), distinct=False)
    return graph


def provider_member_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.provider_member_triples(load(spark, data_dir).dims["dim_provider"])


def date_member_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.date_member_triples(load(spark, data_dir).dims["dim_start_date"])


def time_member_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.time_member_triples(load(spark, data_dir).dims["dim_start_time"])


def dimension_attribute_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and attributes of the one-level dimensions, with literals escaped for quoting."""
    return _quotable(triples.one_level_member_triples(load(spark, data_dir).dims), F.col("kind") == "literal")


def _quotable(graph: DataFrame, where: Column) -> DataFrame:
    return graph.withColumn("object", F.when(where, escape_literal(F.col("object"))).otherwise(F.col("object")))


def observation_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.observation_triples(load(spark, data_dir).numbered_fact)


def publish_warehouse_rdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole warehouse graph as N-Triples and Turtle; return the graph."""
    root = fresh_path(spark, "warehouse-rdf")
    w = load(spark, data_dir)
    triples.warehouse_graph(spark, w.numbered_fact, w.dims).write.parquet(f"{root}/triples")
    graph = spark.read.parquet(f"{root}/triples")
    graph_files.write_ntriples(graph, f"{root}/ntriples", distinct=False)
    graph_files.write_turtle(graph, f"{root}/turtle", distinct=False)
    return graph


def warehouse_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and observations per level of the cube, in the graph read back from its files and in the warehouse."""
    w = load(spark, data_dir)
    path = fresh_path(spark, "checked-rdf")
    graph_files.write_ntriples(triples.warehouse_graph(spark, w.numbered_fact, w.dims), path, distinct=False)
    return graph_checks.member_counts(graph_files.read_ntriples(spark, path), w.fact, w.dims)


def sync_published_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """What later registry exports change in the published graph, also written as N-Triples files to delete and to add.

    As in :func:`dimension_attribute_triples`, literals of equipment periods are escaped for quoting here.
    """
    w = load(spark, data_dir)
    merged = materialize(registry_ops.merge_updates(w.registry, _clean_updates(spark, data_dir)), "merged-registry")
    changes = materialize(graph_sync.graph_changes(w, merged), "graph-changes")
    root = fresh_path(spark, "graph-sync")
    for change in ("delete", "add"):
        graph_files.write_ntriples(changes.filter(F.col("change") == change), f"{root}/{change}", distinct=False)
    periods = F.col("subject").startswith(triples.MEMBERS + "configuration/")
    return _quotable(changes, periods & (F.col("kind") == "literal"))
