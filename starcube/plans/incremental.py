"""Incremental loads: high-water-mark fact appends, registry merges and
fact refreshes for the stations a merge changed.

Every load writes a new run of a :class:`~starcube.sources.store.TableSet`
and commits it with the state it depends on (the high-water mark or the
registry version), so a rerun or a restart after a stop adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.operators.fact import CORE_FACT_COLUMNS, core_keys, kept_pairs, key_texts, matched_pairs, measures
from starcube.operators.registry import changed_stations, merge_updates
from starcube.session import materialize
from starcube.sources.store import TableSet

_STATION = ["_station", "_network"]
STATION_BUCKETS = 256


def _core_with_station(pairs: DataFrame, *more: str) -> DataFrame:
    """Streaming-load fact columns plus the (station, network) each row came from, and ``more`` columns of the pair."""
    columns = {**core_keys(), **measures()}
    return key_texts(pairs).select(*[columns[n].alias(n) for n in CORE_FACT_COLUMNS],
                                   F.col("station").alias("_station"), F.col("network").alias("_network"), *more)


def append_since(store: TableSet, lake: DataFrame, registry: DataFrame, cutoff: dt.datetime) -> bool:
    """Append fact rows of lake rows received after the last mark and up to ``cutoff``.

    Returns False, and writes nothing, when ``cutoff`` is not past the
    committed high-water mark.
    """
    latest = store.latest()
    mark = dt.datetime.fromisoformat(latest.info["high_water"]) if latest else None
    if mark is not None and cutoff <= mark:
        return False
    rows = lake.filter(F.col("received_at") <= F.lit(cutoff))
    if mark is not None:
        rows = rows.filter(F.col("received_at") > F.lit(mark))
    run = store.new_run()
    store.write(run, "fact", _core_with_station(kept_pairs(matched_pairs(rows, registry))))
    store.commit(run, high_water=cutoff.isoformat(), tables=["fact"])
    return True


def appended_fact(store: TableSet) -> DataFrame | None:
    fact = store.read_all("fact")
    return None if fact is None else fact.select(*CORE_FACT_COLUMNS)


def merge_registry(store: TableSet, registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge exports into the registry and commit the merged registry as one new version."""
    merged = merge_updates(registry, updates)
    run = store.new_run()
    store.write(run, "registry", merged)
    store.commit(run, tables=["registry"])
    return store.read_latest("registry")


def _station_bucket(station: str, network: str) -> Column:
    return F.pmod(F.xxhash64(station, network), F.lit(STATION_BUCKETS)).cast("int")


def _write_by_station(store: TableSet, run: str, pairs: DataFrame, stored: DataFrame | None = None) -> dict[str, str]:
    """Write the fact rows of ``pairs`` in buckets of stations; returns the run for each bucket that has rows.

    Spark evens out the files, so a hot station's bucket is written by several tasks.
    Pairs are dealt out before they get their keys, which are longer than all else.
    ``stored`` rows are copied as they lie, since their files are in buckets already.
    """
    dealt = pairs.withColumn("bucket", _station_bucket("station", "network")).hint("rebalance", "bucket")
    rows = _core_with_station(dealt, "bucket")
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("bucket", _station_bucket(*_STATION)))
    path = store.write(run, "fact", rows, ["bucket"])
    written = store.spark.read.schema("bucket int").parquet(path)
    return {str(r.bucket): run for r in written.select("bucket").distinct().collect()}


def _read_buckets(store: TableSet, manifest: dict[str, str], like: DataFrame) -> DataFrame:
    """The stored fact rows of the buckets in ``manifest``, with the columns of ``like``."""
    paths = [f"{store.table_path(run, 'fact')}/bucket={bucket}" for bucket, run in manifest.items()]
    return store.spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def refresh_fact(store: TableSet, lake: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rewrite only the fact rows of stations whose registry periods changed.

    The fact (built with ``before`` on the first run) is stored in buckets of
    (station, network), and each commit names the run that holds each bucket.
    Only buckets of changed stations are read and written again: their other rows
    are copied, and rows of changed stations are recomputed from the lake with
    ``after``.  The files of all other buckets stay as they are.
    """
    recomputed = lambda rows, registry: kept_pairs(matched_pairs(rows, registry))
    latest = store.latest()
    if latest is None:
        run = store.new_run()
        latest = store.commit(run, buckets=_write_by_station(store, run, recomputed(lake, before)), tables=["fact"])
    buckets = latest.info["buckets"]
    changed = materialize(changed_stations(before, after).dropna().withColumn("bucket", _station_bucket("station", "network")), "changed-stations")
    touched = {str(r.bucket) for r in changed.select("bucket").distinct().collect()}
    new = recomputed(lake.join(changed, ["station", "network"], "left_semi"), after)
    like = _core_with_station(new)
    if touched:
        stored = _read_buckets(store, {b: run for b, run in buckets.items() if b in touched}, like)
        same = [stored[c] == changed[c.lstrip("_")] for c in _STATION]
        run = store.new_run()
        written = _write_by_station(store, run, new, stored.join(changed, same, "left_anti"))
        buckets = {b: r for b, r in buckets.items() if b not in touched} | written
        store.commit(run, buckets=buckets, tables=["fact"])
    return _read_buckets(store, buckets, like)
