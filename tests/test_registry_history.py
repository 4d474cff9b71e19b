"""Versions of equipment periods, on made-up exports with rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types

from starcube.operators.registry import registry_history
from starcube.plans import jobs
from starcube.sources.schemas import REGISTRY

D1, D2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
T = [dt.datetime(2024, month, 1, tzinfo=dt.UTC) for month in range(1, 6)]


def period(station, valid_from, sensor, network="N", place="City"):
    return (station, network, "Net", -1.0, None, 3.0, place, "SP", sensor, "BB", "1", "D", "2", valid_from, None, "Sim")


def test_versions_are_sets_of_rows_and_repeats_start_none(spark):
    registry = [period("A", D1, "s1"), period("A", D1, "s1"), period("A", D1, "s2"), period(None, D1, "x"), period("B", None, "x")]
    updates = [(*period("A", D1, "s2"), T[0]), (*period("A", D1, "s1"), T[0]),      # the set that the registry has
               (*period("A", D1, "s1"), T[1]), (*period("A", D1, "s1"), T[1]),      # s2 goes
               (*period("A", D1, "s1"), T[2]),                                      # nothing new
               (*period("A", D1, None, place="s1"), T[3]),                          # nulls move
               (*period("A", D1, "s1"), T[4]),                                      # as it was before
               (*period("C", D2, "new"), T[2]), (*period("C", D2, "x", network=None), T[2])]
    schema = types.StructType([*REGISTRY.fields, types.StructField("exported_at", types.TimestampType())])
    found = registry_history(spark.createDataFrame(registry, REGISTRY), spark.createDataFrame(updates, schema))
    micros = lambda t: None if t is None else int(t.timestamp()) * 1_000_000
    got = {tuple(r) for r in found.select("station", "sensor", F.unix_micros("recorded_from"), F.unix_micros("recorded_to")).collect()}
    want = {("A", "s1", None, T[1]), ("A", "s2", None, T[1]), ("A", "s1", T[1], T[3]), ("A", None, T[3], T[4]), ("A", "s1", T[4], None),
            ("C", "new", T[2], None)}
    assert got == {(a, b, micros(c), micros(d)) for a, b, c, d in want} and found.count() == len(want)


def test_current_versions_are_the_merged_registry(spark, odd_dir):
    current = jobs.build_registry_history(spark, odd_dir).filter("recorded_to is null").select(REGISTRY.names)
    merged = jobs.upsert_registry_updates(spark, odd_dir).dropna(subset=["station", "network", "valid_from"]).distinct()
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty() and not current.isEmpty()
