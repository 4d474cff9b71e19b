"""Stored totals, the history of the fact, stations that record at once, and refreshes that touch few files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starcube.operators import cube, fact, intervals
from starcube.plans import incremental, jobs, totals
from starcube.plans.warehouse import load
from starcube.sources.schemas import LAKE
from starcube.sources.store import TableSet
from tests.compare import normalize


def assert_same_measures(got, want):
    """Equal rows in any order; the three means at the end may differ in their last digits."""
    got, want = (sorted((tuple(normalize(v) for v in row) for row in df.collect()), key=lambda row: str(row[:-3])) for df in (got, want))
    assert [row[:-3] for row in got] == [row[:-3] for row in want]
    assert all(a[-3:] == pytest.approx(b[-3:]) for a, b in zip(got, want))


def test_totals_are_those_of_the_fact_however_it_is_delivered(spark, small_dir, tmp_path):
    w = load(spark, small_dir)
    pairs = fact.kept_pairs(fact.matched_pairs(w.lake, w.registry)).withColumn("delivery", F.to_date("received_at"))
    facts = cube.cube_view(fact.core_fact(pairs, "delivery"), w.dims)
    store = TableSet(spark, str(tmp_path / "totals"))
    assert totals.stored_totals(store).isEmpty()
    middle = facts.agg(F.percentile_approx(F.unix_date("delivery"), 0.5)).first()[0]
    late = F.unix_date("delivery") > middle
    assert totals.add_deliveries(store, facts.filter(late))
    assert not totals.add_deliveries(store, facts.filter(late))
    assert totals.add_deliveries(store, facts)
    measures = ["fact_rows", "total_size", "total_npts", "avg_delta", "avg_sampling_rate", "avg_calibration"]
    by_date = totals.stored_totals(store, provider_level="all")
    by_place = totals.stored_totals(store, date_level="all")
    assert_same_measures(by_date.select("date_level", "year", "month", "day", *measures), jobs.rollup_start_date(spark, small_dir))
    places = ["country", "state", "city", "locality", "station", "network_name"]
    assert_same_measures(by_place.select("provider_level", *places, *measures), jobs.rollup_provider_geography(spark, small_dir))
    read = totals.stored_totals(store, "month", "state").inputFiles()
    assert read and all("/totals/level=month-state/" in path for path in read)


def test_fact_history_repeats_the_fact_of_any_instant(spark, odd_dir):
    history, w = jobs.build_fact_history(spark, odd_dir), load(spark, odd_dir)
    versions = jobs.build_registry_history(spark, odd_dir)
    exports = [r[0] for r in versions.select(F.unix_micros("recorded_from")).dropna().distinct().collect()]
    assert exports
    for t in (min(exports) - 1, min(exports), max(exports)):
        at = F.timestamp_micros(F.lit(t))
        known = history.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        registry = versions.filter((F.col("recorded_from").isNull() | (F.col("recorded_from") <= at))
                                   & (F.col("recorded_to").isNull() | (F.col("recorded_to") > at)))
        expected = fact.core_fact(fact.kept_pairs(fact.matched_pairs(w.lake.filter(F.col("received_at") <= at), registry)))
        got = known.select(expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_spans_of_simultaneous_stations(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=dt.UTC)
    files = [("A", at(1, 6), at(3, 6)), ("A", at(1, 8), at(1, 9)), ("B", at(1, 12), at(2, 0)), ("C", at(2, 0), at(2, 12)),
             ("B", at(3, 6), at(3, 7)), ("D", at(3, 8), at(3, 8)), ("A", at(5, 0), at(6, 0))]
    lake = spark.createDataFrame([(f"f{k}", s, "N", a, b, 1, 1.0, 1.0, 1.0, a) for k, (s, a, b) in enumerate(files)], LAKE)
    got = intervals.simultaneous_stations(lake).select("network", F.unix_seconds("span_start"), F.unix_seconds("span_end"), "stations")
    spans = [(at(1, 6), at(1, 12), 1), (at(1, 12), at(2, 12), 2), (at(2, 12), at(3, 7), 1), (at(5, 0), at(6, 0), 1)]
    assert sorted(map(tuple, got.collect())) == [("N", int(a.timestamp()), int(b.timestamp()), n) for a, b, n in spans]


@pytest.mark.parametrize("station_changes", [True, False])
def test_a_refresh_keeps_the_files_of_other_stations(spark, small_dir, tmp_path, station_changes):
    w = load(spark, small_dir)
    store = TableSet(spark, str(tmp_path / "fact"))
    incremental.refresh_fact(store, w.lake, w.registry, w.registry)
    before, loads = store.latest().info["buckets"], len(store.commits())
    station = w.lake.join(w.registry, ["station", "network"], "left_semi").select("station", "network").first()
    changed = (F.col("station") == station.station) & (F.col("network") == station.network) & F.lit(station_changes)
    after = w.registry.withColumn("network_name", F.when(changed, "Renamed").otherwise(F.col("network_name")))
    refreshed = incremental.refresh_fact(store, w.lake, w.registry, after)
    buckets = store.latest().info["buckets"]
    assert sum(before[b] != buckets.get(b) for b in before) == station_changes and len(store.commits()) == loads + station_changes
    expected = fact.core_fact(fact.kept_pairs(fact.matched_pairs(w.lake, after)))
    got = refreshed.select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
