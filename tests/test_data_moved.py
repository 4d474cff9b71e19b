"""What jobs move and write: values rather than their longer keys, each table once, and nothing that no one reads."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcube.operators import cube, lake_reports, matching
from starcube.operators import fact as fact_ops
from starcube.plans import incremental, jobs, totals, warehouse
from starcube.plans.warehouse import Warehouse, load
from starcube.sources.schemas import LAKE_RAW
from starcube.sources.store import TableSet
from starcube.sources.tables import read_csv_deliveries


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_observations_are_numbered_before_they_get_keys(spark, small_dir):
    text = plan(load(spark, small_dir).numbered_fact)
    assert "sha2" in text and text.count("RepartitionByExpression") == 1
    assert "sha2" not in text[text.index("RepartitionByExpression"):]


def test_csv_text_is_kept_for_unreadable_rows_only(spark, tmp_path):
    # Made-up deliveries: one good row and one whose number of points can't be read.
    lines = [",".join(LAKE_RAW.names), "f1,S,N,,,5,1.0,1.0,1.0,2024-01-01 00:00:00", "f2,S,N,,,many,1.0,1.0,1.0,2024-01-01 00:00:00"]
    (tmp_path / "lake.csv").write_text("\n".join(lines))
    rows = {r.filename: (r.reason, r.line) for r in read_csv_deliveries(spark, str(tmp_path), LAKE_RAW).collect()}
    assert rows == {"f1": (None, None), "f2": ("bad_npts", lines[2])}


def test_fact_rows_are_dealt_out_before_they_get_keys(spark, small_dir, monkeypatch, tmp_path):
    w, texts, write = load(spark, small_dir), [], TableSet.write
    monkeypatch.setattr(TableSet, "write", lambda self, run, name, df, *a: texts.append(plan(df)) or write(self, run, name, df, *a))
    incremental.refresh_fact(TableSet(spark, str(tmp_path)), w.lake, w.registry, w.registry)
    assert len(texts) == 1 and "sha2" in texts[0] and "sha2" not in texts[0][texts[0].index("RebalancePartitions"):]


def test_warehouse_tables_are_written_once(spark, small_dir, monkeypatch, tmp_path):
    names, materialize = [], warehouse.materialize
    monkeypatch.setattr(warehouse, "materialize", lambda df, name: names.append(name) or materialize(df, name))
    loaded = load(spark, small_dir)
    fresh = Warehouse(spark, lambda: loaded.lake, lambda: loaded.registry)
    counts = {r.table: r.rows for r in warehouse.write_warehouse(fresh, str(tmp_path)).collect()}
    assert names == ["labels"] and set(counts) == set(warehouse.ALL_TABLES)
    assert counts["fact_measurement"] == fresh.fact.count() and names == ["labels"]


def test_keys_are_checked_in_one_aggregation(spark, small_dir):
    w = load(spark, small_dir)
    assert "Join" not in plan(cube.cardinality_breaches(w.fact, w.dims))


def test_only_files_of_handover_days_are_gathered(spark, small_dir):
    w = load(spark, small_dir)
    text = plan(matching.handover_fanout(w.lake, w.registry))
    assert len(re.findall(r"Aggregate \[filename", text)) == 1 and text.index("Aggregate [filename") < text.index("Join")


def test_records_are_compared_once_and_with_the_columns_asked_for(spark, small_dir):
    text = plan(lake_reports.latest_record_per_file(load(spark, small_dir).lake, ["station", "start_ts"]))
    moved = text[text.index("RepartitionByExpression"):]
    assert "Aggregate" not in moved and "sampling_rate" not in moved.split("Relation")[0].split("Filter")[0]


def test_numbering_keeps_only_what_is_asked_for(spark, small_dir):
    w = load(spark, small_dir)
    assert set(fact_ops.labelled_pairs(w.lake, w.registry).columns).isdisjoint({"received_at", "latitude", "calib"})


def test_availability_reads_no_measures(spark, small_dir):
    text = jobs.daily_station_availability(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "calib" not in text and "npts" not in text


def test_totals_of_cities_are_finished_where_their_rows_are(spark, monkeypatch, tmp_path):
    places = [("BR", "SP", "Santos", "Port", "A", "N"), ("BR", "SP", "Santos", None, "B", "N"), ("BR", "SP", None, None, "C", None), ("BR", None, None, None, None, None)]
    rows = [(f"d{day % 2}", 2024, 1 + day % 2, day, *place, day, 2, 0.5, None, 1.0) for day in range(1, 5) for place in places]
    rows.append(("d1", None, None, None, *places[0], None, None, None, None, None))
    facts = spark.createDataFrame(rows, "delivery string, year int, month int, day int, country string, state string, city string, locality string, "
                                        "station string, network_name string, size int, npts long, delta double, sampling_rate double, calibration double")
    plans, write = {}, TableSet.write
    monkeypatch.setattr(TableSet, "write", lambda self, run, name, df, *a: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or write(self, run, name, df, *a))
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 5)
    store = TableSet(spark, str(tmp_path))
    totals.add_deliveries(store, facts)
    moved = re.findall(r"Exchange (\w+)\(([^)]*)\)", plans["totals"])
    by_city = [re.sub(r"#\d+", "", keys) for _, keys in moved if keys.startswith("country")]
    assert len(moved) == 2 and len(by_city) == 1 and by_city[0] == "country, state, city, 4"

    pairs = {f"{date}-{provider}": a + b for date, a in totals.DATE_LEVELS.items() for provider, b in totals.PROVIDER_LEVELS.items()}
    expected = cube.rollup_groups(facts, totals.COLUMNS, pairs)
    got = totals.stored_totals(store).withColumn("level", F.concat_ws("-", "date_level", "provider_level")).select(expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
