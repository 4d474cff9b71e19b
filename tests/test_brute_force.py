"""Distributed operators checked against plain-Python brute force on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starcube.operators import intervals
from starcube.operators import positions
from starcube.operators.positions import status_label, with_positions


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, id int").repartition(5)
    out = with_positions(df, ["a", "b"]).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(500))
    assert {r.n for r in out} == {500}
    key = lambda v: (v is not None, v if v is not None else 0)  # nulls first
    by_position = [(r.a, r.b) for r in sorted(out, key=lambda r: r.position)]
    assert by_position == sorted(by_position, key=lambda t: (key(t[0]), (t[1] is not None, t[1] or "")))


def test_status_tail(spark):
    df = spark.createDataFrame([(i,) for i in range(25)], "k int").repartition(3)
    out = with_positions(df, ["k"]).select("k", status_label(F.col("position"), F.col("n"), 10).alias("s"))
    assert {r.k for r in out.collect() if r.s == "apagado"} == set(range(15, 25))


def test_band_starts_equal_exact_positions(spark, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_TO_SORT", 40)
    monkeypatch.setattr(positions, "SAMPLED_ROWS", 60)
    rng = random.Random(11)
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, 1.5, float("nan"), -2.0]),
             rng.choice([None, dt.date(2020, 1, 1), dt.date(2021, 1, 1)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b double, d date, id int").repartition(5)
    order, starts = ["a", "b", "d", "id"], [0, 1, 700, 1500, 2990, 2999, 3000, 5000]
    exact = {r.id: r.position for r in with_positions(df, order).collect()}
    banded = positions.with_band_starts(df, order, lambda n: starts).collect()
    assert {r.id: r.position for r in banded} == {i: max(s for s in starts if s <= p) for i, p in exact.items()}
    assert {r.n for r in banded} == {3000}
    assert positions.with_band_starts(df.limit(0), order, lambda n: starts).collect() == []


def _ts(h, m=0, day=1):
    return dt.datetime(2024, 1, day, h, m, tzinfo=dt.timezone.utc)


# Made-up recordings of one station: overlapping, touching, and a midnight crossing.
FILES = [
    ("a", "ST", "N", _ts(0), _ts(2)),
    ("b", "ST", "N", _ts(1), _ts(3)),
    ("c", "ST", "N", _ts(3), _ts(4)),
    ("d", "ST", "N", _ts(6), _ts(7)),
    ("e", "ST", "N", _ts(23), _ts(1, day=2)),
    ("f", "ST", "N", _ts(1, 30, day=2), _ts(2, day=2)),
]


def _lake(spark):
    return spark.createDataFrame(FILES, "filename string, station string, network string, start_ts timestamp, "
                                        "end_ts timestamp")


def test_daily_availability(spark):
    got = {(r.day.isoformat(), round(r.covered_s)) for r in intervals.daily_availability(_lake(spark)).collect()}
    assert got == {("2024-01-01", 4 * 3600 + 3600 + 3600), ("2024-01-02", 3600 + 1800)}


def test_recording_gaps(spark):
    got = sorted((r.gap_start.hour, r.gap_end.hour, r.gap_s) for r in intervals.recording_gaps(_lake(spark)).collect())
    assert got == [(4, 6, 7200.0), (7, 23, 57600.0)]


def test_overlapping_files(spark):
    names = [f"N.ST.00.HHZ.D.2024.001.{i}" for i in range(3)]
    lake = spark.createDataFrame([
        (names[0], "ST", "N", _ts(0), _ts(2)),
        (names[1], "ST", "N", _ts(1), _ts(3)),
        (names[2], "ST", "N", _ts(3), _ts(4)),
    ], "filename string, station string, network string, start_ts timestamp, end_ts timestamp")
    got = [(r.file_a, r.file_b, r.overlap_s) for r in intervals.overlapping_files(lake).collect()]
    assert got == [(names[0], names[1], 3600.0)]
