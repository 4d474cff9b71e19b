"""Declared table maps, roll-ups by measurement end and recovered files, on small made-up rows with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from starcube.operators import cube, matching


def test_totals_by_the_end_of_measurements(spark):
    at = dt.datetime
    rows = spark.createDataFrame([(at(2021, 12, 31, 23, 59, 59), 1, 10), (at(2022, 1, 1, 23, 0, 5), 2, 20), (None, 4, None)],
                                 "end_ts timestamp, size int, npts long").withColumns({c: F.lit(1.0) for c in ("delta", "sampling_rate", "calibration")})
    got = cube.rollup_instants(rows, "end_ts").collect()
    shown = {(r.level, r.year, r.month, r.day, r.hour, r.minute, r.second): (r.fact_rows, r.total_size, r.total_npts) for r in got}
    assert len(got) == len(shown) == 3 * 5 + 2 + 1
    assert shown["all", None, None, None, None, None, None] == (3, 7, 30)
    assert shown["hour", None, None, None, 23, None, None] == (2, 3, 30)
    assert shown["month", 2022, 1, None, None, None, None] == (1, 2, 20)
    assert shown["year", None, None, None, None, None, None] == (1, 4, None)
    assert not cube.rollup_instants(rows.limit(0), "end_ts").collect()


def test_files_recovered_by_the_codes_in_their_names(spark):
    day = dt.datetime(2021, 5, 1, 12)
    lake = spark.createDataFrame([
        ("N1.AAA.1", "AAA", "N1", day),           # matched already
        ("in/N1.AAA.2", None, "N1", day), ("in/N1.AAA.2", None, "N1", day),  # a repeat
        ("N1.AAA.3", "aaa", "N9", day.replace(year=2019)),  # before the period
        ("N1.ZZZ.4", "AAA", "N2", day), ("N1", "AAA", "N2", day), (None, None, None, day),
    ], "filename string, station string, network string, start_ts timestamp")
    period = ("AAA", "N1", dt.date(2020, 1, 1), None, "Sim")
    registry = spark.createDataFrame([period, period], "station string, network string, valid_from date, valid_to date, active string")
    got = matching.recovered_files(lake, registry).collect()
    assert [(r.filename, r.given_station, r.given_network, r.station, r.network, r.matches) for r in got] == [("in/N1.AAA.2", None, "N1", "AAA", "N1", 2)] * 2
