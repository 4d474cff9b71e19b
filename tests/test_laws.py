"""Laws of the cube and of the registry merge."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.operators import cube
from starcube.operators.registry import merge_updates
from starcube.plans import jobs
from starcube.sources.schemas import REGISTRY


def test_every_rollup_level_sums_to_the_total(spark, small_dir):
    for rolled in (jobs.rollup_start_time(spark, small_dir), jobs.rollup_start_date(spark, small_dir),
                   jobs.rollup_provider_geography(spark, small_dir)):
        sums = {r.level: (r.rows, r.size, r.npts) for r in rolled.groupBy("level").agg(
            F.sum("fact_rows").alias("rows"), F.sum("total_size").alias("size"),
            F.sum("total_npts").alias("npts")).collect()}
        assert len(set(sums.values())) == 1, sums


def test_one_level_totals_agree(spark, small_dir):
    totals = jobs.one_level_dimension_totals(spark, small_dir).filter(F.col("member").isNull())
    assert totals.count() == 5
    assert totals.select("fact_rows", "total_size", "total_npts").distinct().count() == 1


def test_star_view_keeps_every_fact_row(spark, small_dir):
    assert jobs.fact_star_view(spark, small_dir).count() == jobs.build_fact_measurement(spark, small_dir).count()


def test_no_orphan_fact_keys(spark, small_dir):
    breaches = jobs.check_cube_cardinality(spark, small_dir)
    assert breaches.filter(F.col("check") == "orphan_fact_key").count() == 0


def _period(station, valid_from, sensor, valid_to=None):
    return (station, "N", "Net", -1.0, -2.0, 3.0, "City", "SP", sensor, "BB", "1", "D", "2", valid_from, valid_to, "Sim")


def test_merge_replaces_latest_export_and_inserts_new_periods(spark):
    # Made-up registry rows and exports.
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    registry = spark.createDataFrame([_period("A", d1, "old"), _period("A", d1, "old"), _period("B", d1, "keep"),
                                      _period(None, d1, "nullkey")], REGISTRY)
    schema = T.StructType([*REGISTRY.fields, T.StructField("exported_at", T.TimestampType())])
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    updates = spark.createDataFrame([_period("A", d1, "mid") + (t1,), _period("A", d1, "new") + (t2,),
                                     _period("A", d1, "new") + (t2,), _period("C", d2, "added") + (t1,)], schema)
    got = sorted((r.station or "", r.sensor) for r in merge_updates(registry, updates).collect())
    assert got == [("", "nullkey"), ("A", "new"), ("B", "keep"), ("C", "added")]


def test_null_audit_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", 1.0)], "a int, b string, c double")
    rows = [(r.table, r.column, r.nulls) for r in cube.null_audit({"t": df}).collect()]
    assert rows == [("t", "b", 1)]
