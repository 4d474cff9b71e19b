"""Connected components, and reports that read only what they need.

Links, places and folders are made up for the tests.
"""

import random
import shutil

import pytest
from starcube.operators.graph import connected_components
from starcube.plans import jobs


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_registry_reports_need_no_lake(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/data_provider.parquet", tmp_path)
    assert jobs.usable_registry_periods(spark, str(tmp_path)).count() > 0
    assert jobs.build_dim_provider(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_single_files_and_folders(spark, small_dir, tmp_path, as_folder):
    lake = spark.read.parquet(f"{small_dir}/metadatalake.parquet")
    if as_folder:
        lake.repartition(3).write.parquet(str(tmp_path / "metadatalake.parquet"))
    else:
        shutil.copy(f"{small_dir}/metadatalake.parquet", tmp_path)
    want = jobs.latest_lake_record_per_file(spark, small_dir).count()
    assert jobs.stream_lake_ingest(spark, str(tmp_path)).count() == want > 0


def test_volume_report_sorts_nothing_globally(spark, small_dir):
    plan = jobs.volume_by_state_month(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort " not in plan and "Window" not in plan


def test_geography_rollup_joins_no_time(spark, small_dir):
    plan = jobs.rollup_provider_geography(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "start_time_key" not in plan and "minute" not in plan


def test_no_levels_give_the_grand_total(spark, small_dir):
    total = jobs.cube_aggregate_any_levels(spark, small_dir, levels=[]).collect()
    assert len(total) == 1


def test_turtle_has_one_row_per_block(spark, small_dir):
    rows = [r.block for r in jobs.write_turtle_graph(spark, small_dir).collect()]
    assert len(rows) == len(set(rows)) and all(r.startswith("<") and r.endswith(" .") for r in rows)
