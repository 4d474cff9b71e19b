"""Plan checks: jobs stay inside the JVM and scans read only the columns they need."""

import pytest

from starcube.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["volume_by_state_month", "rollup_provider_geography", "observation_triples",
                                  "daily_station_availability", "overlapping_files_per_station",
                                  "asof_configuration_per_file", "approx_distinct_files_per_station_month"])
def test_no_python_in_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(op in text for op in PYTHON_OPERATORS), name


def test_validity_join_prunes_lake_columns(spark, small_dir):
    text = plan_text(jobs.validity_join_matches(spark, small_dir))
    assert "calib" not in text and "received_at" not in text
