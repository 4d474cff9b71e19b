"""The published graph is complete, can be read back, and a gap in it is noticed."""

import pytest
from starcube.plans import jobs
from starcube.plans.warehouse import load

SIDES = ("members", "observations")


@pytest.mark.parametrize("table_set", ["small_dir", "odd_dir"])
def test_graph_and_warehouse_have_the_same_members(spark, request, table_set):
    counts = jobs.warehouse_member_counts(spark, request.getfixturevalue(table_set)).collect()
    assert len(counts) == 16
    for row in counts:
        for side in SIDES:
            assert row[f"graph_{side}"] == row[f"warehouse_{side}"] > 0, row
