"""Listed changes turn the old graph into the new one, and nothing else is listed."""

import pytest
from starcube.operators.registry import merge_updates
from starcube.plans.graph_sync import graph_changes
from starcube.plans.warehouse import load


def test_an_unchanged_registry_changes_nothing(spark, small_dir):
    w = load(spark, small_dir)
    assert graph_changes(w, w.registry.orderBy("sensor")).isEmpty()
