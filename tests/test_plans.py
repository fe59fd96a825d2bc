"""Physical plans: no Python on rows, pruned scans, pushed filters."""
from lattix.operators.cells import feature_cells
from lattix.plans import train as T
from lattix.schema import FEATURES
from lattix.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_the_outcome_filter(spark, sf_small):
    cells = feature_cells(tables.frames(spark, sf_small), FEATURES)
    plan = _plan(cells)
    assert "PushedFilters: [In(target, [0,1])]" in plan
    assert "device_note" not in plan and "lux" not in plan
