"""Physical plans of the core jobs: no row-at-a-time Python, no pair explosions."""

import os

import pytest
from dwellgrid.plans import analyses, core


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [core.stay_points, core.stay_regions_banded, core.stay_regions_exclusive,
                                 analyses.nearest_poi_per_stay, analyses.fixes_in_town_bounds,
                                 analyses.step_speeds])
def test_no_slow_operators(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(core.fix_cell_density(spark, os.path.join(data_root, "sf0.001")))
    assert "alt" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_day_tracks_group_by_user_day_without_window(spark, data_root):
    plan = _plan(analyses.user_trajectory_days(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan and "BatchEvalPython" not in plan
    assert "ObjectHashAggregate" in plan or "SortAggregate" in plan
    schema = plan.split("ReadSchema")[1].split("\n")[0]
    assert "label" not in schema and "alt" not in schema
