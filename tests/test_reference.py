"""Jobs against their DuckDB reference SQL on the shipped test tables."""

import os

import pytest

from compare import duck, same_rows
from dwellgrid.plans import analyses, core, sketches
from dwellgrid.plans.analyses_sql import ANALYSES_SQL
from dwellgrid.plans.reference_sql import REFERENCE_SQL

JOBS = {**{n: getattr(core, n) for n in REFERENCE_SQL}, **{n: getattr(analyses, n) for n in ANALYSES_SQL}}
SQL = {**REFERENCE_SQL, **ANALYSES_SQL}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    expected = duck(folder).execute(SQL[name]).df()
    actual = JOBS[name](spark, folder).toPandas()
    assert same_rows(actual, expected) is None


def test_core_jobs_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row folder in the test data")
    for name in ("parse_fixes", "stay_points", "stay_regions_banded", "stay_regions_exclusive"):
        expected = duck(folder).execute(SQL[name]).df()
        assert same_rows(JOBS[name](spark, folder).toPandas(), expected) is None, name


def test_busiest_cells_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = core.fix_cell_density(spark, folder).toPandas().sort_values("n_fixes", ascending=False)
    top = sketches.approx_busiest_cells(spark, folder).toPandas()
    c = exact.n_fixes.iloc[min(99, len(exact) - 1)]
    assert len(top) == min(100, len(exact))
    assert (top.n_fixes_est >= 0.98 * c).all()
