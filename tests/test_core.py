"""Core tables against the reference SQL, at two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, sf_dir
from tocweave.plans import core

CASES = [
    (core.plan_file_edges, core.PLAN_FILE_EDGES_SQL),
    (core.plan_table, core.PLAN_TABLE_SQL),
    (core.file_index, core.FILE_INDEX_SQL),
    (core.files_for_state_and_plan, core.FILES_FOR_STATE_AND_PLAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_core_matches_reference_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    n = assert_same_rows(job(spark, d), duck(d), sql)
    assert n > 0
