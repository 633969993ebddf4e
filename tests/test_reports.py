"""Batch reports against their reference SQL, on a small scale and on the odd-rows copy."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, sf_dir
from tocweave.plans import reports as R

CASES = [
    (R.edge_counts_by_scope, R.EDGE_COUNTS_BY_SCOPE_SQL),
    (R.heavy_structures, R.HEAVY_STRUCTURES_SQL),
    (R.state_file_counts, R.STATE_FILE_COUNTS_SQL),
    (R.plan_kind_file_counts, R.PLAN_KIND_FILE_COUNTS_SQL),
    (R.state_plan_matrix, R.STATE_PLAN_MATRIX_SQL),
    (R.files_for_plan, R.FILES_FOR_PLAN_SQL),
    (R.plans_for_file, R.PLANS_FOR_FILE_SQL),
    (R.plan_file_counts, R.PLAN_FILE_COUNTS_SQL),
    (R.file_plan_counts, R.FILE_PLAN_COUNTS_SQL),
    (R.top_files_by_plans, R.TOP_FILES_BY_PLANS_SQL),
    (R.top_plan_names, R.TOP_PLAN_NAMES_SQL),
    (R.plan_market_mix, R.PLAN_MARKET_MIX_SQL),
    (R.file_hosts, R.FILE_HOSTS_SQL),
    (R.allowed_amount_index, R.ALLOWED_AMOUNT_INDEX_SQL),
    (R.cross_insurer_files, R.CROSS_INSURER_FILES_SQL),
    (R.plan_state_coverage, R.PLAN_STATE_COVERAGE_SQL),
    (R.state_plan_counts, R.STATE_PLAN_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)
