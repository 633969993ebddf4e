"""Each step of the core flow against its reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, sf_dir
from tocweave.plans import steps as T

NAMES = [
    "structure_project", "has_files", "explode_plans", "explode_files", "network_file_name",
    "state_tokens", "index_file_name", "reporting_month", "processed_at", "index_provenance",
    "distinct_files", "filter_state", "filter_plan_name", "file_plan_join", "result_project",
    "index_sink", "plan_sink", "result_sink",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_step_matches_reference_sql(spark, scale, name):
    d = sf_dir(scale)
    assert_same_rows(getattr(T, name)(spark, d), duck(d), getattr(T, name.upper() + "_SQL"))


def test_scoped_layout_has_one_folder_per_scope(spark):
    d = sf_dir("odd")
    rows = T.scoped_layout(spark, d).collect()
    assert rows
    for r in rows:
        assert r["folder"].startswith("insurer=")
        assert "/reporting_month=" in r["folder"]
    keys = [(r["kind"], r["insurer"], r["reporting_month"]) for r in rows]
    assert len(keys) == len(set(keys))
