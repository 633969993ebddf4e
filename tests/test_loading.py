"""The whole job, exports, backfill and retirement."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import sf_dir, spark_rows
from tocweave.operators import edges as E
from tocweave.plans import loading as P
from tocweave.session import new_run_dir, run_processed_at
from tocweave.sources import inputs


def test_report_statuses(spark):
    d = sf_dir("sf0.01")
    rep = {(r["insurer"], r["toc_url"]): r for r in P.toc_etl(spark, d).collect()}
    man = inputs.manifest(spark, d).select("insurer", "toc_url").distinct().count()
    assert len(rep) == man
    for r in rep.values():
        if r["reporting_month"] is None:
            assert r["status"] == "no_date"
        if r["status"] != "loaded":
            assert r["structures"] == 0


def test_filtered_exports(spark):
    d = sf_dir("odd")
    out = P.filtered_exports(spark, d)
    s = inputs.structures(spark, d)
    at = run_processed_at(spark)
    idx = E.filter_state(E.file_index(s, at), "NY")
    pl = E.filter_plan_name(E.plan_table(E.plan_file_edges(s)), "PPO")
    assert out.where("kind = 'index'").count() == idx.count()
    assert out.where("kind = 'plan'").count() == pl.count()


def test_backfill_replaces_only_chosen_scopes(spark):
    d = sf_dir("odd")
    s = inputs.structures(spark, d)
    at = run_processed_at(spark)
    root = new_run_dir(spark, "backfill-test")
    all_scopes = E.with_scope(s).select("insurer", "reporting_month").distinct()
    P.backfill_scopes(spark, s, all_scopes, root, at)
    before = Counter(spark_rows(P.table_counts(spark, root)))
    chosen = all_scopes.where("insurer = 'ardenvale'")
    P.backfill_scopes(spark, s, chosen, root, at)
    P.backfill_scopes(spark, s, chosen, root, at)
    assert Counter(spark_rows(P.table_counts(spark, root))) == before
    counts = P.scope_backfill(spark, d)
    assert counts.where("insurer <> 'ardenvale'").count() == 0
    assert counts.count() > 0


def test_retire_scope_removes_staging_of_complete_scopes(spark):
    out = P.retire_scope(spark, sf_dir("odd"))
    rows = out.collect()
    assert rows and all(r["complete"] and r["retired"] for r in rows)
