"""History jobs and registries against reference SQL; registry merges are idempotent and order-free."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, sf_dir, spark_rows
from tocweave.operators import edges as E
from tocweave.operators import history as H
from tocweave.plans import history as P
from tocweave.session import new_run_dir, run_processed_at
from tocweave.sources import inputs

CASES = [
    (P.month_over_month_files, P.MONTH_OVER_MONTH_FILES_SQL),
    (P.plan_name_changes, P.PLAN_NAME_CHANGES_SQL),
    (P.plan_file_validity, P.PLAN_FILE_VALIDITY_SQL),
    (P.file_registry_upsert, P.FILE_REGISTRY_UPSERT_SQL),
    (P.plan_registry_upsert, P.PLAN_REGISTRY_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_reference_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_registry_merge_is_idempotent_and_order_free(spark):
    d = sf_dir("odd")
    index = E.file_index(inputs.structures(spark, d), run_processed_at(spark))
    deltas = P._file_deltas(index)
    months = sorted(r[0] for r in deltas.select("m").distinct().collect())
    root = new_run_dir(spark, "test-registry")
    once = P.merge_months(spark, f"{root}/a", deltas, H.FILE_REGISTRY, H.merge_file_registry)
    again = P.merge_months(
        spark, f"{root}/b", deltas, H.FILE_REGISTRY, H.merge_file_registry,
        months=list(reversed(months)), start=once,
    )
    shuffled = P.merge_months(
        spark, f"{root}/c", deltas, H.FILE_REGISTRY, H.merge_file_registry,
        months=months[1::2] + months[0::2],
    )

    def view(path):
        return sorted(
            spark_rows(H.file_registry_view(spark.read.schema(H.FILE_REGISTRY).parquet(path))),
            key=repr,
        )

    assert view(once) == view(again) == view(shuffled)
