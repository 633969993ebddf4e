"""Data-quality jobs against their reference SQL, plus laws for the sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, sf_dir, spark_rows
from tocweave.plans import checks as K

CASES = [
    (K.state_token_anomalies, K.STATE_TOKEN_ANOMALIES_SQL),
    (K.plan_id_format_check, K.PLAN_ID_FORMAT_CHECK_SQL),
    (K.document_profile, K.DOCUMENT_PROFILE_SQL),
    (K.duplicate_structure_deliveries, K.DUPLICATE_STRUCTURE_DELIVERIES_SQL),
    (K.late_staged_structures, K.LATE_STAGED_STRUCTURES_SQL),
    (K.file_name_collisions, K.FILE_NAME_COLLISIONS_SQL),
    (K.signed_url_names, K.SIGNED_URL_NAMES_SQL),
    (K.orphan_files, K.ORPHAN_FILES_SQL),
    (K.plan_id_conflicts, K.PLAN_ID_CONFLICTS_SQL),
    (K.manifest_validation, K.MANIFEST_VALIDATION_SQL),
    (K.document_fetch_status, K.DOCUMENT_FETCH_STATUS_SQL),
    (K.unstaged_documents, K.UNSTAGED_DOCUMENTS_SQL),
    (K.staging_dedup, K.STAGING_DEDUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, scale, job, sql):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_structure_sample_is_reproducible_and_sized(spark):
    d = sf_dir("sf0.1")
    a = K.structure_sample(spark, d)
    b = K.structure_sample(spark, d)
    rows_a = sorted(spark_rows(a), key=repr)
    assert rows_a == sorted(spark_rows(b), key=repr)
    dedup = K.staging_dedup(spark, d)
    # Every sampled row is the latest delivery of its structure.
    key = ["insurer", "toc_url", "structure_no", "staged_at"]
    assert a.join(dedup, key, "left_anti").count() == 0
    n_by = {r[0]: r[1] for r in dedup.groupBy("insurer").count().collect()}
    s_by = {r[0]: r[1] for r in a.groupBy("insurer").count().collect()}
    for ins, n in n_by.items():
        bound = max(1.0, 3 * math.sqrt(0.0099 * n))
        assert abs(s_by.get(ins, 0) - 0.01 * n) <= bound, (ins, n, s_by.get(ins, 0))
    assert a.select("insurer", "toc_url", "structure_no").distinct().count() == a.count()
    assert a.where(F.col("structure_no").isNull()).count() == 0
