"""The streamed load over the golden structures, delivered in four runs with restarts."""

from __future__ import annotations

from datetime import datetime, timezone

from test_golden import DOC, STRUCTURES

from tocweave.schema import INDEX, STAGED_STRUCTURE
from tocweave.plans.core import PLAN_SCHEMA, RESULT_SCHEMA
from tocweave.session import new_run_dir
from tocweave.sources.tables import read_table
from tocweave.streaming import jobs as J

AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _rows(insurer, numbers):
    return [(insurer, DOC, n, AT, None, STRUCTURES[n - 1][1], STRUCTURES[n - 1][0]) for n in numbers]


def test_running_totals_across_restarts(spark):
    root = new_run_dir(spark, "deliveries")
    landing, tables, ck = f"{root}/landing", f"{root}/tables", f"{root}/checkpoints"
    runs = [
        _rows("acme", [1, 2, 3]),
        _rows("acme", range(4, 13)),
        [],
        _rows("other", [2]),
    ]
    want = [(7, 3, 3), (15, 9, 5), (15, 9, 5), (16, 10, 6)]
    for rows, (plans, index, result) in zip(runs, want):
        if rows:
            spark.createDataFrame(rows, STAGED_STRUCTURE).write.mode("append").parquet(landing)
        stream = J.structure_stream(spark, landing)
        queries = J.incremental_load(stream, tables, ck, AT)
        queries.append(J.file_plan_join(stream, f"{tables}/result", f"{ck}/result"))
        for q in queries:
            q.awaitTermination()
            assert q.exception() is None
        got = (
            read_table(spark, f"{tables}/plan", PLAN_SCHEMA).count(),
            read_table(spark, f"{tables}/index", INDEX).count(),
            read_table(spark, f"{tables}/result", RESULT_SCHEMA).count(),
        )
        assert got == (plans, index, result)
