"""Small text files written by the tasks themselves."""

from __future__ import annotations

from pathlib import Path

from tocweave.session import new_run_dir
from tocweave.sources import staging
from tocweave.schema import STAGED_STRUCTURE


def _files(root: str) -> dict[str, str]:
    return {str(p.relative_to(root)): p.read_text("utf-8") for p in Path(root).rglob("*") if p.is_file()}


def test_staging_creates_one_file_for_ten_records(spark):
    url = "https://toc.example/2024-05-01_acme_index.json"
    rows = [("acme", url, i, None, None, [(None, "https://files.example/NY_1.json")], []) for i in range(40)]
    root = new_run_dir(spark, "staging")
    staging.stage(spark, spark.createDataFrame(rows, STAGED_STRUCTURE), root)
    scope = next(Path(root).glob("run-*/scope_insurer=acme/scope_month=05-2024"))
    # Every further file, a checksum for instance, takes as long to create as one with records.
    assert len(list(scope.iterdir())) == 4
