"""Jobs over many plans and files store and move little beside their input."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from tocweave.operators import edges as E
from tocweave.operators import graph as G
from tocweave.plans import checks, history
from tocweave.plans.core import PLAN_SCHEMA
from tocweave.schema import STAGED_STRUCTURE
from tocweave.sources.tables import read_table
from tocweave.streaming import jobs


def _structures(spark, lists):
    """Made-up structures of one document, from (plan ids, urls) pairs."""
    url = "https://toc.example/2024-05-01_acme_group-1_index.json"
    rows = [
        (
            "acme", url, i, None, None, urls and [(None, u) for u in urls],
            plans and [(p, "EIN", "group", f"{p} PPO") for p in plans],
        )
        for i, (plans, urls) in enumerate(lists, 1)
    ]
    return spark.createDataFrame(rows, STAGED_STRUCTURE)


def _stored_bytes(spark) -> int:
    """Bytes below the checkpoint folder."""
    return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())


def test_plan_groups_need_no_plan_file_pairs(spark):
    # Two structures with 300 plans and 300 files each, joined by one plan, and a plan without files.
    lists = [
        ([f"{side}{i}" for i in range(300)] + ["shared"], [f"https://files.example/{side}/{i}.json" for i in range(300)])
        for side in "ab"
    ]
    before = _stored_bytes(spark)
    structures = _structures(spark, [*lists, (["none"], [None])])
    groups = {r["plan_id"]: tuple(r)[3:] for r in G.plan_network_groups(structures).collect()}
    assert len(groups) == 602
    assert groups.pop("none") == ("none", 1, 0)
    assert set(groups.values()) == {("a0", 601, 600)}
    # The 180,600 pairs alone would take more.
    assert _stored_bytes(spark) - before < 200_000


def test_plan_registry_sorts_no_repeats(spark, capsys):
    structures = _structures(spark, [(["a", "b"], ["https://files.example/NY_1.json"])])
    history._plan_deltas(E.listed_plans(structures)).explain()
    first = [s for s in capsys.readouterr().out.split("Exchange") if "Scan" in s]
    assert first
    # Only the plans are exploded, and repeats are gone before anything is sorted.
    assert all(s.count("Generate") == 1 and "Sort" not in s for s in first)


def test_streamed_plans_are_paired_with_files_after_the_shuffle(spark, tmp_path, monkeypatch):
    url = "https://files.example/NY_1.json"
    _structures(spark, [(["a", "b"], [url, url]), (["a"], [url])]).write.parquet(f"{tmp_path}/landing")
    moved = {}
    sink = jobs._file_sink

    def noted(df, path, *rest):
        moved[Path(path).name] = df.columns
        return sink(df, path, *rest)

    monkeypatch.setattr(jobs, "_file_sink", noted)
    stream = jobs.structure_stream(spark, f"{tmp_path}/landing")
    for query in jobs.incremental_load(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoints", datetime(2024, 3, 1)):
        query.awaitTermination()
        assert query.exception() is None
    assert "files" in moved["plan"]
    plans = read_table(spark, f"{tmp_path}/out/plan", PLAN_SCHEMA)
    assert sorted(r["plan_id"] for r in plans.collect()) == ["a", "a", "a", "b", "b"]


@pytest.mark.parametrize("job", [checks.document_profile, checks.staging_dedup], ids=lambda job: job.__name__)
def test_no_task_sorts_a_whole_split_of_the_input(spark, tmp_path, capsys, job):
    _structures(spark, [(["a"], ["https://files.example/NY_1.json"])]).write.parquet(
        str(tmp_path / "toc_structures.parquet")
    )
    job(spark, str(tmp_path)).explain()
    stages = [s for s in capsys.readouterr().out.split("Exchange") if "Scan" in s]
    assert stages
    assert not any("Sort" in s for s in stages)


def test_a_stream_appends_few_files_to_an_insurer_month(spark, tmp_path):
    urls = [f"https://files.example/NY_{i}.json" for i in range(400)]
    _structures(spark, [(["a"], urls)]).write.parquet(f"{tmp_path}/landing")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = jobs.structure_stream(spark, f"{tmp_path}/landing")
        jobs.distinct_files(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 400
    assert len(list((tmp_path / "out").rglob("part-*.parquet"))) <= jobs.TASKS_PER_SCOPE
