"""Interrupted writes, replays, stale scopes and odd values. All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tocweave.functions import names
from tocweave.operators import counts
from tocweave.plans import loading
from tocweave.plans.loading import backfill_scopes, table_counts
from tocweave.schema import FETCH_LOG, STAGED_STRUCTURE
from tocweave.session import new_run_dir
from tocweave.sources import staging
from tocweave.streaming.batchlog import KeyedTable

WHEN = datetime(2024, 3, 1)


def structure(document: str, number: int, plan_name: str = "Gold PPO", file: str = "NY_a.json") -> tuple:
    url = f"https://x.example/2024-02-01_acme_{document}_index.json"
    plan = ("12-3456789", "EIN", "group", plan_name)
    return ("acme", url, number, WHEN, None, [("files", f"https://x.example/{file}")], [plan])


def test_host_is_cut_at_the_first_scheme(spark):
    urls = ["https://a.example/r?u=https://b.example/x.json", "no scheme", None]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(names.host("url")).collect()
    assert [r[0] for r in got] == ["a.example", None, None]


def test_unknown_market_types_count_as_zero(spark):
    edges = spark.createDataFrame(
        [("acme", "02-2024", "p", "https://x.example/NY_a.json", None)],
        "insurer string, reporting_month string, plan_id string, url string, plan_market_type string",
    )
    row = counts.state_plan_counts(edges).first().asDict()
    assert None not in row.values()


def test_interrupted_staging_is_repeated_whole(spark):
    path = new_run_dir(spark, "staging")
    rows = [structure("a", k) for k in range(3)]
    docs = spark.createDataFrame(rows, STAGED_STRUCTURE)
    # What a run leaves that died after its first file.
    docs.limit(1).write.json(f"{path}/_run-dead/scope_insurer=acme/scope_month=02-2024")
    staging.stage(spark, docs, path)
    staging.stage(spark, docs.unionByName(spark.createDataFrame([structure("b", 1)], STAGED_STRUCTURE)), path)
    got = staging.read_staged(spark, path).select("toc_url", "structure_no").collect()
    assert len(got) == len(set(got)) == 4
    # The Parquet copy shows the same finished runs.
    copied = staging.read_columns(spark, path)
    assert sorted(copied.collect()) == sorted(staging.valid_structures(staging.read_staged(spark, path)).collect())


def test_backfill_empties_scopes_that_lost_their_rows(spark):
    root = new_run_dir(spark, "backfill")
    scopes = spark.createDataFrame([("acme", "02-2024")], "insurer string, reporting_month string")
    for plan_name, results in (("Gold PPO", 1), ("Gold HMO", 0), ("Gold PPO", 1)):
        rows = spark.createDataFrame([structure("a", 1, plan_name)], STAGED_STRUCTURE)
        backfill_scopes(spark, rows, scopes, root, WHEN)
        got = {r.kind: r["rows"] for r in table_counts(spark, root, scopes).collect()}
        assert (got["index"], got["plan"], got.get("result", 0)) == (1, 1, results)


def test_keyed_table_survives_replays_and_half_written_versions(spark):
    schema = StructType([StructField("key", StringType()), StructField("least", LongType())])
    path = new_run_dir(spark, "keyed")
    table = KeyedTable(path, schema, lambda rows: rows.groupBy("key").agg(F.min("least").alias("least")), 2)
    batches = [[("a", 5)], [("a", 3), ("b", 9)], [("b", 4)], [("c", 1)], [("a", 7)]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schema)
        if number == 3:  # a version that never got its mark must not count
            table.versions.write(spark.createDataFrame([("z", 0)], schema), number)
            assert "z" not in {r.key for r in table.read(spark).collect()}
        table.write(batch, number)
        table.write(batch, number)
    assert {tuple(r) for r in table.read(spark).collect()} == {("a", 3), ("b", 4), ("c", 1)}


def fetched(number: int, month: str, files: list[str]) -> tuple:
    plan = {"plan_id": "12-3456789", "plan_name": "Gold PPO"}
    entry = {"reporting_plans": [plan], "in_network_files": [{"location": f"https://x.example/{f}"} for f in files]}
    url = f"https://x.example/2024-{month}-01_acme_{number}_index.json"
    return (number, url, WHEN, 200, None, bytearray(json.dumps({"reporting_structure": [entry]}).encode()))


def load(spark, root: str, fetches: list[tuple]) -> dict[str, str]:
    log = spark.createDataFrame(fetches, FETCH_LOG)
    listed = log.select(F.lit("acme").alias("insurer"), "toc_url")
    nothing = spark.createDataFrame([], STAGED_STRUCTURE)
    report = loading.run_etl(spark, listed, log, nothing, root, WHEN)
    return {r.toc_url: r.status for r in report.collect()}


def test_months_load_after_earlier_ones_were_retired(spark):
    root = new_run_dir(spark, "retire")
    february = fetched(1, "02", ["NY_a.json", "NY_b.json"])
    load(spark, root, [february])
    assert [tuple(r)[4:] for r in loading._retire_completed(spark, root).collect()] == [(True, True)]
    assert staging.valid_structures(staging.read_staged(spark, f"{root}/staging")).count() == 0
    assert staging.read_columns(spark, f"{root}/staging").count() == 0
    statuses = load(spark, root, [february, fetched(2, "02", ["NY_a.json"]), fetched(3, "03", ["NY_a.json"])])
    assert sorted(statuses.values()) == ["loaded", "retired", "retired"]
    for kind, table in loading.read_tables(spark, root).items():
        months = sorted(r.reporting_month for r in table.collect())
        assert months == ["02-2024", "02-2024", "03-2024"], kind


def test_staged_records_that_do_not_parse_are_set_apart(spark):
    path = new_run_dir(spark, "corrupt")
    lines = ['{"insurer":"acme","toc_url":"u","structure_no":1}', '{"insurer":"acme","toc_u']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    assert staging.valid_structures(staging.read_staged(spark, path)).count() == 1
    assert [r["_corrupt_record"] for r in staging.corrupt_records(spark, path).collect()] == lines[1:]


def test_continuous_load_takes_listings_and_fetches_in_any_order(spark):
    root = new_run_dir(spark, "arrivals")
    first, second = fetched(1, "02", ["NY_a.json", "NY_b.json"]), fetched(2, "02", ["NY_a.json"])
    urls = [first[1], second[1]]
    for fetch, listed in ((first, urls[1:]), (second, urls), (None, urls)):
        if fetch:
            spark.createDataFrame([fetch], FETCH_LOG).write.mode("append").parquet(f"{root}/landing")
        manifest = spark.createDataFrame([("acme", u) for u in listed], "insurer string, toc_url string")
        log = spark.readStream.schema(FETCH_LOG).parquet(f"{root}/landing")
        loading.load_arrivals(spark, manifest, log, root, WHEN)
    rows = {kind: table.count() for kind, table in loading.read_tables(spark, root).items()}
    assert rows == {"index": 2, "plan": 3, "result": 3}
