"""Editions of refetched documents: their differences and the tables after corrections, against plain Python."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir, spark_rows
from tocweave.operators import edges as E
from tocweave.plans import corrections as C
from tocweave.plans.core import PLAN_SCHEMA, RESULT_SCHEMA
from tocweave.schema import INDEX, REFETCH_LOG
from tocweave.session import new_run_dir
from tocweave.sources import inputs
from tocweave.sources.tables import read_table

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def body(*structures, **other) -> bytes:
    return json.dumps({**other, "reporting_structure": list(structures)}).encode()


def structure(plans, files, **other):
    return {
        "reporting_plans": [{"plan_id": p, "plan_name": "a PPO plan"} for p in plans],
        "in_network_files": [{"location": f} for f in files],
        **other,
    }


def made_up_fetches(spark, *rows):
    """(fetch_id, insurer, url, day, body) rows as a fetch log. All content is made up."""
    log = [
        (n, url, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), 200 if b else 503, None, b, insurer)
        for n, insurer, url, day, b in rows
    ]
    return spark.createDataFrame(log, REFETCH_LOG)


def by_brute_force(parsed_rows):
    """Differences between consecutive editions, matched greedily by number."""
    structures, found, documents = defaultdict(list), [], defaultdict(list)
    for r in parsed_rows:
        if r["structure_no"]:
            content = (r["allowed_amount_file"], r["in_network_files"], r["reporting_plans"])
            structures[r["fetch_id"]].append((r["structure_no"], repr(content), r["reporting_plans"]))
        elif r["complete"] and r["has_key"]:
            documents[r["insurer"], r["toc_url"]].append((r["fetched_at"], r["fetch_id"]))
    for (insurer, url), fetches in documents.items():
        fetches.sort()
        for (_, old), (_, new) in zip(fetches, fetches[1:], strict=False):
            before, after = sorted(structures[old]), sorted(structures[new])
            for item in list(after):
                same = next((b for b in before if b[1] == item[1]), None)
                if same:
                    before.remove(same)
                    after.remove(item)
            ids = lambda s: {p["plan_id"] for p in s[2] or () if p and p["plan_id"] is not None}
            for item in after:
                like = next((b for b in before if ids(item) and ids(b) == ids(item)), None)
                if like:
                    before.remove(like)
                found.append((insurer, url, old, new, "changed" if like else "added", item[0], like and like[0]))
            found += [(insurer, url, old, new, "dropped", None, b[0]) for b in before]
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_differences_equal_brute_force(spark, scale):
    parsed = C.parse_new_fetches(spark, inputs.refetches(spark, sf_dir(scale)), new_run_dir(spark, "editions"))
    want = by_brute_force(parsed.collect())
    got = spark_rows(C.document_structure_diff(spark, sf_dir(scale)))
    assert want and Counter(got) == Counter(want)


def test_moved_or_recoded_structures_are_no_change(spark):
    a, b = structure(["1"], ["f1"]), structure(["2"], ["f2"])
    c = {"reporting_plans": None, "in_network_files": []}
    fetches = made_up_fetches(
        spark,
        (1, "i", "u", 1, body(a, b, a, c)),
        (2, "i", "u", 2, gzip.compress(json.dumps({"reporting_structure": [c, a, a, b]}, indent=2).encode())),
        (3, "i", "u", 3, body(a, structure(["2", "2"], ["f3"]), {"reporting_plans": [], "in_network_files": []})),
        (4, "i", "u", 4, b'{"reporting_structure": ['),  # cut short: no edition
        (5, "i", "u", 5, body(a)[:-1] + b', "x": 1}'),
    )
    parsed = C.parse_new_fetches(spark, fetches, new_run_dir(spark, "editions"))
    got = [tuple(r)[2:] for r in C.structure_changes(parsed).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (2, 3, "changed", 2, 4), (2, 3, "dropped", None, 3), (2, 3, "dropped", None, 1), (2, 3, "added", 3, None),
            (3, 5, "dropped", None, 2), (3, 5, "dropped", None, 3),
        ],
        key=str,
    )


def last_structures(spark, fetches):
    """Structures of every dated document's last edition, parsed in one go."""
    parsed = C.parse_new_fetches(spark, fetches, new_run_dir(spark, "editions"))
    last = C.last_editions(C.editions(parsed.where("reporting_month IS NOT NULL"))).select("fetch_id")
    return parsed.where("structure_no > 0").join(last, "fetch_id", "left_semi").withColumn("staged_at", F.col("fetched_at"))


def assert_tables_hold(spark, root, structures):
    index, plans = E.file_index(structures, AT), E.plan_table(E.plan_file_edges(structures))
    result = E.files_for_state_and_plan(index, plans, "NY", "PPO")
    for kind, schema, want in (("index", INDEX, index), ("plan", PLAN_SCHEMA, plans), ("result", RESULT_SCHEMA, result)):
        got = read_table(spark, f"{root}/tables/{kind}", schema)
        assert Counter(spark_rows(got)) == Counter(spark_rows(want.select(*schema.names)))


def test_tables_hold_the_last_editions(spark):
    fetches = inputs.refetches(spark, sf_dir("sf0.01"))
    root = new_run_dir(spark, "corrections")
    for part in (0, 1, 2):  # fetches arrive in no order of time
        C.load_corrections(spark, fetches.where(F.col("fetch_id") % 3 == part), root, AT)
    assert_tables_hold(spark, root, last_structures(spark, fetches))


def test_corrections_touch_only_their_scope(spark, monkeypatch):
    one, two, other = "h/2024-01-02_a_index.json", "h/2024-01-03_b_index.json", "h/2024-02-02_a_index.json"
    first = [
        (1, "i", one, 1, body(structure(["1"], ["x/NY_1", "x/NY_2"]))),
        (2, "i", two, 1, body(structure(["2"], ["x/NY_2"]))),
        (3, "i", other, 1, body(structure(["3"], ["x/NY_3"]))),
        (4, "i", "h/undated.json", 1, body(structure(["4"], ["x/NY_4"]))),
    ]
    second = [
        (5, "i", one, 2, body(structure(["1"], ["x/NY_5"]))),
        (6, "i", two, 2, b"{"),
        (7, "i", other, 2, None),
        (8, "i", two, 3, b'{"version": 1}'),
    ]
    root = new_run_dir(spark, "corrections")
    C.load_corrections(spark, made_up_fetches(spark, *first), root, AT)
    files = lambda: {
        f.split("/tables/")[1]: f for kind in ("index", "plan", "result")
        for f in spark.read.parquet(f"{root}/tables/{kind}").inputFiles()
    }
    before = files()
    write = C.backfill_scopes

    def die_after_writing(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(C, "backfill_scopes", die_after_writing)
    with pytest.raises(RuntimeError, match="stopped"):
        C.load_corrections(spark, made_up_fetches(spark, *second), root, AT)
    monkeypatch.undo()
    C.load_corrections(spark, made_up_fetches(spark, *second), root, AT)
    after = files()
    assert {f for f in before if "02-2024" in f} == {f for f in after if "02-2024" in f}
    urls = read_table(spark, f"{root}/tables/index", INDEX).select("reporting_month", "url")
    # NY_1 is gone; NY_2 stays, as the second document still lists it.
    assert sorted(spark_rows(urls)) == [("01-2024", "x/NY_2"), ("01-2024", "x/NY_5"), ("02-2024", "x/NY_3")]
    C.load_corrections(spark, made_up_fetches(spark, *first, *second), root, AT)
    assert files() == after
    assert [r["toc_url"] for r in spark.read.parquet(f"{root}/rejected").collect()] == ["h/undated.json"]
    assert {r["fetch_id"] for r in spark.read.parquet(f"{root}/unusable").collect()} == {6, 8}
    # A last edition without structures leaves its scope empty.
    C.load_corrections(spark, made_up_fetches(spark, (9, "i", other, 4, body())), root, AT)
    assert {r[0] for r in spark_rows(read_table(spark, f"{root}/tables/plan", PLAN_SCHEMA).select("reporting_month"))} == {"01-2024"}
