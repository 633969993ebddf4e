"""Golden rows over twelve made-up structures, document-name cases, and properties of edges and the reader."""

from __future__ import annotations

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import spark_rows
from tocweave.functions import names
from tocweave.operators import edges as E
from tocweave.schema import STAGED_STRUCTURE

# Made-up plans and file locations for the golden rows; none of them is real.
GOLD = ("001", "ID_A", "group", "Gold PPO")
SILVER = ("002", "ID_B", "individual", "Silver HMO")
BASIC = ("003", "ID_A", "group", "basic ppo")
UNNAMED = ("004", "ID_A", "group", None)
H = "https://a.example.com/m"
U1 = f"{H}/NY_100_rates.json.gz"
U2 = f"{H}/net_200_NY_rates.json.gz"
U3 = f"{H}/CA_300_rates.json.gz"
U4 = "https://b.example.com/m/NY_100_rates.json.gz"
U5 = f"{H}/rates.json"
U6 = f"{H}/NY_600_rates.json.gz?Sig=ab/cd"
U7 = f"{H}/NY_700_rates.json.gz"
U8 = f"{H}/net_800_NY.json"
U9 = f"{H}/"
U10 = None
DOC = "https://a.example.com/toc/2024-02-01_acme_index.json.gz"


def _plans(*ps):
    return [None if p is None else dict(zip(["plan_id", "plan_id_type", "plan_market_type", "plan_name"], p))
            for p in ps]


def _files(*us):
    return [{"description": "rates", "location": u} for u in us]


STRUCTURES = [
    (_plans(GOLD, SILVER), _files(U1, U2)),
    (_plans(GOLD), _files(U1)),
    (_plans(BASIC), _files(U1, U3)),
    (_plans(SILVER), _files(U4)),
    (_plans(GOLD), []),
    (_plans(GOLD), None),
    ([], _files(U7)),
    (None, _files(U7)),
    (_plans(GOLD), _files(U5, U6, U8)),
    (_plans(UNNAMED), _files(U2)),
    (_plans(GOLD), _files(U9, U10)),
    ([None], _files(U3)),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        ("acme", DOC, i + 1, None, None, files, plans)
        for i, (plans, files) in enumerate(STRUCTURES)
    ]
    return spark.createDataFrame(rows, STAGED_STRUCTURE)


def test_golden_counts(golden):
    edges = E.plan_file_edges(golden)
    plans = E.plan_table(edges)
    index = E.file_index(golden, "2024-03-01T00:00:00")
    assert plans.count() == 15
    assert index.count() == 9
    assert E.filter_state(index, "NY").count() == 3
    assert E.filter_plan_name(plans, "PPO").count() == 8
    assert index.where(F.col("url") == U7).count() == 0


def test_golden_result_pairs_by_name(golden):
    index = E.file_index(golden, "2024-03-01T00:00:00")
    plans = E.plan_table(E.plan_file_edges(golden))
    result = spark_rows(
        E.files_for_state_and_plan(index, plans, "NY", "PPO").select("file_url", "plan_name")
    )
    assert sorted(result) == sorted(
        [(U1, "Gold PPO"), (U1, "Gold PPO"), (U4, "Gold PPO"), (U4, "Gold PPO"), (U2, "Gold PPO")]
    )


def test_golden_index_tokens(golden):
    index = {r["url"]: r for r in E.file_index(golden, "2024-03-01T00:00:00").collect()}
    want = {
        U1: ("NY_100_rates.json.gz", "NY", "rates.json.gz"),
        U2: ("net_200_NY_rates.json.gz", "net", "NY"),
        U3: ("CA_300_rates.json.gz", "CA", "rates.json.gz"),
        U4: ("NY_100_rates.json.gz", "NY", "rates.json.gz"),
        U5: ("rates.json", "rates.json", None),
        U6: ("cd", "cd", None),
        U8: ("net_800_NY.json", "net", "NY.json"),
        U9: ("", "", None),
        None: (None, None, None),
    }
    assert set(index) == set(want)
    for url, (name, s1, s2) in want.items():
        r = index[url]
        assert (r["network_file_name"], r["state1"], r["state2"]) == (name, s1, s2)
        assert r["index_file_name"] == "2024-02-01_acme_index"
        assert r["reporting_month"] == "02-2024"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_holds_with_and_without_ansi(spark, golden, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert E.plan_file_edges(golden).count() == 15
        assert E.file_index(golden, "2024-03-01T00:00:00").count() == 9
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize(
    "segment,name,month",
    [
        ("2024-02-01_acme_index.json.gz", "2024-02-01_acme_index", "02-2024"),
        ("2023-12-01_to_2024-01-01.json", "2023-12-01_to_2024-01-01", "12-2023"),
        ("2024-13-45_x.json", "2024-13-45_x", "13-2024"),
        ("v1.2024-02-01.json", "v1", None),
    ],
)
def test_document_names(spark, segment, name, month):
    df = spark.createDataFrame([(f"https://x.example/toc/{segment}",)], "toc_url string")
    r = df.select(
        names.index_file_name("toc_url").alias("n"),
        names.reporting_month(names.index_file_name("toc_url")).alias("m"),
    ).first()
    assert (r["n"], r["m"]) == (name, month)


# Made-up structures for the property tests.
plan_st = st.one_of(st.none(), st.fixed_dictionaries({
    "plan_id": st.one_of(st.none(), st.text(max_size=4)),
    "plan_id_type": st.sampled_from(["EIN", "HIOS", None]),
    "plan_market_type": st.sampled_from(["group", "individual", None]),
    "plan_name": st.one_of(st.none(), st.text(max_size=8)),
}))
file_st = st.one_of(st.none(), st.fixed_dictionaries({
    "description": st.one_of(st.none(), st.text(max_size=5)),
    "location": st.one_of(st.none(), st.sampled_from([U1, U2, U3, U4, U5, U6, U9, "x", "a/b_c_d"])),
}))
structure_st = st.tuples(
    st.one_of(st.none(), st.lists(plan_st, max_size=4)),
    st.one_of(st.none(), st.lists(file_st, max_size=4)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(structure_st, min_size=1, max_size=8))
def test_edges_are_the_cross_product_and_index_is_their_distinct_urls(spark, structures):
    rows = [("acme", DOC, i + 1, None, None, f, p) for i, (p, f) in enumerate(structures)]
    df = spark.createDataFrame(rows, STAGED_STRUCTURE)
    edges = E.plan_file_edges(df)
    want = sum(len(p) * len(f) for p, f in structures if p and f)
    assert edges.count() == want
    got = {r[0] for r in E.file_index(df, "2024-03-01T00:00:00").select("url").collect()}
    assert got == {r[0] for r in edges.select("url").distinct().collect()}


json_value = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(), st.text(max_size=6),
              st.floats(allow_nan=False, allow_infinity=False)),
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=12,
)
