"""Column functions on edge cases of URLs, names and months."""

from __future__ import annotations

import pytest

from tocweave.functions import names


@pytest.mark.parametrize(
    "url,host,path_name",
    [
        ("https://Files.Example.com/a/b.json", "Files.Example.com", "b.json"),
        ("https://h.example/x.json?Sig=ab/cd", "h.example", "x.json"),
        ("https://h.example?x=1", "h.example", "h.example"),
        ("no-scheme/file.json", None, "file.json"),
        ("https://h.example/dir/", "h.example", ""),
    ],
)
def test_host_and_path_name(spark, url, host, path_name):
    r = spark.createDataFrame([(url,)], "u string").select(
        names.host("u").alias("h"), names.path_name("u").alias("p")
    ).first()
    assert (r["h"], r["p"]) == (host, path_name)


@pytest.mark.parametrize(
    "month,number",
    [("01-2024", 2024 * 12), ("12-2023", 2023 * 12 + 11), ("13-2024", None), ("00-2024", None), (None, None)],
)
def test_month_numbers_round_trip(spark, month, number):
    df = spark.createDataFrame([(month,)], "m string")
    r = df.select(names.month_number("m").alias("n")).first()
    assert r["n"] == number
    if number is not None:
        back = df.select(names.month_text(names.month_number("m")).alias("t")).first()["t"]
        assert back == month


def test_file_id_depends_only_on_values(spark):
    rows = [("a", "01-2024", "u"), ("a", None, "u"), ("a", "01-2024", None), ("a", "01-2024", "u")]
    ids = [
        r[0]
        for r in spark.createDataFrame(rows, "i string, m string, u string")
        .select(names.file_id("i", "m", "u"))
        .collect()
    ]
    assert ids[0] == ids[3]
    assert len({ids[0], ids[1], ids[2]}) == 3
