"""Odd input that once lost or mixed up rows. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import io
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from tocweave.llm import warc
from tocweave.llm.html_text import parse_page
from tocweave.llm.repeated_text import remove_repeated_text
from tocweave.llm.url_filter import RULES, judge_urls
from tocweave.session import new_run_dir


def test_verdicts_stay_with_their_urls(spark):
    hosts = ["a.com", "b.example.com", "www.example.com", "c.net", "d.org"]
    rows = [(k, f"http://{hosts[k % 5]}/{['en', 'es', 'fr'][k % 3]}/{k % 50}") for k in range(3000)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame(rows, "page_id long, url string")
    got = judge_urls(urls.repartition(5), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [
            (len(h + p), h + p, v) for h, p, v in RULES
            if f".{r.host}".endswith(f".{h}") and r.path.startswith(p) and rows[r.page_id][1].startswith(f"http://{r.host}")
        ]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def records(spark, *names: str):
    rows = [("response", f"<urn:{n}>", n.encode() * 50) for n in names]
    return spark.createDataFrame(rows, "record_type string, record_id string, payload binary")


def test_second_write_keeps_the_first(spark):
    path = new_run_dir(spark, "archives")
    warc.write_archives(records(spark, "a", "b"), path)
    warc.write_archives(records(spark, "c"), path)
    assert {r.record_id for r in warc.read_archives(spark, path).collect()} == {"<urn:a>", "<urn:b>", "<urn:c>"}


@pytest.mark.parametrize("packed", [True, False])
def test_cut_archive_gives_its_whole_records(spark, packed, tmp_path):
    parts = [warc.record_bytes({"record_type": "response", "record_id": n, "payload": os.urandom(900)}) for n in "xyz"]
    data = b"".join(gzip.compress(p) if packed else p for p in parts)
    name = "cut.warc.gz" if packed else "cut.warc"
    (tmp_path / name).write_bytes(data[:-400])
    (tmp_path / f"whole-{name}").write_bytes(data)
    for columns in (warc.SCHEMA, "record_id string"):
        got = sorted(r.record_id for r in warc.read_archives(spark, str(tmp_path), columns).collect())
        assert got == ["x", "x", "y", "y", "z"]


def test_rejected_payloads_are_not_kept():
    class Counting(io.BytesIO):
        largest = 0

        def read(self, size=-1):
            self.largest = max(self.largest, size)
            return super().read(size)

    big = warc.record_bytes({"record_type": "resource", "record_id": "big", "payload": b"x" * (40 << 20)})
    small = warc.record_bytes({"record_type": "response", "record_id": "small", "payload": b"y"})
    stream = Counting(big + small)
    found = list(warc.read_records(stream, [EqualTo(("record_type",), "response")], payload=True))
    assert [r["record_id"] for r in found] == ["small"] and stream.largest <= 1 << 20


def test_pages_without_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "a" * 200), (1, "u", "a" * 200)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.payload_bytes for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {None: 200, 1: 200}


def test_unclosed_and_stray_tags_take_linear_time():
    stacks = "<b>" * 20_000 + "</i>" * 20_000 + "text"
    nested = "<p><div>" + "<b>" * 20_000 + "<ul>" * 20_000 + "text"
    for source in (stacks, nested):
        began = time.process_time()
        assert [text for _, text in parse_page(source).runs] == ["text"]
        assert time.process_time() - began < 2


def test_texts_that_share_an_id_are_judged_alone(spark):
    shared, alone = "".join(f"{k} shared " for k in range(60)), "".join(f"{k} alone " for k in range(70))
    docs = spark.createDataFrame([(1, shared), (1, alone), (2, shared)], "doc_id long, text string")
    got = {r["text"]: len(r["kept"]) for r in remove_repeated_text(docs).select("text", "kept").collect()}
    assert got == {shared: 0, alone: len(alone)}
