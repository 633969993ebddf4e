"""WARC round trips, URL rules, main text, toxicity, embedding links and the corpus pipeline.

All pages, addresses, texts and labels are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tocweave.llm.embedding_dedup import audit_recall, link_embeddings
from tocweave.llm.html_text import (
    extract_main_text,
    kept_blocks,
    labelled_page,
    page_features,
    parse_page,
    trained_model,
)
from tocweave.llm.toxicity import score_toxicity
from tocweave.llm.url_filter import judge_urls
from tocweave.llm.warc import as_records, read_archives, write_archives
from tocweave.session import new_run_dir


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nx", "y" * 150), (2, None, "y" * 150), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    pages += [(None, "u", "é" * 100_000), (6, "u", "a\r\n\r\nWARC/1.1\r\n" * 20)]
    path = new_run_dir(spark, "test")
    records = as_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "2024-01-01T00:00:00Z")
    write_archives(records.repartition(2), path)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        row = got[f"<urn:page:{'null' if page_id is None else page_id}>"]
        assert row.payload_length == len((html or "").encode())
        if page_id == 2:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "<urn:page:1>", None)
        else:
            assert (row.record_type, bytes(row.payload).decode()) == ("response", html or "")
    headers = read_archives(spark, path, "record_type string, record_id string")
    assert [r.record_id for r in headers.where("record_type = 'revisit'").collect()] == ["<urn:page:2>"]
    assert headers.where("record_id LIKE '%6>' AND record_type IN ('response', 'x')").count() == 1


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/a", "block"), ("bad.com", "/a/b/", "allow"), ("", "", "block")]
    want = {
        "http://X.BAD.com/abc?q": ("x.bad.com", "/abc", "bad.com/a", "block"),
        "https://bad.com/a/b/c#d": ("bad.com", "/a/b/c", "bad.com/a/b/", "allow"),
        "http://notbad.com/a": ("notbad.com", "/a", "com/", "allow"),
        "http://com": ("com", "", None, "review"),
        "http://org/x": ("org", "/x", None, "review"),
        "bad.com/a": ("", "", "", "block"),
        None: ("", "", "", "block"),
    }
    urls = spark.createDataFrame([(u, "old") for u in [*want, None]], "url string, host string")
    got = judge_urls(urls, spark.createDataFrame(rules, "host string, path string, verdict string"), "review")
    rows = got.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == len(want) + 1
    for row in rows:
        assert tuple(row)[1:] == want[row.url]


def test_main_text(spark):
    pages = {
        "<p>One &amp; <b>two<p>three\n  four</p><nav><ul><li><a href=x>Menu</a></ul></nav>": "One & two\nthree four",
        "<title>T</title><script>'</p>'</script><article><h1>Head</h1>text<br>more &am": "Head\ntext more &am",
        "<div class='comments'><p>Nice!</div><nav": "",
        None: "",
        "": "",
        "a < b and c": "a < b and c",
        """<p class="a"">one</p><p>two</p>""": "one\ntwo",
        """<p>one<img alt='it's'> two</p><p title = 'a>b'>it's</p>""": "one two\nit's",
        """<p id=a="b>one</p><p "c>two</p><p class=>three</p>""": "one\ntwo\nthree",
        """<p>one</p><p class="two>three</p>""": "one",
        "<html><head><meta charset=x><title>T</title><body><p>one<p>two": "one\ntwo",
        "<head><style>p</style><template><p>x</p></template><link><p>one</p>": "one",
        "<head><title>T</title>\none <b>two</b>": "one two",
    }
    got = extract_main_text(spark.createDataFrame([(p, 1) for p in pages], "html string, text int")).collect()
    assert {r.html: r.text for r in got} == pages


def test_share_of_like_siblings_counts_all_of_them():
    rows = page_features(parse_page("<p>a</p>" * 60 + "<div>b</div>" * 20), {})
    assert rows[1:, 8].tolist() == [0.75] * 60 + [0.25] * 20


def test_main_text_model_on_held_out_layouts():
    scores, trees = trained_model()
    wrong = total = 0
    for seed in range(50_000, 50_100):
        page, truth = labelled_page(seed)
        kept = kept_blocks(page.parents, trees.margins(page_features(page, scores)))
        assert all(kept[p] or not k for k, p in zip(kept[1:], page.parents[1:], strict=True))
        wrong += sum(a != b for a, b in zip(kept, truth, strict=True))
        total += len(truth)
    assert wrong < 0.06 * total


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for k in range(1200):
        toxic, poor = rng.random() < 0.2, rng.random() < 0.3
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(20, 300))]
        words += rng.choices(["meanword", "badnames", "badnamed"], k=4) * toxic + ["$$$spam"] * 3 * poor
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(toxic), int(poor), "old"))
    rows += [(5000, None, None, None, "old"), (5001, "", 0, 0, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_toxic int, is_poor int, scores string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "is_poor", "is_toxic")
    scored = score_toxicity(docs, labels, ["is_poor", "is_toxic"])
    held_out = scored.where("doc_id % 2 = 1 AND doc_id < 5000")
    assert held_out.where("toxic = (is_toxic = 1)").count() >= 0.98 * held_out.count()
    assert scored.where("doc_id >= 5000 AND NOT toxic").count() == 2
    assert score_toxicity(docs, labels.limit(0), ["is_poor", "is_toxic"]).where("toxic").count() == 0


@pytest.mark.parametrize("shard_rows", [16_000, 150])
def test_embedding_links(spark, shard_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(300, 24))
    rows = [(k, (centres[k % 300] + 0.1 * rng.normal(size=24)).tolist(), k % 300 % 3) for k in range(900)]
    rows += [(900 + k, rows[0][1], 0) for k in range(40)] + [(1000, rows[0][1], None), (1001, None, 1)]
    rows += [(1002, [0.0] * 24, 1), (1003, [float("nan")] * 24, 1), (1004, [None] * 24, 1), (1005, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = link_embeddings(table, shard_rows=shard_rows)
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(rows)
    usable = rows[:940]
    unit = np.array([r[1] for r in usable], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    true = near.sum(axis=1) - 1
    counts = np.array([got[r[0]].n_links for r in usable])
    assert (counts <= true).all() and counts.sum() >= 0.97 * true.sum()
    assert audit_recall(table.where("vec_id < 1000"), found) >= 0.95
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in range(1000, 1006))


def test_embedding_links_of_two_lengths(spark):
    rng = np.random.default_rng(1)
    rows = []
    for size, first in ((24, 0), (10, 1000)):
        centres = rng.normal(size=(200, size))
        rows += [(first + k, (centres[k % 200] + 0.01 * rng.normal(size=size)).tolist(), 0) for k in range(400)]
    rows.append((2000, [1.0, 2.0, 3.0], 0))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table, least=0.99, shard_rows=150).collect()}
    want = {first + k: (1, first + k % 200) for first in (0, 1000) for k in range(400)}
    assert got == want | {2000: (0, 2000)}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    word = lambda rng: "".join(rng.choices("bcdfgaeiou", k=6))
    rng = random.Random(9)
    text = lambda n: " ".join(word(rng) for _ in range(n))
    texts = {k: text(120) for k in range(60)}
    item, passage = text(30), text(70)
    texts |= {100 + k: text(60) + " vileword vileword " + text(30) for k in range(40)}
    texts |= {200: texts[0] + " end", 201: text(50) + " " + item, 202: text(90) + passage, 203: passage + text(90)}
    docs = spark.createDataFrame(
        [(k, t, "en", "s", len(t)) for k, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.where("doc_id < 140").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    got = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert set(got) == {*range(60), 202, 203}
    kept = corpus_pipeline.cut_repeated_text(spark, docs.where("doc_id IN (1, 202, 203)"), str(tmp_path))
    after = {r.doc_id: r for r in kept.collect()}
    assert after[1].text == texts[1] and after[202].n_chars == len(texts[202]) - len(passage) == len(after[202].text)


def test_pipeline_keeps_one_of_repeated_rows(spark, tmp_path):
    rng = random.Random(10)
    a, b, c, d, e = (" ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(90)) for _ in range(5))
    rows = [(1, a), (1, a), (None, b), (2, b), (3, c), (3, d), (None, e), (None, e), (5, a)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.repartition(3), str(tmp_path))
    cut = corpus_pipeline.cut_repeated_text(spark, kept, str(tmp_path))
    want = [(1, a), (2, b), (3, c), (3, d), (None, e)]
    assert sorted(map(repr, cut.select("doc_id", "text").toLocalIterator())) == sorted(
        f"Row(doc_id={k}, text={t!r})" for k, t in want
    )
