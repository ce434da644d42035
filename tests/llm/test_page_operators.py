"""Operators on web pages and shards, on small pages made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from candleworks.llm import hilbert, main_text, url_rules, warc
from candleworks.llm.components import connected_components

PAGE = """<html><head><title>No</title><script>var no = 1;</script></head><body><nav><a href="/">Home</a></nav>
<article><h1>Fish &amp; chips</h1><p>First  <b>bold</b> part.</p><aside>Buy</aside><p>Second&#33;</p></article>
<div class="comments"><p>Reader says no</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Only <i>this</i></p>"), (5, PAGE)], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert found == {1: "Fish & chips First bold part. Second!", 2: "", 3: "", 4: "Only this", 5: found[1]}


def test_archive_round_trip_with_revisits_and_rolled_files(spark, tmp_path):
    long = "ü" * 700
    rows = [(1, "http://a/ä b", long), (2, "http://b/", long), (3, None, None), (4, "http://c/", "short"), (5, "http://d/", "short"), (None, "http://e/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write(pages, f"file://{tmp_path}/archive", file_bytes=500)
    assert manifest.count() > 2 and manifest.agg(F.sum("records")).first()[0] == len(rows)
    found = {r.page_id: r for r in warc.read(spark, f"file://{tmp_path}/archive").collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2}


def test_verdicts_pass_along_links_and_allow_wins(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://Bad.org/x?q=1", ""), (2, "https://alias.io/1", link("http://bad.org/x?q=1")), (3, "http://chain.io/", link("https://alias.io/1")),
            (4, "http://both.io/", link("http://bad.org/y")), (5, "http://ok.com/", link("http://both.io/")), (6, None, None), (7, "no address", ""),
            (8, "http://sub.bad.org/good/page", None), (9, "http://notbad.org/", "")]
    rules = [url_rules.Rule("bad.org", "/", "block"), url_rules.Rule("bad.org", "/good/", "allow"), url_rules.Rule("com", "/", "allow")]
    found = {r.page_id: r for r in url_rules.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == {1, 2, 3}
    assert (found[1].host, found[1].path, found[1].rule) == ("bad.org", "/x", "bad.org/")
    assert found[8].rule == "bad.org/good/" and (found[6].host, found[7].path, found[9].rule) == ("", "", None)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(1, 1), (None, 2), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_curve_visits_each_cell_once_and_steps_to_neighbours(spark):
    cells = spark.range(8).toDF("x").crossJoin(spark.range(8).toDF("y")).crossJoin(spark.range(8).toDF("z"))
    rows = sorted((r.curve, r.x, r.y, r.z) for r in hilbert.hilbert_index(cells, ["x", "y", "z"], 3).collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_are_equal_runs_with_gapless_slots(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("size"))
    rows = hilbert.cut_runs(docs.union(docs.limit(1)), {"by_size": F.col("size"), "by_id": F.col("doc_id")}, 16, ["doc_id"]).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert len(rows) == 1004 and {len(s) for s in slots} == {62, 63} and all(s == list(range(len(s))) for s in slots)


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    sources = [f"https://www.example.org/{name}" for name in "abcdefgh"]
    docs = spark.range(4000).selectExpr("id doc_id", f"element_at(array({', '.join(map(repr, sources))}), int(id % 8) + 1) source")
    docs = docs.union(spark.sql("select 4000L, cast(null as string)"))
    rows = hilbert.cut_runs(docs, {"by_source": F.col("source")}, 8, ["doc_id"]).collect()
    assert len(rows) == 4001
    shards = {source: {r.shard for r in rows if r.source == source} for source in sources}
    assert all(len(found) <= 2 for found in shards.values())
    assert len(set().union(*shards.values())) == 8
