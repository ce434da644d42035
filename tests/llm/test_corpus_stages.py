"""The corpus operators on small invented texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from candleworks.llm import main_text, near_copies, personal_data, url_rules


def test_near_copies_in_a_bucket_of_similar_pages_are_linked(spark, tmp_path):
    # Made-up pages from one template, about 0.7 similar; only two in the middle are nearer.
    rng = random.Random(3)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = new(330)
    pages = [shared + new(70) for _ in range(30)]
    pages[15] = pages[14][:-12] + new(12)
    rows = [(bytes([i]), 1, " ".join(page)) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "node binary, band long, text string")
    links = near_copies._link(table.select("node", "band"), table.select("node", "text"), 0.8, str(tmp_path))
    assert {frozenset((r.a[0], r.b[0])) for r in links.collect()} == {frozenset((14, 15))}


def test_all_texts_are_compared_with_each_other():
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = (rng.choice(texts).split() if texts and rng.random() < 0.7 else [f"w{rng.randrange(40)}" for _ in range(120)])
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    column = pa.array(texts)

    def classes(pairs):
        of = list(range(len(texts)))
        for a, b in pairs:
            of = [of[a] if c == of[b] else c for c in of]
        return {frozenset(i for i, c in enumerate(of) if c == k) for k in of}

    plain = [(a, b) for a in range(60) for b in range(a) if near_copies.similarity(column.slice(a, 1), column.slice(b, 1))[0] >= 0.8]
    assert classes(zip(*near_copies.near_links(column, 0.8))) == classes(plain)


# Addresses and numbers are made up for the test.
@pytest.mark.parametrize("text, found", [
    ("write to jane at example.org now", ["email:jane at example.org"]),
    ("write to jane\u00a0at\u00a0example.org now", ["email:jane\u00a0at\u00a0example.org"]),
    ("room 5 192 dot 168 dot 1 dot 10 is up", ["ip:192 dot 168 dot 1 dot 10"]),
    ("one nine two dot 168 dot one dot 10", ["ip:one nine two dot 168 dot one dot 10"]),
    ("call plus 49 30 1234567 now", ["phone:plus 49 30 1234567"]),
    ("call plus four nine (30) 1234567 now", ["phone:plus four nine (30) 1234567"]),
    ("sold at 3.50 plus 20 per cent", []),
])
def test_disguised_data_is_found_without_other_disguises(text, found):
    _, disguised = personal_data._candidates(pa.array([text]))
    spans = personal_data.find_all(text, bool(disguised[0]))
    assert [f"{kind}:{text[start:end]}" for kind, start, end, _ in spans] == found


def test_stages_judge_rows_whose_ids_are_missing_or_repeated(spark, tmp_path):
    rng = random.Random(9)
    copied, other, third, leaked = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    spark.createDataFrame([("item", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, copied), (2, copied), (1, copied), (1, copied), (3, other), (3, third), (None, third), (3, leaked), (None, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert sorted(clean.collect(), key=str) == sorted(rows[:7], key=str)
    once = corpus_pipeline.keep_one_copy(spark, clean, str(tmp_path))
    assert sorted(once.collect()) == sorted([(1, copied), (3, other), (3, third)])


@pytest.mark.parametrize("page", [
    '<div class="no-sidebar"><p>The whole story.</p></div>',
    '<div id="content" class="has-sidebar"><article>The whole story.</article></div>',
    '<article class="post ad-free">The whole story.</article>',
    '<div class="widget"><p>The whole</p><main class="search">story.</main></div>',
    '<form><div class="ad">Buy now</div><article>The whole story.</article></form>',
    '<article>The whole <div class="big ad">Buy <b>now</b></div>story.</article><div class="comments"><article>First!</article></div>',
    '<p>The whole story.</p><form>Your name</form><div class="ad">Buy now',
])
def test_main_text_is_read_whatever_its_wrapper_is_called(page):
    assert main_text.extract(f"<html><body>{page}</body></html>", {}) == "The whole story."


def test_page_links_resolve_relative_and_encoded_targets(spark):
    targets = {"page2.html": "a.org/x/page2.html", "?id=3&amp;p=1": "a.org/x/y?id=3&p=1", "../z/./w": "a.org/z/w", "/q&#x26;r&#38;s": "a.org/q&r&s",
               "//b.org/c": "b.org/c", "https://b.org/?u=&amp;lt;": "b.org/?u=&lt;", "..": "a.org/", "#top": "a.org/x/y?k=1", "d?n=../e": "a.org/x/d?n=../e"}
    rows = [("http://a.org/x/y?k=1", f'<link rel="canonical" href="{target}">') for target in targets]
    links = url_rules.page_links(spark.createDataFrame(rows, "url string, html string").coalesce(1))
    assert sorted(r.b for r in links.collect()) == sorted(targets.values())
