"""Every operator returns a row for each row of empty tables and of tables with nulls, repeats and clashing columns."""

from __future__ import annotations

import base64
import os

import pytest
from pyspark.sql import functions as F

from candleworks.llm import bpe, cotrain, decontaminate, hilbert, main_text, near_copies, perplexity, personal_data, url_rules, warc

RANKS = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
CLASHING = "id node band class row words good part block spans window term personal_spans token_ids segment refers_to address".split()


def columns(table):
    return table.select("*", *(F.lit("extra").alias(c) for c in CLASHING))


def documents(spark, empty):
    rows = [] if empty else [(1, "one two three", "en", "web", 13), (1, "one two three", "en", "web", 13), (None, None, None, None, None),
                             (2, "", "de", None, 0), (3, "word " * 20_000, None, "web", None)]
    return columns(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def pages(spark, empty):
    rows = [] if empty else [(1, "http://a.org/", "<p>text</p>"), (1, "http://a.org/", "<p>text</p>"), (None, None, None), (2, "", "<<a")]
    return columns(spark.createDataFrame(rows, "page_id long, url string, html string"))


def classified(docs):
    labels = docs.select("doc_id", (F.col("doc_id") == 1).alias("good"))
    return cotrain.score(docs, cotrain.fit(docs, labels))


ON_DOCUMENTS = {
    "encode": lambda docs: bpe.decode(bpe.encode(docs, RANKS), RANKS), "rules": perplexity.apply_rules, "near copies": near_copies.near_copies,
    "spans": personal_data.find_spans, "redact": personal_data.redact, "classifier": classified,
    "shards": lambda docs: hilbert.cut_runs(docs, {"by_size": F.col("n_chars")}, 4, ["doc_id", "text"]),
    "overlap": lambda docs: decontaminate.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}
ON_PAGES = {"main text": main_text.main_text, "verdicts": lambda table: url_rules.judge(table, [url_rules.Rule("org", "/", "block")])}


@pytest.mark.parametrize("empty", [True, False])
@pytest.mark.parametrize("name", ON_DOCUMENTS)
def test_documents(spark, name, empty):
    docs = documents(spark, empty)
    assert len(ON_DOCUMENTS[name](docs).collect()) == docs.count()


@pytest.mark.parametrize("empty", [True, False])
@pytest.mark.parametrize("name", ON_PAGES)
def test_pages(spark, name, empty):
    table = pages(spark, empty)
    assert len(ON_PAGES[name](table).collect()) == table.count()


@pytest.mark.parametrize("empty", [True, False])
def test_archives(spark, tmp_path, empty):
    table = pages(spark, empty)
    warc.write(table, f"file://{tmp_path}/archive")
    assert len(warc.read(spark, f"file://{tmp_path}/archive").collect()) == table.count()


def test_pipeline_keeps_clean_documents(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline
    total = spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert 0.5 * total < len(rows) < total and len({r.doc_id for r in rows}) == len(rows)
