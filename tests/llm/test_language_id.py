"""Language identification on invented words, on odd rows and on held-out documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from candleworks.llm import language_id

DOCS = "doc_id long, text string, lang string"


def invented(syllables, seed, n_words=80):
    """A text of made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


TONGUES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ö"], "cc": ["жи", "ра", "мо"]}


@pytest.fixture(scope="module")
def learned(spark):
    rows = [(i, invented(s, i), name) for name, s in TONGUES.items() for i in range(40)]
    rows += [(1, None, "aa"), (2, "12 !", "bb"), (3, "no language", None), (None, invented(TONGUES["aa"], 99), "aa")]
    return language_id.fit(spark.createDataFrame(rows, DOCS))


def test_each_language_gets_a_dictionary_the_most_frequent_first(learned):
    assert [name for name, _ in learned] == ["aa", "bb", "cc"]


def test_unseen_texts_get_their_language(spark, learned):
    rows = [(i, invented(s, 1000 + i, 30), name) for name, s in TONGUES.items() for i in range(20)]
    rows += [(99, f"!!! {invented(TONGUES['bb'], 7, 20_000).upper()} 42", "bb")]  # one very long text
    found = language_id.identify(spark.createDataFrame(rows, DOCS), learned).collect()
    assert len(found) == 61 and all(r.lang == r.lang_pred and r.accepted and 0.9 < r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined_and_clashing_columns_replaced(spark, learned):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "4 * 4 = 16_", "x"), (None, "kalomi", None)], DOCS).withColumn("score", F.lit("old"))
    rows = language_id.identify(docs, learned).collect()
    assert [(r.lang_pred, r.score > 0) for r in rows] == [("und", False)] * 3 + [("aa", True)]
    assert language_id.identify(docs.limit(0), learned).collect() == []


def test_texts_alike_in_two_languages_are_not_accepted(learned):
    languages, encoders = [name for name, _ in learned], language_id.compressors(learned)
    language, score, margin, accepted = language_id.classify("qqq", languages, encoders)
    assert language == "aa" and margin < language_id.MIN_MARGIN and not accepted and score == pytest.approx(1 / 3)


def test_nothing_learned_leaves_all_texts_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], DOCS)
    assert language_id.fit(docs) == []
    assert language_id.identify(docs, []).first().lang_pred == "und"


def test_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").filter("lang is not null")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    found = language_id.identify(docs.filter(fold == 0), language_id.fit(docs.filter(fold != 0))).filter("lang_pred != 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
