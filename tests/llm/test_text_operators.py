"""Operators on document texts against plain versions in Python. All texts are made up for the tests."""

from __future__ import annotations

import base64
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import tiktoken

from pyspark.sql import functions as F

from candleworks.llm import bpe, cotrain, decontaminate, near_copies, perplexity, personal_data

TEXTS = ["the theatre isn't  open\n\n at 10:45", None, "", "   ", "héllo wörld 😀 the", "a" * 5000, "x\t\ty the the the",
         "the theatre isn't  open\n\n at 10:45"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def test_bpe_equals_one_encoder_and_round_trips(spark):
    tokens = [bytes([b]) for b in range(256)] + [b"th", b"the", b" the", b"aa", b"aaaa"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].token_ids == plain.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_long_texts_are_cut_only_between_words(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 7)
    text = "one  two three's   four\n five " * 20
    pieces = list(bpe._pieces(text))
    assert len(pieces) > 10 and "".join(pieces) == text
    find = bpe.regex.compile(bpe.SPLIT).findall
    assert [w for p in pieces for w in find(p)] == find(text)


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_bands(spark):
    rng = random.Random(1)
    common = words(rng, 60)
    texts = TEXTS + ["a b c d e f a b c d e f # |\nsame\nsame\n \n "] + [" ".join(rng.choices(common, k=80)) for _ in range(200)]
    texts.append(" ".join("".join(rng.choices("QXZ0123456789~^", k=7)) for _ in range(80)))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in perplexity.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert not rows[len(texts) - 1].base_failed and not rows[len(texts) - 1].kept
    assert sum(rows[i].kept for i in range(len(TEXTS) + 1, len(texts) - 1)) > 190


def plain_similarity(a: list[str], b: list[str]) -> float:
    x, y = (Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def test_near_copies_equal_compared_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = words(rng, 120)
        texts.append(base)
        for edits in (1, 1, 2, 8):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = "changed"
            texts.append(copy)
    class_of = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if plain_similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(class_of[i], class_of[j]), min(class_of[i], class_of[j])
                class_of = [new if c == old else c for c in class_of]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, None), (902, ""), (903, "few words"), (904, "few words")]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == class_of
    assert [found[i] for i in range(900, 905)] == [900, 901, 902, 903, 903]


def test_personal_data_spans_point_into_the_source(spark):
    texts = ["😀 mail jo@example.org or 10.0.0.1, not 10.0.0.300", "jo at example dot org", "jo [at] example [dot] org",
             "card 4111 1111 1111 1111, call +49 (30) 1234567", "jо@example.org", None, "", "nothing to see at 5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.disguised) for s in r.personal_spans]
             for r in personal_data.find_spans(docs).collect()}
    assert spans[0] == [("email", "jo@example.org", False), ("ip", "10.0.0.1", False)]
    assert spans[1] == [("email", texts[1], True)] and spans[2] == [("email", texts[2], True)]
    assert spans[3] == [("card", "4111 1111 1111 1111", False), ("phone", "+49 (30) 1234567", False)]
    assert [s[0] for s in spans[4]] == ["email"] and spans[5] == spans[6] == spans[7] == []
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked[0] == "😀 mail [email] or [ip], not 10.0.0.300" and masked[5] is None and masked[7] == texts[7]


def plain_overlap(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        for i in range(max(1, len(item) - 12) if item else 0):
            window = item[i:i + 13]
            for at in range(len(doc) - len(window) + 1):
                if doc[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
    return len(doc), len(hit), sorted(names)


def test_benchmark_overlap_equals_a_plain_search(spark):
    rng = random.Random(3)
    long, short = words(rng, 30), "Short, item"
    items = [("long", " ".join(long)), ("short", short), ("none", None), ("marks", "?!"), ("again", " ".join(long))]
    texts = [" ".join(words(rng, 50) + long[4:20] + words(rng, 50)), " ".join(long[:12] + ["other"] + long[13:]), "a SHORT item; short item",
             None, "", " ".join(long) * 2, " ".join(words(rng, 400)) + " short-item"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    for r in found.collect():
        assert (r.n_words, r.n_hit, r.item_ids) == plain_overlap(texts[r.doc_id], items)
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)


def test_classifier_is_right_on_held_out_rows(spark):
    rng = random.Random(4)
    fine, poor, both = words(rng, 30), words(rng, 30), words(rng, 100)
    rows = []
    for i in range(1200):
        good = rng.random() < 0.6
        text = " ".join(rng.choices(both, k=30) + rng.choices(fine if good else poor, k=4))
        source = rng.choice(["a", "b"] if good == (rng.random() < 0.8) else ["c"])
        rows.append((i, text, "en", source, len(text), good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good boolean")
    model = cotrain.fit(docs, docs.filter("doc_id < 600").select("doc_id", "good"))
    judged = {r.doc_id: r.kept for r in cotrain.score(docs, model).collect()}
    assert sum(judged[i] == good for i, *_, good in rows[600:]) > 0.95 * 600


def test_classifier_learns_from_a_source_without_labels(spark):
    rng = random.Random(5)
    fine, poor, both = words(rng, 30), words(rng, 30), words(rng, 100)
    rows = []
    for i in range(3000):
        rare = i >= 600 and i % 50 == 0
        good = not rare and rng.random() < 0.6
        text = " ".join(rng.choices(both, k=30) + rng.choices(fine if good else poor, k=6))
        rows.append((i, text, "en", "rare" if rare else rng.choice("abc"), 200, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good boolean")
    model = cotrain.fit(docs, docs.filter("doc_id < 600").select("doc_id", "good"))
    odds = {r.source: r.odds for r in cotrain.score(docs, model).join(docs.select("doc_id", "source"), "doc_id")
            .groupBy("source").agg(F.avg("metadata_log_odds").alias("odds")).collect()}
    assert odds["rare"] < min(odds[source] for source in "abc") - 1


def test_fitting_takes_less_memory_than_its_rows():
    rng = np.random.default_rng(6)
    x, good = rng.random((12_000, 400), np.float32), rng.random(12_000) < 0.5
    mean, scale = x.mean(axis=0), x.std(axis=0)
    tracemalloc.start()
    cotrain.fit_linear(x, good, mean, scale, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes
