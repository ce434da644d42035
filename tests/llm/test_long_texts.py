"""Texts made to be slow: searches stay linear, and clean sentences stay as they are."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pytest

from candleworks.llm import main_text, personal_data
from candleworks.llm.words import hashes


@pytest.mark.parametrize("part", ["one ", "1 2 3 4 5 6 7 8 9 0\n", "one dot ", "one one dot ", "192 dot 1 dot 2, ", "a.b at ", "plus one "])
def test_personal_data_in_long_runs_is_searched_once(part):
    text = part * (400_000 // len(part))
    began = time.process_time()
    personal_data.find_all(text, True)
    assert time.process_time() - began < 5


@pytest.mark.parametrize("part", ["<a", "<!--", "</a", "<a b='", "<![CDATA[", "<?", "<script>", "&", "<p>x<!-- ", "<a <b>"])
def test_broken_markup_is_read_once(part):
    page = part * (400_000 // len(part))
    began = time.process_time()
    main_text.extract(page, {})
    assert time.process_time() - began < 5


@pytest.mark.parametrize("page, text", [
    ("<p>The story.</p><a href='x", "The story."), ("<p>One <!-- never closed <b>two</b></p>", "One <!-- never closed two"),
    ("<p>One <!-- aside --> two</p>", "One two"), ("<p>3 < 4", "3 < 4")])
def test_unfinished_markup(page, text):
    assert main_text.extract(page, {}) == text


# The sentences and addresses are made up for the test.
@pytest.mark.parametrize("text", ["have a look at example.org now", "we arrived at www.example.com", "see you at node.js", "sold at 3.50 a piece"])
def test_a_bare_at_makes_no_address(text):
    assert personal_data.find_all(text, True) == []


@pytest.mark.parametrize("text, found", [
    ("write to jane at example.org", "jane at example.org"), ("jane at example dot org knows", "jane at example dot org"),
    ("room 5 192 dot 168 dot 1 dot 10", "192 dot 168 dot 1 dot 10"), ("from 7 to 10 dot 0 dot 0 dot 7", "10 dot 0 dot 0 dot 7")])
def test_disguises_are_still_found(text, found):
    assert [text[start:end] for _, start, end, _ in personal_data.find_all(text, True)] == [found]


def test_hashes_need_little_memory_beside_the_text():
    data = np.resize(np.frombuffer(b"a few words that come again and again ", np.uint8), 3 << 20)
    start = np.array([0, 38, 65_512, len(data) - 5])
    tracemalloc.start()
    try:
        found = hashes(data, start, start + [38, 38, 38, 5])
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert found[0] == found[1] == found[2] == hashes(data[:38], np.array([0]), np.array([38]))[0]
    assert found[3] == hashes(data[-5:], np.array([0]), np.array([5]))[0]
    assert peak < 10 * len(data) and kept < 100_000
