"""Repetitions of words against a search that tries every period."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import made_up_rows
from tests.llm.reference import spaced_words
from tickerflow.llm.periodic_runs import find_runs, periodic_runs


def every_period(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start:start + length]
            if length >= max(least, 2 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12), st.integers(0, 4), st.sampled_from([3, 4, 12]))
def test_runs_match_a_search_over_all_periods(words, period, times, least):
    words = words + words[-period:] * times
    assert find_runs(np.array(words, np.uint64), least) == every_period(words, least)


def test_documents_with_odd_rows(made_up, clashing, no_documents):
    # Repeating texts made up for the test; case matters, and white space of any kind parts words.
    rows = [row[:2] for row in made_up_rows()]
    want = sorted((str(i), every_period(spaced_words(t), 12)) for i, t in rows if len(t or "") < 3000)
    for docs in (made_up, clashing):
        got = periodic_runs(docs).collect()
        assert len(got) == len(rows)
        short = {i for i, t in rows if len(t or "") < 3000}
        assert sorted((str(r.row.doc_id), [tuple(x) for x in r.runs]) for r in got if r.row.doc_id in short) == want
        assert all(r.n_runs == len(r.runs) for r in got)
    assert periodic_runs(no_documents).count() == 0


def test_collapsed_text_keeps_the_first_period(spark):
    texts = ["so  a b\tc " + "a b c\n" * 5 + "a end", "x " * 11, "x " * 12, None, "A a " * 3 + "a A " * 3]
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: (r.n_runs, r.collapsed) for r in rows} == {
        0: (1, "so a b c end"), 1: (0, " ".join("x" * 11)), 2: (1, "x"), 3: (0, ""), 4: (0, "A a A a A a a A a A a A")}
