"""Operators over texts against plain-Python versions, with nulls, repeats, long texts and clashing columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.llm import reference
from tests.llm.conftest import made_up_rows, sentence
from tickerflow.llm.decontamination import benchmark_hits, contamination_report, remove_contaminated
from tickerflow.llm.language_model import language_model_scores
from tickerflow.llm.line_dedup import drop_repeated_lines
from tickerflow.llm.near_duplicates import _remaining_pairs, near_duplicates
from tickerflow.llm.quality_rules import STATISTICS, judge_quality, reject_poor_documents
from tickerflow.llm.repeated_passages import repeated_passages

ROWS = [row[:2] for row in made_up_rows()]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_full_comparison(made_up, clashing, words):
    expected = reference.components(ROWS, words, 80)
    for docs in (made_up, clashing):
        got = near_duplicates(docs, words).collect()
        assert len(got) == len(ROWS)
        assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
        assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies_stays_together(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join([*words[:k], f"own{k}", *words[k + 1:]])) for k in range(200)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.component_id for r in got} == {0}


def test_close_pairs_in_a_family_just_below_the_threshold(spark):
    """Pages of one template, 0.78 similar to each other; the first forty share some words more in twos and reach 0.82."""
    template = " ".join(f"w{i}" for i in range(204))
    pair = lambda k: k - k % 2 if k < 40 else k
    rows = [(k, " ".join([template, *(f"pair{pair(k)}x{i}" for i in range(5)), *(f"own{k}x{i}" for i in range(23))])) for k in range(400)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: pair(k) for k in range(400)}


def test_remaining_pairs_connect_what_is_similar(spark):
    """Variants of one template with few or many words of their own, all taken as still apart."""
    words, pick = [f"w{i}" for i in range(150)], random.Random(5)
    rows = [(k, " ".join([*words[:150 - 6 * pick.randrange(3)], *(f"own{k}x{i}" for i in range(pick.choice([0, 5, 12, 18, 25, 40])))]))
            for k in range(150)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    apart = texts.selectExpr("doc_id", "doc_id as component")
    near = defaultdict(set)
    for a, b in _remaining_pairs(apart, texts, 5, 80).collect():
        near[a].add(b)
        near[b].add(a)
    expected = reference.components(rows, 5, 80)
    for k, smallest in expected.items():
        reached, ahead = {k}, [k]
        while ahead:
            new = near[ahead.pop()] - reached
            reached |= new
            ahead += new
        assert min(reached) == smallest


def test_quality_statistics(made_up, clashing):
    expected = Counter((i, *reference.text_counts(t)) for i, t in ROWS)
    for docs in (made_up, clashing):
        got = judge_quality(docs).select("row.doc_id", *STATISTICS, "base_failed", "kept").collect()
        assert Counter(tuple(r)[:6] for r in got) == expected
        assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
        assert not any(r.kept and r.base_failed for r in got)
    assert reject_poor_documents(clashing).columns == clashing.columns


def test_junk_in_a_third_of_a_group_is_rejected(spark):
    """The junk is made up: long capital words and marks, in texts that pass the plain limits."""
    rows = [(k, sentence(k, 80 + k % 90), "en", "s0") for k in range(400)]
    rows += [(k, sentence(k, 200 + k % 90).upper().replace(" ", "|#", 60), "en", "s0") for k in range(400, 600)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).select("row.doc_id", "base_failed", "kept").collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(400))


def test_repeated_lines(made_up, clashing):
    expected = reference.without_repeats(ROWS, 20, 3)
    for docs in (made_up, clashing):
        got = drop_repeated_lines(docs).select("row.doc_id", "text", "n_lines", "n_dropped").collect()
        assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got) == expected
    # Four documents lose two lines each, and three rows the only line of a text that is there in three documents.
    assert sum(n * k[3] for k, n in expected.items()) == 11


def test_benchmark_windows(spark, made_up, clashing, monkeypatch):
    items = [(1, ROWS[9][1][:400]), (2, "One, two!"), (3, None), (4, " "), (5, ROWS[0][1][100:300]), (5, ROWS[0][1][100:300])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = reference.benchmark_overlap(ROWS, items, 10)
    for size in (50_000_000, 100):  # at 100 characters, every item is a block of its own
        monkeypatch.setattr("tickerflow.llm.decontamination.BLOCK_CHARS", size)
        got = contamination_report(made_up, benchmark).collect()
        assert Counter(tuple(r)[:4] for r in got) == expected
    left = remove_contaminated(clashing, benchmark)
    assert left.columns == clashing.columns
    assert left.count() == sum(n for k, n in expected.items() if not k[2])


def test_language_model_scores(made_up, clashing):
    expected = reference.backoff_score(ROWS, 3, 0.4, 2)
    for docs in (made_up, clashing):
        got = Counter((r.doc_id, r.n_words, round(r.log_score, 2) + 0.0) for r in language_model_scores(docs).collect())
        assert sorted(map(str, got.elements())) == sorted(map(str, expected.elements()))


def test_shared_passages(made_up, clashing):
    expected = reference.shared_words(ROWS, 50)
    for docs in (made_up, clashing):
        got = defaultdict(set)
        for r in repeated_passages(docs).collect():
            got[r.doc_id] |= set(range(r.begin, r.end))
            assert r.n_words >= 50 and r.other_id != r.doc_id
        assert got == expected


def test_empty_tables(spark, no_documents, made_up):
    nothing = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(no_documents), judge_quality(no_documents), drop_repeated_lines(no_documents),
                   benchmark_hits(no_documents.selectExpr("doc_id as key", "text"), nothing), language_model_scores(no_documents),
                   repeated_passages(no_documents)):
        assert result.count() == 0
    assert not any(r.contaminated for r in contamination_report(made_up, nothing).collect())


@pytest.mark.parametrize("side, middle", [(8, 38), (5, 44)])
def test_passages_around_a_fixed_middle(spark, side, middle):
    """Variants on both sides of common words: partners differ for what precedes and what follows."""
    pick = random.Random(side)
    variants = lambda name: [" ".join(f"{name}{v}x{i}" for i in range(side)) for v in range(10)]
    heads, tails, common = variants("head"), variants("tail"), " ".join(f"w{i}" for i in range(middle))
    rows = [(k, " ".join([sentence(1000 + k, 30), pick.choice(heads), common, pick.choice(tails), sentence(2000 + k, 30)]))
            for k in range(300)]
    found = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id] |= set(range(r.begin, r.end))
        assert r.other_id != r.doc_id
    assert found == reference.shared_words(rows, 50)
