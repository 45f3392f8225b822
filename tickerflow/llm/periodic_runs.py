"""Stretches of words that repeat with a period, as stuck generators and copied tables leave them.

Every repetition of at least ``least`` words holds a pair of positions, one period apart, from which
the text goes on alike for as long as the repetition lasts.  Such pairs are found without trying
periods: the suffixes of a text are sorted, and neighbouring suffix classes are united by decreasing
length of their common prefix.  Each class keeps its positions in order.  Two positions that become
neighbours in a class at a prefix length of no less than their distance start a repetition.

Texts are independent of each other, so Spark spreads them over tasks and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.wordhash import WHITESPACE, hash_words, runs

#: Shortest stretch that counts.
LEAST = 12

#: For ``hash_words``: words end at ASCII white space; case matters.
_TABLE = bytes(0 if b in WHITESPACE else b or 0xFF for b in range(256))

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each shares with the one before it."""
    n = len(words)
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    width = 1
    while levels[-1].max() < n - 1:
        rank = levels[-1].astype(np.int64)
        behind = np.zeros(n, np.int64)
        behind[:-width] = rank[width:] + 1
        levels.append(np.unique(rank * (n + 1) + behind, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(levels[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        # Equal ranks on level k mean 2**k equal words, or equal shorter suffixes, which no two positions have.
        rank, inside = levels[k], np.maximum(a, b) < n
        alike = np.zeros(n - 1, bool)
        alike[inside] = rank[a[inside]] == rank[b[inside]]
        step = alike * (1 << k)
        common[1:] += step
        a += step
        b += step
    return order, common


def find_runs(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal repetition of ``least`` words and two periods, in order.

    ``words`` holds one number for each word, equal for equal words.
    """
    shortest = -(-least // 2)  # a run of ``least`` words and two periods repeats at least half of them
    if len(words) < least or len(np.unique(grams := runs(words.astype(np.uint64), shortest))) == len(grams):
        return []
    order, common = sorted_suffixes(words)
    borders = np.flatnonzero(common >= shortest)
    borders = borders[np.argsort(-common[borders], kind="stable")]
    word, parent, places = words.tolist(), list(range(len(words))), {}
    found = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def meet(i: int, j: int, length: int) -> None:
        period = j - i
        if period <= length and period + length >= least and (i == 0 or word[i - 1] != word[j - 1]):
            found.append((i, period + length, period))

    for border, length, left, right in zip(
            borders.tolist(), common[borders].tolist(), order[borders - 1].tolist(), order[borders].tolist()):
        a, b = root(border - 1), root(border)
        small, large = places.pop(a, None) or [left], places.pop(b, None) or [right]
        if len(small) > len(large):
            small, large, a, b = large, small, b, a
        at = [bisect_left(large, x) for x in small]
        for k, (x, place) in enumerate(zip(small, at)):
            if place and (k == 0 or at[k - 1] < place):
                meet(large[place - 1], x, length)
            if place < len(large) and (k + 1 == len(small) or at[k + 1] > place):
                meet(x, large[place], length)
        if 8 * len(small) > len(large):
            large += small
            large.sort()
        else:
            for x in small:
                insort(large, x)
        parent[a] = b
        places[b] = large
    return sorted(found, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words but those that a run has behind its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def _search(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashed = hash_words(batch.column(1), _TABLE)
        all_runs, texts = [], []
        for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
            words = (text.as_py() or b"").split()
            found = find_runs(hashed.hashes[hashed.first[i]:hashed.first[i + 1]], least)
            all_runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            texts.append(b" ".join(_without_repeats(words, found) if found else words))
        yield pa.record_batch([batch.column(0), pa.array([len(r) for r in all_runs], pa.int64()), pa.array(all_runs, _RUNS),
                               pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(pa.string())],
                              names=["row", "n_runs", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST, text: str = "text") -> DataFrame:
    """``row`` (all other columns of ``docs``), n_runs, runs and collapsed, one row for each document.

    A run is a stretch of words, separated by ASCII white space, that repeats with its smallest
    period at least twice, has ``least`` words or more, and can't be extended.  ``runs`` lists
    start, length and period in words, by start and period.  ``collapsed`` has the words of the text,
    joined by single spaces, without those that a run holds behind its first period.

    A null or blank text has no runs and collapses to an empty one.  Repeated rows are judged each
    on its own.  ``row`` keeps whatever names the columns have.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("none")])
    given = docs.select(rest.alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([given.schema["row"], T.StructField("n_runs", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return given.mapInArrow(lambda batches: _search(batches, least), schema)
