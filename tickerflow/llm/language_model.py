"""Stupid-backoff language-model scores of documents, with counts from all of them.

Counts are relational, but packed: a chunk of documents lists each of its distinct n-grams once,
by hash.  The lists are partitioned by hash and summed to the corpus counts, which go back to the
chunks that asked.  There they are joined to the n-grams of every document and summed.  An n-gram
however frequent is one entry per chunk, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.wordhash import PUNCTUATION, Words, byte_table, hash_words, runs

#: Words in a chunk of documents, and listed n-grams in a partition of the count table, on average.
CHUNK_WORDS, PART_NGRAMS = 1_000_000, 3_000_000
#: Bits of a hash that tell n-grams of one partition apart.
KEY_BITS = 36

_TABLE = byte_table(PUNCTUATION)


def _packed(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: the high ones are mostly zero and compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _keys(words: Words, order: int, part_bits: int) -> np.ndarray:
    """For every order (rows) and word (columns), the key of the n-gram that ends there; 0 where the text begins later."""
    keys = np.zeros((order, len(words.hashes)), np.uint64)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    for n in range(1, order + 1):
        ends = np.flatnonzero(place >= n - 1)
        keys[n - 1, ends] = (runs(words.hashes, n)[ends - n + 1] >> np.uint64(64 - KEY_BITS - part_bits)) | np.uint64(1)
    return keys


def _asked(table: pa.Table, order: int, part_bits: int) -> pa.Table:
    """A chunk's distinct n-grams and how often it has them: one row per partition, sorted, as gaps."""
    keys = _keys(hash_words(table.column("text"), _TABLE), order, part_bits)
    keys, counts = np.unique(keys[keys > 0], return_counts=True)
    part = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    rows = []
    for begin, end in zip(first, np.append(first[1:], len(keys))):
        gaps = np.diff(keys[begin:end])
        small = gaps.max(initial=0) < 1 << 32
        rows.append((int(part[begin]), int(keys[begin]), small, _packed(gaps.astype(np.uint32 if small else np.uint64)),
                     _packed(np.minimum(counts[begin:end], (1 << 32) - 1).astype(np.uint32))))
    part, start, small, gaps, counts = map(list, zip(*rows)) if rows else ([],) * 5
    return pa.table({"chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64()), "part": pa.array(part, pa.int64()),
                     "start": pa.array(start, pa.int64()), "small": pa.array(small, pa.bool_()), "gaps": pa.array(gaps, pa.binary()),
                     "counts": pa.array(counts, pa.binary())})


def _counted(table: pa.Table) -> pa.Table:
    """One partition of the count table: for every chunk's list, the corpus counts in the list's order."""
    lists, sizes = [], []
    for start, small, gaps in zip(*(table.column(c).to_pylist() for c in ("start", "small", "gaps"))):
        keys = np.cumsum(np.append(np.uint64(start), _unpacked(gaps, np.uint32 if small else np.uint64).astype(np.uint64)))
        lists.append(keys)
        sizes.append(len(keys))
    counts = np.concatenate([_unpacked(x, np.uint32) for x in table.column("counts").to_pylist()])
    distinct, index = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.minimum(np.bincount(index, counts, len(distinct)), (1 << 32) - 1).astype(np.uint32)[index]
    return pa.table({"chunk": table.column("chunk"), "part": table.column("part"),
                     "totals": pa.array([_packed(x) for x in np.split(total, np.cumsum(sizes)[:-1])], pa.binary())})


def backoff_scores(totals: np.ndarray, n_words: int, factor: float, least: int) -> np.ndarray:
    """The log score of every word from the counts of the n-grams that end there (one row per order; 0: none)."""
    score, open_, penalty = np.zeros(totals.shape[1]), np.ones(totals.shape[1], bool), np.zeros(totals.shape[1])
    for n in range(len(totals), 0, -1):
        count = totals[n - 1].astype(float)
        context = np.full(len(count), float(n_words)) if n == 1 else np.append(0.0, totals[n - 2][:-1])
        use = open_ & (count >= (least if n > 1 else 0)) & (count > 0)
        score[use] = np.log(count[use] / np.maximum(context[use], count[use])) + penalty[use]
        open_ &= ~use
        penalty[open_ & (count > 0)] += np.log(factor)
    return score


def _scored(docs: pa.Table, totals: pa.Table, order: int, part_bits: int, n_words: int, factor: float, least: int) -> pa.Table:
    words = hash_words(docs.column("text"), _TABLE)
    keys = _keys(words, order, part_bits)
    there = keys > 0
    found = np.zeros(keys.shape, np.uint32)
    if there.any():
        answers = dict(zip(totals.column("part").to_pylist(), totals.column("totals").to_pylist()))
        counts = np.concatenate([_unpacked(answers[k], np.uint32) for k in sorted(answers)])
        found[there] = counts[np.unique(keys[there], return_inverse=True)[1]]
    sums = np.append(0.0, np.cumsum(backoff_scores(found, n_words, factor, least)))
    n, score = np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]]
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n, pa.int64()), "log_score": pa.array(score),
                     "per_word": pa.array(score / np.maximum(n, 1), mask=n == 0)})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array([len(hash_words(batch.column(0), _TABLE).hashes)], pa.int64())], names=["n"])


def language_model_scores(docs: DataFrame, order: int = 3, factor: float = 0.4, least: int = 2) -> DataFrame:
    """doc_id, n_words, log_score and per_word (its mean; null without words) for every row of ``docs``.

    A word scores the relative frequency of the longest n-gram (up to ``order`` words) that ends
    with it and occurs at least ``least`` times in all documents; each step to a shorter one costs
    ``factor``.  Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  N-grams are told apart by hashes of 40 bits and more, which confuses about one in a
    hundred thousand.  Null and blank texts have no words and a log_score of 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_words = texts.select("text").mapInArrow(_word_counts, "n long").agg(F.sum("n")).first()[0] or 0
    part_bits = max(4, (order * n_words // PART_NGRAMS).bit_length())
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_words // CHUNK_WORDS + 8)))
    asked = chunks.groupBy("chunk").applyInArrow(
        lambda table: _asked(table, order, part_bits), "chunk long, part long, start long, small boolean, gaps binary, counts binary")
    totals = asked.groupBy("part").applyInArrow(_counted, "chunk long, part long, totals binary")
    return chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        lambda left, right: _scored(left, right, order, part_bits, n_words, factor, least),
        "doc_id long, n_words long, log_score double, per_word double")
