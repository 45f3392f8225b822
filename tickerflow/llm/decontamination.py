"""Benchmark decontamination by exact word windows.

The benchmark's windows are hashed and sent to every executor in blocks of bounded size; one
block at a time, all documents are scanned against it.  A hash that hits is verified on the
words themselves before it counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.wordhash import PUNCTUATION, byte_table, hash_words, runs

WINDOW = 10
#: Benchmark text in one broadcast block, in characters.  Larger benchmarks take several scans.
BLOCK_CHARS = 50_000_000

_TABLE = byte_table(PUNCTUATION)


def normalised(text: str) -> list[bytes]:
    """The words of ``text``: digits, letters and all beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(_TABLE).replace(b"\0", b" ").split(b" ")


def _words(text: str) -> list[bytes]:
    return [w for w in normalised(text) if w]


class Windows:
    """The distinct word windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = [item for item, _ in items]
        self.holders: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        self.by_hash: dict[int, dict[int, set[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(set))
        texts = [text for _, text in items]
        hashed = hash_words(pa.array(texts, pa.string()), _TABLE)
        for k, text in enumerate(texts):
            words, hashes = _words(text), hashed.hashes[hashed.first[k]:hashed.first[k + 1]]
            n = min(window, len(words))
            for i, h in enumerate(runs(hashes, n).tolist() if n else ()):
                found = tuple(words[i:i + n])
                self.by_hash[n][h].add(found)
                if k not in self.holders[found][-1:]:
                    self.holders[found].append(k)
        self.sorted = {n: np.array(sorted(by), np.uint64) for n, by in self.by_hash.items()}
        self.holders, self.by_hash = dict(self.holders), {n: dict(by) for n, by in self.by_hash.items()}

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[set[int], np.ndarray]]]:
        """Each text's number of words; for texts with hits, the items found and a flag for every word."""
        words = hash_words(texts, _TABLE)
        owner, found = words.text_of_word(), {}
        for n, known in self.sorted.items():
            hashes = runs(words.hashes, n)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero((known[at] == hashes) & (owner[:len(hashes)] == owner[n - 1:])).tolist():
                text = int(owner[i])
                if text not in found:
                    found[text] = (set(), np.zeros(words.first[text + 1] - words.first[text], bool), _words(texts[text].as_py()))
                items, hit, own = found[text]
                begin = i - int(words.first[text])
                window = tuple(own[begin:begin + n])
                if window in self.by_hash[n][int(hashes[i])]:
                    items.update(self.holders[window])
                    hit[begin:begin + n] = True
        return np.diff(words.first), {k: (items, hit) for k, (items, hit, _) in found.items() if items}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items with words, in lists of at most BLOCK_CHARS characters."""
    block, size = [], 0
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item or "", text))
        size += len(text)
    yield block


def _scan(batches: Iterator[pa.RecordBatch], shared, previous: bool) -> Iterator[pa.RecordBatch]:
    windows = shared.value
    for batch in batches:
        names = batch.schema.names
        counts, found = windows.scan(batch.column("text"))
        hits = batch.column("hits").to_pylist() if previous else [None] * len(counts)
        items = batch.column("items").to_pylist() if previous else [[] for _ in counts]
        for k, (new, hit) in found.items():
            old = np.unpackbits(np.frombuffer(hits[k], np.uint8), count=len(hit)).astype(bool) if hits[k] else False
            hits[k] = np.packbits(hit | old).tobytes()
            items[k] = items[k] + [windows.items[i] for i in new]
        kept = [c for c in names if c not in ("n_words", "hits", "items")]
        yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(hits, pa.binary()),
                               pa.array(items, pa.list_(pa.string()))], names=[*kept, "n_words", "hits", "items"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (columns key and text) with n_words, hits and items.

    A window is ``window`` consecutive words of a benchmark item, or all words of a shorter
    one.  ``hits`` has one bit per document word, set inside any occurrence of a window (null:
    none), ``items`` the ids of the items found.  Null and blank texts hit nothing, on either side.
    """
    context = docs.sparkSession.sparkContext
    found = docs
    for k, block in enumerate(_blocks(benchmark)):
        shared = context.broadcast(Windows(block, window))
        kept = [f for f in docs.schema.fields]
        schema = docs.select(*(f.name for f in kept)).limit(0).withColumns({
            "n_words": F.lit(0).cast("long"), "hits": F.lit(b""), "items": F.array(F.lit(""))}).schema
        for field in schema.fields:
            field.nullable = True
        found = found.mapInArrow(lambda batches, shared=shared, k=k: _scan(batches, shared, k > 0), schema)
    return found


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [sorted(set(x)) for x in batch.column("items").to_pylist()]
        n_hit = [int(np.unpackbits(np.frombuffer(x, np.uint8)).sum()) if x else 0 for x in batch.column("hits").to_pylist()]
        yield pa.record_batch([
            batch.column("key"), batch.column("n_words"), pa.array(n_hit, pa.int64()), pa.array(map(len, items), pa.int64()),
            pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]), pa.array([n > 0 for n in n_hit])],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids) and contaminated for every document."""
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string").alias("text"))
    return benchmark_hits(rows, benchmark, window).mapInArrow(
        _report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    rows = docs.select(F.struct("*").alias("key"), F.col("text").cast("string").alias("text"))
    return benchmark_hits(rows, benchmark, window).where("hits is null").select("key.*")
