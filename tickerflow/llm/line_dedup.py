"""Removal of lines that many documents repeat.

Every task hashes its lines into two Bloom filters: one for lines seen once, one for lines
seen again.  Merged over all tasks they tell which lines can occur more than once.  Only those
are shuffled, to count their documents exactly and to choose the one that keeps the line.

The filters have a fixed size.  When more distinct lines come than they can tell apart, more
lines are suspected and shuffled; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

#: Bits of each filter and bits set per line: 16 MB a filter, 1 % false suspicion at 14 million distinct lines.
FILTER_BITS = 1 << 27
PROBES = 3
#: Filters are merged in pieces of this many bytes.
PIECE = 1 << 16

_SPACE = b" \t\n\x0b\f\r"


def line_key(line: bytes) -> bytes:
    """What two equal lines share: no ASCII whitespace at the ends, A-Z lower-cased."""
    return line.strip(_SPACE).lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long_keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line) for line in (text or "").encode().split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)}


def _places(digests: np.ndarray) -> np.ndarray:
    """The filter bits of each digest (two words a row)."""
    step = digests[:, 1] | np.uint64(1)
    return np.stack([(digests[:, 0] + np.uint64(k) * step) % np.uint64(FILTER_BITS) for k in range(PROBES)], 1).astype(np.int64)


def _filters(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The pieces of one task's two filters that have any bit set."""
    once, again = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        digests = Counter(_digest(k) for text in batch.column(0).to_pylist() for k in _long_keys(text, min_chars))
        if not digests:
            continue
        places = _places(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2))
        byte, bit = places >> 3, np.left_shift(1, places & 7).astype(np.uint8)
        known = ((once[byte] & bit) != 0).all(1) | (np.array(list(digests.values())) > 1)
        np.bitwise_or.at(again, byte[known].ravel(), bit[known].ravel())
        np.bitwise_or.at(once, byte.ravel(), bit.ravel())
    once, again = once.reshape(-1, PIECE), again.reshape(-1, PIECE)
    for k in np.flatnonzero(once.any(1)):
        yield pa.record_batch([pa.array([k], pa.int32()), pa.array([once[k].tobytes()]), pa.array([again[k].tobytes()])],
                              names=["piece", "once", "again"])


def _merged(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece over all tasks: a bit that two tasks set once counts as set again."""
    once, again = np.zeros(PIECE, np.uint8), np.zeros(PIECE, np.uint8)
    for table in tables:
        for a, b in zip(table.column("once").to_pylist(), table.column("again").to_pylist()):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            again |= b | (once & a)
            once |= a
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([again.tobytes()])], names=["piece", "again"])


def _suspects(batches: Iterator[pa.RecordBatch], shared, min_chars: int) -> Iterator[pa.RecordBatch]:
    """The lines, once per document, that the merged filter has seen again."""
    seen = shared.value
    for batch in batches:
        rows = [(i, _digest(k)) for i, text in enumerate(batch.column("text").to_pylist()) for k in _long_keys(text, min_chars)]
        if not rows:
            continue
        places = _places(np.frombuffer(b"".join(d for _, d in rows), np.uint64).reshape(-1, 2))
        hit = np.flatnonzero((seen[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(1))
        yield pa.record_batch([batch.column("doc_id").take(pa.array([rows[k][0] for k in hit], pa.int64())),
                               pa.array([rows[k][1] for k in hit], pa.binary())], names=["doc_id", "line"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the listed lines from each text; n_lines counts those before."""
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
            lines = (text or "").encode().split(b"\n")
            listed = set(drop or ())
            left = [x for x in lines if _digest(line_key(x)) not in listed] if listed else lines
            texts.append(b"\n".join(left).decode() if listed else text)
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        kept = [c for c in batch.schema.names if c not in ("text", "drop")]
        yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                               pa.array(n_dropped, pa.int64())], names=[*kept, "text", "n_lines", "n_dropped"])


def _repeats(texts: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """The lines each document loses, as (id, drop)."""
    merged = texts.select("text").mapInArrow(lambda batches: _filters(batches, min_chars), "piece int, once binary, again binary") \
        .groupBy("piece").applyInArrow(_merged, "piece int, again binary")
    seen = np.zeros(FILTER_BITS // 8, np.uint8).reshape(-1, PIECE)
    for piece, again in merged.toLocalIterator():  # FILTER_BITS / 8 bytes at most
        seen[piece] = np.frombuffer(again, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(seen.ravel())
    lines = stored(texts.where("doc_id is not null").mapInArrow(
        lambda batches: _suspects(batches, shared, min_chars), "doc_id long, line binary"), "suspected-lines")
    repeated = lines.distinct().groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")) \
        .where(F.col("n") >= min_docs)
    return lines.join(repeated, "line").where("doc_id <> keeper").groupBy(F.col("doc_id").alias("id")) \
        .agg(F.collect_set("line").alias("drop"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``row`` (all columns of ``docs``), the cleaned text, n_lines and n_dropped for every row of ``docs``.

    A line's key is the line without ASCII whitespace at its ends, A-Z lower-cased.  Keys of at
    least ``min_chars`` code points found in ``min_docs`` documents or more lose their lines in all
    but the largest doc_id that has them; there, all its lines stay.

    Rows with one doc_id count as one document.  Rows with a null doc_id keep all lines and
    don't count.  A null or empty text has one empty line; a null text stays null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = docs.select(F.struct("*").alias("row")).select("row", F.col("row.doc_id").cast("long").alias("id"),
                                                          F.col("row.text").cast("string").alias("text"))
    rows = rows.select(F.struct(*(F.col(f"row.`{c}`") for c in docs.columns if c != "text")).alias("row"), "id", "text")
    joined = rows.join(_repeats(texts, min_chars, min_docs), "id", "left").select("row", "text", "drop")
    schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    for field in schema.fields:
        field.nullable = True
    return joined.mapInArrow(_cleaned, schema)
