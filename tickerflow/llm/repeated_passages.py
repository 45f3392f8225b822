"""Passages that several documents share, from sparse suffix arrays.

A text's suffixes are retained only where the text itself says so: at the smallest hash of each
window of ``SPARSE`` word positions.  Two copies of a passage therefore retain the same places in
it.  Suffixes that begin with the same core words are sorted, once by what follows and once by
what precedes.  Comparing neighbours tells how far a match can extend to the right and to the
left, and whole passages within these limits are then matched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickerflow.llm.storage import stored
from tickerflow.llm.wordhash import PUNCTUATION, byte_table, hash_words, runs

_TABLE = byte_table(PUNCTUATION)
_WORD = 4
_SUFFIX = "core long, doc_id long, place long, after binary, before binary"


def retained(hashes: np.ndarray, sparse: int, core: int) -> np.ndarray:
    """Positions of the smallest three-word hash in any ``sparse`` neighbouring positions, with ``core`` words from there."""
    order = runs(hashes, 3)
    if len(order) < sparse or len(hashes) < core + sparse - 1:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(order, sparse)
    places = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return places[places + core <= len(hashes)]


def _cores(batches: Iterator[pa.RecordBatch], sparse: int, core: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = hash_words(batch.column("text"), _TABLE)
        hashes, places, counts = runs(words.hashes, core), [], []
        for begin, end in zip(words.first[:-1], words.first[1:]):
            found = retained(words.hashes[begin:end], sparse, core)
            places.append(found + begin)
            counts.append(len(found))
        at = np.concatenate(places) if places else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        yield pa.record_batch([pa.array(hashes[at].view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                               pa.array(at - words.first[owner])], names=["core", "doc_id", "place"])


def _suffixes(batches: Iterator[pa.RecordBatch], core: int, reach: int) -> Iterator[pa.RecordBatch]:
    """What follows and precedes each listed core, up to ``reach`` words, as comparable bytes."""
    for batch in batches:
        words = hash_words(batch.column("text"), _TABLE)
        rows = []
        for k, (doc, places) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist())):
            own = words.hashes[words.first[k]:words.first[k + 1]]
            short = (own >> np.uint64(32)).astype(">u4")
            heads = runs(own, core)
            for p in (p for p in places if p < len(heads)):
                rows.append((int(heads[p].view(np.int64)), doc, p, short[p + core:p + core + reach].tobytes(),
                             short[max(0, p - reach):p][::-1].tobytes()))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
            names=["core", "doc_id", "place", "after", "before"])


def _overlaps(batches: Iterator[pa.RecordBatch], side: str, reach: int) -> Iterator[pa.RecordBatch]:
    """Add how many words of ``side`` each context shares with its neighbours of the same core, in sorted order.

    No other context shares more.  The neighbours of a batch's first and last rows aren't all at
    hand, so these rows get the largest number possible.
    """
    for batch in batches:
        cores, texts = batch.column("core").to_numpy(), batch.column(side).to_pylist()
        words = np.frombuffer(b"".join(x.ljust(_WORD * reach, b"\0") for x in texts), np.uint32).reshape(-1, reach)
        same = (words[1:] == words[:-1]) & (cores[1:] == cores[:-1])[:, None]
        shared, most = np.cumprod(same, axis=1).sum(1), np.full(len(words), reach)
        most[1:-1] = np.maximum(shared[1:], shared[:-1])
        yield pa.record_batch([*batch.columns, pa.array(most, pa.int32())], names=[*batch.schema.names, f"{side}_shared"])


def _compared(contexts: DataFrame, side: str, other: str, reach: int) -> DataFrame:
    keys = ("core", side, other)
    schema = StructType([*contexts.schema.fields, StructField(f"{side}_shared", IntegerType())])
    return stored(contexts.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _overlaps(batches, side, reach), schema), "contexts")


def _extents(suffixes: DataFrame, core: int, reach: int) -> DataFrame:
    """How far passages reach before and after each core in its context, and the lowest and highest id that share them.

    A context that several documents have is shared as a whole.  Others may share ``ahead`` words
    before the core with one document and the rest of a passage after it, although different
    contexts stand between the two in both sort orders.  The overlaps with the neighbours say which
    values of ``ahead`` are possible; for these, whole passages are grouped by their hashes.
    """
    contexts = stored(suffixes.groupBy("core", "after", "before").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")), "contexts")
    contexts = _compared(_compared(contexts, "after", "before", reach), "before", "after", reach)
    follow, precede = (F.expr(f"octet_length({side}) div {_WORD}").cast("int") for side in ("after", "before"))
    contexts = contexts.withColumn("context", F.xxhash64("after", "before"))
    alone = F.col("lowest") == F.col("highest")

    least, most = F.lit(reach) - F.least("after_shared", follow), F.least("before_shared", precede)
    passages = contexts.where(least <= most).withColumn("ahead", F.explode(F.sequence(least, most))).select(
        "core", "context", "lowest", "highest", "ahead", F.xxhash64(
            "core", "ahead", F.substring("before", F.lit(1), F.col("ahead") * _WORD),
            F.substring("after", F.lit(1), (reach - F.col("ahead")) * _WORD)).alias("passage"))
    shared = stored(passages.groupBy("passage").agg(
        F.min("lowest").alias("first"), F.max("highest").alias("last"), F.max(alone).alias("open"))
        .where("first <> last and open").drop("open"), "passages")
    partly = passages.where(alone).join(shared, "passage").groupBy("core", "context").agg(
        F.max("ahead").alias("ahead"), (reach - F.min("ahead")).alias("behind"),
        F.min("first").alias("lowest"), F.max("last").alias("highest"))
    whole = contexts.where(~alone & (follow + precede >= reach)).select(
        "core", "context", precede.alias("ahead"), follow.alias("behind"), "lowest", "highest")
    return stored(whole.unionByName(partly), "extents")


def repeated_passages(docs: DataFrame, least: int = 50, sparse: int = 24) -> DataFrame:
    """doc_id, begin, end, n_words and other_id for every passage that another document has too.

    Passages have at least ``least`` words and are given by word positions, end exclusive;
    overlapping ones are merged.  ``other_id`` is a document that shares a part of it.  Words are
    runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.

    Null and short texts have no passages, and rows with a null doc_id are left out.  Rows with
    one doc_id count as one document, so repeats inside a document alone aren't reported.
    """
    core = least - sparse + 1
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cores = stored(texts.mapInArrow(lambda batches: _cores(batches, sparse, core), "core long, doc_id long, place long"), "suffixes")
    # Stored before it is joined, so that a core that very many documents have can be split among tasks.
    repeated = stored(cores.groupBy("core").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"))
                      .where("x <> y").select("core"), "repeated-cores")
    places = cores.join(repeated, "core").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    suffixes = stored(texts.join(places, "doc_id").mapInArrow(lambda batches: _suffixes(batches, core, sparse - 1), _SUFFIX), "suffixes")
    found = suffixes.select("core", F.xxhash64("after", "before").alias("context"), "doc_id", "place").join(
        _extents(suffixes, core, sparse - 1), ["core", "context"]).select(
        "doc_id", (F.col("place") - F.col("ahead")).alias("begin"), (F.col("place") + core + F.col("behind")).alias("end"),
        F.when(F.col("lowest") == F.col("doc_id"), F.col("highest")).otherwise(F.col("lowest")).alias("other_id"))
    spans = found.groupBy("doc_id", "begin", "end").agg(F.min("other_id").alias("other_id")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end", "other_id"))).alias("spans"))
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, x: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        last(done)["begin"].alias("begin"), F.greatest(last(done)["end"], x["end"]).alias("end"),
        F.least(last(done)["other_id"], x["other_id"]).alias("other_id"))))
    merged = F.aggregate("spans", F.slice("spans", 1, 1), lambda done, x: F.when(
        x["begin"] <= last(done)["end"], joined(done, x)).otherwise(F.concat(done, F.array(x))))
    return spans.select("doc_id", F.inline(merged)).select("doc_id", "begin", "end", (F.col("end") - F.col("begin")).alias("n_words"), "other_id")
