"""Near-duplicate documents from HyperMinHash sketches.

A document's word shingles are hashed into ``BUCKETS`` buckets.  Each bucket keeps the
smallest hash in compressed form: its number of leading zeros and the ``MANTISSA`` bits
behind them.  Bands of four registers pick candidates, a collision-corrected estimate of
the Jaccard similarity thins them, and the full shingle sets decide.

Groups of copies are never expanded into pairs.  Documents with equal shingle sets are
folded into one before anything is compared, and inside a band's bucket every document is
compared with one pivot.  Buckets whose members that leaves in different components are
compared by full shingle sets inside tasks.  This leaves no link out, and gives only those
that connect something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tickerflow.llm.components import connected_components, joined_components
from tickerflow.llm.storage import stored
from tickerflow.llm.wordhash import WHITESPACE, Words, byte_table, hash_words, mix, runs

BUCKETS = 128
MANTISSA = 10
BAND = 4
#: Sets up to this size also share candidates by their smallest hashes, which finds every link.
SMALL_SET = 40

#: Shingles in a block of a large bucket whose full sets a task compares.
BLOCK_SHINGLES = 1 << 20

_TABLE = byte_table(WHITESPACE)
_SKETCH = "doc_id long, n_shingles long, low long, high long, registers binary, least array<long>"


def _probes() -> np.ndarray:
    """For every bucket, the order in which it looks for a filled one to copy when it is empty."""
    order = np.random.default_rng(11)
    return np.stack([np.concatenate([order.permutation(BUCKETS)]) for _ in range(BUCKETS)])


_PROBES = _probes()


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``n``-word shingles of each text; a shorter text is one shingle."""
    shingles = runs(words.hashes, n)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= n:
            yield np.unique(shingles[begin:end - n + 1])
        else:
            yield runs(words.hashes[begin:end], end - begin) if end > begin else shingles[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed smallest hash of each bucket, for a sorted nonempty set of hashes."""
    bucket = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    bits = (shingles[first] << np.uint64(7) | np.uint64(1)).astype(np.float64).view(np.uint64)
    exponent = np.minimum((bits >> np.uint64(52)) - np.uint64(1022), np.uint64(63))
    mantissa = (bits >> np.uint64(52 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    out = np.zeros(BUCKETS, np.uint16)
    out[bucket[first]] = (exponent << np.uint64(MANTISSA) | mantissa).astype(np.uint16)
    if len(first) < BUCKETS:
        filled = np.zeros(BUCKETS, bool)
        filled[bucket[first]] = True
        empty = np.flatnonzero(~filled)
        out[empty] = out[_PROBES[empty, filled[_PROBES[empty]].argmax(1)]]
    return out


def _prefix(size: int, percent: int) -> int:
    """How many of the smallest hashes of a set must include one that any similar set has too."""
    return size - -(-percent * size // 100) + 1


def _sketches(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                        ("registers", pa.binary()), ("least", pa.list_(pa.int64()))])
    for batch in batches:
        rows = []
        for shingles in shingle_sets(hash_words(batch.column(1), _TABLE), n):
            if not len(shingles):
                rows.append((0, None, None, None, None))
                continue
            rows.append((len(shingles), int(shingles.sum().view(np.int64)), int(mix(shingles).sum().view(np.int64)),
                         registers(shingles).tobytes(),
                         shingles[:_prefix(len(shingles), percent)].view(np.int64) if len(shingles) <= SMALL_SET else None))
        columns = [batch.column(0), *map(list, zip(*rows))] if rows else [[]] * 6
        yield pa.record_batch([pa.array(c, t.type) if isinstance(c, list) else c for c, t in zip(columns, schema)],
                              schema=schema)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets from their registers (one row each), less the share of chance matches."""
    chance = 2.0 ** -(MANTISSA + 1)
    match = (a == b).mean(1)
    return np.clip((match - chance) / (1 - chance), 0, 1)


@F.pandas_udf(BooleanType())
def _may_be_similar(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series, percent: pd.Series) -> pd.Series:
    """Whether the estimate plus four standard errors reaches the threshold, and the sizes allow it."""
    if not len(a):
        return pd.Series([], dtype=bool)
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, BUCKETS) for x in (a, b))
    low, high = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    share = percent / 100
    error = np.sqrt(np.maximum(share * (1 - share), 0.01) / np.minimum(BUCKETS, low))
    return pd.Series((low >= share * high - 1e-9) & (estimated_similarity(left, right) + 4 * error >= share))


def _confirmed(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(*(shingle_sets(hash_words(batch.column(c), _TABLE), n) for c in ("text_a", "text_b"))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that are similar: first by registers, then by full sets.

    Texts are read only where the registers leave a pair.
    """
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"),
                                        F.col("n_shingles").alias(f"n_{name}"))
    close = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(_may_be_similar("registers_a", "registers_b", "n_a", "n_b", F.lit(percent))).select("a", "b"),
                   "near-pairs")
    if close.isEmpty():
        return close
    involved = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = stored(texts.join(involved, "doc_id", "left_semi"), "near-texts")
    text = lambda name: needed.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return stored(close.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(lambda batches: _confirmed(batches, n, percent), "a long, b long"), "near-links")


def _unsettled(members: DataFrame, pairs: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets in which some document is in another component than the pivot.

    Most documents have a link to their pivot; only the other pairs look up their components.
    """
    open_pairs = pairs.join(links, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        open_pairs = open_pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    loose = open_pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"))
    members = members.where("n > 2")
    split = stored(members.join(loose, ["doc_id", "pivot"], "left_semi").select("band").distinct(), "near-split")
    return members.join(split, "band").select("band", "n", "doc_id", "pivot")


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that the links so far leave in several components, with these."""
    located = stored(members.join(groups, F.col("doc_id") == F.col("node"), "left")
                     .select("band", "n", "doc_id", "pivot", F.coalesce("component", "doc_id").alias("component")), "near-located")
    split = stored(located.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x <> y").select("band"), "near-split")
    return located.join(split, "band")


def _full_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.view(np.int64) for x in shingle_sets(hash_words(batch.column("text"), _TABLE), n)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                              names=["doc_id", "size", "shingles"])


def spanning_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar sets of a table, at most one fewer than it has rows.

    What a set shares with all others is counted at once, over the lists of sets that hold its
    shingles.  Sets of one component aren't compared, nor are those of one block in a table with two.
    """
    ids, place, block = (table[c].to_numpy().copy() for c in ("doc_id", "component", "block"))
    sets = table["shingles"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())]).astype(np.int64)
    size = np.diff(first)
    shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(ids)), size)[np.argsort(shingle, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(shingle))]).astype(np.int64)
    two_blocks = len(np.unique(block)) > 1
    a, b = [], []
    for i in range(len(ids)):
        own = shingle[first[i]:first[i + 1]]
        own = own[begin[own + 1] - begin[own] > 1]  # others hold them too
        if not len(own):
            continue
        common = np.bincount(np.concatenate([holders[begin[s]:begin[s + 1]] for s in own]), minlength=len(ids))
        near = (100 * common >= percent * (size + size[i] - common)) & (place != place[i])
        if two_blocks:
            near &= block != block[i]
        while near.any():
            j = near.argmax()
            a.append(ids[i])
            b.append(ids[j])
            place[place == place[j]] = place[i]
            near &= place != place[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _remaining_pairs(apart: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of each bucket; without a column ``band``, all are in one.

    Full sets are compared inside tasks, and a bucket gives no more links than it has documents.
    One that is too large for a task is split into blocks, and each two of them meet in a task.
    """
    band = F.col("band") if "band" in apart.columns else F.lit(0).cast("long")
    apart = apart.select(band.alias("band"), "doc_id", "component").distinct()
    sets = stored(texts.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
                  .mapInArrow(lambda batches: _full_sets(batches, n), "doc_id long, size long, shingles array<long>"), "near-sets")
    sized = apart.join(sets.select("doc_id", "size"), "doc_id")
    blocks = stored(sized.groupBy("band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks")), "near-blocks")
    placed = apart.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    whole = placed.where("blocks = 1").withColumn("other", F.lit(0).cast("long"))
    split = placed.where("blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meeting = whole.unionByName(split).select(
        "band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "doc_id", "component")
    return meeting.join(sets.drop("size"), "doc_id").groupBy("band", "x", "y").applyInArrow(
        lambda table: spanning_links(table, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles overlap by at least ``percent``.

    Words are separated by ASCII whitespace and compared with A-Z lower-cased.  Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether it is the document's own id), one row for each row of ``docs``.

    A null or blank text has no shingles, links with nothing and is kept.  Rows with one
    doc_id share a component; a null doc_id stays unlinked, with a null component, and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(lambda batches: _sketches(batches, shingle_words, percent), _SKETCH),
                      "near-sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    same = stored(filled.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first_id")), "near-same")
    twins = filled.join(same, ["low", "high", "n_shingles"]).where("doc_id <> first_id") \
        .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    first = stored(filled.join(same.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "near-first")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))))
    members = first.select("doc_id", F.explode(F.concat(bands, F.coalesce(
        "least", F.array().cast("array<long>")))).alias("band"))
    # Stored, like ``same``, so that Spark sees its size and can split a large group over several tasks of the join.
    size = stored(members.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1"), "near-buckets")
    members = stored(members.join(size, "band"), "near-bands")
    pairs = stored(members.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), "near-spokes")
    links = _links(pairs, first, texts, shingle_words, percent)
    groups = stored(connected_components(links.unionByName(twins)), "near-groups")
    apart = _unsettled(members, pairs, links, groups)
    apart = _apart(apart, groups)
    if not apart.isEmpty():
        links = stored(_remaining_pairs(apart, texts, shingle_words, percent), "near-links")
        if not links.isEmpty():
            groups = joined_components(groups, links)

    return sketches.select("doc_id", "n_shingles").join(
        groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))
