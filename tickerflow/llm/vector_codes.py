"""Product quantization: every vector becomes a short code, one digit for each part of it.

Components become integers and all sums are exact, so the codes don't depend on how Spark deals
the rows.  Vectors are packed once into chunks.  Within a chunk, each part position has its own copy
of the parts in Hilbert order, cut into small blocks that keep a box around their points and the
points' sum.  In each round the distances of a box to the codebook's entries leave a short list for
the block.  Most lists of tight blocks have one entry, which takes the whole sum; only the others
look at single points.

What leaves the tasks of a round are sums for each entry; the driver holds the codebooks alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.storage import stored

#: Vectors in a chunk, the unit that a task holds in memory, and parts in a block.
CHUNK = 8192
BLOCK = 32
#: Components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 16

_PACKED = "position int, width int, places binary, points binary, low binary, high binary, sums binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """An order of integer points (one a row) along a Hilbert curve through the box around them.

    The curve runs through at most 16 components, those that vary most, on a grid of 2**bits steps each.
    """
    spread = points.max(0) - points.min(0)
    axes = np.sort(np.argsort(-spread, kind="stable")[:16])
    bits = min(16, 64 // len(axes))
    scaled = (points[:, axes] - points[:, axes].min(0)) / max(1, spread.max())
    x = np.minimum(scaled * (1 << bits), (1 << bits) - 1).astype(np.uint64).T.copy()
    one = np.uint64(1)
    # From the coarsest cells down, turn and mirror each cell as the curve enters it.
    for level in range(bits - 1, 0, -1):
        bit = np.uint64(level)
        low = (one << bit) - one
        for axis in x:
            upper = (axis >> bit) & one == one
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    # Gray code of the cells, then their bits interleaved to one number.
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(level)) & one == one, (one << np.uint64(level)) - one, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << one | (axis >> np.uint64(level)) & one
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """The points of one part position in Hilbert order; the last block is filled up with its last point."""

    places: np.ndarray   # where each point stood in the chunk
    points: np.ndarray   # blocks x BLOCK x width
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> "Blocks":
        places = hilbert_order(points)
        padded = points[np.append(places, np.full(-len(places) % BLOCK, places[-1]))].reshape(-1, BLOCK, points.shape[1])
        sums = padded.sum(1)
        sums[-1] -= padded[-1, -1] * (-len(places) % BLOCK)
        return Blocks(places, padded, padded.min(1), padded.max(1), sums)

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of ``book`` for each block, or -1 where its points differ; and these blocks' entries."""
        low, high = self.low[:, None] - book, self.high[:, None] - book
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(2)
        listed = least <= most.min(1)[:, None]
        count = listed.sum(1)
        whole = np.where(count == 1, listed.argmax(1), -1)
        mixed = np.flatnonzero(count > 1)
        entries = np.zeros((len(mixed), BLOCK), np.int64)
        for size in np.unique(count[mixed]):
            these = np.flatnonzero(count[mixed] == size)
            short = np.nonzero(listed[mixed[these]])[1].reshape(-1, size)  # in order, so that ties go to the lower entry
            gaps = self.points[mixed[these]][:, :, None] - book[short][:, None]
            entries[these] = np.take_along_axis(short, np.einsum("bpew,bpew->bpe", gaps, gaps).argmin(2), 1)
        return whole, entries


def _pack(batches: Iterator[pa.RecordBatch], width: int, parts: int, scale: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            chunk = batch.slice(start, CHUNK)
            values = np.asarray(chunk.column(1).flatten(), np.float64).reshape(-1, width)
            whole = np.floor(np.clip(values, -LARGEST, LARGEST) * scale).astype(np.int64)
            small = np.int16 if np.abs(whole).max() < 1 << 15 else np.int64
            packed = []
            for position, points in enumerate(np.array_split(whole, parts, axis=1)):
                blocks = Blocks.of(points)
                packed.append({"position": position, "width": points.shape[1], "places": blocks.places.astype(np.uint16).tobytes(),
                               **{name: getattr(blocks, name).astype(small).tobytes() for name in ("points", "low", "high")},
                               "sums": blocks.sums.tobytes()})
            rows = pa.ListArray.from_arrays(pa.array([0, len(chunk)], pa.int32()), chunk.column(0))
            yield pa.record_batch([rows, pa.array([packed], schema.field("packed").type)], names=["rows", "packed"])


def _unpacked(packed: list[dict]) -> Iterator[tuple[int, Blocks]]:
    for part in packed:
        width = part["width"]
        sums = np.frombuffer(part["sums"], np.int64).reshape(-1, width)
        small = np.int16 if len(part["low"]) == 2 * sums.size else np.int64
        low, high, points = (np.frombuffer(part[name], small).astype(np.int64) for name in ("low", "high", "points"))
        yield part["position"], Blocks(np.frombuffer(part["places"], np.uint16), points.reshape(-1, BLOCK, width),
                                       low.reshape(-1, width), high.reshape(-1, width), sums)


def _sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How many parts each entry gets in this task, and their sum."""
    count = [np.zeros(len(book), np.int64) for book in books]
    total = [np.zeros_like(book) for book in books]
    for batch in batches:
        for packed in batch.column(0).to_pylist():
            for position, blocks in _unpacked(packed):
                whole, entries = blocks.nearest(books[position])
                sizes = np.full(len(whole), BLOCK)
                sizes[-1] -= -len(blocks.places) % BLOCK
                alone, mixed = np.flatnonzero(whole >= 0), np.flatnonzero(whole < 0)
                np.add.at(count[position], whole[alone], sizes[alone])
                np.add.at(total[position], whole[alone], blocks.sums[alone])
                real = np.arange(BLOCK) < sizes[mixed][:, None]
                np.add.at(count[position], entries[real], 1)
                np.add.at(total[position], entries[real], blocks.points[mixed][real])
    rows = [(position, entry, int(n), sums.tolist()) for position in range(len(books))
            for entry, (n, sums) in enumerate(zip(count[position], total[position])) if n]
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))], names=["position", "entry", "n", "sums"])


def _codes(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, packed in enumerate(batch.column(1).to_pylist()):
            rows = batch.column(0).slice(i, 1).flatten()
            digits, errors = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
            for position, blocks in _unpacked(packed):
                whole, entries = blocks.nearest(books[position])
                chosen = np.repeat(whole[:, None], BLOCK, 1)
                chosen[whole < 0] = entries
                gaps = (blocks.points - books[position][chosen]).reshape(-1, books[position].shape[1])[:len(rows)]
                digits[blocks.places, position] = chosen.ravel()[:len(rows)]
                errors[blocks.places] += (gaps * gaps).sum(1)
            text = digits.tobytes().hex()
            step = 2 * len(books)
            yield pa.record_batch([rows, pa.array([text[k:k + step] for k in range(0, len(text), step)], pa.string()),
                                   pa.array(errors)], names=["row", "code", "error"])


def compress_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors, and the codebook of each part position (one entry a row).

    Components become floor(``scale`` * x).  Vectors are cut into ``parts`` consecutive parts, equal ones
    if their length allows, else the first are longer by one.  Codebooks start with the parts of the
    ``entries`` (up to 256) smallest keys and are improved in ``rounds``: every part goes to its nearest
    entry, ties to the lower one, and entries move to the floor of their parts' mean.

    The table has ``row`` (all other columns), code (two hex digits for each part) and error (the
    squared distance to the entries).  Vectors that are null, empty, hold a null or non-finite component,
    or differ in length from that of the smallest key are left out.  Null keys sort last; equal keys
    by their vectors.  An empty table has no codes and no codebooks.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector])
    given = vectors.select(rest.alias("row"), value.alias("vector")).where((F.size("vector") > 0) & finite)
    first = given.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return given.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    width = len(first[0].vector)
    start = np.array([r.vector for r in first if len(r.vector) == width])
    start = np.floor(np.clip(start, -LARGEST, LARGEST) * scale).astype(np.int64)
    books = np.array_split(start, parts, axis=1)

    row_type = given.schema["row"].dataType
    packed_type = T.ArrayType(T.StructType.fromDDL(_PACKED))
    schema = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("packed", packed_type)])
    arrow = pa.schema([("packed", pa.list_(pa.struct([
        ("position", pa.int32()), ("width", pa.int32()), *((c, pa.binary()) for c in ("places", "points", "low", "high", "sums"))])))])
    chunks = stored(given.where(F.size("vector") == width).mapInArrow(
        lambda batches: _pack(batches, width, parts, scale, arrow), schema), "vector-chunks")
    for _ in range(rounds):
        known = books
        sums = chunks.select("packed").mapInArrow(
            lambda batches: _sums(batches, known), "position int, entry int, n long, sums array<long>")
        moved = sums.groupBy("position", "entry").agg(F.sum("n").alias("n"), *(
            F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(books[0].shape[1]))).collect()
        books = [book.copy() for book in known]
        for r in moved:
            books[r.position][r.entry] = [r[f"s{k}"] // r.n for k in range(books[r.position].shape[1])]
    final = books
    codes = chunks.mapInArrow(lambda batches: _codes(batches, final), T.StructType([
        T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    return codes, final
