"""Avro binary encoding of stock records, a whole column at a time.

Messages on the quote topic carry a single record in Avro's binary encoding
(no file header, no schema fingerprint).  The field order is fixed by the
record schema:

    metadata: information, symbol, lastRefreshed, interval (union of null and
              string), outputSize, timeZone      -- strings
    timestamp                                    -- string
    open, high, low, close                       -- doubles, little endian
    volume                                       -- long, zig-zag varint

The spark-avro module is not always on the classpath, so this module holds a
codec for exactly that schema.  It works on Arrow's buffers: every step reads
or writes one field of all records with numpy, so no record costs a Python
object.  Spark partitions and parallelises the work (see
``tickerflow.functions.codec_udfs``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field names of the stock record, in writer order.
METADATA_FIELDS = ("information", "symbol", "lastRefreshed", "interval", "outputSize", "timeZone")
PRICE_FIELDS = ("open", "high", "low", "close")
RECORD_FIELDS = METADATA_FIELDS + ("timestamp",) + PRICE_FIELDS + ("volume",)

RECORD_TYPES = {name: pa.float64() if name in PRICE_FIELDS else pa.int64() if name == "volume" else pa.string()
                for name in RECORD_FIELDS}
VARINT_BYTES = 10


class DecodeError(ValueError):
    """The payload is not exactly one stock record."""


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of many stretches, one stretch after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


# ------------------------------------------------------------------ decoding

class _Reader:
    """A read position in every payload; payloads that turn out wrong drop out with a reason."""

    def __init__(self, payloads: pa.Array):
        offsets, data = _buffers(pc.fill_null(payloads.cast(pa.large_binary()), b""))
        self.data = np.append(data, np.uint8(0))  # so that a position behind the last byte can be read
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.reasons = np.full(len(payloads), None, object)
        self.good = np.ones(len(payloads), bool)
        self.reject(self.at == self.end, "empty payload")

    def reject(self, wrong: np.ndarray, reason: str) -> None:
        wrong = wrong & self.good
        if wrong.any():
            self.reasons[wrong] = reason
            self.good &= ~wrong

    def longs(self, among: np.ndarray | None = None) -> np.ndarray:
        """The next zig-zag varint of each payload, or of those ``among``."""
        value = np.zeros(len(self.at), np.uint64)
        more = self.good.copy() if among is None else self.good & among
        for k in range(VARINT_BYTES):
            rows = np.flatnonzero(more)
            if not len(rows):
                break
            short = self.at[rows] >= self.end[rows]
            if short.any():
                wrong = np.zeros(len(more), bool)
                wrong[rows[short]] = True
                self.reject(wrong, "truncated varint")
                more &= ~wrong
                rows = rows[~short]
            byte = self.data[self.at[rows]]
            value[rows] |= (byte & np.uint8(0x7F)).astype(np.uint64) << np.uint64(7 * k)
            self.at[rows] += 1
            more[rows] = byte > 0x7F
            if k == VARINT_BYTES - 1:  # only one bit is left of 64
                more[rows] = byte > 1
        self.reject(more, "invalid varint")
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def strings(self, name: str, among: np.ndarray | None = None) -> pa.Array:
        """The next string of each payload, or of those ``among``; null elsewhere."""
        length = self.longs(among)
        reading = self.good if among is None else self.good & among
        self.reject(reading & (length < 0), f"negative length for {name}")
        self.reject(reading & (length > self.end - self.at), f"truncated {name}")
        reading = reading & self.good
        length = np.where(reading, length, 0)
        column = self._text(length)
        try:
            text = column.cast(pa.string())
        except pa.ArrowInvalid:
            # Only texts beyond ASCII can be at fault; few payloads have any.
            wide = np.bincount(np.repeat(np.arange(len(length)), length), self.data[_stretches(self.at, length)] > 0x7F, len(length)) > 0
            wrong = np.zeros(len(length), bool)
            wrong[[i for i in np.flatnonzero(wide) if not _is_utf8(column[i].as_py())]] = True
            self.reject(wrong, f"invalid utf-8 in {name}")
            reading, length = reading & self.good, np.where(wrong, 0, length)
            text = self._text(length).cast(pa.string())
        self.at += length
        return pc.if_else(pa.array(reading), text, pa.scalar(None, pa.string()))

    def _text(self, length: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(length), [
            None, pa.py_buffer(offsets), pa.py_buffer(self.data[_stretches(self.at, length)])])

    def doubles(self, names: tuple[str, ...]) -> np.ndarray:
        """The next doubles of each payload, one column for each name."""
        width = 8 * len(names)
        left = self.end - self.at
        for k, name in enumerate(names):
            self.reject((left < width) & (left // 8 == k), f"truncated {name}")
        values = np.full((len(self.at), len(names)), np.nan)
        rows = np.flatnonzero(self.good)
        values[rows] = self.data[self.at[rows, None] + np.arange(width)].view("<f8")
        self.at[rows] += width
        return values


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def decode_payloads(payloads: pa.Array) -> pa.StructArray:
    """``reason`` and the record's fields for every payload.

    ``reason`` is null when the payload is exactly one valid record.  Else it
    says what is wrong first: an empty or truncated payload, an invalid varint,
    union index or UTF-8 text, or bytes left over; all fields are then null.
    """
    if isinstance(payloads, pa.ChunkedArray):
        payloads = payloads.combine_chunks()
    reader = _Reader(payloads)
    columns = {}
    for name in METADATA_FIELDS + ("timestamp",):
        if name == "interval":
            branch = reader.longs()
            for index in np.unique(branch[reader.good & (branch != 0) & (branch != 1)]):
                reader.reject(branch == index, f"invalid union index {index} for interval")
            columns[name] = reader.strings(name, branch == 1)
        else:
            columns[name] = reader.strings(name)
    prices = reader.doubles(PRICE_FIELDS)
    volume = reader.longs()
    left = reader.end - reader.at
    for surplus in np.unique(left[reader.good & (left > 0)]):
        reader.reject(left == surplus, f"{surplus} bytes left over")
    columns |= {name: pa.array(np.ascontiguousarray(prices[:, k])) for k, name in enumerate(PRICE_FIELDS)}
    columns["volume"] = pa.array(volume)
    good = pa.array(reader.good)
    fields = [pc.if_else(good, columns[name], pa.scalar(None, kind)) for name, kind in RECORD_TYPES.items()]
    return pa.StructArray.from_arrays([pa.array(reader.reasons, pa.string()), *fields], ["reason", *RECORD_FIELDS])


# ------------------------------------------------------------------ encoding

def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints, one a row, and how many bytes of each row count."""
    left = ((values << 1) ^ (values >> 63)).view(np.uint64)
    rows = np.zeros((len(values), VARINT_BYTES), np.uint8)
    size = np.ones(len(values), np.int64)
    for k in range(VARINT_BYTES):
        rows[:, k] = (left & np.uint64(0x7F)).astype(np.uint8)
        left = left >> np.uint64(7)
        more = left > 0
        if not more.any():
            break
        rows[more, k] |= 0x80
        size += more
    return rows, size


def encode_records(columns: list[pa.Array]) -> pa.Array:
    """The payload of every record, given as columns in ``RECORD_FIELDS`` order.

    Every field but ``interval`` must be non-null; ``interval`` is written as
    union branch 0 (null) or branch 1 (string).
    """
    count = len(columns[0])
    pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # bytes, and where each record's begin and how many

    def add(rows: np.ndarray, size: np.ndarray) -> None:
        pieces.append((rows.ravel(), np.arange(count) * rows.shape[1], size))

    for name, column in zip(RECORD_FIELDS, columns):
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        column = column.cast(RECORD_TYPES[name])
        present = np.ones(count, np.int64)
        if name == "interval":
            present = pc.is_valid(column).to_numpy(zero_copy_only=False).astype(np.int64)
            add((2 * present).astype(np.uint8)[:, None], np.ones(count, np.int64))
            column = pc.fill_null(column, "")
        elif column.null_count:
            raise ValueError(f"required field {name} is null")
        if name in PRICE_FIELDS:
            add(column.to_numpy().astype("<f8")[:, None].view(np.uint8), np.full(count, 8))
        elif name == "volume":
            add(*_varints(column.to_numpy()))
        else:
            offsets, data = _buffers(column)
            rows, size = _varints(np.diff(offsets))
            add(rows, size * present)
            pieces.append((data, offsets[:-1], np.diff(offsets)))

    total = sum(size for _, _, size in pieces)
    ends = np.cumsum(total)
    out, at = np.zeros(int(ends[-1]) if count else 0, np.uint8), ends - total
    for data, start, size in pieces:
        out[_stretches(at, size)] = data[_stretches(start, size)]
        at = at + size
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


# ------------------------------------------------------------ single records

def encode_record(values) -> bytes:
    """One record, given as a sequence in ``RECORD_FIELDS`` order."""
    return encode_records([pa.array([v], kind) for v, kind in zip(values, RECORD_TYPES.values())])[0].as_py()


def decode_record(payload: bytes) -> tuple:
    """The fields of one payload in ``RECORD_FIELDS`` order; raises DecodeError where it is rejected."""
    record = decode_payloads(pa.array([payload], pa.binary()))[0].as_py()
    reason = record.pop("reason")
    if reason is not None:
        raise DecodeError(reason)
    return tuple(record.values())


def decode_batch(payloads) -> tuple[list, list]:
    """(rows, reasons) of an iterable of payloads; a rejected one has no row."""
    found = decode_payloads(pa.array(payloads, pa.binary())).to_pylist()
    return ([None if r["reason"] else tuple(r[name] for name in RECORD_FIELDS) for r in found], [r["reason"] for r in found])
