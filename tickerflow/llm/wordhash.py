"""64-bit hashes of every word of an Arrow text column, without a Python object per word.

Texts are read as UTF-8 bytes straight from the Arrow buffers, in blocks of about a
hundred kilobytes, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: 0 for separators, A-Z as a-z; 0xFF, which UTF-8 never holds, for a NUL."""
    table = bytearray(range(256)).lower()
    table[0] = 0xFF
    for b in separators:
        table[b] = 0
    return bytes(table)


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``; starts and ends are byte offsets in it."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64))


_POWERS = _powers(1 << 12)


def _block_hashes(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = text != 0
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[cuts] = inside[cuts]
    starts = np.flatnonzero(begin)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    last = inside
    last[:-1] &= ~inside[1:] | begin[1:]
    ends = np.flatnonzero(last) + 1
    spans = np.diff(starts, append=len(text))
    powers = _POWERS if spans.max() <= len(_POWERS) else _powers(int(spans.max()))
    place = np.arange(starts[0], len(text)) - np.repeat(starts, spans)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(text[starts[0]:] * powers[place], out=sums[1:])
    return mix(sums[ends - starts[0]] - sums[starts - starts[0]]), starts, ends


def hash_words(texts: pa.Array | pa.ChunkedArray, table: bytes) -> Words:
    """Hash the words of every text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    end = int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8) if end > offsets[0] else np.zeros(0, np.uint8)
    parts, at = [], int(offsets[0])
    while at < end:
        to = min(at + BLOCK, end)
        if to < end:
            border = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            if border <= at:  # inside one long text: cut behind its last separator
                gaps = np.flatnonzero(np.frombuffer(data[at:to].tobytes().translate(table), np.uint8) == 0)
                border = at + int(gaps[-1]) + 1 if len(gaps) else int(offsets[np.searchsorted(offsets, to)])
            to = border
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to)] - at
        hashes, starts, ends = _block_hashes(
            np.frombuffer(data[at:to].tobytes().translate(table), np.uint8), cuts)
        parts.append((hashes, starts + at, ends + at))
        at = to
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    words = Words(hashes, np.searchsorted(starts, offsets), starts, ends)
    shift = np.repeat(offsets[:-1], np.diff(words.first))
    words.starts, words.ends = starts - shift, ends - shift
    return words


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` consecutive words, by the position of the first."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k:len(hashes) - n + 1 + k]
    return mix(out)
