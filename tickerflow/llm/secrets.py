"""Secrets in texts: patterns, and a linear-chain conditional random field that adds to them.

The field tags whitespace-separated tokens as beginning a secret, inside one or outside.  It sees
each token's shape, its neighbours' shapes and words, and how much the file looks like settings, and
learns from a bounded sample in which the patterns mark the secrets.  Viterbi decodes the
surroundings of every token with a digit, a sign of assignment, a telling name or mixed case;
elsewhere there are only plain words.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_DIGIT = re.compile("[0-9]")
_EDGE = "\"'`.,;:!?()[]{}<>|*#$%&"
_NAMES = "pass|secret|token|key|pwd|auth(?!or)|credential"
_KEYWORD = re.compile(_NAMES, re.A | re.I)
_NOTABLE = re.compile(f"[0-9:=]|[a-z][A-Z]|(?i:{_NAMES})", re.A)
_ASSIGNED = re.compile(f"""(?:{_NAMES})[^:=]*[:=]["']?[^"':=]{{6}}""", re.A | re.I)
_NUMBER = re.compile(r"[0-9+().,:/x%-]+")
_HEXADECIMAL = re.compile("[0-9a-f]{16,}|[0-9A-F]{16,}")
_CODE = re.compile("[A-Za-z0-9+/_.=-]+")
_LETTERS = re.compile("(?=.*[a-z][A-Z])[A-Za-z+/_.=-]{12,}")

#: Token shapes.  The first is also what stands beyond a text's ends.
PLAIN, KEYWORD, SIGN, NUMBER, HEXADECIMAL, LONG_CODE, SHORT_CODE, ADDRESS, OTHER, LETTERS, ASSIGNED = range(11)
SHAPES, FILES, REACH = 11, 3, 4
#: Shapes that a secret's value can have; a span of plain words alone is none.
VALUES = {HEXADECIMAL, LONG_CODE, SHORT_CODE, OTHER, LETTERS, ASSIGNED}
#: How many neighbouring words the field tells apart.
WORDS = 64
OUTSIDE, BEGIN, INSIDE = range(3)
#: Token sequences to learn from, with and without a secret each.
SAMPLE = 3000
#: The sample is drawn in this many random shares.
SHARES = 10


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The (start, kind, end) of all pattern matches, in this order; kinds as in KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def shape(token: str) -> int:
    core = token.strip(_EDGE)
    if not core or core == "=":
        return SIGN if "=" in token or ":" in token else OTHER
    if "@" in core or "://" in core:
        return ADDRESS
    if _ASSIGNED.search(core):
        return ASSIGNED
    if not _DIGIT.search(core):
        return KEYWORD if _KEYWORD.search(core) else LETTERS if _LETTERS.fullmatch(core) else PLAIN
    if _NUMBER.fullmatch(core):
        return NUMBER
    if _HEXADECIMAL.fullmatch(core):
        return HEXADECIMAL
    if _CODE.fullmatch(core):
        return LONG_CODE if len(core) >= 16 else SHORT_CODE
    return OTHER


def word_number(token: str) -> int:
    """A 16-bit number for the word in a token."""
    return zlib.crc32(token.strip(_EDGE).lower().encode("utf-8", "surrogatepass")) & 0xFFFF


def stretches(text: str) -> Iterator[tuple[list[tuple[int, int]], list[int], int]]:
    """The tokens, their shapes and the file's kind, for each part of ``text`` around notable tokens."""
    if not _NOTABLE.search(text):
        return
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    near = [i for i, (a, b) in enumerate(tokens) if _NOTABLE.search(text, a, b)]
    signs = text.count("=") + text.count(": ")
    kind = 0 if not signs else 1 if 50 * signs < len(tokens) else 2
    at = 0
    while at < len(near):
        last = at
        while last + 1 < len(near) and near[last + 1] - near[last] <= 2 * REACH:
            last += 1
        part = tokens[max(0, near[at] - REACH):near[last] + REACH + 1]
        yield part, [shape(text[a:b]) for a, b in part], kind
        at = last + 1


class Field:
    """A linear-chain conditional random field over token shapes and neighbouring words.

    ``words`` numbers the words that it knows, from 1 on, by ``word_number``; all others are 0.
    """

    def __init__(self):
        self.words: dict[int, int] = {}
        self.word_before, self.word_after = np.zeros((WORDS + 1, 3)), np.zeros((WORDS + 1, 3))
        self.own = np.zeros((SHAPES * FILES, 3))
        self.previous, self.following, self.step = np.zeros((SHAPES, 3)), np.zeros((SHAPES, 3)), np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = -1e9

    def features(self, shapes: np.ndarray, words: np.ndarray, files: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each table of weights with the rows that apply to every token."""
        near, said = np.pad(shapes, ((0, 0), (1, 1))), np.pad(words, ((0, 0), (1, 1)))
        return [(self.own, shapes * FILES + files[:, None]), (self.previous, near[:, :-2]), (self.following, near[:, 2:]),
                (self.word_before, said[:, :-2]), (self.word_after, said[:, 2:])]

    def emissions(self, shapes: np.ndarray, words: np.ndarray, files: np.ndarray) -> np.ndarray:
        """Scores of the three tags for sequences of shapes and words (rows)."""
        out = sum(weights[index] for weights, index in self.features(shapes, words, files))
        out[:, 0, INSIDE] = -1e9
        return out

    def learn(self, shapes: np.ndarray, words: np.ndarray, files: np.ndarray, tags: np.ndarray, rounds: int = 200, rate: float = 2.0) -> None:
        """Maximise the mean log likelihood of ``tags`` by gradient steps, with a small quadratic penalty."""
        n, length = shapes.shape
        truth = np.eye(3)[tags]
        for _ in range(rounds):
            score, step = self.emissions(shapes, words, files), self.step + self.allowed
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, length):
                ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1)
                back[:, -t - 1] = np.logaddexp.reduce(step + (score[:, -t] + back[:, -t])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            miss = truth - np.exp(ahead + back - total)
            pairs = np.exp(ahead[:, :-1, :, None] + step + (score + back)[:, 1:, None, :] - total[..., None]).sum((0, 1))
            seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
            for weights, index in self.features(shapes, words, files):
                gain = np.zeros_like(weights)
                np.add.at(gain, index.ravel(), miss.reshape(-1, 3))
                weights += rate * (gain / n - 1e-4 * weights)
            self.step += rate * ((seen - pairs) / n - 1e-4 * self.step)

    def tag(self, shapes: list[int], words: list[int], file: int) -> list[int]:
        """The most likely tags of one sequence (Viterbi)."""
        score, step = self.emissions(np.array([shapes]), np.array([words]), np.array([file]))[0], self.step + self.allowed
        best, came = score[0], []
        for t in range(1, len(shapes)):
            paths = best[:, None] + step
            came.append(paths.argmax(0))
            best = paths.max(0) + score[t]
        tags = [int(best.argmax())]
        for origin in reversed(came):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]


def tagged_spans(text: str, base: list[tuple[int, int, int]], field: Field, known: dict) -> list[tuple[int, int, int]]:
    """Secrets that the field finds apart from the pattern matches.  ``known`` keeps tags by shapes and words."""
    out = []
    for tokens, shapes, file in stretches(text):
        words = [field.words.get(word_number(text[a:b]), 0) for a, b in tokens] if field.words else [0] * len(tokens)
        key = (file, *shapes, *words)
        tags = known.get(key) if len(shapes) < 40 else None
        if tags is None:
            tags = field.tag(shapes, words, file)
            if len(shapes) < 40 and len(known) < 100_000:
                known[key] = tags
        if not any(tags):
            continue
        at = 0
        while at < len(tags):
            end = at + 1
            if tags[at] == BEGIN:
                while end < len(tags) and tags[end] == INSIDE:
                    end += 1
                begin, stop = tokens[at][0], tokens[end - 1][1]
                if VALUES.intersection(shapes[at:end]) and not any(a < stop and begin < b for a, _, b in base):
                    out.append((begin, 3, stop))
            at = end
    return out


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of 2 * REACH + 1 tokens around notable ones, tagged by the patterns; a byte a token, two for its word."""
    size, rows = 2 * REACH + 1, []
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if not text:
                continue
            base = base_spans(text)
            for tokens, shapes, file in stretches(text):
                tags, last = [], None
                for a, b in tokens:
                    span = next((k for k, (x, _, y) in enumerate(base) if a < y and x < b), None)
                    joined = span is not None and last is not None and base[span][0] < base[last][2]
                    tags.append(OUTSIDE if span is None else INSIDE if tags and tags[-1] and (span == last or joined) else BEGIN)
                    last = span
                if len(shapes) >= size and tags[0] != INSIDE:
                    words = np.array([word_number(text[a:b]) for a, b in tokens[:size]], np.uint16)
                    rows.append((any(tags[:size]), file, bytes(shapes[:size]), words.tobytes(), bytes(tags[:size])))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (
            pa.bool_(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["secret", "file", "shapes", "words", "tags"])
        rows = []


def _with_letters(shapes: np.ndarray, words: np.ndarray, files: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sequences once more with values of letters alone: as secrets behind a name, and as names in other text."""
    values = (tags == INSIDE) & np.isin(shapes, (HEXADECIMAL, LONG_CODE, SHORT_CODE))
    values[:, REACH] |= ~tags.any(axis=1)
    again = values.any(axis=1)
    changed = np.where(values, LETTERS, shapes)[again]
    return tuple(np.concatenate(pair) for pair in ((shapes, changed), (words, words[again]), (files, files[again]), (tags, tags[again])))


def learn_field(texts: DataFrame, sample: int = SAMPLE) -> Field:
    """A field learned from up to ``sample`` sequences with a secret and as many without."""
    found = texts.select("text").mapInArrow(_examples, "secret boolean, file int, shapes binary, words binary, tags binary") \
        .select("*", F.rand(7).alias("chance"), F.floor(F.rand(8) * SHARES).alias("share"))
    # One scan for both kinds; ranks this low are cut in each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("secret", "share").orderBy("chance"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= -(-sample // SHARES)).collect()
    field = Field()
    field.own[:, OUTSIDE] = 1.0
    if any(r.secret for r in rows):
        shapes, words, tags = (np.frombuffer(b"".join(r[c] for r in rows), kind).reshape(len(rows), -1).astype(int)
                               for c, kind in (("shapes", np.uint8), ("words", np.uint16), ("tags", np.uint8)))
        inside = np.pad(tags > 0, ((0, 0), (1, 1)))
        beside = Counter(words[(inside[:, :-2] | inside[:, 2:]) & (tags == OUTSIDE)].tolist())
        field.words = {word: k for k, (word, n) in enumerate(beside.most_common(WORDS), 1) if n >= 5}
        known = np.vectorize(lambda word: field.words.get(word, 0), otypes=[int])(words)
        field.learn(*_with_letters(shapes, known, np.array([r.file for r in rows]), tags))
    return field


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanned(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    known: dict = {}
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            base = base_spans(text)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            spans = sorted(base + tagged_spans(text, base, field, known))
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 and spans for every row of ``docs``.

    ``spans`` lists kind:start:end by start and then kind, in code points, end exclusive:
    assignments to secret names, access keys, long hexadecimal strings, and what the field tags
    beside them.  base_sha256 is the hash of that list without the tagged ones.  A null text
    counts as empty.  Where no pattern matches anywhere, the field has nothing to learn from and
    tags nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    field = learn_field(texts) if field is None else field
    return texts.mapInArrow(lambda batches: _scanned(batches, field),
                            "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
