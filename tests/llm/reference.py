"""Plain-Python versions of the operators, for small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def components(rows: list[tuple], n: int, percent: int) -> dict:
    """The smallest doc_id reachable over similar sets of n-word shingles."""
    sets = [(i, {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if (w := spaced_words(lower(t or ""))) else set())
            for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in sets:
        for j, y in sets:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in parent}


def text_counts(text: str | None) -> tuple:
    words, seen, covered = spaced_words(text), Counter(), set()
    windows = list(zip(words, words[1:], words[2:]))
    seen.update(windows)
    for i, window in enumerate(windows):
        covered |= {i, i + 1, i + 2} if seen[window] > 1 else set()
    lines = [x for x in (text or "").split("\n") if spaced_words(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def without_repeats(rows: list[tuple], min_chars: int, min_docs: int) -> Counter:
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if i is None or len(h := holders.get(key(x), ())) < min_docs or max(h) == i]
        out[i, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    return out


def benchmark_overlap(rows: list[tuple], items: list[tuple], n: int) -> Counter:
    windows = defaultdict(set)
    for i, text in items:
        words = plain_words(text)
        size = min(n, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(i))
    out = Counter()
    for i, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (w := tuple(words[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[w]
        out[i, len(words), len(hit), len(found)] += 1
    return out


def backoff_score(rows: list[tuple], order: int, factor: float, least: int) -> Counter:
    counts, total, out = Counter(), 0, Counter()
    texts = [(i, plain_words(t)) for i, t in rows]
    for _, w in texts:
        total += len(w)
        for n in range(1, order + 1):
            counts.update(tuple(w[k:k + n]) for k in range(len(w) - n + 1))
    for i, w in texts:
        score = 0.0
        for k in range(len(w)):
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(w[k - n + 1:k + 1])
                if n == 1 or counts[gram] >= least:
                    score += math.log(counts[gram] / (counts[gram[:-1]] if n > 1 else total))
                    break
                score += math.log(factor)
        out[i, len(w), round(score, 2)] += 1
    return out


def shared_words(rows: list[tuple], n: int) -> dict:
    """The word positions of each document inside passages of ``n`` words that another one has."""
    holders, out = defaultdict(set), defaultdict(set)
    texts = [(i, plain_words(t)) for i, t in rows if i is not None]
    for i, w in texts:
        for k in range(len(w) - n + 1):
            holders[tuple(w[k:k + n])].add(i)
    for i, w in texts:
        for k in range(len(w) - n + 1):
            if len(holders[tuple(w[k:k + n])]) > 1:
                out[i] |= set(range(k, k + n))
    return out
