"""Vector codes against plain k-means on whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from tickerflow.llm.vector_codes import compress_vectors, hilbert_order


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    digits, errors, books = [], 0, []
    for part in np.array_split(vectors, parts, axis=1):
        book = part[:entries].copy()
        distances = lambda: ((part[:, None] - book) ** 2).sum(2)
        for _ in range(rounds):
            nearest = distances().argmin(1)
            for e in set(nearest.tolist()):
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        digits.append(distances().argmin(1))
        errors = errors + distances().min(1)
        books.append(book)
    return ["".join(f"{d:02x}" for d in row) for row in zip(*digits)], errors, books


@pytest.mark.parametrize("width, parts, entries", [(16, 8, 16), (7, 3, 5), (40, 2, 4)])
def test_codes_match_plain_rounds(spark, width, parts, entries):
    draw = np.random.default_rng(width)
    points = draw.normal(0, 0.1, (700, width)) + draw.normal(0, 1, (9, width))[draw.integers(0, 9, 700)]
    points[100:300] = points[50]  # many copies, and ties between entries
    points[3] = points[4]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    codes, books = compress_vectors(table, parts=parts, entries=entries, rounds=4)
    want, errors, known = plain_codes(np.floor(points * 4096).astype(np.int64), parts, entries, 4)
    assert all((a == b).all() for a, b in zip(books, known))
    got = {r.row.vec_id: (r.code, r.error) for r in codes.collect()}
    assert got == {i: (code, error) for i, (code, error) in enumerate(zip(want, errors.tolist()))}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 2.0], "x"), (5, [1.0, 2.0], "x"), (None, [0.5, -1.0], None), (7, None, "a"), (8, [None, 1.0], "a"), (9, [nan, 1.0], "a"),
            (10, [inf, 1.0], "a"), (11, [], "a"), (12, [1.0], "a"), (13, [1e30, -1e30], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    codes, books = compress_vectors(table, parts=2, entries=4)
    assert sorted(str(r.row.vec_id) for r in codes.collect()) == ["13", "5", "5", "None"]
    assert {r.row.code for r in codes.collect()} == {"x", None, "a"}
    codes, books = compress_vectors(table.limit(0))
    assert codes.count() == 0 and books == []


def test_curve_steps_to_neighbouring_cells():
    for axes, side in ((2, 16), (3, 8)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * axes), -1).reshape(-1, axes)
        path = grid[hilbert_order(grid)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).mean() > 0.99
