"""Small documents made up for these tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


def made_up_rows() -> list[tuple]:
    base, passage = sentence(1, 120), sentence(2, 60)
    words = base.split()
    texts = [
        base, base, " ".join([*words[:60], "changed", *words[61:]]), base.upper(), None, "", " \n\t", "one", "One two",
        sentence(3, 80) + "\n" + passage + "\n" + sentence(4, 30), sentence(5, 70) + "\n" + passage.title() + "\n" + sentence(6, 90),
        *("A line that many documents repeat.\n" + sentence(k, 60) + "\n  a LINE that many documents repeat.  " for k in range(10, 15)),
        "ab cd ef " * 300, sentence(7, 20_000), "x" * 50_000, "é ü\x00ß " * 40,
    ]
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 2}" if i % 5 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[9], (None, base, "en", "s0", 5), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def made_up(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(made_up):
    """The same documents with columns named like those that operators add."""
    names = ("row", "words", "lines", "n_words", "kept", "distance", "drop", "hits", "items", "key", "id", "component", "rate",
             "copies", "labelled", "group_lang", "chunk")
    return made_up.selectExpr("*", *(f"'own' as {name}" for name in names))
