"""Small document tables made by the tests."""

from __future__ import annotations

import random

import pytest

#: Empty, odd, repeated and long texts, all made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A a", "  two  spaces \n and\ttabs ", "É ü 漢字 🙂 x", "it's we'll 42 ... !!", "<|endoftext|> in a text <|startoftext|>",
    "x" * 3000, "ab " * 900, "same line here\n" * 40, "a\u0085b \x1c c\xa0d", "|" * 70,
]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(1, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(5, 300))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=40))
    copies = [prose[3], prose[3], prose[4] + " end", prose[4].replace(" ", "  ", 1)]
    holders = [f"{prose[i][: i * 7]} {shared[i:]} {prose[i + 20]}" for i in range(12)]
    return ODD_TEXTS + prose + copies + holders


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Ids out of order, one missing and one repeated row, and columns whose names operators use themselves."""
    rows = [((i * 37) % len(texts) if i != 20 else None, text, "x", i) for i, text in enumerate(texts)]
    rows.append(rows[30])
    return spark.createDataFrame(rows, "doc_id long, text string, id string, print int").repartition(3)


@pytest.fixture(scope="session")
def rows(docs) -> list[tuple[int | None, str]]:
    return [(row.doc_id, row.text or "") for row in docs.collect()]


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


def ordered(found) -> list[tuple]:
    """Rows in an order that allows nulls."""
    return sorted((tuple(row) for row in found), key=repr)
