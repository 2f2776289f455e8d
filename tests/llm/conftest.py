"""Made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, n_words string"
ODD_TEXTS = [None, "", " \n\t ", "x", "one two", "a " * 300, "é" * 2000, "🎉 ñ \r\n\x0b end", "\n\n"]


def made_up_words(count: int, seed: int, alphabet: str = "abcdefgh") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(alphabet, k=chance.randint(1, 6))) for _ in range(count))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, plain ones, copies, near copies and shared passages."""
    plain = [made_up_words(n, n) for n in range(3, 180, 6)]
    edited = [" ".join(["new"] * k + plain[-1].split()[k:]) for k in range(8)]
    shared = made_up_words(60, 999)
    passages = [f"{made_up_words(20, 500 + k)} {shared} {made_up_words(k, 600 + k)}" for k in range(6)]
    return [*ODD_TEXTS, *plain, *plain[-4:], plain[-2].upper(), *edited, *passages]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, and a column whose name clashes with results."""
    rows = [(i, t, "xy"[i % 2] if t else None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
