"""Made-up documents shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, row string, lines string, n int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and to in river stone Market window carry follow bright seldom paper".split()) + rng.choice(["", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Odd and ordinary texts: null, empty, blank, one word, long, copies, shared lines, accents."""
    rng = random.Random(5)
    shared = "  This Line stands in many documents and is boilerplate.\t"
    out = {i: sentence(rng, rng.randint(12, 90)) for i in range(20)}
    out |= {20: None, 21: "", 22: " \t\n", 23: "word", 24: out[1], 25: out[1] + " more", 26: sentence(rng, 9000), 27: "É Été à la Fin"}
    for i in range(30, 37):
        out[i] = f"{sentence(rng, 30)}\n{shared if i % 2 else shared.upper()}\n{sentence(rng, 20)}"
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names the operators use for themselves."""
    return spark.createDataFrame([(i, t, "row", "lines", 0) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
