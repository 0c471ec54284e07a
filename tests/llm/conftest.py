"""Small documents with odd rows: missing values, repeated rows, empty and very long texts, clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int, _key int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and river stone walks Bright under seven lamps 12 é😀 quiet, falls. over".split()) + rng.choice(["", "", "x", "yz"]) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(3)
    shared, texts = sentence(rng, 45), []
    for i in range(60):
        texts.append(sentence(rng, rng.choice([1, 5, 30, 120])))
        if i % 5 == 0:
            texts.append(f"{sentence(rng, 12)}\n{shared}\t{sentence(rng, 8)}")
    texts += [texts[3], texts[3], texts[8] + " end", None, None, "", " \n ", "...", shared, sentence(rng, 6000)]
    made = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "é", None]), "own", 1, 2) for i, t in enumerate(texts)]
    return [*made, made[0], made[1], (None, texts[1], None, None, None, None, None), (5, texts[12], "en", "a", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
