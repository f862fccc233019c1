"""Made-up corpora shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented documents: shared passages, exact and near copies, NULLs, empty and long texts,
    repeated ids, and columns whose names the operators also use."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)] + ["Éa", "ß", "A1", "x."]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passages = [write(60) for _ in range(4)]
    texts = [None, "", "   ", "word", "a b", "\n tab\tline \r\n", "!!! ???", "é" * 70, write(6000), "ab" * 200]
    for i in range(70):
        texts.append(f"{write(rng.randint(0, 90))} {rng.choice(passages) if i % 3 == 0 else ''}  {write(rng.randint(1, 60))}")
    texts += [texts[20]] * 25 + [t + " end" for t in texts[21:30]]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["b", "a", "B", None]), "r", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[12]], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
