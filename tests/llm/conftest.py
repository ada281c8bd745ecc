"""Small made-up corpora with the cases that real ones hold."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, _group string, key string"


def made_up_texts() -> dict[int | None, str | None]:
    """Random prose, exact and near copies, shared passages, nulls, blanks, odd spaces and one very long text."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeéßñ", k=random.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    passage, texts = prose(40), {i: prose(random.randint(1, 120)) for i in range(60)}
    base = prose(300).split()
    for i in range(60, 80):
        copy = list(base)
        for _ in range(i % 3):
            copy[random.randrange(len(copy))] = prose(1)
        texts[i] = " ".join(copy)
    for i in range(80, 90):
        texts[i] = f"{prose(30)}\n{passage} {prose(30)}"
    texts |= {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "One", 95: "a b  c\x0bd", 96: prose(30_000), 97: texts[3], 98: texts[3],
              99: "same line here\n" * 30, None: texts[5]}
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, two of them under names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
