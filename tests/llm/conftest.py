"""Small corpora made up for the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank and very long texts, repeats, control characters and many scripts."""
    chance = random.Random(7)
    words = ["tree", "Ärger", "漢字", "l'eau", "x1", "THE", "the", "naïve", "🙂", "re-do", "a,b", "\x1c", "end."]
    mixed = [" ".join(chance.choice(words) for _ in range(chance.randrange(1, 120))) for _ in range(40)]
    return [None, "", " \n\t ", "one", "one two", "One  two\nthree", "a" * 70_000, "word " * 30_000, *mixed, *mixed[:5]]


@pytest.fixture(scope="session")
def corpus(spark, odd_texts):
    """The odd texts as documents: a null id, repeated ids, and columns whose names operators use too."""
    ids = [None, *range(1, len(odd_texts))]
    ids[-1] = ids[-2]
    rows = [(number, text, "en", 0.5, "x") for number, text in zip(ids, odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, overlap string")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
