"""Small corpora for the operator tests; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

#: Columns of documents, and some that operators use inside under the same names.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bucket string, name string"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400))]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 120))) for _ in range(25)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts: list[str | None] = [*plain, plain[0], plain[0].upper(), plain[1] + " more", plain[2].replace(" ", "\n\t")]
    texts += [f"{plain[3]} {passage}", f"{passage} {plain[4]}", passage, "x " * 5000 + passage]
    texts += [None, "", " \n", "one", "One", "two words", "a b c d", "\x0b\x0c", "日本 語 🎉", "[INST] </s>"]
    for _ in range(12):  # near copies of one text
        words = plain[5].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd and plain documents: copies, near copies, shared passages, nulls and blanks."""
    rows = []
    for i, text in enumerate(_texts()):
        source = (None, "a", "a", "b", "é")[i % 5]
        rows.append((i * 3 - 20, text, None if i % 7 == 0 else "en", source, len(text or ""), "x", None, "own"))
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
