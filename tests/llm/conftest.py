import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))
from support import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null, empty and very long texts, repeated rows and ids, null ids, and columns
    named like those the operators add."""
    text = "The quick brown fox jumps over the lazy dog near the old river bank at dawn. "
    rows = [(1, text * 3, "a"), (1, text * 3, "a"), (2, text * 3, "a"), (3, None, None), (4, "", "b"), (None, text, "b"),
            (5, " \n\t ", "b"), (6, "word " * 30_000, "a"), (7, "x" * 100_000, "a"), (7, "Größe   naïve 東京", "c")]
    rows = [(i, t, s, len(t or ""), "x", "y", "z", "w") for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, words string, spans string, shard string, row string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
