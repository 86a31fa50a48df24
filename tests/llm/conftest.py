import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with NULLs, blanks, repeated rows and ids, a long text and a column named like a result."""
    long_text = " ".join(f"word{i * 7919 % 5003}" for i in range(20_000))
    rows = [
        (1, "The cat sat on the mat.\nThe cat sat on the mat.", "x"),
        (1, "The cat sat on the mat.\nThe cat sat on the mat.", "x"),
        (2, None, None),
        (3, "", "y"),
        (4, " \n\t ", "y"),
        (None, "A text without an id", None),
        (5, long_text, "long"),
        (6, long_text + " end", "long"),
        (7, "Größe 漢字 \U0001f600 ça", "y"),
        (7, "the same id again", "y"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
