import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, numbered from 1, with extra columns whose names clash with results."""

    def build(texts):
        rows = [(number, text, "en", len(text or ""), 7.0, "x") for number, text in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score double, kept string")

    return build
