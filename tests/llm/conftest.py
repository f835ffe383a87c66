"""Small tables for the tests of the text operators."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text, source) rows."""

    def build(rows):
        full = [r if isinstance(r, tuple) else (k, r, "a") for k, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in full], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
