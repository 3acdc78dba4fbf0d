"""Small document tables that tests build row by row."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table of (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [(*row, *[None] * (4 - len(row))) for row in rows]
        full = [(*row, None if row[1] is None else len(row[1])) for row in full]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
