"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text[, lang, source]) rows, with
    extra columns whose names operators might use themselves."""
    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s",
                 0, "x", 1) for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, "
                  "digest string, id long").repartition(3)
    return build
