"""Small frames and brute-force helpers for the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents frame of texts; ids count from 0."""
    def make(*texts):
        return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
