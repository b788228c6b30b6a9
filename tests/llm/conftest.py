"""Rows shared by the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def corpus(spark):
    """Builds documents with a null, an empty and a very long text, repeated rows and a clashing column."""
    def build(extra=()):
        rng = random.Random(1)
        words = [f"w{i}" for i in range(300)]
        texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
        texts += [None, "", "x" * 50_000, " \n ", texts[0], texts[0], *extra]
        rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    return build
