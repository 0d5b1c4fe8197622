"""Helpers for the tests of the text operators."""

from __future__ import annotations

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\t\n", "one", "one two", "the same line here\nthe same line here\n", "ß É 日本語 text \U0001f600 done",
    "a\x00b \x0b c\x0cd \x85 e f ▁ g", "long " * 30_000, "x" * 60_000, "the same words again and again " * 20,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts of every odd kind, each twice, with a column whose name clashes with results."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "en", -1) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, score bigint")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def sample_docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
