"""Small document tables that the text operators must cope with."""

from __future__ import annotations

import pytest

#: Texts made up for the tests: null, empty, blank, repeated, without letters, very long, with odd characters.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "the same words again and again",
    "the same words again and again",
    "12 34 -- !!",
    "word " * 30_000,
    "x" * 3_000 + " " * 2_000 + "\u3000y",
    "\x1c a\x1db  don't  we'll\r\n\t end \u00a0 \u00e9e\u0301",
    "<|endoftext|> \u65e5\u672c\u8a9e \U0001f389\U0001f389 <|startoftext|>",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """One row per odd text; the extra columns have names that the operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", "clash", i, 1.5, [i]) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, key string, id bigint, rank double, digest array<int>")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
