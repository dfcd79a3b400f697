"""Small tables for the corpus operators.

All texts, credentials included, are made up for these tests.
"""

import pytest

SCHEMA = "text string, doc_id bigint, lang string, source string, n_chars bigint, n_tokens string, row_key string"


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table; it also has columns whose names clash with results."""
    def build(texts, langs=None):
        rows = [(text, k, (langs or {}).get(k, "en"), None if k % 3 else "s", len(text or ""), "x", "y")
                for k, text in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, very long, repeated, non-ASCII and control characters."""
    return [None, "", " \n\t", "word", "word", "long text " * 20_000, "Ünïcödé Σ ΑΣ 日本語 🎉  é", "a\x1cb\x0bc d",
            "<|endoftext|> it's 12 o'clock<|startoftext|>", "aaaa aaaaaaa hahahaha", " leading  and trailing \n\n"]
