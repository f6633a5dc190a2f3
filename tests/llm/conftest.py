"""Small tables of documents with odd rows."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents_of(spark):
    """A table from texts: ids count from 0 and sources differ unless given."""

    def build(texts, sources=None):
        rows = [(k, t, None, sources[k] if sources else f"site{k}", None if t is None else len(t)) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return build


#: Made up for the tests: null, empty, blank, repeated, markup-like and long texts.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d", "\x00\x1c\x85 é́ ﬁ 😀 İ Σς", "<|endoftext|> it's 1st", "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="session")
def odd(documents_of):
    return documents_of(ODD_TEXTS)


@pytest.fixture(scope="session")
def none(documents_of):
    return documents_of([])
