import pytest

#: Rows that every operator must take: null, empty, blank, very long, repeated and equal texts.
ODD_TEXTS = [None, "", "   ", "\n\t", "one", "a b c d", "word " * 30_000, "é", "日本語 テキスト", "same text in two rows of it",
             "same text in two rows of it", "Same TEXT in two rows of it"]


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts, and extra columns named like those that operators add."""
    rows = [(i, t, None if i % 2 else "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, score int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
