"""Made-up documents with everything that real tables have wrong."""

import pytest

GOOD = "The quick brown fox jumps over the lazy dog near the old river bank while seven wise owls watch from tall oak trees. "


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text, lang, source): nulls anywhere, empty and very long texts, repeated rows and ties."""
    long = " ".join(f"word{i % 7919}x{i}" for i in range(60_000))
    return [
        (1, GOOD * 3, "en", "a"), (2, GOOD * 3, "en", "a"), (2, GOOD * 3, "en", "a"), (3, "", "en", "b"), (4, None, None, None),
        (None, GOOD * 3, "en", "b"), (None, None, None, None), (5, long, "en", "b"), (6, " \t\n\x0b\x0c\r ", "de", ""), (7, "a\u00a0b \x1c c", "de", "é"),
        (8, GOOD.replace(" ", "\n"), "en", "a"), (9, "x\ny\nx\n \n\nx", None, "a"), (10, "É\u2581 \u2581\u2581  😀\x00z", "fr", None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns whose names the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, size string, digest string, doc string, own string, words string, kept string, row string, quality_score string"
    return spark.createDataFrame([(*r, *"abcdefgh") for r in odd_rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
