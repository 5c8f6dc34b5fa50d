"""Small tables for the corpus operators; all of their text is made up for the tests."""

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, repeated and very long texts, and columns that operators use inside."""
    long_text = " ".join(f"word{i % 977} runs{i % 31}" for i in range(60_000))
    rows = [
        (1, "One two  three\tfour five six", "en", "a", 5),
        (2, "one two three four five six", None, "a", None),
        (3, "One two three four five six", "en", None, 5),
        (4, None, "en", "b", 0),
        (5, "", "en", "b", 0),
        (6, " \n ", "en", "b", 3),
        (7, "lonely", "en", None, 6),
        (8, long_text, "en", "c", len(long_text)),
        (9, long_text + " end", "en", "c", len(long_text) + 4),
        (10, "x" * 70_000, "en", "c", 70_000),
        (11, "Élan vital — naïve café 東京 \x1c\x7f <|endoftext|>", "fr", "d", 1),
        (12, "lonely", "en", "a", 6),
        (None, "lonely", None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    inside = ("size", "digest", "salts", "label", "order", "cell", "shard", "token_ids", "fingerprint", "toxic", "url", "first_id", "_key")
    return docs.select("*", *(F.lit("clash").alias(c) for c in inside)).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
