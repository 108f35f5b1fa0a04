import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty and very long texts, repeated rows, ties, and
    columns named like helper columns."""
    base = "one two three four five six seven eight nine ten " * 3
    rows = [
        (1, base, "en", "a", 1), (2, base, "en", "a", 1), (3, base + "more", "en", None, None),
        (4, None, None, None, None), (5, "", "en", "b", 0), (6, "42 !?", None, "b", 5), (None, "le petit chat", "fr", "c", 13),
        (7, "mail x.y@example.org or +1 (555) 555-0100 now", "en", "c", 45), (8, "word " * 50_000, "en", "d", 250_000),
        (9, "Straße  Ärger\tüber\n", "de", "d", 20), (9, "Straße  Ärger\tüber\n", "de", "d", 20),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return df.selectExpr("*", "1 AS _rank", "'x' AS row", "2 AS shard", "3 AS n_tokens", "4 AS id")
