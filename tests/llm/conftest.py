import pytest

# Names that operators use inside, to see that a table's own columns don't clash with them.
EXTRA = "id long, value string, n long, size long, place long, digest string, shingles string, label string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: NULLs in every column, empty and very long texts, repeats and ties."""
    long_text = "lorem ipsum dolor sit amet, consectetur elit. " * 8000
    rows = [(1, "One plain sentence with a few words in it.", "en", "a"), (2, None, None, None), (3, "", "en", "a"),
            (4, " \n\t ", None, "b"), (5, long_text, "la", "b"), (6, "x" * 300_000, "en", None),
            (7, "One plain sentence with a few words in it.", "en", "a"),
            (8, "Ein kurzer Satz für die Prüfung. 漢字 🎉", "de", "c"), (None, "No id here, but some text.", "en", "c"),
            (9, "twice the same row", "en", "a"), (9, "twice the same row", "en", "a")]
    data = [(*row, None, "v", 1, 2, 3, "d", "s", None) for row in rows]
    return spark.createDataFrame(data, f"doc_id long, text string, lang string, source string, {EXTRA}").repartition(3)
