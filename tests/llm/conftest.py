import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number string, Spans int"


@pytest.fixture(scope="session")
def on_disk(spark, tmp_path_factory):
    """Writes made-up documents (id, text) with nulls and clashing extra columns as a table."""

    def write(rows):
        path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
        full = [(i, t, None if n % 3 else "en", None, None, "x", 1) for n, (i, t) in enumerate(rows)]
        spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(path)
        return spark.read.schema(SCHEMA).parquet(path)

    return write


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, blanks, a very long text, repeated rows and ids, a null id."""
    text = "The quick brown fox jumps over the lazy dog near the old mill by the river. "
    return [(1, None), (2, ""), (3, " \n\t "), (4, text * 3), (4, text * 3), (5, text * 3 + "end"), (None, "Ünïcödé 😀 " * 40), (6, "word " * 30_000), (7, "x")]
