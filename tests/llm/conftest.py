import pytest


@pytest.fixture()
def docs_of(spark):
    """Documents from a list of texts, numbered from 0, with the columns of a corpus table."""

    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, "made up", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
