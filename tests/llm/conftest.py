import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from a list of texts; ids count from 0."""
    def make(texts, lang="en"):
        langs = lang if isinstance(lang, list) else [lang] * len(texts)
        rows = [(i, t, g, "made", len(t) if t is not None else None)
                for i, (t, g) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, SCHEMA)
    return make
