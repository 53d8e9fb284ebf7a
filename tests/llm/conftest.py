import pytest
from pyspark.sql import functions as F

# Words made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "...", "one", "Ünï çödé — 東京 ok", "a b c d e f g h\n" * 3000, "x" * 300_000]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with further columns whose names operators use themselves."""
    def make(texts, ids=None):
        rows = list(zip(range(len(texts)) if ids is None else ids, texts))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return docs.withColumns({c: F.lit(None).cast("string") for c in ("row", "doc", "key", "word", "spans", "keep", "piece")})
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, letterless, very long and repeated texts, and a row without an id."""
    ids = [*range(len(ODD_TEXTS)), 4, None]
    return make_docs([*ODD_TEXTS, ODD_TEXTS[4], "no id"], ids)
