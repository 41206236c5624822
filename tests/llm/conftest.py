import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or longer rows."""

    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
