import pytest


@pytest.fixture(scope="session")
def documents(spark, sf_small):
    """The sample documents as (id, text) pairs, and as a table."""
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    return table, [(r.doc_id, r.text or "") for r in table.select("doc_id", "text").collect()]
