import pytest

from tests.llm.corpora import sample_rows


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[tuple[int, str]]:
    """Return the (doc_id, text) rows of the sample documents table."""
    return sample_rows(spark, sample_dir, "documents", "doc_id", "text")
