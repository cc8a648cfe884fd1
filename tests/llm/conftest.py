import pytest

from tests.llm.support import documents, make_edge_case_documents
from tests.support.tables import load_rows


@pytest.fixture(scope="session")
def given_rows(data_dir) -> list[dict]:
    return load_rows(data_dir, "documents")


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
