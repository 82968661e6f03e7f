import pytest

from tests.llm.builders import documents


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
