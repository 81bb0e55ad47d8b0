import pytest

from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(documents(spark, make_edge_case_rows())).write.parquet(
        path
    )
    return path


@pytest.fixture
def odd_documents(spark, odd_documents_path):
    return spark.read.parquet(odd_documents_path)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
