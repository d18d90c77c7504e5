"""Document DataFrame fixtures shared by the corpus tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('corpus')}/documents"
    with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 404")
