"""Corpus fixtures for the text operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents, table


@pytest.fixture(scope="session")
def awkward(spark) -> DataFrame:
    return table(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return table(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def given_documents(medium_dir) -> list[dict]:
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
