from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents(spark, EDGE_CASE_TEXTS)
