"""Small corpus fixtures for the text operator tests."""

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture
def docs_of(spark: SparkSession) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that creates a documents DataFrame, using each text's index as its ``doc_id``."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the texts of the 1,000 sample documents, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
