from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cinetally.llm.subwords import Vocabulary
from cinetally.session import configured


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to two rows so that small inputs cross batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield
