from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings
from tests.llm.corpora import LARGE_CORPUS_CONF


@pytest.fixture(params=[{}, LARGE_CORPUS_CONF], ids=["plain", "as_a_huge_corpus"])
def at_any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with settings(spark, request.param):
        yield
