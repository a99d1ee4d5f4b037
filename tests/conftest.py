from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_book import generate_edge_case_book
from tests.support import get_local_session, write_source


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_local_session()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case loan book to a temporary source directory and return its path."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_book(seed=3)
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
