"""Shared corpus fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from liftworks.sources.readers import create_local_df
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), made_up.generate_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def docs_of(spark: SparkSession) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with doc_id starting at 0."""
    return lambda texts: create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    )
