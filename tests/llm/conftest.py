"""Shared DataFrame and tokenizer fixtures for the operator tests."""

import pytest

from chargebook.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(params=["in memory", "stored"])
def no_docs(request, spark, tmp_path):
    """Return an empty DataFrame, either in memory (optimized to zero tasks) or from Parquet."""
    empty_df = documents(spark, []).limit(0)
    if request.param == "in memory":
        return empty_df
    empty_df.write.parquet(str(tmp_path / "empty"))
    return spark.read.parquet(str(tmp_path / "empty"))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_vocabulary_path("word_bpe_49k.json")
