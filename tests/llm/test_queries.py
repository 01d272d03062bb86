"""Tests for the named queries on the documents table."""

import re

import duckdb
import pytest

from chargebook.llm import duckdb_sql, queries
from tests.comparing import assert_same_rows, executed_plan

QUERIES_WITH_SQL = [
    "exact_copy_groups",
    "host_quality_verdicts",
    "repeated_lines",
    "repeated_passages",
]
QUERIES_WITHOUT_SQL = [
    "bpe_round_trip",
    "near_copy_components",
    "pseudo_likelihoods",
    "secret_spans",
    "source_mix",
    "stored_token_ids",
]


def run_duckdb(sql, tables_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    expected = run_duckdb(getattr(duckdb_sql, name.upper()), tables)
    actual = getattr(queries, name)(spark, tables)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_has_one_row_per_document(spark, small_tables, name):
    result = getattr(queries, name)(spark, small_tables)
    expected = run_duckdb("SELECT doc_id FROM documents", small_tables)
    assert_same_rows(result.toArrow().select(["doc_id"]), expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(result)
    )
