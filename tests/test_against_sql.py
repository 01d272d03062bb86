"""Compare every query expressible in SQL with its DuckDB reference on the same tables."""

import importlib
import importlib.util

import pytest
from pyspark.sql import DataFrame

from chargebook.catalog import discover_queries
from chargebook.operators.joins import BROADCAST_SETTING
from chargebook.operators.quantiles import GROUP_LIMIT_SETTING
from chargebook.sources.tables import SCHEMAS
from tests.building import append_parquet_file
from tests.comparing import assert_same_rows, run_duckdb

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_sql(spark, tables_dir: str, name: str) -> DataFrame:
    expected = run_duckdb(get_reference_sql(name), tables_dir)
    actual = QUERIES[name](spark, tables_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    return actual


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, tables, checked_plans, name):
    checked_plans(assert_matches_sql(spark, tables, name))


@pytest.mark.parametrize(
    "name",
    [
        "payer_price_index",
        "payer_price_dispersion",
        "hospital_report",
        "tall_file_prices",
    ],
)
@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_large_input_plans_match_reference_sql(
    spark, small_tables, setting, checked_plans, name
):
    setting(GROUP_LIMIT_SETTING, 16)
    setting(BROADCAST_SETTING, -1)
    checked_plans(assert_matches_sql(spark, small_tables, name))


@pytest.mark.parametrize(
    "name", ["charges_totals", "fetch_status", "parse_incremental"]
)
def test_empty_tables_return_no_rows_or_zero_totals(spark, tmp_path, name):
    for table in SCHEMAS:
        append_parquet_file(spark, tmp_path, table, [])
    expected = run_duckdb(get_reference_sql(name), str(tmp_path))
    assert_same_rows(QUERIES[name](spark, str(tmp_path)), expected)
