"""Tests that compare approximate reports with exact counts and ranks."""

import numpy as np

from chargebook.analysis import queries
from chargebook.analysis.sketches import PayerReachSketches, summarise_hospitals_approx
from chargebook.functions.duckdb_sql import ITEM
from chargebook.sources.tables import read_table
from tests.building import table
from tests.comparing import as_rows, assert_same_rows, run_duckdb

EXACT_REACH_SQL = f"""
    SELECT payer_name, count(*), count(DISTINCT hospital_name), count(DISTINCT (code, code_type)),
        count(DISTINCT [{ITEM}])
    FROM charges WHERE rate_type IN ('negotiated', 'estimated') AND payer_name IS NOT NULL
    GROUP BY ROLLUP (payer_name)
"""


def keyed(result, n_keys: int = 1) -> dict:
    return {row[:n_keys]: row[n_keys:] for row in as_rows(result)}


def assert_counts_are_close(estimates, counts) -> None:
    """Assert that the first count is exact and the rest are within 5% or 2, whichever is larger."""
    assert estimates[0] == counts[0]
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact)
        for estimate, exact in zip(estimates, counts)
    )


def assert_is_quantile(
    estimate: float, values: list[float], probability: float
) -> None:
    assert np.mean(np.less(values, estimate)) <= probability + 0.01
    assert np.mean(np.less_equal(values, estimate)) >= probability - 0.01


def test_approx_hospital_report_is_within_tolerance(spark, tables):
    sql = """
        SELECT hospital_name, count(*), count(DISTINCT (code, code_type)),
            count(DISTINCT payer_name),
            count(DISTINCT plan_name),
            list(rate_dollar) FILTER (rate_type = 'gross' AND rate_dollar IS NOT NULL)
        FROM charges GROUP BY hospital_name
    """
    exact = keyed(run_duckdb(sql, tables))
    result = keyed(queries.approx_hospital_report(spark, tables))
    assert result.keys() == exact.keys()
    for hospital, (*counts, gross_charges) in exact.items():
        *estimates, median_gross = result[hospital]
        assert_counts_are_close(estimates, counts)
        assert (median_gross is None) == (gross_charges is None)
        if gross_charges:
            assert_is_quantile(median_gross, gross_charges, 0.5)


def test_summarises_hospital_without_payers_or_gross_charges(spark):
    result = summarise_hospitals_approx(
        table(spark, "charges", [{"rate_type": "gross"}] * 2)
    )
    assert_same_rows(result, [("Alder", 2, 1, 0, 0, None)])


def test_approx_code_quantiles_are_within_tolerance(spark, tables):
    sql = """SELECT code, code_type, rate_type, list(rate_dollar) FROM charges
        WHERE rate_dollar IS NOT NULL GROUP BY ALL"""
    exact = keyed(run_duckdb(sql, tables), 3)
    result = keyed(queries.approx_code_quantiles(spark, tables), 3)
    assert result.keys() == exact.keys()
    for key, (values,) in exact.items():
        n_prices, min_price, max_price, *quantiles = result[key]
        assert (n_prices, min_price, max_price) == (
            len(values),
            min(values),
            max(values),
        )
        assert [min_price, *quantiles, max_price] == sorted(
            [min_price, *quantiles, max_price]
        )
        for quantile, probability in zip(quantiles, (0.1, 0.5, 0.9, 0.99)):
            assert_is_quantile(quantile, values, probability)


def test_incremental_and_batch_payer_reach_are_within_tolerance(
    spark, tables, tmp_path
):
    prices_df = read_table(spark, tables, "charges")
    sketches = PayerReachSketches(spark, str(tmp_path))
    sketches.add(prices_df.where("hash(source_file) > 0"))
    sketches.add(prices_df)
    exact = keyed(run_duckdb(EXACT_REACH_SQL, tables))
    for result in map(
        keyed, (sketches.estimates(), queries.approx_payer_reach(spark, tables))
    ):
        assert result.keys() == exact.keys()
        for payer, counts in exact.items():
            assert_counts_are_close(result[payer], counts)
