"""Tests that evaluate the models against held-out data and exact solutions."""

import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from chargebook.functions.duckdb_sql import ITEM, PAYER_RATE, PROCEDURE
from chargebook.models import payer_effects, queries
from chargebook.models.code_suggestions import CodeSuggester
from chargebook.models.code_types import CodeTypeModel
from chargebook.models.negotiated_rates import RateModel
from chargebook.models.payer_effects import estimate_payer_factors
from chargebook.models.pricing_segments import assign_segments
from tests.building import table
from tests.comparing import assert_same_rows, run_duckdb


def compute_reference_factors(rates: pd.DataFrame) -> dict:
    """Compute factors by ridge regression of log price on payer dummies, both demeaned by item."""
    payer_dummies = pd.get_dummies(rates["payer_name"], dtype=float)
    variables = payer_dummies.assign(_y=np.log(rates["rate_dollar"]))
    centred = variables - variables.groupby(rates["description"].to_numpy()).transform(
        "mean"
    )
    x, y = centred.drop(columns="_y"), centred["_y"]
    effects = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    return dict(zip(x.columns, np.exp(effects)))


def test_payer_effects_match_least_squares_solution(spark, tables):
    sql = f"""SELECT to_json([{ITEM}]) AS description, payer_name, rate_dollar
        FROM charges WHERE {PAYER_RATE}"""
    rates = run_duckdb(sql, tables).to_pandas()
    rows = queries.adjusted_payer_effects(spark, tables).collect()
    assert {row[0]: row.n_prices for row in rows} == rates[
        "payer_name"
    ].value_counts().to_dict()
    factors = {row.payer_name: row.price_factor for row in rows}
    assert factors == pytest.approx(compute_reference_factors(rates))


def test_payer_effects_ignore_item_price_scale_and_invalid_rows(spark):
    rng = random.Random(5)
    rates = [
        {
            "description": str(item),
            "payer_name": payer,
            "rate_dollar": 10**item * rng.uniform(1, 3),
        }
        for item in range(8)
        for payer in rng.choices("ABCD", k=4)
    ] + [
        {"description": "own", "payer_name": "Alone", "rate_dollar": x}
        for x in (5.0, 7.0)
    ]
    invalid = [
        {"payer_name": "A", "rate_dollar": 0.0},
        {"description": "1", "rate_dollar": 9.0},
    ]
    rows = estimate_payer_factors(table(spark, "charges", rates + invalid)).collect()
    factors = {row.payer_name: row.price_factor for row in rows}
    assert factors == pytest.approx(
        compute_reference_factors(pd.DataFrame(rates)), rel=2e-3
    )
    assert factors["Alone"] == pytest.approx(1)


def test_solver_input_is_aggregated_by_payer_pair_except_for_large_items(
    spark, monkeypatch
):
    rng, payers = random.Random(6), "ABCD"
    rates = [
        {
            "description": str(item),
            "payer_name": payer,
            "rate_dollar": rng.uniform(1, ord(payer)),
        }
        for item, n_prices in enumerate([300] + [9] * 200)
        for payer in rng.choices(payers, k=n_prices)
    ]
    solver_spy = Mock(wraps=payer_effects._conjugate_gradients)
    monkeypatch.setattr(payer_effects, "_conjugate_gradients", solver_spy)
    rows = estimate_payer_factors(table(spark, "charges", rates)).collect()
    factors = {row.payer_name: row.price_factor for row in rows}
    assert factors == pytest.approx(compute_reference_factors(pd.DataFrame(rates)))
    assert sum(row.n_prices for row in rows) == len(rates)
    assert solver_spy.call_args.args[0].count() == len(payers) ** 2 + len(payers)


def test_payer_effects_converge_on_long_payer_chain(spark):
    rng, n_payers = np.random.default_rng(2), 3500
    counts = rng.integers(1, 4, n_payers - 1)
    log_rates = rng.normal(5, 1, (n_payers - 1, 2))
    rates = [
        {
            "description": str(item),
            "payer_name": str(item + offset),
            "rate_dollar": np.exp(log_rate),
        }
        for item, pair in enumerate(log_rates)
        for offset, log_rate in list(enumerate(pair)) * counts[item]
    ]
    # An item with n prices for each of its two payers gives their difference a weight of n / 2.
    weights = np.pad(counts / 2, 1)
    matrix = np.diag(1 + weights[:-1] + weights[1:])
    matrix -= np.diag(counts / 2, 1) + np.diag(counts / 2, -1)
    exact = np.linalg.solve(
        matrix, np.diff(weights * np.pad(log_rates[:, 0] - log_rates[:, 1], 1))
    )
    rows = estimate_payer_factors(
        table(spark, "charges", rates), tolerance=5e-3
    ).collect()
    factors = {int(row.payer_name): row.price_factor for row in rows}
    assert factors == pytest.approx(dict(enumerate(np.exp(exact))), rel=0.01)


def test_rate_model_halves_error_of_median_ratio_baseline(spark, tables):
    sql = f"""
        SELECT hospital_name, code, code_type, payer_name, gross, actual, sha256(code) < '3' AS held
        FROM (
            SELECT hospital_name, code, code_type, payer_name, median(rate_dollar) AS actual
            FROM charges WHERE {PAYER_RATE} AND {PROCEDURE} GROUP BY ALL
        ) JOIN (
            SELECT hospital_name, code, code_type, median(rate_dollar) AS gross
            FROM charges WHERE rate_type = 'gross' AND rate_dollar > 0 GROUP BY ALL
        ) USING (hospital_name, code, code_type)
    """
    examples = run_duckdb(sql, tables).to_pandas()
    training = examples[~examples.held]
    held_out = examples[examples.held].drop(columns="held")
    result = queries.negotiated_rate_model(spark, tables).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_dollar"), held_out.itertuples(index=False)
    )

    median_ratio = (training.actual / training.gross).median()
    baseline_error = np.median(
        np.abs(np.log(held_out.gross * median_ratio / held_out.actual))
    )
    ratios = np.divide(result["predicted_dollar"], result["actual_dollar"])
    model_error = np.median(np.abs(np.log(ratios)))
    assert model_error <= baseline_error / 2


def test_rate_model_handles_unseen_hospitals_and_payers(spark):
    schema = "hospital_name string, payer_name string, gross_dollar double, actual_dollar double"
    model = RateModel.fit(spark.createDataFrame([("Alder", "A", 100.0, 50.0)], schema))
    test_df = spark.createDataFrame(
        [("Alder", "B", 10.0, None), ("Birch", "C", 20.0, None)], schema
    )
    assert_same_rows(
        model.predict(test_df).select("predicted_dollar"), [(5.0,), (10.0,)]
    )


def test_code_type_accuracy_on_held_out_codes(spark, tables):
    rows = queries.code_type_classifier(spark, tables).collect()
    sql = """SELECT DISTINCT code, code_type FROM charges WHERE code_type = 'UNKNOWN'
        OR sha256(code) < '3' AND code_type IN
            ('APC', 'APR-DRG', 'CPT', 'EAPG', 'HCPCS', 'ICD10', 'MS-DRG', 'NDC', 'RC')"""
    assert_same_rows([row[:2] for row in rows], run_duckdb(sql, tables))
    assert all(0 <= row.confidence <= 1 for row in rows)
    held_out = [row for row in rows if row.code_type != "UNKNOWN"]
    assert np.mean([row.predicted_type == row.code_type for row in held_out]) >= 0.9


def test_unseen_code_pattern_falls_back_to_majority_class(spark):
    examples = [("10001", "CPT"), ("20002", "CPT"), ("J0001", "HCPCS")]
    model = CodeTypeModel.fit(
        spark.createDataFrame(examples, "code string, code_type string")
    )
    test_df = spark.createDataFrame([("Q1234",), ("",), ("é?",)], "code string")
    expected = [("Q1234", "HCPCS"), ("", "CPT"), ("é?", "CPT")]
    assert_same_rows(model.predict(test_df).drop("confidence"), expected)


def test_code_suggestion_accuracy_on_held_out_hospitals(spark, tables):
    rows = queries.description_code_suggestions(spark, tables).collect()
    sql = r"""
        WITH examples AS (
            SELECT DISTINCT hospital_name, description, code, sha256(hospital_name) < '3' AS held
            FROM charges
            WHERE code_type IN ('CPT', 'HCPCS') AND regexp_matches(description, '[^\s\p{Z}]')
        )
        SELECT * EXCLUDE held, code IN (SELECT code FROM examples WHERE NOT held)
        FROM examples WHERE held
    """
    assert_same_rows([row[:4] for row in rows], run_duckdb(sql, tables))
    assert (
        np.mean(
            [row.suggested_code == row.code for row in rows if row.seen_in_training]
        )
        >= 0.75
    )


def test_suggestions_ignore_case_and_abbreviation_and_are_null_if_unmatched(spark):
    examples = [
        ("Sonogram of the knee", "1"),
        ("Sonogram of the shoulder", "2"),
        ("?", "3"),
    ]
    model = CodeSuggester.fit(
        spark.createDataFrame(examples, "description string, code string")
    )
    expected = {
        "HB SONOG  SHOUL": "2",
        "knee": "1",
        "parking": None,
        "!": None,
        None: None,
    }
    expected["word " * 50_000 + "shoulder"] = "2"
    test_df = spark.createDataFrame(
        [(text,) for text in expected], "description string"
    )
    assert dict(model.suggest(test_df).collect()) == expected


def test_segments_converge_with_low_within_cluster_variance(spark, tables):
    result = queries.hospital_pricing_segments(spark, tables).toArrow()
    sql = f"""
        SELECT hospital_name, median(share) FILTER (rate_type = 'discounted_cash') AS cash,
            median(share) FILTER (rate_type = 'negotiated') AS negotiated
        FROM (
            SELECT *, rate_dollar / max(rate_dollar) FILTER (rate_type = 'gross')
                OVER (PARTITION BY {ITEM}) AS share
            FROM charges WHERE rate_dollar > 0
        )
        GROUP BY ALL HAVING cash + negotiated IS NOT NULL
    """
    assert_same_rows(result.select([0, 1, 2]), run_duckdb(sql, tables))

    assignments = result.to_pandas()
    points = assignments[["cash_ratio", "negotiated_ratio"]]
    centroids = assignments.groupby("segment")[
        ["centre_cash", "centre_negotiated"]
    ].first()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(points.groupby(assignments.segment).mean(), centroids, atol=0.01)
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(sq_distances.argmin(axis=1)) == list(assignments.segment)
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "points", [[], [("A", 0.5, 0.25), ("B", 0.5, 0.25), ("C", 1.0, 0.5)]]
)
def test_centroids_equal_points_when_fewer_points_than_segments(spark, points):
    schema = "hospital_name string, cash_ratio double, negotiated_ratio double"
    result = assign_segments(spark.createDataFrame(points, schema))
    assert_same_rows(
        result.select("hospital_name", "centre_cash", "centre_negotiated"), points
    )
