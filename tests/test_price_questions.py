"""Tests for analysis and data quality queries on the tidy table, with hand-computed results."""

import math
from datetime import date

import pytest

from chargebook.analysis import queries as analysis
from chargebook.operators.joins import BROADCAST_SETTING
from chargebook.operators.quantiles import GROUP_LIMIT_SETTING
from chargebook.quality import queries as quality
from tests.comparing import assert_same_rows, executed_plan

# Item key of a price row built with default values.
ITEM_KEY = ("Alder", "alder.csv", "10001", "CPT", None, None, None)


def price(dollars, payer=None, kind="negotiated", at="Alder", **overrides) -> dict:
    rate_fields = {"rate_dollar": dollars, "payer_name": payer, "rate_type": kind}
    return rate_fields | {"hospital_name": at, **overrides}


def test_totals_sum_row_counts_but_not_distinct_counts(run_on):
    rows = [price(1, "A")] * 2 + [
        price(1, None, "gross"),
        price(1, "A", at="Birch", code_type="RC", source_file="birch.csv"),
    ]
    assert_same_rows(
        run_on(analysis.charges_totals, charges=rows),
        [
            ("CPT", "negotiated", 2, 1, 1, 1, 1),
            ("CPT", "gross", 1, 1, 1, 1, 0),
            ("RC", "negotiated", 1, 1, 1, 1, 1),
            ("CPT", None, 3, 1, 1, 1, 1),
            ("RC", None, 1, 1, 1, 1, 1),
            (None, "negotiated", 3, 2, 2, 2, 1),
            (None, "gross", 1, 1, 1, 1, 0),
            (None, None, 4, 2, 2, 2, 1),
        ],
    )


def test_null_contracting_method_is_grouped_separately(run_on):
    share_method = {"contracting_method": "share"}
    rows = [
        *[price(None, "A", rate_percent=40, **share_method)] * 2,
        price(9, "A", at="Birch", rate_percent=70, **share_method),
        price(9, "A"),
        price(9, None),
        price(9, "A", "estimated"),
    ]
    assert_same_rows(
        run_on(analysis.contract_method_mix, charges=rows),
        [("A", "share", 3, 2, 2, 40.0, 0.75), ("A", None, 1, 1, 0, None, 0.25)],
    )


def test_null_description_counts_as_item_but_sorts_last_in_ties(run_on):
    items = [(9, None), (9, "b"), (9, "Z"), (9, "Z"), (-1, "a"), (None, "unpriced")]
    rows = [price(dollars, None, "gross", description=text) for dollars, text in items]
    rows += [
        price(dollars, None, "gross", code="2", description="only")
        for dollars in (1, 2)
    ]
    expected = [(*ITEM_KEY[:4], 4, -1.0, 9.0, "Z")]
    assert_same_rows(run_on(analysis.items_per_code, charges=rows), expected)


def test_shared_eins_ignores_null_eins(run_on):
    hospitals = [("alder", "1"), ("alder", "1"), ("Birch", "1"), ("Birch", "2")]
    hospitals += [("Cedar", None), ("Damson", None)]
    rows = [
        price(1, at=name, hospital_ein=ein, source_file=name) for name, ein in hospitals
    ]
    expected = [("1", ["Birch", "alder"], 2, 2, 3)]
    assert_same_rows(run_on(analysis.shared_eins, charges=rows), expected)


def test_uniformity_requires_at_least_two_payers_per_item(run_on):
    rows = [
        *(price(10, payer, description="same") for payer in "AAB"),
        price(10, "A"),
        price(30, "B"),
        price(0, "C"),
        *(price(dollars, "A", at="Birch") for dollars in (1, 2)),
        price(1, "All Payers", "estimated", at="Birch"),
    ]
    assert_same_rows(
        run_on(analysis.all_payer_uniformity, charges=rows),
        [("Alder", 2, 1, 0.5, 2.0, False), ("Birch", 0, 0, None, None, True)],
    )


def test_dispersion_includes_duplicates_and_breaks_ties_by_payer_name(run_on):
    amounts = [(10, "b"), (10, "C"), (20, "b"), (40, "b"), (40, "a"), (40, "a")]
    amounts += [(0, "d"), (5, None)]
    rows = [price(*pair) for pair in amounts] + [
        price(7, "a", description="one payer")
    ] * 2
    expected = [(*ITEM_KEY, 3, 10.0, 30.0, 40.0, 4.0, "C", "a")]
    assert_same_rows(run_on(analysis.payer_price_dispersion, charges=rows), expected)


def test_payer_price_index_is_relative_to_item_median(run_on):
    rows = [price(10, "A"), price(10, "A"), price(30, "B")]
    rows += [
        price(20, "A", code="2"),
        price(60, "B", code="2"),
        price(5, "C", code="3"),
    ]
    assert_same_rows(
        run_on(analysis.payer_price_index, charges=rows),
        [("Alder", "A", 3, 2, 1.0), ("Alder", "B", 2, 2, 2.25)],
    )


def test_compares_min_positive_cash_price_with_each_negotiated_price(run_on):
    rows = [price(dollars, None, "discounted_cash") for dollars in (0, 20, 50)]
    rows += [
        price(10, "A"),
        price(20, None),
        price(40, "B"),
        price(40, "B"),
        price(-1, "C"),
    ]
    rows += [price(9, "A", at="Birch")]
    expected = [("Alder", 4, 2, 1, 1, 0.75)]
    assert_same_rows(run_on(analysis.cash_versus_negotiated, charges=rows), expected)


def test_effective_price_uses_first_available_basis(run_on):
    rows = [
        *(price(dollars, None, "gross") for dollars in (100, 300, 0)),
        *(price(dollars, "A") for dollars in (10, 20)),
        *(price(99, payer, "estimated") for payer in "AB"),
        *(price(0, payer, rate_percent=25) for payer in "BC"),
        price(None, "C", plan_name="Gold", rate_percent=0),
    ]
    assert_same_rows(
        run_on(analysis.effective_payer_prices, charges=rows),
        [
            (*ITEM_KEY, "A", None, "negotiated", 15.0),
            (*ITEM_KEY, "B", None, "estimated", 99.0),
            (*ITEM_KEY, "C", None, "percent_of_gross", 50.0),
            (*ITEM_KEY, "C", "Gold", "none", None),
        ],
    )


@pytest.mark.parametrize("limit", [20, 1_000_000])
def test_gross_price_join_is_limited_to_percent_only_rates(run_on, setting, limit):
    setting(GROUP_LIMIT_SETTING, limit)
    rows = [
        price(200, None, "gross"),
        price(None, "A", rate_percent=10, code="no gross"),
    ]
    rows += [price(None, "A", rate_percent=percent) for percent in (10, 30, None)]
    rows += [price(None, "B", rate_percent=10), price(7, "B", rate_percent=90)]
    rows += [price(5, "C", plan_name=str(plan_no)) for plan_no in range(20)]
    result_df = run_on(analysis.effective_payer_prices, charges=rows)
    plan = executed_plan(result_df)
    assert plan.index("Aggregate") < plan.index("Union") < plan.index("Join")
    assert ("REPARTITION_BY_NUM" in plan) == (limit > len(rows))
    assert_same_rows(
        result_df.select(
            "code", "payer_name", "plan_name", "basis", "effective_dollar"
        ),
        [
            ("no gross", "A", None, "none", None),
            ("10001", "A", None, "percent_of_gross", 40.0),
            ("10001", "B", None, "negotiated", 7.0),
            *(("10001", "C", str(plan_no), "negotiated", 5.0) for plan_no in range(20)),
        ],
    )


def test_decomposes_variance_by_hospital_item_and_payer(run_on):
    log_prices = [
        ("Alder", "a", 0),
        ("Alder", "a", 2),
        ("Alder", None, 4),
        ("Birch", "a", 6),
    ]
    rows = [
        price(math.exp(x), at=name, description=text) for name, text, x in log_prices
    ]
    rows += [price(7, at=name, code="even") for name in ("Alder", "Birch")] + [
        price(7, code="own")
    ]
    assert_same_rows(
        run_on(analysis.price_variance_split, charges=rows),
        [("10001", "CPT", 4, 2, 12.0, 6.0, 2.0), ("even", "CPT", 2, 2, 0.0, 0.0, 0.0)],
    )


def test_benchmarks_count_each_hospital_once(run_on):
    rows = [price(dollars) for dollars in (10, 10, 1000, 0)]
    rows += [price(20, at="Birch"), price(60, at="Cedar"), price(5, None, "gross")]
    assert_same_rows(
        run_on(analysis.code_price_benchmarks, charges=rows),
        [
            ("10001", "CPT", "negotiated", 3, 12.0, 15.0, 20.0, 40.0, 52.0),
            ("10001", "CPT", "gross", 1, 5.0, 5.0, 5.0, 5.0, 5.0),
        ],
    )


def test_market_price_requires_three_hospitals_and_procedure_code(run_on):
    markets = [
        ("1", "CPT", (5, 20, 40)),
        ("2", "HCPCS", (9, 9, 72)),
        ("3", "CPT", (1, 9)),
    ]
    rows = [
        price(dollars, at=name, code=code, code_type=code_type)
        for code, code_type, amounts in [*markets, ("4", "RC", (1, 2, 3))]
        for name, dollars in zip(("Alder", "Birch", "Cedar"), amounts)
    ]
    price_indices = {"Alder": 0.5, "Birch": 1.0, "Cedar": 4.0}
    expected = [(name, "negotiated", 2, index) for name, index in price_indices.items()]
    assert_same_rows(run_on(analysis.hospital_price_index, charges=rows), expected)


def test_ranks_five_cheapest_hospitals_by_lower_median_then_name(run_on):
    prices = {
        "a": [3],
        "Z": [3],
        "B": [1, 99],
        "C": [5, 5, 1],
        "D": [6],
        "E": [7],
        "F": [0],
    }
    rows = [
        price(dollars, "P", at=name)
        for name, amounts in prices.items()
        for dollars in amounts
    ]
    ranking = enumerate(
        [("B", 1.0), ("Z", 3.0), ("a", 3.0), ("C", 5.0), ("D", 6.0)], start=1
    )
    expected = [("10001", "CPT", "P", rank, *entry, 6) for rank, entry in ranking]
    assert_same_rows(run_on(analysis.cheapest_hospitals, charges=rows), expected)


def test_freshness_flags_files_older_than_365_days_and_latest_per_hospital(run_on):
    dates = [
        ("a", "9/29/2025"),
        ("b", " 2025-09-30"),
        ("b", "2024-01-01"),
        ("c", "09/30/2025"),
    ]
    dates += [("d", "2/30/2026"), ("d", "1/2/26")]
    rows = [price(1, source_file=name, last_updated_on=text) for name, text in dates]
    assert_same_rows(
        run_on(analysis.file_freshness, charges=[*rows, price(1, at="Birch")]),
        [
            ("Alder", "a", date(2025, 9, 29), 366, True, False),
            ("Alder", "b", date(2025, 9, 30), 365, False, False),
            ("Alder", "c", date(2025, 9, 30), 365, False, True),
            ("Alder", "d", None, None, None, False),
            ("Birch", "alder.csv", None, None, None, True),
        ],
    )


def test_compares_each_file_version_with_previous_version(run_on):
    versions = {
        ("z", "2024-01-01"): [
            ("up", 10),
            ("up", 5),
            ("down", 10),
            ("same", 10),
            ("gone", 10),
        ],
        ("a", "1/1/2025"): [
            ("up", 30),
            ("down", 5),
            ("same", 10),
            ("gone", 0),
            ("new", 1),
        ],
        ("b", "2025-01-01"): [("other", 1), ("other", 1)],
        ("undated", "lately"): [("up", 99)],
    }
    rows = [
        price(dollars, code=code, source_file=name, last_updated_on=updated_on)
        for (name, updated_on), prices in versions.items()
        for code, dollars in prices
    ]
    assert_same_rows(
        run_on(analysis.edition_price_changes, charges=rows),
        [
            ("Alder", "z", "a", "negotiated", 1, 1, 1, 1, 1, 1.0),
            ("Alder", "a", "b", "negotiated", 1, 4, 0, 0, 0, None),
        ],
    )


def test_grain_violations_distinguish_exact_duplicates_from_conflicting_prices(run_on):
    rows = [price(5, "A"), price(5, "A"), price(5, "A", rate_percent=1), price(7, "A")]
    rows += [price(5, "a"), price(None, None), price(None, None)]
    assert_same_rows(
        run_on(quality.grain_violations, charges=rows),
        [
            (*ITEM_KEY, "A", None, "negotiated", 4, 3, 5.0, 7.0),
            (*ITEM_KEY, None, None, "negotiated", 2, 1, None, None),
        ],
    )


def test_published_range_bounds_are_inclusive(run_on):
    rows = [price(dollars, None, "min") for dollars in (10, 15)]
    rows += [price(dollars, "A") for dollars in (0, 0, 10, 500, None)]
    rows += [price(20, None, "max", code="2"), price(20, "A", code="2")]
    expected = [(*ITEM_KEY, 10.0, None, 0.0, 500.0, 2, 0)]
    assert_same_rows(run_on(quality.published_range_check, charges=rows), expected)


@pytest.mark.parametrize("limit", [0, 10_000])
@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_published_range_join_avoids_sort(run_on, setting, limit):
    setting(BROADCAST_SETTING, limit)
    rows = [price(10, None, "min"), price(20, None, "max")]
    rows += [price(dollars, "A") for dollars in (5, 15, 30, 30)]
    result_df = run_on(quality.published_range_check, charges=rows)
    assert "Sort" not in executed_plan(result_df)
    assert_same_rows(result_df, [(*ITEM_KEY, 10.0, 20.0, 5.0, 30.0, 1, 2)])


def test_outliers_require_ten_peers_and_more_than_tenfold_deviation(run_on):
    rows = [price(dollars) for dollars in (*[100] * 6, 10, 1000, 2000, 2000, 0, None)]
    rows += [price(dollars, code="nine peers") for dollars in (*[100] * 8, 9999)]
    flagged = [(2000.0, 20.0), (2000.0, 20.0), (0.0, 0.0)]
    expected = [
        (*ITEM_KEY, "negotiated", dollars, 10, 100.0, ratio)
        for dollars, ratio in flagged
    ]
    assert_same_rows(run_on(quality.price_outliers, charges=rows), expected)
