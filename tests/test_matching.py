"""Tests for matching on small synthetic datasets with known results."""

import random
from itertools import product
from string import ascii_lowercase

from chargebook.matching import duckdb_sql, queries
from chargebook.matching.items import match_items, compare_service_prices
from chargebook.matching.price_lists import find_similar_price_lists
from chargebook.sources.tables import SCHEMAS
from tests.building import append_parquet_file, table
from tests.comparing import assert_same_rows, run_duckdb


def write_charges_table(spark, tables_dir, charges: list[dict]) -> str:
    for name in SCHEMAS:
        append_parquet_file(
            spark, tables_dir, name, charges if name == "charges" else []
        )
    return str(tables_dir)


def test_payer_names_cluster_at_edit_distance_one(spark, tmp_path):
    rng = random.Random(6)
    names = ["".join(rng.choices("ab😀é", k=rng.randint(5, 8))) for _ in range(500)]
    names += [
        "Birch  Mutual",
        "BIRCH MUTUAL",
        "birch mutaul",
        "birch mutuals",
        "irch mutual",
    ]
    names += [" ", None]
    tables_dir = write_charges_table(
        spark, tmp_path, [{"payer_name": name} for name in names]
    )
    expected = run_duckdb(duckdb_sql.PAYER_SPELLING_CLUSTERS, tables_dir)
    assert max(expected["cluster_size"].to_pylist()) > 3
    assert_same_rows(queries.payer_spelling_clusters(spark, tables_dir), expected)


def test_finds_duplicate_and_near_duplicate_price_lists(spark, tmp_path):
    price_lists = {
        ("Alder", "a"): range(10),
        ("Alder", "b"): range(10),
        ("Birch", "a"): [*range(10), 0, 0],
        ("Cedar", "c"): range(10),
        ("Damson", "d"): range(8),
        ("Elm", "e"): range(7),
        ("Fir", "f"): range(100, 110),
    }
    prices = [
        {
            "hospital_name": name,
            "source_file": file,
            "rate_type": "gross",
            "rate_dollar": float(x),
        }
        for (name, file), amounts in price_lists.items()
        for x in amounts
    ]
    tables_dir = write_charges_table(spark, tmp_path, prices)
    expected = run_duckdb(duckdb_sql.SIMILAR_PRICE_LISTS, tables_dir)
    assert len(expected) == 10
    assert_same_rows(queries.similar_price_lists(spark, tables_dir), expected)


def test_price_list_is_pruned_only_above_20_percent_unshared_prices(spark):
    unshared_prices = {"Alder": [], "Birch": [101, 102], "Cedar": [201, 202, 203]}
    rows = [
        {"hospital_name": name, "rate_type": "gross", "rate_dollar": float(amount)}
        for name, unshared in unshared_prices.items()
        for amount in (*range(8), *unshared)
    ]
    pairs = find_similar_price_lists(table(spark, "charges", rows)).drop(
        "file_a", "file_b"
    )
    assert_same_rows(pairs, [("Alder", "Birch", 8, 0.8)])


# (hospital, description, gross charge) items that share one code, grouped by expected service.
SERVICES = {
    "knee": [
        ("Alder", "Sonogram knee, 2 views", 100.0),
        ("Birch", "HB SONOG KNEE 2 VIEWS", 200.0),
        ("Cedar", "Knee sonogram 2 views routine", 600.0),
    ],
    "left knee": [
        ("Alder", "Sonogram knee left 2 views", 50.0),
        ("Cedar", "LEFT KNEE SONOG 2 VIEWS", 30.0),
    ],
    None: [
        ("Birch", "Sonogram knee right 2 views", 1.0),
        ("Birch", "Sonogram knee 3 views", 1.0),
        ("Birch", "SONOGRAM KNEE 3 VIEWS", 1.0),
        ("Alder", None, 1.0),
        ("Birch", None, 1.0),
        ("Cedar", "--", 1.0),
    ],
}


def service_rows() -> list[dict]:
    rows = [
        {
            "hospital_name": name,
            "description": text,
            "rate_type": "gross",
            "rate_dollar": amount,
        }
        for items in SERVICES.values()
        for name, text, amount in items
    ]
    return [*rows, rows[0], rows[0] | {"hospital_name": "Damson", "code": "another"}]


def test_items_match_across_wording_but_not_laterality_numbers_or_codes(spark):
    rows = match_items(table(spark, "charges", service_rows())).collect()
    groups = [
        sorted(
            (row.hospital_name, row.description)
            for row in rows
            if row.service_id == service_id
        )
        for service_id in {row.service_id for row in rows}
    ]
    expected = [
        [item[:2] for item in items] for name, items in SERVICES.items() if name
    ]
    assert sorted(groups) == sorted(expected)


def test_matching_tolerates_only_unambiguous_abbreviations_and_stop_words(spark):
    non_matching_groups = [
        ("Knee arthroscopy", "Knee arthroplasty", "KNEE ARTHRO"),
        ("Hydrocodone 5 mg tablet", "Hydrocortisone 5 mg tablet"),
        ("CT HEAD W/O CONTRAST", "CT HEAD W & W/O CONTRAST", "CT HEAD W/ CONTRAST"),
        ("Hip replacement", "Hip replacement revision"),
        ("Scope with biopsy without stent", "Scope with stent without biopsy"),
        ("Plate, large",),
    ]
    matching_groups = [
        ("MRI BRAIN W/O CONTR", "Brain MRI without contrast"),
        ("Platelet, large", "LARGE PLATELET"),
        ("ELBOW ARTHRO", "Elbow arthroscopy", "ELB ARTHROSC"),
    ]
    rows = [
        {"hospital_name": name, "description": text, "code_type": "CDM", "code": text}
        for descriptions in non_matching_groups + matching_groups
        for name, text in zip(("Alder", "Birch", "Cedar"), descriptions)
    ] + [
        {"hospital_name": "Cedar", "description": "HIP REPLACEMENT", "code_type": "CDM"}
    ]
    services = {}
    for row in match_items(table(spark, "charges", rows)).collect():
        services.setdefault(row.service_id, []).append(row.description)
    expected = [*matching_groups, ("Hip replacement", "HIP REPLACEMENT")]
    assert sorted(map(sorted, services.values())) == sorted(map(sorted, expected))


def test_long_descriptions_match_on_all_tokens(spark):
    prefix = " ".join(map("".join, product(ascii_lowercase, repeat=3)))
    suffixes = {
        "Alder": "knee",
        "Birch": "KNEE",
        "Cedar": "knee routine",
        "Damson": "knee left",
    }
    rows = [
        {"hospital_name": name, "description": f"{prefix} {suffixes[name]}"}
        for name in suffixes
    ]
    matches = match_items(table(spark, "charges", rows)).select(
        "hospital_name", "n_hospitals"
    )
    assert dict(matches.collect()) == {"Alder": 3, "Birch": 3, "Cedar": 3}


def test_prices_are_compared_within_matched_services(spark):
    result = compare_service_prices(table(spark, "charges", service_rows())).drop(
        "service_id"
    )
    expected = [
        ("Sonogram knee, 2 views", "gross", 3, 100.0, 200.0, 600.0, "Alder"),
        ("Sonogram knee left 2 views", "gross", 2, 30.0, 40.0, 50.0, "Cedar"),
    ]
    assert_same_rows(result, expected)


def test_items_matched_by_revenue_code_share_procedure_code(spark, tables):
    """Use procedure codes as ground truth, since matching within a revenue code ignores them."""
    sql = """SELECT DISTINCT hospital_name, description, code FROM charges
        WHERE code_type IN ('CPT', 'HCPCS')"""
    item_codes = {
        row[:2]: row[2] for row in zip(*run_duckdb(sql, tables).to_pydict().values())
    }
    codes_by_service = {}
    for row in queries.cross_hospital_item_matching(spark, tables).collect():
        assert row.n_hospitals > 1
        if row.code_type == "RC" and (
            code := item_codes.get((row.hospital_name, row.description))
        ):
            codes_by_service.setdefault(row.service_id, []).append(code)
    codes_agree = [
        len(set(codes)) == 1 for codes in codes_by_service.values() if len(codes) > 1
    ]
    assert len(codes_agree) > 100
    assert sum(codes_agree) >= 0.95 * len(codes_agree)
