"""Tests for file and provenance queries, using small inputs with hand-computed results."""

import hashlib
from datetime import timedelta

from chargebook.matching import queries as matching
from chargebook.parsing import queries as parsing
from chargebook.plans import queries as plans
from chargebook.provenance import queries as provenance
from chargebook.quality import queries as quality
from tests.building import NOON, TALL_FILE, make_record_rows
from tests.comparing import assert_same_rows

TALL_HEADER = "description,code|1,payer_name,standard_charge|gross,standard_charge|negotiated_dollar"
WIDE_HEADER = (
    "description,code|1,standard_charge|gross,standard_charge|A||negotiated_dollar"
)


def test_layout_equivalence_compares_distinct_prices_and_treats_empty_plan_as_null(
    run_on,
):
    files = {
        "a_wide": f"hospital_name\nAlder\n{WIDE_HEADER}\nVisit,1,10,5\nOther words,1,10,5",
        "a_tall": f"hospital_name\nAlder\n{TALL_HEADER}\nVisit,1,A,$10.00,5",
        "b_wide": f"hospital_name\nBirch\n{WIDE_HEADER}\nVisit,1,10,5",
        "b_tall": f"hospital_name\nBirch\n{TALL_HEADER}\nVisit,1,a,10,5\nVisit,2,,10,",
        "c_wide": f"hospital_name\nCedar\n{WIDE_HEADER}\nVisit,1,10,5",
    }
    result = run_on(quality.layout_equivalence, mrf_records=make_record_rows(files))
    assert_same_rows(result, [("Alder", 2, 0, 0, True), ("Birch", 1, 1, 2, False)])


def test_template_readiness_requires_all_checks_to_pass(run_on):
    header_template = (
        "hospital_name,last_updated_on,version\nAlder,soon,{}\n" + WIDE_HEADER
    )
    stats_columns = ",median_amount|A|B,x|10th_percentile, 90TH_percentile ,"
    files = {
        "001234567_StandardCharges": header_template.format("V3.0")
        + stats_columns
        + "count",
        "0012345678_standard_charges": header_template.format("30")
        + stats_columns
        + "x|count|y",
        "empty": " ",
    }
    assert_same_rows(
        run_on(quality.template_readiness, mrf_records=make_record_rows(files)),
        [
            ("001234567_StandardCharges", *[True] * 7),
            (
                "0012345678_standard_charges",
                False,
                False,
                True,
                False,
                True,
                False,
                False,
            ),
            ("empty", *[False] * 7),
        ],
    )


def test_reconciliation_counts_each_record_in_one_category(run_on):
    data = [
        "",
        ' ," "',
        "Visit, ,A,1,1",
        "Visit,1,,N/A,5",
        "Visit,1,,3,",
        "Visit,1,,3,",
    ]
    files = {
        "tall": "\n".join(["", TALL_HEADER, *data]),
        "unknown": "description,code\nTea,1",
    }
    result = run_on(parsing.record_reconciliation, mrf_records=make_record_rows(files))
    assert_same_rows(result, [("tall", "tall", 8, 2, 2, 1, 1, 2)])


def test_unknown_columns_are_reported_by_position_and_only_for_wide_files(run_on):
    data = "Visit,1,1,1, \nShort\n,,,, first \nVisit,1,1,1,a\nVisit,1,1,1,a"
    files = {
        "wide.csv": f"{WIDE_HEADER}, Odd|x ,Odd|x\n{data}",
        "tall.csv": f"{TALL_HEADER},Odd|x\n{data}",
    }
    assert_same_rows(
        run_on(parsing.unknown_columns_report, mrf_records=make_record_rows(files)),
        [
            ("wide.csv", 4, "Odd|x", "wide", 3, "first"),
            ("wide.csv", 5, "Odd|x", "wide", 0, None),
        ],
    )


def test_duplicate_payer_columns_use_last_column_and_first_position(run_on):
    suffixes = ["Z|P|methodology", "a|", "Z|P", " Z | P |negotiated_amount"]
    suffixes += ["Q|P|count", "a||percent"]
    header = ",".join(
        ["description", *(f"standard_charge|{suffix}" for suffix in suffixes)]
    )
    assert_same_rows(
        run_on(
            parsing.wide_payer_column_map, mrf_records=make_record_rows({"f": header})
        ),
        [("f", "Z", "P", 1, 4, None, 1, None), ("f", "a", "", 2, 2, 6, None, None)],
    )


def test_unmapped_payers_are_ranked_by_price_count_then_first_occurrence(run_on):
    base_row = {"code_1": "1", "negotiated_dollar": "5"}
    rows = [base_row | {"payer_name": f"Plan {99 - i}"} for i in range(45)] + [
        base_row | {"payer_name": " Birch  Co", "code_2": "2", "estimated_amount": "5"},
        base_row | {"payer_name": "BIRCH CO", "source_file": "a.csv"},
        base_row | {"payer_name": "Aetna"},
        {"payer_name": "Unpriced", "code_1": "1"},
    ]
    ranked_plans = [(3 + i, f"Plan {99 - i}", 1) for i in range(38)]
    expected = [(1, "Birch Co", 4), (2, "BIRCH CO", 1), *ranked_plans]
    assert_same_rows(run_on(parsing.unmapped_payers, tall_rows=rows), expected)


def test_failed_request_does_not_mark_urls_inactive(run_on):
    days = [NOON + timedelta(days=i) for i in range(3)]
    responses = [
        *[
            {
                "response_id": 1,
                "fetched_at": days[0],
                "body": "mrf: /a\nmrf: /a\nmrf: /b",
            }
        ]
        * 2,
        {"response_id": 3, "fetched_at": days[1], "body": "mrf: /a"},
        {"response_id": 2, "fetched_at": days[1], "body": "mrf: /c"},
        {"response_id": 4, "fetched_at": days[2], "status": 503},
    ]
    assert_same_rows(
        run_on(provenance.pointer_url_history, pointer_responses=responses),
        [
            ("a.example", "https://a.example/a", days[0], days[1], 2, True),
            ("a.example", "https://a.example/b", days[0], days[0], 1, False),
            ("a.example", "https://a.example/c", days[1], days[1], 1, False),
        ],
    )


def registry(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"hospital_name": "Alder", **dict(zip(columns.split(), row))} for row in rows
    ]


def test_fetch_status_distinguishes_blank_system_from_grand_total(run_on):
    rows = registry(
        "system include status bytes hospital_name",
        ("North", " YES", "ok", "100"),
        ("North", "no", "ok", "1,000"),
        ("North", "1", "OK", "7"),
        (None, "y", None, None),
        ("North", "yes", "ok", "5", " "),
    )
    assert_same_rows(
        run_on(provenance.fetch_status, source_registry=rows),
        [
            (False, "North", 3, 2, 2, 1, 100),
            (False, "", 1, 1, 0, 1, 0),
            (True, None, 4, 3, 2, 2, 100),
        ],
    )


def test_provenance_audit_classifies_registry_entries_and_unclaimed_files(run_on):
    digest = hashlib.sha256(b"x").hexdigest()
    registry_rows = registry(
        "local_path sha256 status",
        ("raw/a", f" {digest.upper()}", "ok"),
        ("a", "00", "ok"),
        ("a", " ", "ok"),
        ("raw/A", None, "ok"),
        ("b", digest, "discovered"),
    )
    files = [{"file_name": name, "content": b"x"} for name in "ab"]
    assert_same_rows(
        run_on(
            provenance.provenance_audit, source_registry=registry_rows, raw_files=files
        ),
        [
            (1, "a", digest, digest, "verified"),
            (2, "a", "00", digest, "changed"),
            (3, "a", None, digest, "unrecorded"),
            (4, "A", None, None, "missing"),
            (None, "b", None, digest, "unclaimed"),
        ],
    )


def test_system_coverage_counts_each_file_once_per_system(run_on):
    rows = registry(
        "system include mrf_url local_path",
        ("North", "yes", "u", "raw/alder.csv"),
        ("North", "yes", "u", "alder.csv"),
        ("North", "yes", "v", "unloaded.csv"),
        ("North", "no", "w", "other.csv"),
        ("South", "yes", " ", "alder.csv"),
        (None, "true", None, " "),
    )
    assert_same_rows(
        run_on(provenance.system_coverage, source_registry=rows, charges=[{}] * 3),
        [("North", 2, 2, 1, 3), ("South", 0, 1, 1, 3), ("", 0, 0, 0, 0)],
    )


def test_hospitals_are_grouped_transitively_by_name_and_tax_id(run_on):
    rows = registry(
        "hospital_name mrf_url",
        ("Alder", "https://x/111111111_a.csv?v=1"),
        ("Birch  West", "https://x/11-1111111-b.csv"),
        (" birch west", "https://x/222222222.csv"),
        ("Cedar", "https://x/2222222223_provider.csv"),
        ("Damson", None),
        ("", "https://x/111111111_a.csv"),
    )
    linked_rows = [
        (1, "11-1111111", 1, 3),
        (2, "11-1111111", 1, 3),
        (3, "22-2222222", 1, 3),
    ]
    result = run_on(matching.hospital_identity_groups, source_registry=rows)
    assert_same_rows(result, [*linked_rows, (4, None, 4, 1), (5, None, 5, 1)])


def test_crosswalk_ignores_revenue_codes(run_on):
    columns = "code_1 code_1_type code_2 code_2_type code_3 code_3_type".split()
    rows = [
        *[("9", "cpt", "J1", "HCPCS", "0250", "RC")] * 2,
        (" J1", "hcpcs", "1", "NDC", "1", "NDC"),
        ("9", "DRG", "0250", "RC"),
    ]
    assert_same_rows(
        run_on(
            matching.code_crosswalk_groups,
            tall_rows=[dict(zip(columns, row)) for row in rows],
        ),
        [
            ("9", "CPT", 1, "9", "CPT", 3),
            ("J1", "HCPCS", 2, "9", "CPT", 3),
            ("1", "NDC", 1, "9", "CPT", 3),
            ("9", "MS-DRG", 0, "9", "MS-DRG", 1),
        ],
    )


def test_extended_payer_rules_apply_only_to_reparsed_files(run_on):
    payer_names = ["KAISERWALD Health", "Medicre", "ÉVÁ SANTÉ gold", "Birch Mutual PPO"]
    text = "\n".join([TALL_HEADER, *(f"Visit,1,{payer},,5" for payer in payer_names)])
    existing_rows = [{"payer_name": name} for name in ("Medicare", "medicre ", " ")]
    existing_rows.append({"payer_name": "Replaced", "source_file": "new.csv"})
    records = make_record_rows({"new.csv": text})
    assert_same_rows(
        run_on(plans.payer_rules_rollout, charges=existing_rows, mrf_records=records),
        [
            ("Kaiserwald", True, "kaiserwald", 1, 0),
            ("Medicare", True, "medicare", 1, 1),
            ("medicre ", True, "medicare", 0, 1),
            ("Évá Santé", True, "v sant", 1, 0),
            ("Birch Mutual PPO", False, "birch", 1, 0),
        ],
    )


def test_compaction_removes_superseded_rows(run_on):
    existing_rows = [
        {"rate_dollar": 5.0},
        {"rate_dollar": 5.0},
        {},
        {"source_file": "new.csv"},
    ]
    records = make_record_rows({"new.csv": TALL_FILE, "alder.csv": "spoilt"})
    result = run_on(plans.store_compaction, charges=existing_rows, mrf_records=records)
    assert_same_rows(
        result.where("rate_type = 'negotiated'"),
        [
            ("alder.csv", "negotiated", 3, 2, 0, 5.0, 5.0),
            ("new.csv", "negotiated", 2, 1, 2, 1210.75, 1210.75),
        ],
    )
