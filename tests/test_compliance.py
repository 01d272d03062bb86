"""Compliance tests on synthetic hospitals that each differ from a compliant baseline in one way."""

import json
from datetime import date

from chargebook.quality.compliance import (
    FILE_REQUIREMENTS,
    POINTER_REQUIREMENTS,
    assess_compliance,
)
from chargebook.quality.conformance import check_file_conformance
from tests.building import as_bytes, raw_files, records, table, zipped
from tests.comparing import assert_same_rows

COMPLIANT_CSV = """\
hospital_name,last_updated_on,version
Alder,2026-01-05,3.0.0
description,code|1,payer_name,standard_charge|gross,standard_charge|discounted_cash,\
standard_charge|min,standard_charge|max,standard_charge|negotiated_percentage,\
median_amount,10th_percentile,90th_percentile,count
Visit,1,Birch,100,77,50,90,60,60,55,65,20
"""

_PAYER = {"payer_name": "Birch", "standard_charge_percentage": 60, "median_amount": 60}
_PAYER |= {"10th_percentile": 55, "90th_percentile": 65, "count": "20"}
_CHARGE = {"gross_charge": 100, "discounted_cash": 77, "minimum": 50, "maximum": 90}
_ITEM = {
    "code_information": [{"code": "1"}],
    "standard_charges": [_CHARGE | {"payers_information": [_PAYER]}],
}
_METADATA = {
    "hospital_name": "Alder",
    "last_updated_on": "2026-01-05",
    "version": "3.0",
}
COMPLIANT_JSON = json.dumps(_METADATA | {"standard_charge_information": [_ITEM]})

# Maps each hospital to its file content and expected failed requirements.
FILES = {
    "faultless.csv": (COMPLIANT_CSV, []),
    "zipped.zip": (zipped({"a.csv": COMPLIANT_CSV}), []),
    "json.json": (COMPLIANT_JSON, []),
    "no_statistics.csv": (
        COMPLIANT_CSV.replace("60,55,65,20", ",,,"),
        ["has_allowed_amounts"],
    ),
    "no_statistics.json": (
        COMPLIANT_JSON.replace("55", "null"),
        ["has_allowed_amounts"],
    ),
    "stale.csv": (
        COMPLIANT_CSV.replace("2026-01-05", "2025-09-29"),
        ["updated_within_year"],
    ),
    "old_template.csv": (
        COMPLIANT_CSV.replace("3.0.0", "2.2.0").replace(",count", ""),
        ["is_version_3", "has_allowed_amounts"],
    ),
    "no_cash.csv": (COMPLIANT_CSV.replace(",77,", ",N/A,"), ["has_cash_prices"]),
    "no_payer.csv": (COMPLIANT_CSV.replace("Birch", " "), ["has_payer_rates"]),
    "web_page.csv": ("<html>", ["is_machine_readable"]),
    "spreadsheet.xlsx": (zipped({"sheet.xml": ""}), ["is_machine_readable"]),
}


def file_name(hospital: str) -> str:
    return "001234567_" + hospital.replace(".", "_standardcharges.")


def url(hospital: str) -> str:
    return f"https://{hospital}/{file_name(hospital)}"


def test_assesses_compliance_per_hospital(spark):
    statuses = {
        "large.csv": 200,
        "unfetched.csv": 200,
        "no_pointer.csv": 404,
        "refuses.csv": 403,
    }
    statuses |= dict.fromkeys(FILES, 200)
    contents = {name: content for name, (content, _) in FILES.items()}
    contents |= {"no_pointer.csv": COMPLIANT_CSV, "refuses.csv": COMPLIANT_CSV}
    registry = [
        {"hospital_name": name, "domain": name, "mrf_url": url(name)}
        for name in statuses
    ]
    stale_entry = {
        "hospital_name": "faultless.csv ",
        "domain": "faultless.csv",
        "mrf_url": url("stale.csv"),
    }
    responses = [
        {"domain": name, "status": status, "body": f"mrf: {url(name)}"}
        for name, status in statuses.items()
    ]
    downloads = [
        {
            "file_name": file_name(name),
            "mrf_url": url(name),
            "content": as_bytes(content),
        }
        for name, content in contents.items()
    ]

    result = assess_compliance(
        table(
            spark, "source_registry", [*registry, stale_entry, {"mrf_url": "nameless"}]
        ),
        table(spark, "pointer_responses", responses),
        table(spark, "raw_files", downloads),
        records(spark, {file_name("large.csv"): COMPLIANT_CSV}),
        today=date(2026, 9, 30),
    )

    rows = {row.hospital_name: row for row in result.collect()}
    expected = {
        name: ("non_compliant" if failed else "compliant", failed)
        for name, (_, failed) in FILES.items()
    }
    assert {
        name: (row.verdict, row.failed) for name, row in rows.items()
    } == expected | {
        "large.csv": ("compliant", []),
        "no_pointer.csv": ("non_compliant", list(POINTER_REQUIREMENTS)),
        "refuses.csv": ("undetermined", []),
        "unfetched.csv": ("undetermined", []),
    }
    assert rows["refuses.csv"].unverified == list(POINTER_REQUIREMENTS)
    assert rows["unfetched.csv"].unverified == list(FILE_REQUIREMENTS)


def test_same_name_hospitals_are_assessed_separately_and_naming_rule_uses_url(spark):
    urls = {
        "a.example": f"https://a.example/001234567_{'long%20' * 40}standardcharges.csv?v=2",
        "b.example": "https://b.example/prices.csv",
        "c.example": "https://c.example/download.aspx?id=7",
    }
    local_names = dict(zip(urls, ("cut.csv", file_name("b.csv"), "c.csv")))
    sites = [{"domain": domain, "mrf_url": mrf_url} for domain, mrf_url in urls.items()]
    downloads = [
        site
        | {"file_name": local_names[site["domain"]], "content": COMPLIANT_CSV.encode()}
        for site in sites
    ]
    result = assess_compliance(
        table(
            spark,
            "source_registry",
            [site | {"hospital_name": "Memorial"} for site in sites],
        ),
        table(
            spark,
            "pointer_responses",
            [s | {"body": f"mrf: {s['mrf_url']}"} for s in sites],
        ),
        table(spark, "raw_files", downloads),
        records(spark, {}),
        today=date(2026, 9, 30),
    )
    assert_same_rows(
        result.select("domain", "verdict", "follows_naming_rule"),
        zip(urls, ("compliant", "non_compliant", "undetermined"), (True, False, None)),
    )


def test_formula_rates_require_statistics_consistently_across_formats(spark):
    # Fields: dollars, percent, algorithm, median, 10th and 90th percentile, count. The first two
    # rows are not formula rates, the next two are complete, and the last three are incomplete.
    contracts = [
        ("9", "50", "", "", "", "", ""),
        ("", "N/A", " ", "", "", "", ""),
        ("", "50%", "", "$5", "4", "6", "1 through 10"),
        ("N/A", "", "lesser of", "", "", "", " 0"),
        ("", "50", "", "5", "4", "6", ""),
        ("", "50", "", "5", "N/A", "6", "12"),
        ("", "", "lesser of", "", "", "", ""),
    ]
    statistics = ["median_amount", "10th_percentile", "90th_percentile", "count"]
    rate_types = ("dollar", "percentage", "algorithm")
    tall_header = [
        f"standard_charge|negotiated_{rate_type}" for rate_type in rate_types
    ] + statistics
    wide_header = [
        f"standard_charge|A|B|negotiated_{rate_type}" for rate_type in rate_types
    ]
    wide_header += [f"{name}|A|B" for name in statistics]
    json_fields = [
        f"standard_charge_{rate_type}" for rate_type in rate_types
    ] + statistics

    def build_csv(last_column: str, header: list[str]) -> str:
        rows = [("Visit", "1", *cells, "A") for cells in contracts]
        return "\n".join(
            map(",".join, [("description", "code|1", *header, last_column), *rows])
        )

    entries = [dict(zip(json_fields, cells), payer_name="A") for cells in contracts]
    charges = [{"payers_information": [*entries, {json_fields[1]: 5}]}, {}]
    item = {"code_information": [{"code": "1"}], "standard_charges": charges}
    downloads = {
        "tall.csv": build_csv("payer_name", tall_header) + "\nNo payer,1,,50",
        "a.json": json.dumps(_METADATA | {"standard_charge_information": [item]}),
        "broken.json": "{",
        "ignored.xlsx": "",
    }
    mrf_records = records(
        spark,
        {"wide.csv": build_csv("notes", wide_header), "empty.csv": "description,code"},
    )
    assert_same_rows(
        check_file_conformance(
            raw_files(spark, downloads), mrf_records, date(2026, 9, 30)
        ),
        [
            ("raw_files", "tall.csv", True, False, False, False, 5, 3, False),
            ("raw_files", "a.json", True, True, True, True, 5, 3, False),
            ("mrf_records", "wide.csv", True, False, False, False, 5, 3, False),
            ("raw_files", "broken.json", False, *[None] * 6),
            ("mrf_records", "empty.csv", False, *[None] * 6),
        ],
    )
