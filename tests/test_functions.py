"""Tests for the column functions that parse and normalise values, names and terms."""

from datetime import date

import pytest

from chargebook.errors import JobError
from chargebook.functions import files, money, payers, text, vocabulary
from chargebook.functions.descriptions import description_words
from chargebook.functions.json_text import parse_json_strict
from chargebook.functions.keys import fingerprint
from chargebook.functions.vocabulary import normalise_text
from tests.building import evaluate


def assert_maps(spark, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_text_functions_handle_unicode_whitespace(spark):
    assert_maps(
        spark, text.clean, {"\xa0 a  b\t\n": "a  b", "\N{EM SPACE}": None, None: None}
    )
    cases = {"a b": "a b", "a b ": "a b", " a\xa0\tb\r\nc": "a b c", "é  è": "é è"}
    assert_maps(spark, text.collapse, cases | {" ": None, "": None})
    assert_maps(
        spark, text.is_filled, {" x": True, text.WHITE_SPACE: False, None: False}
    )


def test_amount_parses_formatted_numbers(spark):
    cases = {
        "$1,234.50": 1234.5,
        "42.5%": 42.5,
        "\xa0$ 7 ": 7.0,
        "12.": 12.0,
        ".75": 0.75,
        "+3": 3.0,
        "-4": -4.0,
        "0": 0.0,
        "1.2E+03": 1200.0,
        "12345678901234567890": 1.2345678901234567e19,
    }
    assert_maps(spark, money.amount, cases)


def test_amount_returns_null_for_missing_or_invalid_values(spark):
    values = [
        None,
        "",
        "$",
        "N/A",
        "null",
        "-",
        "(12.00)",
        "15d",
        "1f",
        "0x1p3",
        "12 USD",
        "1 2",
    ]
    values += [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "9" * 400,
        ".",
        "1.2.3",
        "1_000",
        "١٢",
    ]
    assert_maps(spark, money.amount, dict.fromkeys(values))


def test_ein_requires_exactly_nine_digits_and_a_separator(spark):
    names = ["00-1234567_a.csv", "001234567-a", "001234567.csv", "001234567 a"]
    valid_cases = dict.fromkeys(names, "00-1234567")
    invalid_cases = dict.fromkeys(
        ["0012345678_a.csv", "001234567", " 001234567_a", "a_001234567_b"]
    )
    assert_maps(spark, files.ein_in_name, valid_cases | invalid_cases)


def test_files_are_accepted_by_suffix_unless_hidden(spark):
    assert_maps(
        spark, files.suffix, {"a.b.CSV": "csv", ".csv": None, "a.": None, "a": None}
    )
    assert_maps(spark, files.stem, {"a.b.csv": "a.b", ".csv": ".csv", "a": "a"})
    cases = {
        "a.TXT": True,
        "_a.zip": True,
        ".a.csv": False,
        "a.csv.part": False,
        "csv": False,
    }
    assert_maps(spark, files.is_accepted, cases)


def test_url_format_is_inferred_from_path_only(spark):
    cases = {
        "https://a.example/x/b.CSV?as=c.json#d.zip": "csv",
        "https://a.example/get?file=b.csv": "unknown",
        "https://prices.zip": "unknown",
        "b.xlsx": "xlsx",
        None: "unknown",
    }
    assert_maps(spark, files.url_format, cases)


def test_file_format_is_detected_from_leading_bytes(spark):
    cases = {
        b"PK\x03\x04,": "zip",
        b"\xef\xbb\xbf \r\n[1, 2]": "json",
        b"\xff\xfea|b": "csv",
        b"x" * 4096 + b",": "unknown",
        b"": "unknown",
    }
    assert_maps(spark, files.sniffed_format, cases, "binary")


def test_match_payer_uses_first_matching_rule(spark):
    cases = {
        "ALL  PAYER": "All Payers",
        "all payers but one": None,
        "Self - Pay": "Self Pay",
        "BlueChoice HMO": "CareFirst BlueCross BlueShield",
        "UHC Medicare": "UnitedHealthcare",
        "Medicaid (Aetna)": "Aetna",
        "Maryland PhysiciansCare": "Medicaid",
        "United Dental": None,
        "Aetnaé": None,
        "aetna_2": None,
        "Nova": None,
        "VA/CCN": "Veterans Affairs",
        "Worker's\xa0Comp": "Workers Compensation",
        None: None,
    }
    canonical = {rule.name: rule.name for rule in payers.PAYER_RULES}
    assert_maps(
        spark, lambda name: payers.match_payer(normalise_text(name)), cases | canonical
    )


def test_custom_payer_rules_load_from_json(spark):
    rules_json = '[{"name": "Birch", "phrases": ["b.m. (trust)"], "words": ["BM"]}]'
    rules = payers.vocabulary_from_json(rules_json).rules
    cases = {
        "B.M.(Trust)": "Birch",
        "bxmx trust": None,
        "bm gold": "Birch",
        "BIRCH": "Birch",
    }
    assert_maps(
        spark, lambda name: payers.match_payer(normalise_text(name), rules), cases
    )


def test_custom_rules_follow_builtin_rules_unless_marked_first(spark):
    rules = payers.vocabulary_from_json(
        """{"rules": [{"name": "Birch", "words": ["birch"]},
            {"name": "Parent", "words": ["cedar", "aetna"], "first": true}]}"""
    ).rules
    cases = {
        "Birch Medicare": "Medicare",
        "Cedar Medicare": "Parent",
        "Aetna": "Parent",
    }
    assert_maps(
        spark, lambda name: payers.match_payer(normalise_text(name), rules), cases
    )


@pytest.mark.parametrize(
    "rules",
    [
        "[",
        "7",
        '[{"words": []}]',
        '[{"name": "A", "words": "a"}]',
        '{"noise_words": "a"}',
    ],
)
def test_invalid_payer_rules_raise_job_error(rules):
    with pytest.raises(JobError):
        payers.vocabulary_from_json(rules)


def test_payer_key_lowercases_and_removes_punctuation_and_stop_words(spark):
    cases = {
        "Birch & Sons Health Plans, Inc.": "birch sons",
        "Zinc HealthPlan": "zinc",
        "Santé MD": "sant",
        "Birch of Maryland": "birch",
        "Inc. LLC": None,
    }
    assert_maps(spark, payers.payer_key, cases)


@pytest.mark.parametrize(
    ("standard", "cases"),
    [
        (
            vocabulary.standard_setting,
            {"IN": "inpatient", "IP/OP": "both", "ER ": "er", " ": None},
        ),
        (
            vocabulary.standard_billing_class,
            {
                "Facility/Professional": "facility",
                "PROF fee": "professional",
                "Both": "both",
            },
        ),
        (
            vocabulary.standard_method,
            {
                "fee  sched. 110%": "fee schedule",
                "PERDIEM": "per diem",
                "Mother": "mother",
            },
        ),
    ],
)
def test_known_terms_are_standardised_and_others_pass_through(spark, standard, cases):
    assert_maps(spark, lambda term: standard(normalise_text(term)), cases)


def test_code_type_lookup_ignores_hyphens_and_spaces(spark):
    known_types = {"icd-10 pcs": "ICD10", "Drg": "MS-DRG", "RC": "RC"}
    cases = known_types | {" own-list  b": "OWN-LIST B", "": None}
    assert_maps(spark, vocabulary.standard_code_type, cases)


def test_parse_json_strict_requires_one_complete_value(spark):
    malformed = ["[1, 2] 3", "[1, 2]]", "[1, 2", "[1, 2,]", "['1']", "[NaN]", ""]
    cases = {" [1, 2]\n": ["1", "2"]} | dict.fromkeys(malformed)
    assert_maps(spark, lambda json: parse_json_strict(json, "array<string>"), cases)


def test_description_tokenisation_preserves_whole_words_and_negation(spark):
    cases = {
        "Sonogram hip, 0.9mL": ["SONOGRAM", "HIP", "0.9", "ML"],
        "HB CT HIP W/ & W/O DYE": ["CT", "HIP", "WITH", "¬DYE"],
        "CT hip w/wo dye": ["CT", "HIP", "WITH", "¬DYE"],
        "Non-sterile swab no. 2": ["¬STERILE", "SWAB", "NO", "2"],
    }
    assert_maps(spark, description_words, cases)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", ""),
        ("a", "b"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    hashes = df.select(*fingerprint(("x", "y"), ("high", "low"))).distinct().collect()
    assert (
        len({high for high, _ in hashes})
        == len({low for _, low in hashes})
        == len(pairs)
    )
