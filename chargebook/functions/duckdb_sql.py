"""Scalar DuckDB SQL expressions for the reference queries used to test Spark results.

These share no code or lookup tables with the Spark expressions, so a bug in either implementation
shows up as a mismatch.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
NOT_WORD = r"[^\p{L}\p{N}_]"
ITEM = (
    "hospital_name, source_file, code, code_type, description, setting, billing_class"
)
PROCEDURE = "code_type IN ('CPT', 'HCPCS', 'MS-DRG')"
PAYER_RATE = "rate_type = 'negotiated' AND payer_name IS NOT NULL AND rate_dollar > 0"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def cleaned(text: str) -> str:
    return f"nullif({strip_whitespace(text)}, '')"


def collapse_whitespace(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, '{SPACE}+', ' ', 'g'), ' '), '')"


def strip_amount_symbols(cell: str) -> str:
    return strip_whitespace(f"regexp_replace({cell}, '[$,%]', '', 'g')")


def parse_amount(cell: str) -> str:
    number_pattern = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    parsed = f"try_cast(regexp_extract({strip_amount_symbols(cell)}, {number_pattern}) AS double)"
    return f"list_filter([{parsed}], lambda number: isfinite(number))[1]"


def parse_date(text: str) -> str:
    text = strip_whitespace(text)
    return rf"""(CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
    END)::date"""


def ein(name: str) -> str:
    pattern = rf"'^(\d\d)-?(\d{{7}})(?:[-_.]|{SPACE})'"
    parts = (f"regexp_extract({name}, {pattern}, {group})" for group in (1, 2))
    return f"nullif(concat_ws('-', {', '.join(parts)}), '-')"


def suffix(name: str) -> str:
    return rf"nullif(lower(regexp_extract({name}, '(?s).\.([^.]+)$', 1)), '')"


def last_segment(path: str) -> str:
    return f"string_split({path}, '/')[-1]"


def last_url_segment(url: str) -> str:
    return last_segment(
        f"regexp_replace({url}, '(?s)^([a-zA-Z]+:)?//[^/?#]*|[?#].*', '', 'g')"
    )


def url_format(url: str) -> str:
    extension = suffix(last_url_segment(url))
    return f"if({extension} IN ('csv', 'json', 'txt', 'xlsx', 'zip'), {extension}, 'unknown')"


def included(flag: str = "include") -> str:
    return (
        f"coalesce(lower({strip_whitespace(flag)}) IN ('yes', 'y', 'true', '1'), false)"
    )


def same(columns: str, left: str, right: str) -> str:
    """Build a null-safe join condition on the comma-separated columns of two relations."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def _word(pattern: str) -> str:
    return f"(^|{NOT_WORD})({pattern})({NOT_WORD}|$)"


def _first_match(text: str, patterns: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN regexp_matches(folded, '{pattern}') THEN '{label}'"
        for label, pattern in patterns.items()
    )
    return f"list_transform([lower({collapse_whitespace(text)})], lambda folded: CASE {branches} END)[1]"


def match_payer(name: str) -> str:
    # Canonical payer names and their lowercase match patterns, in order of precedence.
    patterns = {
        "All Payers": "^all ?payers?$",
        "Self Pay": "^(uninsured|self[- ]*pay)$",
        "CareFirst BlueCross BlueShield": "care ?first|cfbcbs|blue ?(choice|preferred)",
        "Aetna": _word("aetna"),
        "UnitedHealthcare": f"united ?health|{_word('uhc|umr')}|optum",
        "Cigna": _word("cigna"),
        "Humana": _word("humana"),
        "Kaiser Permanente": "kaiser",
        "Johns Hopkins Health Plans": f"johns ?hopkins|priority ?partners|{_word('jhhc|ehp')}",
        "Medicare": _word("medicare"),
        "Medicaid": f"medicaid|{_word('mco')}|maryland ?physicians ?care",
        "TRICARE": "tricare|champus",
        "Veterans Affairs": f"{_word('va')}|veterans",
        "Workers Compensation": "worker''?s? ?comp",
    }
    return _first_match(name, patterns)


def payer(name: str) -> str:
    return f"coalesce({match_payer(name)}, {collapse_whitespace(name)})"


def normalise_term(field: str, text: str) -> str:
    # Standard terms and their lowercase match patterns, keyed by field.
    patterns = {
        "setting": {
            "inpatient": "^(ip|in)$",
            "outpatient": "^(op|out)$",
            "both": "^(ip/op|inpatient/outpatient)$",
        },
        "billing_class": {"professional": "^prof", "facility": "^(fac|inst)"},
        "contracting_method": {
            "case rate": "case ?rate",
            "fee schedule": "fee ?sched",
            "percent of total billed charges": "percent|%",
            "per diem": "per ?diem",
            "capitation": "capitat",
            "other": _word("other"),
        },
    }
    return f"coalesce({_first_match(text, patterns[field])}, lower({collapse_whitespace(text)}))"


def known_code_type(text: str) -> str:
    key = f"regexp_replace(upper({collapse_whitespace(text)}), '[- ]', '', 'g')"
    return f"""CASE
        WHEN {key} IN ('APC', 'CDM', 'CPT', 'EAPG', 'HCPCS', 'LOCAL', 'NDC', 'TRIS') THEN {key}
        WHEN {key} IN ('ICD10', 'ICD10CM', 'ICD10PCS') THEN 'ICD10'
        WHEN {key} IN ('MSDRG', 'DRG') THEN 'MS-DRG'
        WHEN {key} = 'APRDRG' THEN 'APR-DRG'
        WHEN {key} IN ('RC', 'REV', 'REVENUE') THEN 'RC'
    END"""


def code_type(text: str) -> str:
    return f"coalesce({known_code_type(text)}, upper({collapse_whitespace(text)}))"


def normalise_prices(prices: str) -> str:
    """Build a SELECT that normalises the tidy columns of the relation ``prices``."""
    return f"""
        SELECT * REPLACE (
            {payer("payer_name")} AS payer_name,
            {collapse_whitespace("plan_name")} AS plan_name,
            {collapse_whitespace("description")} AS description,
            coalesce({code_type("code_type")}, code_type) AS code_type,
            {normalise_term("setting", "setting")} AS setting,
            {normalise_term("billing_class", "billing_class")} AS billing_class,
            {normalise_term("contracting_method", "contracting_method")} AS contracting_method
        ) FROM {prices}
    """


def split_csv_record(record: str) -> str:
    """Build an expression that splits a well-formed CSV record into a list of cell values."""
    raw_cells = f"""regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted = """if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)"""
    return (
        f"if({record} = '', [], list_transform({raw_cells}, lambda cell: {unquoted}))"
    )
