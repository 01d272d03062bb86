"""Standardise care settings, billing classes, contracting methods and code systems.

The ``folded`` parameters expect the output of ``normalise_text``. Unrecognised values are passed
through rather than guessed, and the mappings are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, upper, when

from chargebook.functions.expressions import any_of, first_match, map_lookup
from chargebook.functions.text import collapse, whole_word

# Exact-match aliases for care settings.
SETTINGS = {
    "ip": "inpatient",
    "in": "inpatient",
    "op": "outpatient",
    "out": "outpatient",
    "ip/op": "both",
    "inpatient/outpatient": "both",
}

# Prefixes that identify each billing class.
BILLING_CLASS_PREFIXES = {"prof": "professional", "fac": "facility", "inst": "facility"}

# Substrings that identify a contracting method, in order of precedence.
METHOD_FRAGMENTS = {
    "case rate": "case rate",
    "fee sched": "fee schedule",
    "percent": "percent of total billed charges",
    "%": "percent of total billed charges",
    "per diem": "per diem",
    "capitat": "capitation",
}

# Billing code systems and their aliases, in uppercase without hyphens or spaces.
CODE_SYSTEMS = {
    "APC": ("APC",),
    "APR-DRG": ("APRDRG",),
    "CDM": ("CDM",),
    "CPT": ("CPT",),
    "EAPG": ("EAPG",),
    "HCPCS": ("HCPCS",),
    "ICD10": ("ICD10", "ICD10CM", "ICD10PCS"),
    "LOCAL": ("LOCAL",),
    "MS-DRG": ("MSDRG", "DRG"),
    "NDC": ("NDC",),
    "RC": ("RC", "REV", "REVENUE"),
    "TRIS": ("TRIS",),
}


def normalise_text(text: Column | str) -> Column:
    """Collapse whitespace and lowercase ``text``; return null if blank."""
    return lower(collapse(text))


def contains_any_term(
    folded: Column, phrases: Sequence[str] = (), words: Sequence[str] = ()
) -> Column:
    """Check for any of ``phrases`` (spaces optional) or ``words`` (whole words only)."""
    # Substring checks are much cheaper than the regex and let nearly every row skip it.
    prefixes = dict.fromkeys(term.partition(" ")[0] for term in (*phrases, *words))
    may_match = any_of(map(folded.contains, prefixes))
    if not words and prefixes.keys() == set(phrases):
        return may_match
    patterns = [
        " ?".join(map(literal_pattern, phrase.split(" "))) for phrase in phrases
    ]
    patterns += [whole_word(literal_pattern(word)) for word in words]
    return may_match & folded.rlike("|".join(patterns))


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a regular expression."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def standard_setting(folded: Column) -> Column:
    """Map care setting aliases to ``inpatient``, ``outpatient`` or ``both``."""
    return coalesce(map_lookup(SETTINGS, folded), folded)


def standard_billing_class(folded: Column) -> Column:
    """Map a billing class to ``professional`` or ``facility`` by prefix."""
    cases = (
        (folded.startswith(prefix), name)
        for prefix, name in BILLING_CLASS_PREFIXES.items()
    )
    return first_match(cases).otherwise(folded)


def standard_method(folded: Column) -> Column:
    """Map a contracting method to its name in the federal template."""
    cases = (
        (contains_any_term(folded, [fragment]), name)
        for fragment, name in METHOD_FRAGMENTS.items()
    )
    return (
        first_match(cases)
        .when(contains_any_term(folded, words=["other"]), "other")
        .otherwise(folded)
    )


def canonical_code_system(written: Column) -> Column:
    """Map a raw code system value to its canonical name, or null if unrecognised."""
    alias_to_name = {
        alias: name for name, aliases in CODE_SYSTEMS.items() for alias in aliases
    }
    return map_lookup(alias_to_name, upper(regexp_replace(written, r"(?U)[-\s]+", "")))


def standard_code_type(written: Column) -> Column:
    """Return the canonical code system name, or else the uppercased, whitespace-collapsed input."""
    already_standard = when(written.isin(*CODE_SYSTEMS), written)
    return coalesce(
        already_standard, canonical_code_system(written), upper(collapse(written))
    )
