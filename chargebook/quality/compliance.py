"""Screen hospitals for compliance with the 2026 federal price transparency rule (45 CFR 180.50).

Each requirement evaluates to true, false, or null when evidence is missing, for example when a site
blocks automated requests or a file has not been fetched. Missing evidence never counts as a failure.
The attestation, provider numbers and price accuracy are not checked, so the result is a screening
and not a legal determination.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_url_decode,
    when,
)

from chargebook.functions.files import (
    PUBLISHED_FORMATS,
    ein_in_name,
    suffix,
    url_file_name,
)
from chargebook.functions.text import collapse, strip
from chargebook.operators.joins import null_safe_join
from chargebook.provenance.discovery import get_latest_responses
from chargebook.provenance.downloads import get_latest_downloads
from chargebook.provenance.pointers import parse_locations
from chargebook.provenance.registry import filter_named_rows, noted_file
from chargebook.quality.conformance import summarise_file_contents
from chargebook.quality.file_checks import has_standard_name
from chargebook.session import checkpoint

POINTER_REQUIREMENTS = ("has_pointer_file", "pointer_lists_file")
FILE_REQUIREMENTS = (
    "is_machine_readable",
    "states_hospital",
    "updated_within_year",
    "is_version_3",
    "has_gross_charges",
    "has_cash_prices",
    "has_payer_rates",
    "has_min_and_max",
    "has_allowed_amounts",
)
REQUIREMENTS = (*POINTER_REQUIREMENTS, "follows_naming_rule", *FILE_REQUIREMENTS)


def assess_compliance(
    registry: DataFrame,
    responses: DataFrame,
    raw_files: DataFrame,
    records: DataFrame,
    today: date,
) -> DataFrame:
    """Return one row per registry hospital with its ``verdict`` and the result of each requirement.

    Hospitals are keyed by name and domain because many share a name. The verdict is
    ``non_compliant`` if any requirement fails, ``compliant`` if all pass, and ``undetermined``
    otherwise. Each hospital's registry rows are deduplicated by preferring a row listed in its
    pointer file, then one whose file is available, then the one with the most recently updated file.
    """
    file_results = checkpoint(_assess_files(raw_files, records, today))
    results = _with_file(
        _with_pointer_checks(registry, responses), raw_files, file_results
    )
    results = results.withColumn("follows_naming_rule", _follows_naming_rule())
    output_columns = ("mrf_url", "source_file", "updated_date", *REQUIREMENTS)
    priority = "struct(pointer_lists_file IS TRUE, source_file IS NOT NULL, updated_date, row_no)"
    deduplicated = (
        results.groupBy(collapse("hospital_name").alias("hospital_name"), "domain")
        .agg(max_by(struct(*output_columns), expr(priority)).alias("row"))
        .select("hospital_name", "domain", "row.*")
    )

    def list_requirements(outcome: str) -> str:
        name_exprs = ", ".join(
            f"if({name} IS {outcome}, '{name}', NULL)" for name in REQUIREMENTS
        )
        return f"array_compact(array({name_exprs}))"

    verdict = """CASE
        WHEN size(failed) > 0 THEN 'non_compliant'
        WHEN size(unverified) > 0 THEN 'undetermined'
        ELSE 'compliant'
    END AS verdict"""
    return deduplicated.selectExpr(
        "*",
        f"{list_requirements('FALSE')} AS failed",
        f"{list_requirements('NULL')} AS unverified",
    ).selectExpr(
        "hospital_name", verdict, "failed", "unverified", "domain", *output_columns
    )


def _with_pointer_checks(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the pointer requirements to named registry rows. A web page of links is not a pointer file."""
    latest = checkpoint(get_latest_responses(responses))
    urls = checkpoint(
        parse_locations(latest, "json", "blocks").select("domain", "mrf_url").distinct()
    )
    sites = latest.join(urls.groupBy("domain").count(), "domain", "left").selectExpr(
        "domain",
        "if(status IN (200, 404, 410), count IS NOT NULL, NULL) AS has_pointer_file",
    )
    df = filter_named_rows(registry).withColumn("domain", strip("domain"))
    df = null_safe_join(df, sites, ["domain"], "left")
    df = null_safe_join(
        df, urls.withColumn("is_listed", lit(True)), ["domain", "mrf_url"], "left"
    )
    # Leave null if the pointer file lists only other URLs, since the registry may be stale.
    lists_file = expr(
        "CASE WHEN is_listed THEN true WHEN NOT has_pointer_file THEN false END"
    )
    return df.withColumn("pointer_lists_file", lists_file)


def _with_file(
    registry: DataFrame, raw_files: DataFrame, file_results: DataFrame
) -> DataFrame:
    """Join each row to its file, preferring its URL's latest download, then ``local_path``, then URL file name."""
    downloads = get_latest_downloads(raw_files).select("mrf_url", "file_name")
    candidate_names = array("file_name", noted_file(), url_file_name("mrf_url"))
    candidates = null_safe_join(registry, downloads, ["mrf_url"], "left").select(
        "row_no", posexplode(candidate_names).alias("rank", "source_file")
    )
    priority = struct("rank", "is_second_choice")
    best_matches = (
        candidates.join(file_results, "source_file")
        .groupBy("row_no")
        .agg(min_by(struct(*file_results.columns), priority).alias("file"))
    )
    return registry.join(best_matches.select("row_no", "file.*"), "row_no", "left")


def _follows_naming_rule() -> Column:
    """Validate the file name in the URL. Return null for script URLs, which do not expose the name."""
    name = coalesce(try_url_decode(url_file_name("mrf_url")), url_file_name("mrf_url"))
    is_valid_name = ein_in_name(name).isNotNull() & has_standard_name(name)
    return when(is_valid_name | suffix(name).isin(*PUBLISHED_FORMATS), is_valid_name)


def _assess_files(raw_files: DataFrame, records: DataFrame, today: date) -> DataFrame:
    """Evaluate the file requirements for every available CSV, JSON and spreadsheet file."""
    spreadsheets = raw_files.where(suffix("file_name").isin("xls", "xlsx")).selectExpr(
        "file_name AS source_file", "'raw_files' AS origin", "'spreadsheet' AS failure"
    )
    summaries = summarise_file_contents(raw_files, records, today)

    def has_any_rate_type(*rate_types: str) -> Column:
        return arrays_overlap("rate_types", lit(list(rate_types)))

    is_readable = col("failure").isNull()
    content_checks = {
        "states_hospital": col("is_named"),
        "updated_within_year": col("is_fresh"),
        "is_version_3": col("is_version_3"),
        "has_gross_charges": has_any_rate_type("gross"),
        "has_cash_prices": has_any_rate_type("discounted_cash"),
        "has_payer_rates": has_any_rate_type("negotiated", "estimated"),
        "has_min_and_max": has_any_rate_type("min") & has_any_rate_type("max"),
        "has_allowed_amounts": col("n_lacking") == 0,
    }
    return summaries.unionByName(spreadsheets, allowMissingColumns=True).select(
        "source_file",
        (col("origin") != "raw_files").alias("is_second_choice"),
        "updated_date",
        is_readable.alias("is_machine_readable"),
        *(
            when(is_readable, check).alias(name)
            for name, check in content_checks.items()
        ),
    )
