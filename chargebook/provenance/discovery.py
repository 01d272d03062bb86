"""Merge the latest pointer file locations into the registry, preserving manual edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from chargebook.functions.files import ein_in_name, url_file_name, url_format
from chargebook.functions.text import empty_as_null, is_filled, strip
from chargebook.functions.vocabulary import normalise_text
from chargebook.operators.joins import null_safe_join
from chargebook.provenance.pointers import parse_locations
from chargebook.provenance.registry import filter_named_rows, fill_nulls_with_blanks
from chargebook.schema import REGISTRY_COLUMNS
from chargebook.session import checkpoint

# Note on the placeholder row for a site with no discovered locations or existing registry rows.
PLACEHOLDER_NOTE = (
    "discovery failed; open cms-hpt.txt in a browser and paste the mrf-url here"
)

# Sort keys that order a refreshed registry by site.
DISCOVERY_ORDER = ("site_no", "position")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each domain, even if it failed and an earlier one succeeded."""
    latest = max_by(struct(*responses.columns), struct("fetched_at", "response_id"))
    return responses.groupBy("domain").agg(latest.alias("newest")).select("newest.*")


class Discovery:
    """The latest response from each listed site and the locations parsed from it."""

    def __init__(self, health_systems: DataFrame, responses: DataFrame):
        self._sites = health_systems.where(is_filled("domain")).select(
            "row_no",
            strip(coalesce(empty_as_null("system"), "domain")).alias("system"),
            strip("domain").alias("domain"),
        )
        self._answers = checkpoint(get_latest_responses(responses))
        self._locations = checkpoint(
            parse_locations(self._answers).drop("fetched_at", "form")
        )

    def status(self) -> DataFrame:
        """Return each listed site's latest discovery status, including any failure reason."""
        location_counts = self._locations.groupBy("domain").agg(
            count("*").alias("n_locations")
        )
        responses = self._answers.select("domain", "response_id", "status", "error")
        outcomes = responses.join(location_counts, "domain", "left")
        return null_safe_join(self._sites, outcomes, ["domain"], "left").selectExpr(
            "row_no",
            "system",
            "domain",
            "response_id",
            """CASE
                WHEN response_id IS NULL THEN 'discovery-not-run'
                WHEN status IS NULL THEN 'discovery-error: ' || nvl(error, '')
                WHEN status != 200 THEN 'discovery-http-' || string(status)
                WHEN n_locations IS NULL THEN 'discovery-no-mrf-url'
                ELSE 'discovered'
            END AS status""",
            "nvl(n_locations, 0) AS n_locations",
        )

    def refreshed(self, registry: DataFrame) -> DataFrame:
        """Return the new registry, one row per current location, with ``DISCOVERY_ORDER`` columns.

        Each location inherits the existing registry values for its URL. A site that returned no
        locations keeps its existing rows, or gets a placeholder row for manual review.
        """
        existing = _deduplicate_registry_by_url(registry)
        discovered = self._listed_rows(existing)
        retained = self._kept_rows(existing)
        rows = discovered.unionByName(retained, allowMissingColumns=True)
        return fill_nulls_with_blanks(rows.select(*DISCOVERY_ORDER, *REGISTRY_COLUMNS))

    def dropped(self, registry: DataFrame) -> DataFrame:
        """Return the rows that ``refreshed`` would drop, each with a ``reason``."""
        last_rows = (
            filter_named_rows(registry)
            .groupBy("mrf_url")
            .agg(F.max("row_no").alias("last_row"))
        )
        sites = self._sites.selectExpr("domain", "true AS is_visited").distinct()
        locations = null_safe_join(self._locations, sites, ["domain"], "left_semi")
        listed_urls = locations.selectExpr("mrf_url", "true AS is_listed").distinct()
        discovered_domains = locations.selectExpr(
            "domain", "true AS has_locations"
        ).distinct()
        rows = fill_nulls_with_blanks(registry)
        rows = null_safe_join(
            rows, last_rows.join(listed_urls, "mrf_url", "left"), ["mrf_url"], "left"
        )
        rows = null_safe_join(
            rows, sites.join(discovered_domains, "domain", "left"), ["domain"], "left"
        )
        reason = (
            when(~is_filled("hospital_name"), "no_name")
            .when(col("row_no") < col("last_row"), "superseded")
            .when(col("is_listed"), None)
            .when(col("is_visited").isNull(), "domain_unlisted")
            .when(col("has_locations"), "url_gone")
        )
        output_columns = (
            "row_no",
            "hospital_name",
            "domain",
            "mrf_url",
            "include",
            "notes",
        )
        return rows.select(*output_columns, reason.alias("reason")).where(
            "reason IS NOT NULL"
        )

    def moved(self, registry: DataFrame) -> DataFrame:
        """Return the rows whose URL has been replaced, each with its ``new_url``.

        Many sites put a date in the file name, so every new version loses the row's manual edits.
        The replacement is the only new URL that the same site lists under the same name. The
        fallback is a match on EIN, provided the new location's name is not in the registry and no
        other unmatched hospital on that site shares the EIN.
        """
        existing = _with_match_keys(filter_named_rows(registry), "hospital_name")
        added = null_safe_join(
            self._locations, existing.select("mrf_url"), ["mrf_url"], "left_anti"
        )
        added = checkpoint(_with_match_keys(added, "name"))
        removed = self.dropped(registry).where("reason = 'url_gone'")
        removed = checkpoint(_with_match_keys(removed, "hospital_name"))

        name_keys = ["domain", "name_clue"]
        ein_keys = ["domain", "ein_clue"]
        ein_candidates = added.join(
            existing.select(*name_keys).distinct(), name_keys, "left_anti"
        )
        unmatched = removed.join(
            added.select(*name_keys).distinct(), name_keys, "left_anti"
        )
        unique_ein_rows = unmatched.join(
            _find_unambiguous_values(unmatched, ein_keys, "name_clue"),
            ein_keys,
            "left_semi",
        )

        def match_new_urls(
            rows: DataFrame, candidates: DataFrame, join_keys: list[str], label: str
        ) -> DataFrame:
            output_columns = (
                "row_no",
                "hospital_name",
                "domain",
                "include",
                "notes",
                "mrf_url",
            )
            matched = rows.join(
                _find_unambiguous_values(candidates, join_keys, "mrf_url"), join_keys
            )
            return matched.selectExpr(
                *output_columns, "sole AS new_url", f"'{label}' AS matched_by"
            )

        name_matches = match_new_urls(removed, added, name_keys, "name")
        return name_matches.union(
            match_new_urls(unique_ein_rows, ein_candidates, ein_keys, "ein")
        )

    def _listed_rows(self, existing: DataFrame) -> DataFrame:
        locations = self._locations.withColumnRenamed("source_page_url", "listed_page")
        sites = self._sites.withColumnRenamed("row_no", "site_no")
        existing_values = existing.drop("row_no", "system", "domain")
        return null_safe_join(
            sites.join(locations, "domain"), existing_values, ["mrf_url"], "left"
        ).withColumns(
            {
                "hospital_name": _first_non_empty("hospital_name", "name", "system"),
                "include": _first_non_empty("include", lit("yes")),
                "source_page_url": _first_non_empty("listed_page", "source_page_url"),
                "file_format": _first_non_empty("file_format", url_format("mrf_url")),
                "status": _first_non_empty("status", lit("discovered")),
            }
        )

    def _kept_rows(self, existing: DataFrame) -> DataFrame:
        failed_sites = (
            self.status()
            .where("n_locations = 0")
            .selectExpr(
                "row_no AS site_no",
                "domain",
                "system AS site_system",
                "status AS site_status",
            )
        )
        # Existing rows contain no nulls, so these defaults apply only to sites with no existing rows.
        placeholder = {
            "hospital_name": col("site_system"),
            "system": col("site_system"),
            "include": lit("yes"),
            "status": col("site_status"),
            "notes": lit(PLACEHOLDER_NOTE),
        }
        retained = failed_sites.join(
            existing.withColumnRenamed("row_no", "position"), "domain", "left"
        )
        filled_columns = {
            name: coalesce(name, default) for name, default in placeholder.items()
        }
        return retained.withColumns(filled_columns)


def _deduplicate_registry_by_url(registry: DataFrame) -> DataFrame:
    """Keep the last row for each URL, ignoring rows without a hospital name."""
    last_row = max_by(struct("row_no", *REGISTRY_COLUMNS), "row_no")
    return (
        filter_named_rows(registry)
        .groupBy("mrf_url")
        .agg(last_row.alias("last"))
        .select("last.*")
    )


def _with_match_keys(rows: DataFrame, name_column: str) -> DataFrame:
    """Add the normalised name and the EIN from the URL as join keys."""
    ein = ein_in_name(url_file_name("mrf_url"))
    return rows.withColumns({"name_clue": normalise_text(name_column), "ein_clue": ein})


def _find_unambiguous_values(
    rows: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Return keys with exactly one distinct value of ``column``, with that value as ``sole``."""
    bounds = rows.groupBy(*keys).agg(
        F.min(column).alias("sole"), F.max(column).alias("last")
    )
    return bounds.where("sole = last").drop("last")


def _first_non_empty(*values: Column | str) -> Column:
    return coalesce(*map(empty_as_null, values))


def build_url_history(responses: DataFrame) -> DataFrame:
    """Return when each site first and last listed each URL, and whether the URL is current.

    A URL is current if it appears in the site's latest response that contains any locations, so a
    failed request does not expire any URLs.
    """
    listings = parse_locations(responses).select(
        "domain", "mrf_url", "fetched_at", "response_id"
    )
    urls = checkpoint(
        listings.distinct()
        .groupBy("domain", "mrf_url")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max(struct("fetched_at", "response_id")).alias("last"),
            count("*").alias("n_responses"),
        )
    )
    latest_by_domain = urls.groupBy("domain").agg(F.max("last").alias("latest"))
    return null_safe_join(urls, latest_by_domain, ["domain"]).selectExpr(
        "domain",
        "mrf_url",
        "first_seen",
        "last.fetched_at AS last_seen",
        "n_responses",
        "last = latest AS is_current",
    )
