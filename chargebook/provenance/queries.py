"""Named queries over pointer files, the source registry and downloaded files.

Each function takes the input table directory and returns a single DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.provenance import discovery, downloads, pointers
from chargebook.sources.tables import read_table


def _load_discovery(spark: SparkSession, tables: str) -> discovery.Discovery:
    sites = read_table(spark, tables, "health_systems")
    return discovery.Discovery(sites, read_table(spark, tables, "pointer_responses"))


def pointer_block_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Parse hospital locations from key-value pointer files."""
    locations = pointers.parse_locations(
        read_table(spark, tables, "pointer_responses"), "blocks"
    )
    return locations.drop("domain", "fetched_at", "form")


def pointer_json_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Parse hospital locations from JSON pointer files."""
    locations = pointers.parse_locations(
        read_table(spark, tables, "pointer_responses"), "json"
    )
    return locations.drop("domain", "fetched_at", "form")


def pointer_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Parse hospital locations from pointer files in any format."""
    return pointers.parse_locations(
        read_table(spark, tables, "pointer_responses")
    ).drop("fetched_at")


def pointer_url_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return when each price file URL was first and last listed."""
    return discovery.build_url_history(read_table(spark, tables, "pointer_responses"))


def discovery_status(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each site's latest request found price files, with the reason if it did not."""
    return _load_discovery(spark, tables).status()


def dropped_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the registry rows, including manual edits, that a discovery run would drop."""
    return _load_discovery(spark, tables).dropped(
        read_table(spark, tables, "source_registry")
    )


def moved_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the new URL of each moved file so that manual edits can be carried over."""
    return _load_discovery(spark, tables).moved(
        read_table(spark, tables, "source_registry")
    )


def fetch_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each registry row's file still needs to be fetched."""
    registry = read_table(spark, tables, "source_registry")
    worklist = downloads.with_action(registry, read_table(spark, tables, "raw_files"))
    return worklist.select("row_no", "hospital_name", "mrf_url", "action")


def fetch_status(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise fetch progress per health system and overall."""
    return downloads.summarise_progress(read_table(spark, tables, "source_registry"))


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """List the size, checksum, detected format and duplicates of each downloaded file."""
    return downloads.build_inventory(read_table(spark, tables, "raw_files"))


def provenance_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile registry checksums against the downloaded files."""
    registry = read_table(spark, tables, "source_registry")
    return downloads.audit_downloads(registry, read_table(spark, tables, "raw_files"))


def system_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count how many of each health system's included files are loaded into the tidy table."""
    registry = read_table(spark, tables, "source_registry")
    return downloads.summarise_coverage(registry, read_table(spark, tables, "charges"))
