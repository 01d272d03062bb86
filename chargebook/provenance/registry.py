"""The provenance registry: a manually editable CSV with one row per hospital location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    max_by,
    md5,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from chargebook.functions.files import base_name
from chargebook.functions.text import is_filled, strip
from chargebook.operators.joins import null_safe_join
from chargebook.schema import REGISTRY_COLUMNS
from chargebook.sources.sheets import read_sheet, with_sheet_rows
from chargebook.sources.tables import empty_table
from chargebook.storage.csv_sheets import VersionedCsv
from chargebook.storage.folders import VersionedFolder, write_parquet

# Lowercase values treated as true in the include column.
YES = ("yes", "y", "true", "1")

_CHANGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("was", *REGISTRY_COLUMNS)]
)


def fill_nulls_with_blanks(registry: DataFrame) -> DataFrame:
    """Replace nulls in the registry columns with empty strings, matching the CSV representation."""
    return registry.fillna("", list(REGISTRY_COLUMNS))


def filter_named_rows(registry: DataFrame) -> DataFrame:
    """Keep rows that have a hospital name and replace nulls with empty strings."""
    return fill_nulls_with_blanks(registry.where(is_filled("hospital_name")))


def is_included() -> Column:
    """Return whether the row's file is marked for fetching."""
    return lower(strip("include")).isin(*YES)


def noted_file() -> Column:
    """Return the base name of ``local_path``, or null if blank. The path may be from any machine."""
    return when(is_filled("local_path"), base_name("local_path"))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploaded CSVs into the current schema, keeping named rows and numbering them by ``position``."""
    named_rows = F.filter("rows", lambda row: is_filled(row["hospital_name"]))
    sheets = with_sheet_rows(uploads, "body", REGISTRY_COLUMNS)
    exploded = sheets.select("upload_id", posexplode(named_rows))
    return exploded.selectExpr("upload_id", "pos + 1 AS position", "col.*")


def row_digest() -> Column:
    """Return an MD5 hash of the 13 registry columns, treating nulls as empty strings."""
    return md5(to_json(array(*(coalesce(name, lit("")) for name in REGISTRY_COLUMNS))))


class RegistryStore:
    """Stores the registry as versioned CSV snapshots under ``root``; users edit the latest one.

    Between snapshots, a long-running job saves only the rows it has changed. A change applies only
    if the row still matches what the job read, so concurrent manual edits are never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._editions = VersionedCsv(spark, root)

    def exists(self) -> bool:
        """Return whether a snapshot has been saved."""
        return self._editions.current() is not None

    def has_progress(self) -> bool:
        """Return whether incremental changes have been saved since the latest snapshot."""
        return bool(self._progress().versions())

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot and apply the incremental changes saved since.

        If no snapshot exists, start from ``default``, or from an empty registry if none is given.
        """
        if snapshot_path := self._editions.current():
            snapshot = read_sheet(self._spark, snapshot_path, REGISTRY_COLUMNS)
        else:
            snapshot = (
                empty_table(self._spark, "source_registry")
                if default is None
                else default
            )
        progress = self._progress()
        if not (versions := progress.versions()):
            return snapshot
        latest_change = max_by(struct(*REGISTRY_COLUMNS), "version").alias("now")
        changes = (
            progress.read("rows", _CHANGE_SCHEMA, versions)
            .groupBy("was")
            .agg(latest_change)
        )
        joined = null_safe_join(
            snapshot.withColumn("was", row_digest()), changes, ["was"], "left"
        )
        merged_columns = {
            name: coalesce(f"now.{name}", name) for name in REGISTRY_COLUMNS
        }
        return joined.withColumns(merged_columns).select(*snapshot.columns)

    def save(self, registry: DataFrame, *sort_columns: str) -> str:
        """Write the registry, sorted by ``sort_columns``, as a new snapshot and return its directory."""
        return self._editions.save(
            registry.orderBy(*sort_columns).select(*REGISTRY_COLUMNS)
        )

    def save_progress(self, changes: DataFrame) -> None:
        """Save changed rows, each keyed by its previous ``row_digest`` in the ``was`` column."""
        progress = self._progress()
        with progress.new_version() as version:
            write_parquet(
                changes.select(*_CHANGE_SCHEMA.names), progress.path("rows", version)
            )

    def _progress(self) -> VersionedFolder:
        next_version = VersionedFolder(self._spark, self._root).next_number()
        return VersionedFolder(self._spark, f"{self._root}/progress/{next_version}")
