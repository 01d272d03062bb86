"""CSV outputs that people open, edit and share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from chargebook.storage.folders import VersionedFolder, create_writer

# Spark's defaults escape quotes with a backslash and trim values, which spreadsheets misread.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV part files with headers to a new folder, encoding nested columns as JSON.

    Reading the part files in name order preserves the row order.
    """
    json_cols = {
        name: to_json(rows[name]) for name, dtype in rows.dtypes if dtype.endswith(">")
    }
    create_writer(rows.withColumns(json_cols), folder).save(
        format="csv", **_CSV_WRITE_OPTIONS
    )


class VersionedCsv:
    """A versioned CSV output. The latest version is current; older ones are kept as history."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = VersionedFolder(spark, root)

    def save(self, rows: DataFrame) -> str:
        """Write a new version atomically and return its folder."""
        with self._folder.new_version() as version:
            write_csv(rows, self._folder.path("editions", version))
        return self._folder.path("editions", version)

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        versions = self._folder.versions()
        return self._folder.path("editions", versions[-1]) if versions else None
