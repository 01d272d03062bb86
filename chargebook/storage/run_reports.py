"""Complete, immutable reports of every parse run, stored alongside the tidy table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructType

from chargebook.storage.folders import VersionedFolder, write_parquet

OUTCOMES = ("parsed", "failed", "skipped", "ignored")

_REPORT_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("outcome", "string")
    .add("reason", "string")
    .add("n_rows", "long")
    .add("unknown_columns", ArrayType(StringType()))
    .add("unmapped_payers", MapType(StringType(), LongType()))
)


class RunReports:
    """Reports with one row per run and file: ``outcome``, failure ``reason`` and ``n_rows``.

    Parsed files also have ``unknown_columns`` and ``unmapped_payers``, which maps each payer name
    that matched no rule to its price count.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = VersionedFolder(spark, root)

    def save(self, files: DataFrame) -> tuple[str, dict[str, int]]:
        """Write a new run report and return its folder and the file count per outcome."""
        metrics = Observation()
        counts = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
        with self._folder.new_version() as version:
            folder = self._folder.path("files", version)
            write_parquet(
                files.select(*_REPORT_SCHEMA.names).observe(metrics, *counts), folder
            )
        return folder, metrics.get

    def read(self, last_only: bool = False) -> DataFrame:
        """Read all run reports, or only the latest, with a 1-based ``run_no``."""
        versions = self._folder.versions()
        files = self._folder.read(
            "files", _REPORT_SCHEMA, versions[-1:] if last_only else versions
        )
        run_no = "int(substring_index(version, '-', 1)) + 1 AS run_no"
        return files.selectExpr(run_no, *_REPORT_SCHEMA.names)
