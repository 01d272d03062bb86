"""Load inputs from a path, which may be a Parquet table or plain files maintained by a team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from chargebook.errors import JobError
from chargebook.functions.text import empty_as_null
from chargebook.schema import REGISTRY_COLUMNS
from chargebook.sources.price_files import DownloadedFiles, PriceFiles, RecordTableFiles
from chargebook.sources.raw_files import list_files
from chargebook.sources.sheets import read_sheet
from chargebook.sources.tables import SCHEMAS
from chargebook.storage.folders import exists


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise JobError(f"{path} is missing. It should hold {description}.")


def load_input_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the input table ``table_name``."""
    _require_path_exists(spark, path, f"the table {table_name}")
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_sites(spark: SparkSession, path: str) -> DataFrame:
    """Load the site list. In a CSV sheet, an empty ``system`` falls back to ``hospital_name``."""
    _require_path_exists(
        spark, path, "the list of sites, with the columns system and domain"
    )
    if _is_parquet_path(path):
        return load_input_table(spark, path, "health_systems")
    sheet = read_sheet(spark, path, ("system", "domain", "notes", "hospital_name"))
    system = coalesce(empty_as_null("system"), "hospital_name")
    return sheet.withColumn("system", system).drop("hospital_name")


def load_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load the source registry from a Parquet table or a CSV sheet."""
    _require_path_exists(spark, path, "a registry of sources")
    if _is_parquet_path(path):
        return load_input_table(spark, path, "source_registry")
    return read_sheet(spark, path, REGISTRY_COLUMNS)


def load_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Load downloads from a Parquet table, a folder or a single file."""
    return (
        load_input_table(spark, path, "raw_files")
        if _is_parquet_path(path)
        else list_files(spark, path)
    )


def load_price_files(spark: SparkSession, path: str) -> PriceFiles:
    """Load CSV price files from the downloads or the Parquet table of records at ``path``."""
    _require_path_exists(spark, path, "price files")
    if _is_parquet_path(path) and "record_text" in spark.read.parquet(path).columns:
        return RecordTableFiles(load_input_table(spark, path, "mrf_records"))
    return DownloadedFiles(load_raw_files(spark, path))
