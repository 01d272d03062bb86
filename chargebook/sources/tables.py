"""Input tables, each stored as ``<folder>/<name>.parquet`` and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from chargebook.errors import JobError
from chargebook.schema import REGISTRY_COLUMNS, TIDY_SCHEMA
from chargebook.storage.folders import exists
from chargebook.storage.price_store import PriceStore

BYTES_PER_BATCH = 256 << 30

_TALL_FEED_COLUMNS = """
    hospital_name last_updated_on description code_1 code_1_type code_2 code_2_type code_3
    code_3_type modifiers setting billing_class gross discounted_cash min_charge max_charge notes
    payer_name plan_name negotiated_dollar negotiated_percentage negotiated_algorithm methodology
    estimated_amount median_amount percentile_10 percentile_90 allowed_count
""".split()

SCHEMAS = {
    # Manually maintained list of websites to crawl.
    "health_systems": "row_no long, system string, domain string, notes string",
    # Raw HTTP responses for each site's pointer file.
    "pointer_responses": (
        "response_id long, domain string, fetched_at timestamp, base_url string, status int, "
        "error string, body string"
    ),
    # The provenance registry; row_no increases in row order.
    "source_registry": "row_no long, "
    + ", ".join(f"{name} string" for name in REGISTRY_COLUMNS),
    # User-submitted registry sheets, one raw CSV document per row.
    "registry_uploads": "upload_id long, body string",
    # Downloaded files, byte for byte.
    "raw_files": "file_name string, mrf_url string, fetched_at timestamp, content binary",
    # Large CSV price files, one record per row.
    "mrf_records": "source_file string, record_no long, record_text string",
    # Data records from tall-format files, split into columns but not cleaned.
    "tall_rows": (
        "row_id long, source_file string, received_at timestamp, "
        + ", ".join(f"{name} string" for name in _TALL_FEED_COLUMNS)
    ),
    # The tidy table, one row per price.
    "charges": TIDY_SCHEMA,
}


def table_path(folder: str, table_name: str) -> str:
    """Return the table's path, which may be a Parquet file or a folder of Parquet files."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table, raising ``JobError`` if it does not exist."""
    table = read_optional_table(spark, folder, table_name)
    if table is None:
        raise JobError(
            f"The table {table_name} is missing: there is no {table_path(folder, table_name)}."
        )
    return table


def read_optional_table(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame | None:
    """Read an input table, or return ``None`` if it does not exist.

    The tidy table falls back to a price store at ``<folder>/charges``.
    """
    path = table_path(folder, table_name)
    if exists(spark, path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    store = PriceStore(spark, f"{folder}/charges")
    return store.read() if table_name == "charges" and store.has_loads() else None


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.createDataFrame([], SCHEMAS[table_name]).limit(0)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that process a backlog in batches without skipping old files."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return options | {"maxFilesPerTrigger": str(files_per_batch)}
    return options | {"maxBytesPerTrigger": str(BYTES_PER_BATCH)}


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a stream that picks up Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **file_stream_options(files_per_batch)
    )
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(folder, f"{{{table_name}}}"))
