"""Jobs exposed as named queries, each writing its outputs to a new subfolder of the shared folder.

Each function takes the folder containing the input tables and returns one DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.functions.payers import (
    DEFAULT_PAYER_VOCABULARY,
    PayerRule,
    PayerVocabulary,
)
from chargebook.plans import history, parse, refresh, reporting, sample, sources
from chargebook.provenance.registry import RegistryStore
from chargebook.session import new_work_dir
from chargebook.sources.price_files import (
    read_downloaded_files,
    read_record_table_files,
)
from chargebook.sources.tables import read_optional_table, read_table
from chargebook.storage.csv_sheets import VersionedCsv
from chargebook.storage.price_store import PriceStore

# Extra rules and noise words derived from the unrecognised payers report. The first two rules take
# precedence because those payer names contain other insurers' names as substrings.
PROPOSED_PAYERS = DEFAULT_PAYER_VOCABULARY.grown(
    rules=(
        PayerRule("Kaiserwald", words=("kaiserwald",), first=True),
        PayerRule("Nutricare", words=("nutricare",), first=True),
        PayerRule("Medicare", words=("medicre",)),
        PayerRule("Workers Compensation", phrases=("workers' comp",)),
        PayerRule("United Dental", phrases=("united dental",)),
        PayerRule("Évá Santé", phrases=("évá santé",)),
    ),
    noise_words=("ppo", "mutual"),
)


def _create_price_store(spark: SparkSession) -> PriceStore:
    return PriceStore(spark, new_work_dir(spark, "charges"))


def _create_store_from_charges(spark: SparkSession, tables: str) -> PriceStore:
    store = _create_price_store(spark)
    parse.import_prices(read_table(spark, tables, "charges"), store)
    return store


def _create_registry_store(spark: SparkSession) -> RegistryStore:
    return RegistryStore(spark, new_work_dir(spark, "registry"))


def discover_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the registry from each site's pointer file, preserving manual edits."""
    return sources.discover(
        read_table(spark, tables, "health_systems"),
        read_table(spark, tables, "pointer_responses"),
        _create_registry_store(spark),
        read_optional_table(spark, tables, "source_registry"),
    )


def fetch_verify_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Update the registry with the path, size, checksum and format of each downloaded file."""
    return sources.verify_downloads(
        read_table(spark, tables, "raw_files"),
        _create_registry_store(spark),
        read_optional_table(spark, tables, "source_registry"),
    )


def registry_csv_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import manually edited CSV files, conforming them to the current registry schema."""
    uploads_df = read_table(spark, tables, "registry_uploads")
    return sources.import_uploads(uploads_df, _create_registry_store(spark))


def profile_files(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the rows and columns of every price file, as a check between fetching and parsing."""
    return parse.profile(
        raw_files=read_downloaded_files(spark, tables),
        mrf_records=read_record_table_files(spark, tables),
    )


def parse_raw_folder(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Load the downloaded files into a new store and return the tidy table."""
    store = _create_price_store(spark)
    parse.parse_files(read_downloaded_files(spark, tables), store, rules=payers.rules)
    return store.read()


def parse_large_files(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Load the large files into a new store and return the tidy table."""
    store = _create_price_store(spark)
    parse.parse_files(read_record_table_files(spark, tables), store, rules=payers.rules)
    return store.read()


def parse_incremental(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Incrementally load new large files into the tidy table and return each file's outcome."""
    store = _create_store_from_charges(spark, tables)
    files = read_record_table_files(spark, tables)
    return parse.get_file_outcomes(
        files, store, parse.parse_files(files, store, rules=payers.rules)
    )


def parse_forced_refresh(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Reload the large files, overwriting their existing rows, and return the tidy table."""
    store = _create_store_from_charges(spark, tables)
    parse.parse_files(
        read_record_table_files(spark, tables), store, force=True, rules=payers.rules
    )
    return store.read()


def parse_run_history(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Run two incremental loads of the downloaded files and return the run history."""
    store = _create_store_from_charges(spark, tables)
    for _ in range(2):
        parse.parse_files(
            read_downloaded_files(spark, tables), store, rules=payers.rules
        )
    return history.get_run_history(store.reports.read())


def payer_rules_rollout(
    spark: SparkSession, tables: str, payers: PayerVocabulary = PROPOSED_PAYERS
) -> DataFrame:
    """Reload the large files with the extended payer rules and summarise every stored payer."""
    store = _create_store_from_charges(spark, tables)
    load = parse.parse_files(
        read_record_table_files(spark, tables), store, force=True, rules=payers.rules
    )
    return parse.summarise_stored_payers(store, load, payers)


def store_compaction(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Reload the large files, compact the store and summarise it when read as plain Parquet."""
    store = _create_store_from_charges(spark, tables)
    parse.parse_files(
        read_record_table_files(spark, tables), store, force=True, rules=payers.rules
    )
    return parse.compact(store)


def json_file_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the unnormalised prices from the downloaded JSON files."""
    return parse.read_json_files(read_table(spark, tables, "raw_files"))


def renormalise_charges(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Rewrite the tidy table to a new store using the current normalisation rules."""
    store = _create_price_store(spark)
    parse.renormalise(read_table(spark, tables, "charges"), store, payers.rules)
    return store.read()


def hospital_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hospital's last update date and its price, code, payer and plan counts."""
    return reporting.report_hospitals(read_table(spark, tables, "charges"))


def charges_sql_query(
    spark: SparkSession, tables: str, sql: str = reporting.OFFICE_VISIT_SQL
) -> DataFrame:
    """Run ad hoc SQL on the tidy table. The default query returns office visit prices by payer."""
    return reporting.run_sql(read_table(spark, tables, "charges"), sql)


def charges_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the tidy table, quarantine invalid rows and return violation counts per file."""
    quarantine_folder = new_work_dir(spark, "quarantine")
    return reporting.validate(read_table(spark, tables, "charges"), quarantine_folder)


def sample_export(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Export the first 2,000 normalised prices of each hospital with a large file."""
    sample_csv = VersionedCsv(spark, new_work_dir(spark, "sample"))
    return sample.export_sample(
        read_record_table_files(spark, tables), sample_csv, rules=payers.rules
    )


def full_refresh_run(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Run the full pipeline and return the run summary."""
    return refresh.refresh(
        read_table(spark, tables, "health_systems"),
        read_table(spark, tables, "pointer_responses"),
        read_optional_table(spark, tables, "source_registry"),
        read_table(spark, tables, "raw_files"),
        new_work_dir(spark, "refresh"),
        rules=payers.rules,
    )
