"""Named queries on price files and on the feed of tall rows.

Each function takes the directory containing the input tables and returns a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.functions.payers import DEFAULT_PAYER_VOCABULARY, PayerVocabulary
from chargebook.parsing import (
    columns,
    inspection,
    layouts,
    normalise,
    tall_feed,
    unpivot,
)
from chargebook.parsing.allowed_amounts import extract_file_allowed_amounts
from chargebook.sources.price_files import (
    read_downloaded_files,
    read_record_table_files,
)
from chargebook.sources.tables import read_table


def raw_folder_listing(spark: SparkSession, tables: str) -> DataFrame:
    """List each download with the EIN in its name and whether the parser accepts it."""
    return inspection.list_raw_files(read_table(spark, tables, "raw_files"))


def zip_member_choice(spark: SparkSession, tables: str) -> DataFrame:
    """Identify the price file inside each zip archive."""
    return inspection.list_zip_members(read_table(spark, tables, "raw_files"))


def csv_data_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data records of uncompressed and zipped downloads as text cells."""
    return inspection.extract_data_cells(read_downloaded_files(spark, tables))


def inspect_files(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each download's metadata, layout, header, payers and unknown columns."""
    return inspection.inspect_file_structure(read_downloaded_files(spark, tables))


def parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """List the downloads that yield no prices, each with its failure reason."""
    return inspection.find_files_without_prices(read_downloaded_files(spark, tables))


def file_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the metadata from the first two records of each large file."""
    return layouts.extract_metadata_entries(read_record_table_files(spark, tables))


def file_layouts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each large file's header position, layout and hospital metadata."""
    return layouts.summarise_layouts(read_record_table_files(spark, tables))


def record_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Count each large file's records by parsing outcome."""
    return inspection.reconcile_records(read_record_table_files(spark, tables))


def wide_header_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each header column of the large wide files by role."""
    return columns.wide_columns(
        layouts.describe_files(read_record_table_files(spark, tables))
    )


def wide_payer_column_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map the payers and plans of each large wide file to their price columns."""
    return columns.group_payer_columns(
        layouts.describe_files(read_record_table_files(spark, tables))
    )


def unknown_columns_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report unrecognised columns in large wide files, with their non-blank value counts."""
    return inspection.unknown_columns(read_record_table_files(spark, tables))


def wide_file_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Extract prices from the large wide files, before normalisation."""
    return unpivot.extract_file_prices(read_record_table_files(spark, tables), "wide")


def tall_file_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Extract prices from the large tall files, before normalisation."""
    return unpivot.extract_file_prices(read_record_table_files(spark, tables), "tall")


def file_allowed_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract allowed-amount statistics from the large wide and tall files."""
    return extract_file_allowed_amounts(read_record_table_files(spark, tables))


def code_unpivot(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the feed into one row per billing code."""
    return tall_feed.extract_row_codes(read_table(spark, tables, "tall_rows"))


def money_values(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the feed's amount columns as numbers and count the unparseable values per row."""
    return tall_feed.parse_row_amounts(read_table(spark, tables, "tall_rows"))


def tall_payer_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the feed's negotiated and estimated prices."""
    return tall_feed.extract_payer_prices(read_table(spark, tables, "tall_rows"))


def hospital_wide_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feed's gross, cash, minimum and maximum prices, deduplicated per item."""
    return tall_feed.distinct_hospital_wide_prices(
        read_table(spark, tables, "tall_rows")
    )


def allowed_amount_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feed's allowed-amount statistics as separate rate types."""
    return tall_feed.extract_feed_allowed_amounts(
        read_table(spark, tables, "tall_rows")
    )


def unmapped_payers(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Return the feed's 40 most frequent payer names that match no rule."""
    feed = read_table(spark, tables, "tall_rows")
    return tall_feed.get_top_unmapped_payers(feed, rules=payers.rules)


def payer_name_mapping(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Map each raw payer name in the feed to its canonical name."""
    return normalise.map_payer_names(
        read_table(spark, tables, "tall_rows"), payers.rules
    )


def payer_join_keys(
    spark: SparkSession, tables: str, payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY
) -> DataFrame:
    """Map each raw payer name in the feed to its join key."""
    feed = read_table(spark, tables, "tall_rows")
    return normalise.build_payer_join_keys(feed, payers.rules, payers.noise_words)


def term_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Map each setting, billing class and contracting method in the feed to its standard term."""
    feed = read_table(spark, tables, "tall_rows")
    return normalise.map_terms(
        feed.withColumnRenamed("methodology", "contracting_method")
    )


def code_type_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Map each raw code type in the feed to its standard name."""
    feed = read_table(spark, tables, "tall_rows")
    return normalise.map_code_types(feed, tall_feed.CODE_TYPE_CELLS)
