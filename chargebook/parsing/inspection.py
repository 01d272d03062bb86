"""Inspect price files before and after parsing: structure, size, and data that is not extracted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    octet_length,
    size,
    when,
)

from chargebook.functions.csv_text import is_blank_record, split_cells
from chargebook.functions.files import ein_in_name, has_suffix, is_accepted, suffix
from chargebook.functions.text import clean
from chargebook.operators.joins import MaterialisedFrame, null_safe_join
from chargebook.parsing.columns import classify_header_columns, wide_columns
from chargebook.parsing.layouts import describe_files, stated
from chargebook.parsing.unpivot import classify_records, map_columns
from chargebook.session import checkpoint
from chargebook.sources.price_files import DownloadedFiles, PriceFiles, RecordTableFiles
from chargebook.sources.raw_files import inspect_archives

RECORD_OUTCOMES = ("preamble", "blank", "no_code", "no_price", "priced")

# Aggregate expression that collects a file's unknown columns in header order.
_UNKNOWN_COLUMNS = "sort_array(collect_list(if(role = 'unknown', struct(column_no, column_name), NULL)))"


def list_raw_files(raw_files: DataFrame) -> DataFrame:
    """List each file's EIN and whether the parser accepts it, using only the file name."""
    return raw_files.select(
        "file_name",
        suffix("file_name").alias("suffix"),
        is_accepted("file_name").alias("accepted"),
        ein_in_name("file_name").alias("hospital_ein"),
    )


def list_zip_members(raw_files: DataFrame) -> DataFrame:
    """List the members of each ``*.zip`` file and identify which one is the price file."""
    return inspect_archives(raw_files.where(has_suffix("file_name", "zip")))


def _get_data_records(files: PriceFiles, headers: MaterialisedFrame) -> DataFrame:
    """Return the non-blank records that follow each file's header."""
    non_blank = files.records().where(~is_blank_record(col("record_text")))
    return null_safe_join(non_blank, headers.for_join(), ["source_file"]).where(
        "record_no > header_no"
    )


def extract_data_cells(files: PriceFiles) -> DataFrame:
    """Split data records into text cells, without trimming them or matching the header width."""
    headers = MaterialisedFrame(
        describe_files(files).select("source_file", "header_no")
    )
    return _get_data_records(files, headers).select(
        col("source_file").alias("file_name"),
        "record_no",
        split_cells(col("record_text")).alias("cells"),
    )


def inspect_file_structure(files: DownloadedFiles) -> DataFrame:
    """Summarise metadata, layout and header per file, plus payers and unknown columns if wide."""
    has_header = col("header_no").isNotNull()
    metadata_keys = ("hospital_name", "last_updated_on", "version")
    file_columns = (
        "size_bytes",
        "zip_member",
        *metadata_keys,
        "layout",
        "header_no",
        "n_columns",
    )
    file_info = describe_files(files).withColumns(
        {key: when(has_header, stated(key)) for key in metadata_keys}
    )
    # The collected sets are bounded by the size of a single header record.
    header_stats = (
        classify_header_columns(file_info, *file_columns)
        .groupBy("source_file", *file_columns)
        .agg(
            expr("size(collect_set(payer_name)) AS n_payers"),
            expr("size(collect_set(payer_name || '|' || plan_name)) AS n_plans"),
            expr("int(count(payer_name)) AS n_payer_columns"),
            expr(f"{_UNKNOWN_COLUMNS}.column_name AS unknown_columns"),
        )
    )
    wide_only_exprs = (
        f"if(layout = 'wide', {name}, NULL) AS {name}"
        for name in ("n_payers", "n_plans", "n_payer_columns", "unknown_columns")
    )
    return header_stats.selectExpr(
        "source_file AS file_name", *file_columns, *wide_only_exprs
    )


def compute_file_profiles(files: PriceFiles) -> DataFrame:
    """Count each file's bytes, columns, rows and ragged rows; mark headerless files ``failed``."""
    file_info = describe_files(files)
    if isinstance(files, RecordTableFiles):
        size_bytes = F.sum(octet_length("record_text") + 1).alias("size_bytes")
        file_sizes = files.rows.groupBy("source_file").agg(size_bytes)
        file_info = file_info.drop("size_bytes").join(file_sizes, "source_file")
    headers = MaterialisedFrame(
        file_info.select(
            "source_file", "size_bytes", "layout", "header_no", "n_columns"
        )
    )
    is_ragged = size(split_cells(col("record_text"))) != col("n_columns")
    records = _get_data_records(files, headers).select(
        *headers.rows.columns, is_ragged.alias("is_ragged")
    )
    counts = checkpoint(
        records.unionByName(headers.rows, allowMissingColumns=True)
        .groupBy(*headers.rows.columns)
        .agg(
            count("is_ragged").alias("n_rows"), count_if("is_ragged").alias("n_ragged")
        )
    )
    corrupt = files.damaged(counts.where("header_no IS NOT NULL AND n_rows = 0"))
    is_ok = "header_no IS NOT NULL AND damaged IS NULL"
    profile_columns = ("layout", "n_columns", "n_rows", "n_ragged")
    flagged = counts.join(
        corrupt.withColumn("damaged", lit(True)), "source_file", "left"
    )
    return flagged.selectExpr(
        "source_file AS file_name",
        "size_bytes",
        f"if({is_ok}, 'ok', 'failed') AS status",
        *(f"if({is_ok}, {name}, NULL) AS {name}" for name in profile_columns),
    )


def find_files_without_prices(files: DownloadedFiles) -> DataFrame:
    """Return the files that yield no prices, each with its URL and an actionable ``reason``."""
    column_maps = map_columns(files)
    files_with_prices = (
        classify_records(files.records(), column_maps)
        .groupBy("source_file")
        .agg(expr("any(fate = 'priced') AS has_price"))
        .where("has_price")
    )
    url_expr = (
        "mrf_url" if "mrf_url" in files.rows.columns else "string(NULL) AS mrf_url"
    )
    failures = checkpoint(
        files.rows.selectExpr("file_name AS source_file", url_expr)
        .join(files_with_prices, "source_file", "left_anti")
        .join(column_maps.rows, "source_file")
        .selectExpr("source_file", "mrf_url", "nvl(failure, 'no_prices') AS failure")
    )
    flagged = flag_corrupt_archives(failures, files)
    return flagged.selectExpr(
        "source_file AS file_name", "mrf_url", "failure AS reason"
    )


def flag_corrupt_archives(
    outcomes: DataFrame,
    files: PriceFiles,
    recheck_condition: str = "failure = 'no_prices'",
) -> DataFrame:
    """Set ``failure`` to ``bad_zip`` for corrupt archives.

    A corrupt archive yields no records, so only the few archives without prices are rechecked.
    """
    corrupt = files.damaged(outcomes.where(recheck_condition))
    flagged = outcomes.join(
        corrupt.withColumn("damage", lit("bad_zip")), "source_file", "left"
    )
    return flagged.withColumn("failure", coalesce("damage", "failure")).drop("damage")


def reconcile_records(files: PriceFiles) -> DataFrame:
    """Count each tall or wide file's records by outcome: priced, or the reason for skipping."""
    counts = (
        expr(f"count_if(fate = '{outcome}') AS n_{outcome}")
        for outcome in RECORD_OUTCOMES
    )
    classified = classify_records(files.records(), map_columns(files))
    return classified.groupBy("source_file", "layout").agg(
        count("*").alias("n_records"), *counts
    )


def unknown_columns(files: PriceFiles) -> DataFrame:
    """Report unrecognised columns in wide files, with a non-blank count and an example value."""
    file_columns = ("source_file", "hospital_name")
    unknown_by_file = MaterialisedFrame(
        wide_columns(describe_files(files), *file_columns, "header_no")
        .groupBy(*file_columns, "header_no")
        .agg(expr(f"{_UNKNOWN_COLUMNS} AS unknown"))
        .where("size(unknown) > 0")
    )
    # Add a placeholder record per file so that files with no data records are still reported.
    return (
        _get_data_records(files, unknown_by_file)
        .unionByName(unknown_by_file.rows, allowMissingColumns=True)
        .withColumn("cells", split_cells(col("record_text")))
        .select(*file_columns, "record_no", "cells", inline("unknown"))
        .withColumn("value", clean(get("cells", "column_no")))
        .groupBy("source_file", "column_no", "column_name", "hospital_name")
        .agg(
            count("value").alias("n_filled"),
            expr("min_by(value, if(value IS NULL, NULL, record_no)) AS example_value"),
        )
    )
