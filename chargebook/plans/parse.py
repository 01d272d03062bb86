"""Jobs that load prices into the tidy table."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from chargebook.errors import JobError
from chargebook.functions.files import has_suffix
from chargebook.functions.payers import (
    PAYER_RULES,
    PayerRule,
    PayerVocabulary,
    payer_key,
)
from chargebook.functions.text import collapse, is_filled
from chargebook.operators.joins import (
    MaterialisedFrame,
    null_safe_join,
    materialise_lookup,
)
from chargebook.operators.partitions import lies_in_runs, min_run, use_small_splits
from chargebook.operators.portions import in_portions, compute_batch_boundaries
from chargebook.parsing.inspection import compute_file_profiles, flag_corrupt_archives
from chargebook.parsing.json_files import JsonFiles, extract_json_prices
from chargebook.parsing.normalise import normalise, with_recognised_payer
from chargebook.parsing.unpivot import (
    map_columns,
    unpivot,
    unpivot_in_parts,
    unpivot_wide,
)
from chargebook.plans.history import summarise_attempted_files, report_run
from chargebook.plans.progress import log, log_examples
from chargebook.schema import TIDY_SCHEMA
from chargebook.session import checkpoint, new_work_dir
from chargebook.sources.price_files import PriceFiles
from chargebook.storage.csv_sheets import write_csv
from chargebook.storage.price_store import Load, PriceStore, gathered

FILES_PER_LOAD = 50_000
_FEWEST_FILES_PER_LOAD = 2000
# Typical record size, used to estimate the record count of a downloaded file.
_RECORD_BYTES = 300


def require_files(*file_sets: PriceFiles) -> None:
    """Raise ``JobError`` if there are no price files."""
    if all(files.rows.isEmpty() for files in file_sets):
        raise JobError("There are no CSV, text or zip price files. Fetch some first.")


def profile(**file_sets: PriceFiles) -> DataFrame:
    """Profile each set of files, using its keyword as the ``origin`` value."""
    require_files(*file_sets.values())
    profiles_per_origin = (
        compute_file_profiles(files).select(lit(origin).alias("origin"), "*")
        for origin, files in file_sets.items()
    )
    profiles_df = checkpoint(reduce(DataFrame.unionByName, profiles_per_origin))
    failed_df = (
        profiles_df.where("status = 'failed'").select("file_name").orderBy("file_name")
    )
    title = "The result marks all files as failed that are unreadable or have no header; the first:"
    log_examples(logging.WARNING, title, failed_df)
    return profiles_df


def parse_files(
    files: PriceFiles,
    store: PriceStore,
    force: bool = False,
    only: str | None = None,
    rules: Sequence[PayerRule] = PAYER_RULES,
    maps: MaterialisedFrame | None = None,
) -> Load:
    """Parse, normalise and store CSV price files.

    Files that are already stored are skipped, or overwritten if ``force`` is set. ``only`` filters
    file names by substring. A file that yields no prices is recorded with its failure reason, keeps
    its existing rows and is retried on the next run; other files are unaffected. Precomputed
    column ``maps`` may be passed, provided they cover exactly these files.
    """
    files = files.named_like(only)
    excluded_by_outcome = {"ignored": files.ignored()}
    if store.has_loads() and not force:
        stored_files_df = materialise_lookup(store.stored_files())
        excluded_by_outcome["skipped"], files = files.among(
            stored_files_df
        ).names(), files.apart_from(stored_files_df)
        maps = None
    load = store_mapped_files(files, maps or map_columns(files), store, rules)
    attempted_df = flag_corrupt_archives(summarise_attempted_files(load, rules), files)
    report_run(store, load.n_rows, attempted_df, **excluded_by_outcome)
    return load


def store_mapped_files(
    files: PriceFiles,
    maps: MaterialisedFrame,
    store: PriceStore,
    rules: Sequence[PayerRule] = PAYER_RULES,
    files_per_load: int = FILES_PER_LOAD,
) -> Load:
    """Store the prices of all ``files`` in batches, using their column maps.

    Each batch commits at most ``files_per_load`` files, so completed batches survive a restart.
    Batches of large files are shrunk if that allows their maps to be broadcast, which avoids
    shuffling the records. For small files, the shuffle is cheaper than the extra batches.
    """
    batch_size = min(
        files_per_load, max(maps.rows_per_broadcast(), _FEWEST_FILES_PER_LOAD)
    )
    if batch_size < min(files_per_load, maps.n_rows) and _has_small_files(maps):
        batch_size = files_per_load
    boundaries = compute_batch_boundaries(
        maps.rows, "source_file", maps.n_rows, batch_size
    )
    if not boundaries:
        return _store_records(files, maps, store, rules)
    with files.in_portions(boundaries) as file_batches, in_portions(
        maps.rows, "source_file", boundaries
    ) as map_batches:
        loads = (
            _store_records(*batch, store, rules)
            for batch in zip(file_batches, map(MaterialisedFrame, map_batches))
        )
        with use_small_splits(store.spark):
            return reduce(operator.add, loads)


def _has_small_files(maps: MaterialisedFrame) -> bool:
    """Return whether the average file has too few records to write without repartitioning."""
    avg_records_expr = f"avg(nvl(file_length, size_bytes / {_RECORD_BYTES}))"
    return (maps.rows.selectExpr(avg_records_expr).first()[0] or 0) < min_run(
        maps.rows.sparkSession
    )


def _store_records(
    files: PriceFiles,
    maps: MaterialisedFrame,
    store: PriceStore,
    rules: Sequence[PayerRule],
) -> Load:
    """Parse and store one batch, writing the prices of large files from the tasks that parse them.

    Prices from small files are repartitioned first, as a shuffle is cheaper than many small writes.
    """
    if _has_small_files(maps):
        return store.add(unpivot(files.records(), maps, rules), maps.rows)
    with use_small_splits(store.spark):
        wide_dfs, remaining_maps = [], maps
        if files.lie_in_runs():
            wide_maps, remaining_maps = maps.where("layout = 'wide'"), maps.where(
                "layout = 'tall'"
            )
            wide_dfs.append(
                unpivot_wide(
                    files.among(wide_maps.for_join()).records(), wide_maps, rules
                )
            )
            files = files.among(remaining_maps.for_join())
        exploded_df, deduplicated_df = unpivot_in_parts(
            files.records(), remaining_maps, rules
        )
        prices_df = reduce(
            DataFrame.unionByName, [*wide_dfs, exploded_df, gathered(deduplicated_df)]
        )
        return store.add(prices_df, maps.rows, in_place=True)


def import_prices(prices_df: DataFrame, store: PriceStore) -> Load:
    """Store a DataFrame that already has the tidy schema, leaving its values unchanged."""
    with use_small_splits(prices_df.sparkSession):
        is_clustered = lies_in_runs(prices_df, "source_file", unbroken=True)
        return store.add(prices_df, in_place=is_clustered, unbroken=is_clustered)


def read_json_files(
    raw_files: DataFrame, report_folder: str | None = None
) -> DataFrame:
    """Return the unnormalised prices from the JSON files.

    Invalid files are listed in a CSV report in ``report_folder``, which defaults to a new
    subfolder of the shared folder.
    """
    files = JsonFiles(raw_files)
    invalid_df = files.described.rows.where("failure IS NOT NULL").select(
        "source_file", "failure"
    )
    folder = report_folder or new_work_dir(raw_files.sparkSession, "invalid-json")
    write_csv(invalid_df, folder)
    title = f"{invalid_df.count():,} files are no valid JSON. All are listed in {folder}; the first:"
    log_examples(logging.WARNING, title, invalid_df.orderBy("source_file"))
    return extract_json_prices(files.items())


def parse_json_files(
    raw_files: DataFrame,
    store: PriceStore,
    force: bool = False,
    rules: Sequence[PayerRule] = PAYER_RULES,
) -> Load:
    """Parse, normalise and store JSON price files, with the same semantics as ``parse_files``."""
    raw_files = raw_files.where(has_suffix("file_name", "json"))
    excluded_by_outcome = {}
    if store.has_loads() and not force:
        stored_files_df = materialise_lookup(store.stored_files().toDF("file_name"))
        excluded_by_outcome["skipped"] = raw_files.select("file_name").join(
            stored_files_df, "file_name"
        )
        raw_files = raw_files.join(stored_files_df, "file_name", "left_anti")
    files = JsonFiles(raw_files)
    attempted_df = files.described.rows.withColumn(
        "unknown_columns", lit([]).cast("array<string>")
    )
    load = store.add(normalise(extract_json_prices(files.items()), rules), attempted_df)
    report_run(
        store,
        load.n_rows,
        summarise_attempted_files(load, rules),
        **excluded_by_outcome,
    )
    return load


def renormalise(
    prices_df: DataFrame, store: PriceStore, rules: Sequence[PayerRule] = PAYER_RULES
) -> Load:
    """Normalise and store ``prices_df`` with the current rules. It may be read from ``store`` itself."""
    load = import_prices(normalise(prices_df, rules), store)
    report_run(store, load.n_rows, summarise_attempted_files(load, rules))
    return load


def get_file_outcomes(files: PriceFiles, store: PriceStore, load: Load) -> DataFrame:
    """Return the outcome of ``load`` and current store statistics for each input or stored file.

    ``action`` is ``parsed``, ``failed``, ``skipped`` (in the input but already stored) or ``kept``.
    """
    stored_stats_df = (
        store.read()
        .groupBy("source_file")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("payer_name").alias("n_payers"),
            F.max("rate_dollar").alias("max_dollar"),
        )
    )
    input_files_df = files.names().withColumn("passed_over", lit("skipped"))
    outcome_expr = "if(failure IS NULL, 'parsed', 'failed') AS tried"
    attempted_df = load.files().selectExpr("source_file", outcome_expr)
    return (
        stored_stats_df.join(
            input_files_df.join(attempted_df, "source_file", "left"),
            "source_file",
            "full",
        )
        .fillna(0, ["n_rows", "n_payers"])
        .withColumn("action", coalesce("tried", "passed_over", lit("kept")))
        .select("source_file", "action", "n_rows", "n_payers", "max_dollar")
    )


def summarise_stored_payers(
    store: PriceStore, load: Load, vocabulary: PayerVocabulary
) -> DataFrame:
    """Return each stored payer's match status, key and counts of rows ``load`` refreshed or kept."""
    refreshed_files_df = (
        load.files()
        .where("n_rows > 0")
        .selectExpr("source_file", "true AS is_refreshed")
    )
    payer_counts_df = (
        store.read()
        .where(is_filled("payer_name"))
        .groupBy("source_file", "payer_name")
        .count()
    )
    payers_df = (
        null_safe_join(payer_counts_df, refreshed_files_df, ["source_file"], "left")
        .groupBy("payer_name")
        .agg(
            expr("sum(if(is_refreshed, count, 0)) AS n_refreshed"),
            expr("sum(if(is_refreshed, 0, count)) AS n_kept"),
        )
    )
    canonical_name = coalesce("recognised", collapse("payer_name"))
    return with_recognised_payer(payers_df, "payer_name", vocabulary.rules).select(
        "payer_name",
        col("recognised").isNotNull().alias("matched"),
        payer_key(canonical_name, vocabulary.noise_words).alias("payer_key"),
        "n_refreshed",
        "n_kept",
    )


def compact(store: PriceStore) -> DataFrame:
    """Compact the store, then read it as plain Parquet and aggregate by file and rate type."""
    for folder in store.compact():
        log.info("%s is no longer part of the table.", folder)
    log.info("%s holds just the current prices.", store.data_folder())
    reader = store.spark.read.schema(TIDY_SCHEMA)
    return (
        reader.parquet(store.data_folder(), recursiveFileLookup=True)
        .groupBy("source_file", "rate_type")
        .agg(
            count("*").alias("n_rows"),
            count("rate_dollar").alias("n_dollar"),
            count_distinct("payer_name").alias("n_payers"),
            F.min("rate_dollar").alias("min_dollar"),
            F.max("rate_dollar").alias("max_dollar"),
        )
    )
