"""Write parse run reports and query the run history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    when,
)

from chargebook.functions.payers import PayerRule
from chargebook.plans.progress import log, log_examples
from chargebook.storage.price_store import Load, PriceStore


def summarise_attempted_files(load: Load, rules: Sequence[PayerRule]) -> DataFrame:
    """Return ``load.files()`` with each file's unmapped payer names and their row counts."""
    is_unmapped = (col("payer_name") != "") & ~col("payer_name").isin(
        [r.name for r in rules]
    )
    entries = collect_list(when(is_unmapped, struct("payer_name", "n_rows")))
    return load.files(map_from_entries(entries).alias("unmapped_payers"))


def report_run(
    store: PriceStore,
    n_rows: int,
    attempted_df: DataFrame,
    **excluded_by_outcome: DataFrame,
) -> None:
    """Save the outcome of every file and log the counts.

    ``excluded_by_outcome`` holds the names of files that were not attempted, keyed by outcome.
    """
    outcomes_df = attempted_df.selectExpr(
        "source_file AS file_name",
        "if(failure IS NULL, 'parsed', 'failed') AS outcome",
        "failure AS reason",
        "n_rows",
        "if(failure IS NULL, nvl(unknown_columns, array()), NULL) AS unknown_columns",
        "if(failure IS NULL, unmapped_payers, NULL) AS unmapped_payers",
    )
    for outcome, names_df in excluded_by_outcome.items():
        excluded_df = names_df.toDF("file_name").withColumns(
            {"outcome": lit(outcome), "n_rows": lit(0)}
        )
        outcomes_df = outcomes_df.unionByName(excluded_df, allowMissingColumns=True)
    folder, counts = store.reports.save(outcomes_df)

    summary = ", ".join(f"{count:,} {outcome}" for outcome, count in counts.items())
    log.info(
        "Stored %s prices. Files: %s. The report is in %s.",
        f"{n_rows:,}",
        summary,
        folder,
    )
    report_df = store.reports.read(last_only=True)
    if counts["failed"]:
        title = f"{counts['failed']:,} files gave no prices. All are listed in {folder}; the first:"
        failed_df = report_df.where("outcome = 'failed'").select("file_name", "reason")
        log_examples(logging.WARNING, title, failed_df.orderBy("file_name"))
    unmapped_payers_df = rank_unrecognised_payers(report_df).drop("run_no")
    log_examples(
        logging.INFO,
        "The commonest payer names that no rule matched:",
        unmapped_payers_df,
    )


def get_run_history(reports_df: DataFrame) -> DataFrame:
    """Return the run reports with a sorted ``unmapped_names`` array for each file."""
    unmapped_names = sort_array(map_keys("unmapped_payers"))
    return reports_df.withColumn("unmapped_names", unmapped_names).drop(
        "unmapped_payers"
    )


def rank_unrecognised_payers(reports_df: DataFrame) -> DataFrame:
    """Return each run's unmapped payer names, ordered by descending price count."""
    return (
        reports_df.select(
            "run_no", explode("unmapped_payers").alias("payer_name", "n_prices")
        )
        .groupBy("run_no", "payer_name")
        .agg(F.sum("n_prices").alias("n_prices"))
        .orderBy("run_no", desc("n_prices"), "payer_name")
    )
