"""End-to-end pipeline: discover, verify, parse, report and sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, zeroifnull

from chargebook.analysis.reports import (
    HOSPITAL_SUMMARY_INPUT_COLUMNS,
    summarise_hospitals,
)
from chargebook.functions.payers import PAYER_RULES, PayerRule
from chargebook.operators.joins import MaterialisedFrame
from chargebook.parsing.unpivot import map_columns
from chargebook.plans.parse import parse_files
from chargebook.plans.progress import log
from chargebook.plans.sample import ROWS_PER_HOSPITAL, export_sample
from chargebook.plans.sources import discover, verify_downloads
from chargebook.provenance.downloads import DEFAULT_RAW_FOLDER
from chargebook.provenance.registry import RegistryStore, is_included
from chargebook.session import checkpoint_with_metrics
from chargebook.sources.price_files import DownloadedFiles
from chargebook.storage.csv_sheets import VersionedCsv
from chargebook.storage.price_store import PriceStore


def refresh(
    health_systems_df: DataFrame,
    responses_df: DataFrame,
    registry_df: DataFrame | None,
    raw_files_df: DataFrame,
    run_folder: str,
    rows_per_hospital: int = ROWS_PER_HOSPITAL,
    raw_folder: str = DEFAULT_RAW_FOLDER,
    rules: Sequence[PayerRule] = PAYER_RULES,
) -> DataFrame:
    """Run each stage on the previous stage's stored output and return a one-row summary.

    Outputs are written to ``discovered``, ``registry``, ``charges``, ``report`` and ``sample`` under
    ``run_folder``. Rerunning with the same folder resumes the run, reusing the completed discovery,
    verified rows and stored files.
    """
    spark = raw_files_df.sparkSession
    discovery_store = RegistryStore(spark, f"{run_folder}/discovered")
    if not discovery_store.exists():
        discover(health_systems_df, responses_df, discovery_store, registry_df)
    registry_store = RegistryStore(spark, f"{run_folder}/registry")
    verified_df = verify_downloads(
        raw_files_df, registry_store, discovery_store.read(), raw_folder=raw_folder
    )

    files = DownloadedFiles(raw_files_df)
    price_store = PriceStore(spark, f"{run_folder}/charges")
    maps = map_columns(files)
    load = parse_files(files, price_store, rules=rules, maps=maps)
    with price_store.for_several_scans(*HOSPITAL_SUMMARY_INPUT_COLUMNS) as prices_df:
        report_df, metrics = checkpoint_with_metrics(
            summarise_hospitals(prices_df),
            tidy_rows=zeroifnull(F.sum("n_rows")),
            hospitals=count("*"),
        )
    folder = VersionedCsv(spark, f"{run_folder}/report").save(
        report_df.orderBy("hospital_name")
    )
    log.info(
        "Wrote the report on %s hospitals to %s.", f"{metrics['hospitals']:,}", folder
    )
    sample_csv = VersionedCsv(spark, f"{run_folder}/sample")
    # Sample only stored files: sampling reads just the start of a file and would miss corrupt archives.
    parsed_maps = MaterialisedFrame(
        maps.rows.join(price_store.stored_files(), "source_file", "left_semi")
    )
    sample_df = export_sample(files, sample_csv, rows_per_hospital, rules, parsed_maps)

    totals = {
        "files_parsed": price_store.stored_files().count(),
        # Failed files are retried on every run, so the latest load includes all failures.
        "files_failed": load.failures().count(),
        **metrics,
        "sample_rows": sample_df.count(),
    }
    return verified_df.agg(
        count("*").alias("registry_rows"),
        count_if(is_included()).alias("included_rows"),
        expr("count_if(status = 'ok') AS ok_rows"),
        *(lit(total).cast("long").alias(name) for name, total in totals.items()),
    )
