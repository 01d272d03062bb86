"""Jobs that keep the provenance registry up to date."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from chargebook.errors import JobError
from chargebook.operators.portions import in_portions, compute_batch_boundaries
from chargebook.plans.progress import log
from chargebook.provenance.discovery import DISCOVERY_ORDER, Discovery
from chargebook.provenance.downloads import (
    DEFAULT_RAW_FOLDER,
    record_downloads,
    record_failures,
    with_landed_files,
    flag_pending_downloads,
)
from chargebook.provenance.registry import (
    RegistryStore,
    is_included,
    row_digest,
    parse_uploads,
)
from chargebook.schema import REGISTRY_COLUMNS
from chargebook.session import checkpoint, checkpoint_with_metrics
from chargebook.sources.locations import load_input_table
from chargebook.sources.raw_files import list_files
from chargebook.sources.web import WebClient, download_files, request_pointer_files
from chargebook.storage.folders import exists

ROWS_PER_SAVE = 100_000
DOWNLOADS_PER_SAVE = 2000


def fetch_pointer_files(
    health_systems: DataFrame, responses_folder: str, client: WebClient
) -> None:
    """Request each site's pointer file and append the responses to a Parquet table."""
    spark, first_id = health_systems.sparkSession, 0
    if exists(spark, responses_folder):
        existing_responses = load_input_table(
            spark, responses_folder, "pointer_responses"
        )
        first_id = existing_responses.selectExpr(
            "nvl(max(response_id) + 1, 0)"
        ).first()[0]
    responses, metrics = checkpoint_with_metrics(
        request_pointer_files(health_systems, client, first_id),
        asked=count("*"),
        answered=expr("count_if(status = 200)"),
    )
    responses.write.parquet(responses_folder, mode="append", compression="zstd")
    log.info(
        "%s of %s sites answered.", f"{metrics['answered']:,}", f"{metrics['asked']:,}"
    )


def discover(
    health_systems: DataFrame,
    responses: DataFrame,
    store: RegistryStore,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge the sites' latest pointer files into the registry and save it as a new version.

    If the store has no saved version, start from ``initial`` or an empty registry.
    """
    refreshed = Discovery(health_systems, responses).refreshed(store.read(initial))
    refreshed, metrics = checkpoint_with_metrics(refreshed, rows=count("*"))
    folder = store.save(refreshed, *DISCOVERY_ORDER)
    log.info(
        "Saved %s sources to %s. Check the include column.",
        f"{metrics['rows']:,}",
        folder,
    )
    return refreshed.select(*REGISTRY_COLUMNS)


def verify_downloads(
    raw_files: DataFrame,
    store: RegistryStore,
    initial: DataFrame | None = None,
    force: bool = False,
    only: str | None = None,
    raw_folder: str = DEFAULT_RAW_FOLDER,
    rows_per_save: int = ROWS_PER_SAVE,
) -> DataFrame:
    """Record download metadata for each pending registry row and return the registry.

    ``force`` rechecks completed rows, and ``only`` limits the run to hospital names that contain
    it. Progress is saved after every ``rows_per_save`` rows, so a restart skips rows already
    marked ok without rereading their files.
    """
    rows = flag_pending_downloads(store.read(initial), raw_files, force, only)
    record_batch = partial(record_downloads, raw_folder=raw_folder)
    return _update_in_batches(
        with_landed_files(checkpoint(rows), raw_files),
        record_batch,
        store,
        rows_per_save,
    )


def fetch(
    spark: SparkSession,
    raw_folder: str,
    store: RegistryStore,
    client: WebClient,
    initial: DataFrame | None = None,
    force: bool = False,
    only: str | None = None,
) -> DataFrame:
    """Download pending files and record their metadata as ``verify_downloads`` does.

    If a download fails, the failure reason becomes the row's status and the next run retries it.
    """

    def download_and_record(batch: DataFrame) -> DataFrame:
        attempts = checkpoint(download_files(batch, raw_folder, client))
        landed = with_landed_files(batch, attempts.where("failure IS NULL"))
        return record_failures(record_downloads(landed, raw_folder), attempts)

    rows = flag_pending_downloads(
        store.read(initial), list_files(spark, raw_folder), force, only
    )
    return _update_in_batches(rows, download_and_record, store, DOWNLOADS_PER_SAVE)


def _update_in_batches(
    rows: DataFrame,
    update_batch: Callable[[DataFrame], DataFrame],
    store: RegistryStore,
    rows_per_save: int,
) -> DataFrame:
    """Update pending rows in batches, saving progress, then write a complete registry version."""
    rows, metrics = checkpoint_with_metrics(
        rows, rows=count("*"), wanted=count_if("wanted")
    )
    if not metrics["rows"]:
        raise JobError("The registry is empty. Run discovery first, or import a sheet.")
    if store.has_progress():
        store.save(rows, "row_no")

    pending, results = rows.where("wanted").withColumn("was", row_digest()), [
        rows.where("NOT wanted")
    ]
    boundaries = compute_batch_boundaries(
        pending, "row_no", metrics["wanted"], rows_per_save
    )
    with in_portions(pending, "row_no", boundaries) as (*batches, last_batch):
        for batch in batches:
            results.append(checkpoint(update_batch(batch)))
            store.save_progress(results[-1])
        results = (
            df.select("row_no", *REGISTRY_COLUMNS)
            for df in (*results, update_batch(last_batch))
        )
        rows, metrics = checkpoint_with_metrics(
            reduce(DataFrame.union, results),
            ok=expr("count_if(status = 'ok')"),
            included=count_if(is_included()),
        )
    log.info("Saved the registry to %s.", store.save(rows, "row_no"))
    log.info(
        "%s rows are ok, of %s included.",
        f"{metrics['ok']:,}",
        f"{metrics['included']:,}",
    )
    return rows


def import_uploads(uploads: DataFrame, store: RegistryStore) -> DataFrame:
    """Save manually edited sheets as a registry version and return the rows with their upload IDs."""
    rows, metrics = checkpoint_with_metrics(parse_uploads(uploads), rows=count("*"))
    folder = store.save(rows, "upload_id", "position")
    log.info("Saved %s uploaded rows to %s.", f"{metrics['rows']:,}", folder)
    return rows
