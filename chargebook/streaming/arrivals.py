"""Streaming jobs that process pointer responses and downloaded files as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from chargebook.functions.dates import utc_day
from chargebook.functions.payers import PAYER_RULES, PayerRule
from chargebook.functions.text import is_filled
from chargebook.plans.parse import parse_files
from chargebook.sources.price_files import DownloadedFiles
from chargebook.storage.price_store import PriceStore
from chargebook.streaming.tables import TotalsTable, deduplicate_stream, run_stream


def aggregate_daily_outcomes(responses: DataFrame, root: str) -> TotalsTable:
    """Count responses and distinct domains per UTC day and outcome, ignoring redeliveries.

    Each response expands into a response event and a domain event, deduplicated before summing.
    """
    status = col("status")
    outcome = (
        when(status.isNull(), "error")
        .when(status != 200, concat(lit("http-"), status.cast("string")))
        .when(is_filled("body"), "answered")
        .otherwise("empty")
    )
    events = responses.select(
        utc_day("fetched_at").alias("fetched_day"),
        outcome.alias("outcome"),
        expr("""stack(2, string(response_id), 1L, 0L, fetched_at, domain, 0L, 1L, NULL)
            AS (sighted, n_responses, n_domains, last_fetched_at)"""),
    )
    return TotalsTable(
        deduplicate_stream(events),
        root,
        ["fetched_day", "outcome"],
        n_responses=F.sum("n_responses"),
        n_domains=F.sum("n_domains"),
        last_fetched_at=F.max("last_fetched_at"),
    )


def parse_arriving_files(
    raw_files: DataFrame,
    store: PriceStore,
    interval: str | None = None,
    rules: Sequence[PayerRule] = PAYER_RULES,
) -> None:
    """Parse incoming files into the store. Stored files are skipped, so replays are idempotent."""

    def parse_batch(batch_df: DataFrame, batch_id: int) -> None:
        parse_files(DownloadedFiles(batch_df), store, rules=rules)

    run_stream(raw_files, parse_batch, store.root, interval)
