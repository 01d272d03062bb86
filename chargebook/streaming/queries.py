"""Named queries that run each streaming job until all available input is processed.

Each function takes the folder containing the input tables and returns one DataFrame. Pass the
``root`` of an earlier run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.functions.payers import DEFAULT_PAYER_VOCABULARY, PayerVocabulary
from chargebook.session import new_work_dir
from chargebook.sources.tables import read_table, stream_table
from chargebook.storage.price_store import PriceStore
from chargebook.streaming import arrivals


def stream_parse_files(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    payers: PayerVocabulary = DEFAULT_PAYER_VOCABULARY,
) -> DataFrame:
    """Parse downloaded files into the price store as they arrive and return the tidy table."""
    store = PriceStore(spark, root or new_work_dir(spark, "charges"))
    raw_files = stream_table(spark, tables, "raw_files")
    arrivals.parse_arriving_files(raw_files, store, rules=payers.rules)
    return store.read()


def stream_discovery_health(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Return daily counts of pointer file requests by outcome."""
    root = root or new_work_dir(spark, "requests")
    return arrivals.aggregate_daily_outcomes(
        stream_table(spark, tables, "pointer_responses"), root
    ).update()
