"""Shared helpers for corpus operators: word patterns, row keys and materialisation.

A documents table has an integer ``doc_id``, a ``text`` and any number of other columns. Null text
is treated as empty. Ids may be null or duplicated, and each row is still a separate document.
*Corpus order* sorts by id with nulls last, breaking ties by a digest of the row.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    md5,
    regexp_replace,
    spark_partition_id,
    struct,
    to_json,
)

from chargebook.operators.partitions import numbered, spread
from chargebook.session import checkpoint, checkpoint_with_metrics, temporary_settings
from chargebook.sources.tables import table_path
from chargebook.storage.folders import staged

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
# Matches any run of whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# A materialised result never rereads its shuffle files, so they can be cleaned up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spread(spark.read.parquet(table_path(data_dir, "documents")), "doc_id")


def text_or_empty(column: str = "row.text") -> Column:
    """Coalesce null text to an empty string. The default column matches ``to_keyed_rows``."""
    return coalesce(col(column).cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_SPACE, " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for operators that process documents independently."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``: a unique key increasing in corpus order, and the row as a struct.

    The struct prevents name collisions with an operator's intermediate columns. The key is
    ``doc_id`` unless that column contains nulls or duplicates; checking this requires scanning it.
    """
    row = struct("*").alias("row")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.select(col("doc_id").cast("long").alias("key"), row)
    # The last sort key lets a large group of identical rows be split across tasks.
    sort_keys = [asc_nulls_last("row.doc_id"), md5(to_json("row")), col("task")]
    rows = docs.select(row, spark_partition_id().alias("task"))
    return numbered(rows, "key", *sort_keys).select("key", "row")


def with_results(rows: DataFrame, /, *names: str, **results: Column) -> DataFrame:
    """Flatten ``row`` and append the result columns, replacing input columns of the same name."""
    results = {name: col(name) for name in names} | results
    input_cols = rows.schema["row"].dataType.names
    output_cols = {
        pos: name for pos, name in enumerate(input_cols) if name.lower() not in results
    }
    output_cols |= dict(enumerate(results, start=len(input_cols)))
    # Select columns by position, and individually so that unused ones are pruned before a shuffle.
    flat = rows.select("row.*", *results.values())
    flat = flat.toDF(*(f"_{pos}" for pos in range(len(flat.columns))))
    return flat.select(
        *(col(f"_{pos}").alias(name) for pos, name in output_cols.items())
    )


def saved(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting at creation, so create a new one.
        return checkpoint(rows.select("*"))


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint like ``saved`` and also return the named aggregates (0 for empty input)."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        checkpointed, metric_values = checkpoint_with_metrics(rows, **metrics)
    return checkpointed, {name: metric_values.get(name) or 0 for name in metrics}


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``saved``, for large data: stage it as Parquet in shared storage, deleted on exit."""
    with ExitStack() as stack:
        with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            table = stack.enter_context(staged(rows))
        yield table


def repartition_for_write(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance a small result by ``key`` to avoid writing one small file per upstream task."""
    return rows.hint("rebalance", key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
