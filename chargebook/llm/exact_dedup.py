"""Exact deduplication in three stages, so a duplicate group is never shuffled whole to one task.

1. Each task partially aggregates the duplicates it reads.
2. Partial results are aggregated by digest and salt, where each salt covers a subset of the tasks.
3. The per-salt results, at most ``salts`` rows per text, are aggregated by digest.

Every stage includes the full content in its grouping key, so a hash collision never causes
different texts to be treated as duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, spark_partition_id

from chargebook.llm.corpus import (
    to_keyed_rows,
    saved,
    collapse_whitespace,
    text_or_empty,
    with_results,
)
from chargebook.operators.joins import null_safe_join


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(content, 256)


def mark_exact_copies(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Mark exact duplicates, adding ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are compared, and ``digest`` is computed, after collapsing each whitespace run to a single
    space. Exactly one row per group is ``kept``: the first in corpus order, whose id is
    ``keep_id``. Identical rows are therefore kept once, and a row with a null id is kept only if
    none of its duplicates has an id.

    Null and empty texts form one group. Texts are compared in full regardless of length. Empty
    input returns no rows, and result columns replace input columns of the same name.
    """
    rows = to_keyed_rows(docs).withColumn(
        "content", collapse_whitespace(text_or_empty())
    )
    rows = rows.withColumn("digest", digest(col("content")))
    canonical = saved(_deduplicate_by_content(rows, salts))

    if canonical.groupBy("digest").count().where("count > 1").isEmpty():
        # There are no hash collisions, so the digest alone is a safe join key.
        marked = null_safe_join(
            rows, canonical.where("group_size > 1"), ["digest"], "left"
        )
    else:
        contents = rows.select(col("key").alias("keep_key"), "content")
        marked = null_safe_join(
            rows, canonical.join(contents, "keep_key"), ["digest", "content"]
        )
    return with_results(
        marked,
        keep_id=coalesce("keep_id", "row.doc_id"),
        group_size=coalesce("group_size", lit(1)),
        kept=coalesce("keep_key", "key") == col("key"),
        digest=col("digest"),
    )


def _deduplicate_by_content(rows: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content. Stage 1 is Spark's partial aggregation for stage 2."""

    def aggregate_duplicates(candidates: DataFrame, *group_cols: str) -> DataFrame:
        return candidates.groupBy(*group_cols, "content").agg(
            F.min("keep_key").alias("keep_key"),
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )

    salted = rows.select(
        "digest",
        "content",
        (spark_partition_id() % salts).alias("salt"),
        col("key").alias("keep_key"),
        col("row.doc_id").alias("keep_id"),
        lit(1).alias("group_size"),
    )
    return aggregate_duplicates(
        aggregate_duplicates(salted, "digest", "salt"), "digest"
    ).drop("content")
