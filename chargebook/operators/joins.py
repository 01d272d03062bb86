"""Skew-tolerant joins, with broadcast decisions based on measured rather than estimated size."""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from chargebook.session import checkpoint_with_metrics

BROADCAST_SETTING = "spark.chargebook.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

ROWS_PER_TILE = 500


def null_safe_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``rows``.

    Use this instead of a window over ``keys``, which would sort a hot key's rows in one task.
    Adaptive query execution (AQE) splits skewed join partitions, but only if both sides come
    directly from a shuffle and no later step relies on the join's partitioning. Null-safe keys
    hash differently from grouping keys, so both hold even between aggregations on the same keys.
    """
    renamed = summary.withColumnsRenamed({key: f"_summary_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"`{key}` <=> `_summary_{key}`" for key in keys))
    return rows.join(renamed, join_condition, how).drop(
        *(f"_summary_{key}" for key in keys)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Run a salted inner join for keys that may be hot on both sides. Each side is read twice.

    AQE detects skew from a partition's input size, so it misses partitions whose output explodes.
    Salting both sides splits a hot key's matches into a grid of tiles distributed across all tasks.
    """

    def count_salt_buckets(rows: DataFrame, salt_col: str) -> DataFrame:
        return rows.groupBy(key).agg(ceil(count("*") / rows_per_tile).alias(salt_col))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            null_safe_join(rows, grid, [key])
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(replica_col, expr(f"explode(sequence(0, {replica_col} - 1))"))
            .repartition(n_partitions, *grid.columns)
        )

    grid = count_salt_buckets(left, "_across").join(
        count_salt_buckets(right, "_down"), key
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = salt_and_replicate(left, "_across", "_down")
    salted_right = salt_and_replicate(right, "_down", "_across")
    return salted_left.join(salted_right.hint("merge"), grid.columns).drop(
        "_across", "_down"
    )


class MaterialisedFrame:
    """A checkpointed DataFrame with its measured size, which determines whether joins broadcast it.

    Spark estimates an aggregate of a large table to be large too, and would shuffle the other side
    of a join before discovering that the aggregate is small.
    """

    def __init__(self, rows: DataFrame):
        total_bytes = expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
        self.rows, metrics = checkpoint_with_metrics(
            rows, size=total_bytes, count=count("*")
        )
        self.size_bytes = metrics["size"]
        self.n_rows = metrics["count"]

    def where(self, condition: Column | str) -> Self:
        """Return a filtered copy that keeps the original size and row count as upper bounds."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if they are small enough, otherwise a merge hint.

        Without the merge hint Spark might broadcast the other side based on a size estimate, and it
        estimates the records read from a directory to be as small as the directory listing.
        """
        return self.rows.hint(
            "broadcast" if self.size_bytes <= self._limit() else "merge"
        )

    def for_hash_join(self) -> DataFrame:
        """Like ``for_join``, but fall back to a shuffle hash join.

        The other side is never sorted, so no task has to buffer it. Each task holds its partition
        of these rows instead, so they must be narrow and unique by join key.
        """
        return self.rows.hint(
            "broadcast" if self.size_bytes <= self._limit() else "shuffle_hash"
        )

    def rows_per_broadcast(self) -> int:
        """Return how many rows fit in one broadcast, allowing for twice the average row size."""
        return self.n_rows * self._limit() // (2 * self.size_bytes or 1)

    def _limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for a join, broadcasting them only if their measured size allows it."""
    return MaterialisedFrame(rows).for_join()
