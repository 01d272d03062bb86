"""Split a long job into batches that are saved separately, so an interruption loses little work."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from chargebook.operators.partitions import numbered
from chargebook.storage.folders import staged

Key = str | int


def compute_batch_boundaries(
    rows: DataFrame, key: str, n_rows: int, size: int
) -> list[Key]:
    """Return the last key of each batch of ``size`` rows, except for the final, unbounded batch.

    ``key`` must be unique and non-null, and ``n_rows`` is the row count of ``rows``.
    """
    if n_rows <= size:
        return []
    indexed_keys = numbered(rows.select(key), "number", col(key))
    ends = indexed_keys.where(f"(number + 1) % {size} = 0 AND number + 1 < {n_rows}")
    return sorted(row[key] for row in ends.collect())


@contextmanager
def in_portions(
    rows: DataFrame, key: str, ends: Sequence[Key]
) -> Iterator[list[DataFrame]]:
    """Yield a list with one DataFrame per batch, valid only inside the ``with`` block.

    With multiple batches, the rows are staged once, partitioned by batch. Filtering ``rows``
    directly would rescan the input for every batch.
    """
    if not ends:
        yield [rows]
        return
    batched = rows.withColumn("_portion", _find_batch_index(col(key), ends, 0))
    with staged(batched.hint("rebalance", "_portion"), "_portion") as staged_df:
        indices = range(len(ends) + 1)
        yield [
            staged_df.where(col("_portion") == index).drop("_portion")
            for index in indices
        ]


def _find_batch_index(key: Column, ends: Sequence[Key], offset: int) -> Column:
    """Build an expression that finds the batch index of ``key`` by binary search over ``ends``."""
    if not ends:
        return lit(offset)
    middle = len(ends) // 2
    lower = _find_batch_index(key, ends[:middle], offset)
    upper = _find_batch_index(key, ends[middle + 1 :], offset + middle + 1)
    return when(key <= ends[middle], lower).otherwise(upper)
