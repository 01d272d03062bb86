"""Helpers to inspect and control partitioning, shuffling only when it is worth the cost."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chargebook.functions.expressions import evaluate_once
from chargebook.operators.joins import materialise_lookup
from chargebook.session import checkpoint, temporary_settings

MIN_RUN_SETTING = "spark.chargebook.minRowsPerRun"
DEFAULT_MIN_RUN = 1000

ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 10_000

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def spread(df: DataFrame, *unique_key: str, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if it comes from too few small files to keep them busy.

    Price data compresses so well that one Parquet row group can take minutes to parse. A large
    input is returned unchanged, without a shuffle. If ``df`` is more than a plain scan, pass the
    underlying ``scan``, whose splits can be counted without triggering a job.
    """
    scan = df if scan is None else scan
    cores = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > cores or len(scan.inputFiles()) >= cores:
        return df
    return df.repartition(cores, *unique_key)


def repartition_for_sort(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, which must not be skewed, so each task can sort in memory.

    AQE sizes partitions by compressed bytes, and would assign millions of prices to one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, n_rows // ROWS_PER_TASK + 1), *keys)


def materialise_and_coalesce(
    df: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialise ``df`` and coalesce to one partition per core, or more if the row count needs it.

    A checkpoint keeps the partitions of its last shuffle even if they are nearly empty, and Spark
    would schedule and track a task for each of them in every later scan.
    """
    observation = Observation()
    materialised = materialise(df.observe(observation, count("*").alias("n_rows")))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return materialised.coalesce(
        max(cores, observation.get.get("n_rows", 0) // MIN_ROWS_PER_TASK)
    )


def repartition_for_reuse(df: DataFrame, key: str) -> DataFrame:
    """Rebalance ``df`` by ``key``, splitting hot keys, in a shuffle that plan branches can reuse.

    Branches reuse an exchange and its upstream work only if they need the same rows and columns
    from it. The columns are therefore shuffled as one struct that is opaque to the optimizer.
    """
    packed = df.select(key, struct("*").alias("row")).hint("rebalance", key)
    return packed.select(evaluate_once(unpacked=col("row"))).select("unpacked.*")


def numbered(df: DataFrame, index_col: str, *order_by: Column) -> DataFrame:
    """Add a zero-based row number in the given order, without moving all rows to one partition."""
    indexed = checkpoint(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_task", shiftright(index_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_task")) - col("count")
    partition_offsets = (
        indexed.groupBy("_task").count().select("_task", offset.alias("_before"))
    )
    row_number = col("_before") + col(index_col) % (1 << _ROW_BITS)
    joined = indexed.join(materialise_lookup(partition_offsets), "_task")
    return joined.withColumn(index_col, row_number).drop("_task", "_before")


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which files are read in several small splits per core.

    A default-sized split decompresses to gigabytes of prices, and some hold far more than others.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": str(
            6 * spark.sparkContext.defaultParallelism
        ),
    }
    return temporary_settings(spark, settings)


def min_run(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies a task writing a separate file."""
    return int(spark.conf.get(MIN_RUN_SETTING, str(DEFAULT_MIN_RUN)))


def lies_in_runs(df: DataFrame, key: str, unbroken: bool = False) -> bool:
    """Return whether the partitions of ``df`` are balanced and clustered in long runs of few keys.

    If so, ``df`` can be written partitioned by ``key`` without a shuffle. Otherwise that would
    produce many small files or leave most cores idle. The check costs a scan of the key column.

    With ``unbroken``, each key's rows must also be mostly contiguous within a partition.
    """
    spark = df.sparkSession
    indexed = df.select(
        key,
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("place"),
    )
    runs = indexed.groupBy("task", key).agg(
        count("*").alias("count"), expr("max(place) - min(place) + 1 AS span")
    )
    stats = runs.agg(
        count("*").alias("n_runs"),
        zeroifnull(F.sum("count")).alias("n_rows"),
        zeroifnull(F.max("count")).alias("longest"),
        zeroifnull(F.sum("span")).alias("spanned"),
        approx_count_distinct("task").alias("n_tasks"),
        approx_count_distinct(key).alias("n_keys"),
    ).first()
    if unbroken and stats.spanned > 2 * stats.n_rows:
        return False
    cores = spark.sparkContext.defaultParallelism
    # In data sorted by key, a run starts only at a new key or a new partition.
    is_clustered = stats.n_runs <= 2 * (stats.n_keys + stats.n_tasks)
    is_balanced = stats.n_tasks >= cores and stats.longest <= stats.n_rows / cores
    return (
        is_clustered and is_balanced and stats.n_rows >= min_run(spark) * stats.n_runs
    )
