"""Shuffle one record per corpus word using compressed Arrow batches.

These records are only a few bytes each, and a Spark row costs several times that. Each task
therefore packs all its records for a bucket into one zstd-compressed Arrow batch, stored in the
``parcel`` column, and Spark shuffles and groups the packed batches.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from chargebook.llm.corpus import get_shuffle_partitions
from chargebook.llm.words import mix64, run_offsets

PACKED_BATCH_SCHEMA = "bucket long, parcel binary"

_DESTINATION = "_destination"


@dataclass(frozen=True)
class Buckets:
    """A set of hash buckets, each small enough to fit in one task's memory.

    With very many buckets, a batch would hold only a single record. To avoid this, a task writes to
    at most ``fan_out`` buckets per shuffle: records first go to an intermediate bucket in the
    correct range and are then forwarded to their destination.
    """

    count: int
    max_tasks: int = 200
    fan_out: int = 4096

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the hash bucket of each 64-bit value."""
        return (mix64(values) % np.uint64(self.count)).astype(np.int64)

    def pack(self, records: pa.Table, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records into batches that ``routed`` can route to their destination buckets."""
        return _pack_by_bucket(records, buckets, self._range_widths()[0])

    def routed(self, batches: DataFrame) -> DataFrame:
        """Shuffle and repack the batches from ``pack`` until each is keyed by its final bucket."""
        for width in self._range_widths()[1:]:
            batches = self.apply(
                batches,
                partial(_repack_by_destination, width=width),
                PACKED_BATCH_SCHEMA,
            )
        return batches

    def apply(
        self, batches: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the records in each bucket."""
        return self.grouped(batches).applyInArrow(
            lambda group: func(deserialise_records(group)), schema
        )

    def grouped(self, batches: DataFrame, *sub_bucket_cols: str) -> GroupedData:
        """Group batches by bucket and any numeric sub-buckets, assigned to tasks round-robin.

        Hash partitioning a few large groups would cause skew, giving some tasks several times the
        average load.
        """
        n_tasks = min(self.count, self.max_tasks)
        partition_id = (sum(map(col, sub_bucket_cols), col("bucket")) % n_tasks).cast(
            "int"
        )
        repartitioned = batches.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )
        return repartitioned.groupBy("task", "bucket", *sub_bucket_cols)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def plan_buckets(
    spark: SparkSession, n_records: int, records_per_bucket: int
) -> Buckets:
    """Plan enough buckets for the records, evenly divided among tasks if there is enough data."""
    min_buckets = n_records // records_per_bucket + 1
    n_tasks = get_shuffle_partitions(spark)
    return Buckets(
        min(math.ceil(min_buckets / n_tasks) * n_tasks, 32 * min_buckets), n_tasks
    )


def deserialise_records(batches: pa.Table) -> pa.Table:
    """Deserialise one or more packed batches into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffers = (payload.as_buffer() for payload in batches["parcel"])
    tables = (
        pa.ipc.open_stream(buffer, options=options).read_all() for buffer in buffers
    )
    return pa.concat_tables(tables).combine_chunks()


def serialise_records(records: pa.Table) -> bytes:
    """Serialise records as a zstd-compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema, options=options) as stream:
        stream.write_table(records)
    return sink.getvalue().to_pybytes()


def _pack_by_bucket(
    records: pa.Table, buckets: np.ndarray, width: int
) -> pa.RecordBatch:
    """Pack one batch per range of ``width`` buckets, keyed by one bucket within that range.

    The choice of bucket depends only on the source partition id, so routing is deterministic across
    task retries.
    """
    if width > 1:
        records = records.append_column(_DESTINATION, pa.array(buckets))
        buckets = buckets // width * width + TaskContext.get().partitionId() % width
    range_ids = buckets // width
    # NumPy radix-sorts 16-bit integers, and the low 16 bits distinguish the ranges in one call.
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    records, buckets = records.take(order), buckets[order]
    offsets = run_offsets(buckets)
    payloads = [
        serialise_records(records.slice(start, end - start))
        for start, end in pairwise(offsets)
    ]
    batch_buckets = buckets[offsets[:-1]]
    return pa.record_batch(
        {"bucket": batch_buckets, "parcel": pa.array(payloads, pa.binary())}
    )


def _repack_by_destination(records: pa.Table, width: int) -> pa.Table:
    buckets = records[_DESTINATION].to_numpy()
    return pa.table(_pack_by_bucket(records.drop_columns(_DESTINATION), buckets, width))
