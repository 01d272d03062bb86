"""Read and write large numbers of small Parquet files on a local or mounted disk.

On these disks Spark's writer spends far longer creating a small file than writing its rows; without
Hadoop's native library it even spawns a process per file and folder. This module still uses Spark
to partition and sort the rows, but each task writes its files with Arrow.

Before Spark's reader opens any file, the driver processes every path and holds them all in memory.
This module instead treats paths as rows, which Spark distributes to the tasks that read them.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargebook.operators.partitions import repartition_for_sort

_BATCHES_PER_ROW_GROUP = 16
_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 64 << 10
# Dictionary encoding adds a page per column to encode and decode, which is not worth it for few rows.
_MIN_ROWS_FOR_DICTIONARY_ENCODING = 1000


def write_partitioned_lazily(
    df: DataFrame,
    folder: str,
    key: str,
    return_columns: Sequence[str],
    unbroken: bool = False,
) -> DataFrame:
    """Return ``return_columns`` of ``df``; evaluating the result writes ``df`` to a new ``folder``.

    The output is zstd Parquet in the ``partitionBy(key)`` layout, for a non-null integer key. Files
    stay hidden until complete and are named by task partition ID, so a retried task writes the same
    files without duplicating rows.

    Set ``unbroken`` if rows are mostly contiguous by key, to skip the sort and its buffering.
    """
    os.makedirs(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        task, parts = TaskContext.get(), defaultdict(list)
        for value, key_batches in groupby(
            _split_batches_by_key(batches, key), itemgetter(0)
        ):
            key_dir = f"{folder}/{key}={value}"
            os.makedirs(key_dir, exist_ok=True)
            parts[key_dir].append(
                f"{key_dir}/.attempt-{task.taskAttemptId()}-{len(parts[key_dir])}"
            )
            for row_group in _write_file(
                map(itemgetter(1), key_batches), parts[key_dir][-1]
            ):
                yield row_group.select(return_columns)
        for key_dir, temp_paths in parts.items():
            os.replace(
                _merge_part_files(temp_paths),
                f"{key_dir}/part-{task.partitionId():05d}.zstd.parquet",
            )

    clustered_df = df if unbroken else df.sortWithinPartitions(key)
    schema = df.select(*return_columns).schema
    return clustered_df.mapInArrow(
        lambda batches: _coalesce_batches(write_partition(batches)), schema
    )


def read_folders(folders: DataFrame, schema: StructType, n_rows: int) -> DataFrame:
    """Read the Parquet files in each ``folder``, tagging rows with that folder's ``label``.

    ``n_rows`` is the estimated total row count. All columns in ``schema`` must be nullable. Files
    in the same folder are distributed across tasks.
    """
    output_schema = StructType([*schema.fields]).add("label", "string")
    names = schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [
                {"path": f"{row['path']}/{name}", "label": row["label"]}
                for row in batch.to_pylist()
                for name in os.listdir(row["path"])
                if not name.startswith((".", "_"))
            ]
            yield pa.RecordBatch.from_pylist(files, batch.schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            label = pa.scalar(row["label"], pa.string())
            with pa.OSFile(row["path"]) as source, pq.ParquetFile(source) as file:
                for chunk in file.iter_batches(_ROWS_PER_BATCH, use_threads=False):
                    columns = [
                        *chunk.select(names).columns,
                        pa.repeat(label, chunk.num_rows),
                    ]
                    yield pa.Table.from_arrays(columns, schema=arrow_schema)

    paths = folders.selectExpr("folder AS path", "label")
    files_df = repartition_for_sort(
        paths.mapInArrow(list_files, paths.schema), n_rows, "path"
    )
    return files_df.mapInArrow(
        lambda batches: _coalesce_batches(read_files(batches)), output_schema
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into (key value, rows) pairs, keeping the non-key columns as nullable."""
    for batch in batches:
        keys = batch[key].dictionary_encode()
        key_indices = keys.indices.to_numpy()
        payload = pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != key}
        )
        if (np.diff(key_indices) < 0).any():
            payload = payload.take(np.argsort(key_indices, kind="stable"))
        bounds = pairwise([0, *np.bincount(key_indices).cumsum().tolist()])
        for value, (start, end) in zip(keys.dictionary.to_pylist(), bounds):
            yield value, payload.slice(start, end - start)


def _write_file(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.Table]:
    """Write one Parquet file, buffering and yielding one row group at a time."""
    with ExitStack() as stack:
        file, writer = (
            stack.enter_context(pa.output_stream(path, None, _BUFFER_BYTES)),
            None,
        )
        for group_batches in batched(batches, _BATCHES_PER_ROW_GROUP):
            row_group = pa.Table.from_batches(group_batches)
            writer = writer or stack.enter_context(
                pq.ParquetWriter(
                    file,
                    row_group.schema,
                    compression="zstd",
                    use_dictionary=row_group.num_rows
                    >= _MIN_ROWS_FOR_DICTIONARY_ENCODING,
                    store_schema=False,
                )
            )
            writer.write_table(row_group)
            yield row_group


def _merge_part_files(part_paths: Sequence[str]) -> str:
    """Merge a task attempt's part files for one key into one hidden file and return its path."""
    if len(part_paths) == 1:
        return part_paths[0]

    def consume_parts() -> Iterator[pa.RecordBatch]:
        for part_path in part_paths:
            with pq.ParquetFile(part_path) as file:
                yield from file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
            os.remove(part_path)

    merged_path = f"{part_paths[0]}-whole"
    for _ in _write_file(consume_parts(), merged_path):
        pass
    return merged_path


def _coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger batches to reduce Spark's per-batch overhead."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += table.num_rows
        if n_rows >= _ROWS_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, n_rows = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
