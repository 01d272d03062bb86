"""Downloaded files as a DataFrame with one row per file.

A DataFrame of raw files has ``file_name`` and either ``content`` (the inline bytes) or ``folder``
and ``size_bytes`` (a file listing). With a listing, tasks stream the files from shared storage, so
there is no limit on file size.
"""

import hashlib
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from chargebook.functions.files import SNIFF_BYTES, base_name, sniffed_format
from chargebook.sources.file_streams import (
    BUFFER_BYTES,
    resolve_file_system,
    list_archive_members,
    open_archive,
    open_bytes,
    select_price_member,
)
from chargebook.sources.tables import file_stream_options

BYTES_PER_TASK_SETTING = "spark.chargebook.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 64 << 20

RowReader = Callable[[dict], Iterable[tuple]]

_ROWS_PER_BATCH = 1024
_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "file_no": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "signature": pa.binary(),
        "members": pa.list_(pa.string()),
    }
)
_ARCHIVE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "status": pa.string(),
        "members": pa.list_(pa.string()),
        "chosen_member": pa.string(),
        "member_bytes": pa.int64(),
    }
)


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of bytes each task reads from a download folder."""
    return int(spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK)))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file or a folder's top-level files, including hidden ones.

    A missing path gives no rows. ``file_no`` numbers the files in name order and ``fetched_at`` is
    their modification time.
    """
    folder = absolute_path(path)
    file_system, fs_path = resolve_file_system(folder)
    path_info = file_system.get_file_info(fs_path)
    if path_info.is_file:
        folder, entries = os.path.dirname(folder), [path_info]
    else:
        entries = file_system.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
    files = sorted(
        (entry.base_name, entry.size, entry.mtime) for entry in entries if entry.is_file
    )
    rows = [(folder, *file, file_no) for file_no, file in enumerate(files)]
    listing = spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(rows, _LISTING_SCHEMA)])
    )
    n_partitions_by_size = sum(size for _, size, _ in files) // bytes_per_task(spark)
    n_partitions = min(
        len(files), max(n_partitions_by_size, spark.sparkContext.defaultParallelism)
    )
    return listing.repartition(max(n_partitions, 1))


def repartition_listing(files: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition a listing to at least ``min_partitions``, as its small rows drive large reads."""
    if "content" in files.columns:
        return files
    return files.repartition(
        max(min_partitions, files.sparkSession.sparkContext.defaultParallelism)
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming listing of a folder. Move files in only once they are fully written."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    file_stream = reader.options(**file_stream_options(files_per_batch)).load(folder)
    return file_stream.select(
        lit(absolute_path(folder)).alias("folder"),
        base_name("path").alias("file_name"),
        col("length").alias("size_bytes"),
    )


def absolute_path(path: str) -> str:
    """Make a local path absolute, or return a URI without trailing slashes."""
    return path.rstrip("/") if ":/" in path else os.path.abspath(path)


def size_bytes(files: DataFrame) -> Column:
    """Return the file size column, for either inline content or a file listing."""
    size = octet_length("content") if "content" in files.columns else col("size_bytes")
    return size.cast("long").alias("size_bytes")


def map_files(
    files: DataFrame,
    reader: RowReader,
    schema: pa.Schema,
    *extra_columns: str,
    batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Flat-map ``reader`` over each file's name, size, content or folder, and ``extra_columns``."""
    source_column = "content" if "content" in files.columns else "folder"
    inputs = files.select("file_name", size_bytes(files), source_column, *extra_columns)
    return map_rows(inputs, reader, schema, batch)


def map_rows(
    df: DataFrame, reader: RowReader, schema: pa.Schema, batch: int = _ROWS_PER_BATCH
) -> DataFrame:
    """Flat-map ``reader`` over the rows of ``df``, emitting Arrow batches of up to ``batch`` rows."""

    def read_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for input_batch in input_batches
            for index in range(input_batch.num_rows)
            for row in reader(input_batch.slice(index, 1).to_pylist()[0])
        )
        for batch_rows in batched(rows, batch):
            yield _to_record_batch(batch_rows, schema)

    return df.mapInArrow(read_batches, from_arrow_schema(schema))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``size_bytes``, ``sha256`` and ``sniffed_format`` for each file."""
    if "content" not in files.columns:
        return compute_digests_with_members(files).drop("members")
    return files.select(
        "file_name",
        size_bytes(files),
        sha2("content", 256).alias("sha256"),
        sniffed_format("content").alias("sniffed_format"),
    )


def compute_digests_with_members(files: DataFrame) -> DataFrame:
    """Like ``compute_file_digests``, but also list each readable zip's ``members`` in the same pass."""

    def digest_file(file: dict) -> Iterator[tuple]:
        members = None
        with open_bytes(file) as stream:
            signature = stream.read(SNIFF_BYTES)
            digest = hashlib.sha256(signature)
            while block := stream.read(BUFFER_BYTES):
                digest.update(block)
            with suppress(zipfile.BadZipFile), open_archive(stream) as archive:
                members = list_archive_members(archive)
        yield file["file_name"], file[
            "size_bytes"
        ], digest.hexdigest(), signature, members

    return (
        map_files(files, digest_file, _DIGEST_SCHEMA)
        .withColumn("sniffed_format", sniffed_format("signature"))
        .withColumn("members", expr("if(sniffed_format = 'zip', members, NULL)"))
        .drop("signature")
    )


def inspect_archives(files: DataFrame) -> DataFrame:
    """Open each file as a zip archive, list its members and identify the price file.

    The status is ``bad_zip`` if the archive fails to open or its price file fails to decompress.
    """

    def inspect_archive(file: dict) -> Iterator[tuple]:
        try:
            with open_bytes(file) as stream, open_archive(stream) as archive:
                members = list_archive_members(archive)
                if member := select_price_member(members):
                    member_stream = archive.open(member)
                    while member_stream.read(BUFFER_BYTES):
                        pass
        except zipfile.BadZipFile:
            yield file["file_name"], "bad_zip", None, None, None
            return
        if member:
            yield file["file_name"], "ok", members, member, archive.getinfo(
                member
            ).file_size
        else:
            yield file["file_name"], "no_csv_member", members, None, None

    return map_files(files, inspect_archive, _ARCHIVE_SCHEMA)
