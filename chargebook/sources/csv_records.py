"""Read plain and zipped CSV files as records: ``source_file``, ``record_no``, ``record_text``.

Spark's built-in CSV reader cannot read zip archives, drops empty lines, and cannot split a file in
multiline mode. This module still reads a large uncompressed file from a folder in parallel: a
first pass finds the record boundaries in each byte range, and a second pass reads the records.
"""

import sys
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, lit, sequence, when
from pyspark.sql.pandas.types import from_arrow_schema

from chargebook.functions.files import has_suffix
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.session import checkpoint
from chargebook.sources.file_streams import (
    BUFFER_BYTES,
    MAX_RECORD_BYTES,
    UnclosedQuoteError,
    is_archive,
    list_archive_members,
    open_archive,
    open_bytes,
    open_csv,
    select_price_member,
    read_record_blocks,
    read_records,
    scan_range,
)
from chargebook.sources.raw_files import (
    RowReader,
    bytes_per_task,
    repartition_listing,
    map_files,
    size_bytes,
)

# Typical compression ratio of a zipped price file.
_USUAL_COMPRESSION = 20

_SMALLEST_SHARE = 2 << 20
_SHARES_PER_CORE = 3
_LEADING_BYTES = 64 << 10
_BLOCKS_PER_BATCH = 16

_BLOCKS = pa.schema(
    {
        "source_file": pa.string(),
        "first_record": pa.int64(),
        "texts": pa.list_(pa.string()),
    }
)
_OPENINGS = pa.schema(
    {
        "source_file": pa.string(),
        "size_bytes": pa.int64(),
        "zip_member": pa.string(),
        "unreadable": pa.string(),
        "opening": pa.list_(pa.string()),
    }
)
_FILE = {"folder": pa.string(), "file_name": pa.string(), "size_bytes": pa.int64()}
_RANGE_CASE = pa.struct(
    {"offset": pa.int64(), "n_records": pa.int64(), "in_quotes": pa.bool_()}
)
_RANGES = pa.schema({**_FILE, "start": pa.int64(), "cases": pa.list_(_RANGE_CASE)})
_PIECE = {"offset": pa.int64(), "first_record": pa.int64(), "n_records": pa.int64()}
_PIECES = pa.schema({**_FILE, **_PIECE})


def read_file_heads(files: DataFrame, n_records: int) -> DataFrame:
    """Return one row per file with its first records, or the reason it is ``unreadable``.

    Only the head of an archive is decompressed, so later corruption is only found by a full read.
    """

    def read_head(stream: BinaryIO) -> list[str]:
        with suppress(UnclosedQuoteError):
            return list(islice(read_records(stream), n_records))
        return []

    def read_archive_head(stream: BinaryIO) -> tuple:
        with suppress(zipfile.BadZipFile), open_archive(stream) as archive:
            member = select_price_member(list_archive_members(archive))
            if member is None:
                return None, "no_csv_member", []
            return member, None, read_head(archive.open(member))
        return None, "bad_zip", []

    def read_file(file: dict) -> Iterator[tuple]:
        with open_bytes(file) as stream:
            result = (
                read_archive_head(stream)
                if is_archive(file)
                else (None, None, read_head(stream))
            )
        yield file["file_name"], file["size_bytes"], *result

    return map_files(files, read_file, _OPENINGS)


def read_leading_records(files: DataFrame) -> DataFrame:
    """Read the first ``n_records`` records of each file without scanning the rest."""
    return _explode_blocks(
        _read_blocks(files, partial(_read_split, step=_LEADING_BYTES), "n_records")
    )


def read_all_records(files: DataFrame) -> DataFrame:
    """Read all records of each file, skipping corrupt files entirely.

    A large unsplittable file is decoded once by a single task and checkpointed to shared storage,
    where its records are read in parallel. All other files are decoded by the tasks that parse them.
    """
    split_bytes = _get_bytes_per_task(files)
    size = size_bytes(files)
    is_large_archive = has_suffix("file_name", "zip") & (
        size * _USUAL_COMPRESSION > split_bytes
    )
    is_small = ~is_large_archive & (size <= split_bytes)
    is_unsplittable = ~is_small if "content" in files.columns else is_large_archive
    is_splittable = ~is_small & ~is_unsplittable
    n_small_partitions, n_ranges, n_unsplittable = files.agg(
        ceil(F.sum(when(is_small, size)) / split_bytes),
        F.sum(when(is_splittable, ceil(size / split_bytes))),
        count_if(is_unsplittable),
    ).first()

    small_files = repartition_listing(files.where(is_small), n_small_partitions or 0)
    blocks = _read_blocks(small_files, partial(_read_if_intact, max_held=split_bytes))
    if n_ranges:
        splits = checkpoint(
            _compute_splits(files.where(is_splittable), split_bytes, n_ranges)
        )
        blocks = blocks.union(
            _read_blocks(splits.repartition(n_ranges), _read_split, *_PIECE)
        )
    if n_unsplittable:
        reader = partial(
            _read_split, step=min(split_bytes // _BLOCKS_PER_BATCH + 1, BUFFER_BYTES)
        )
        unsplittable = repartition_listing(files.where(is_unsplittable), n_unsplittable)
        decoded = checkpoint(
            _read_blocks(unsplittable, reader).hint(
                "rebalance", "source_file", "first_record"
            )
        )
        corrupt_files = materialise_lookup(
            decoded.where("texts IS NULL").select("source_file")
        )
        blocks = blocks.union(
            null_safe_join(decoded, corrupt_files, ["source_file"], "left_anti")
        )
    return _explode_blocks(blocks)


def _get_bytes_per_task(files: DataFrame) -> int:
    """Return the target bytes per task, reduced if a folder is too small to use all cores."""
    spark = files.sparkSession
    if "content" in files.columns:
        return bytes_per_task(spark)
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    target_bytes = total_bytes // (
        _SHARES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(bytes_per_task(spark), max(target_bytes, _SMALLEST_SHARE))


def _read_blocks(files: DataFrame, reader: RowReader, *extra_columns: str) -> DataFrame:
    return map_files(files, reader, _BLOCKS, *extra_columns, batch=_BLOCKS_PER_BATCH)


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("source_file", "first_record", "posexplode(texts)")
    return exploded.selectExpr(
        "source_file", "first_record + pos AS record_no", "col AS record_text"
    )


def _read_split(piece: dict, step: int = BUFFER_BYTES) -> Iterator[tuple]:
    """Yield ``n_records`` records in blocks from byte ``offset``, or by default the whole file.

    If the file turns out to be corrupt, the last block has null ``texts``.
    """
    offset = piece.get("offset", 0)
    record_no = piece.get("first_record", 0)
    end_record_no = record_no + piece.get("n_records", sys.maxsize)
    try:
        with open_csv(piece) as stream:
            if offset:
                stream.seek(offset)
            for records in read_record_blocks(stream, not offset, step):
                yield piece["file_name"], record_no, records[
                    : end_record_no - record_no
                ]
                record_no += len(records)
                if record_no >= end_record_no:
                    return
    except (zipfile.BadZipFile, UnclosedQuoteError):
        yield piece["file_name"], record_no, None


def _read_if_intact(file: dict, max_held: int) -> Iterable[tuple]:
    """Return the blocks of a small file, buffering an archive until it is known to be intact.

    The rare archive that decompresses to over ``max_held`` bytes is validated and then read again.
    """
    if not is_archive(file):
        return _read_split(file)
    buffered = []
    for index, block in enumerate(_read_split(file)):
        if block[-1] is None:
            return []
        buffered = [*buffered, block] if index * BUFFER_BYTES <= max_held else None
    return _read_split(file) if buffered is None else buffered


def _compute_splits(files: DataFrame, step: int, n_ranges: int) -> DataFrame:
    """Divide files into splits of about ``step`` bytes, aligned to record boundaries."""

    def scan_file_range(file: dict) -> Iterator[tuple]:
        with open_bytes(file) as stream:
            scan_states = scan_range(stream, file["start"], file["start"] + step)
        yield file["folder"], file["file_name"], file["size_bytes"], file[
            "start"
        ], scan_states

    start_offsets = sequence(
        lit(0).cast("long"), col("size_bytes") - 1, lit(step).cast("long")
    )
    ranges = files.withColumn("start", explode(start_offsets)).repartition(n_ranges)
    summaries = map_files(ranges, scan_file_range, _RANGES, "start")
    by_file = summaries.groupBy("file_name")
    return by_file.applyInArrow(
        lambda group: _resolve_split_boundaries(group, step), from_arrow_schema(_PIECES)
    )


def _resolve_split_boundaries(ranges: pa.Table, step: int) -> pa.Table:
    """Build a file's splits by propagating the quote state through its range summaries.

    Return no splits if one overruns its range by more than ``MAX_RECORD_BYTES`` (an unclosed quote).
    """
    splits, in_quotes, next_record = [], False, 0
    for summary in ranges.sort_by("start").to_pylist():
        state = summary["cases"][in_quotes]
        if state["n_records"]:
            splits.append({**summary, **state, "first_record": next_record})
        in_quotes = state["in_quotes"]
        next_record = next_record + state["n_records"]
    end_offsets = [split["start"] for split in splits[1:]] + [summary["size_bytes"]]
    overruns = (end - split["start"] - step for split, end in zip(splits, end_offsets))
    return pa.Table.from_pylist(
        splits if max(overruns) <= MAX_RECORD_BYTES else [], _PIECES
    )
