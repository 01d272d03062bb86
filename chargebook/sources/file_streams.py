"""Executor-side helpers that decompress a file and find its record boundaries.

Files are streamed in blocks, so memory use does not depend on file size. Parsing cells, headers
and prices is left to Spark expressions.
"""

import codecs
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

from pyarrow import fs

from chargebook.functions.csv_text import QUOTED_TEXT

# Errors that ``zipfile`` and its codecs raise for corrupt, encrypted and unsupported archives.
_DAMAGE = (
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_DAMAGE = "Invalid data stream"

BUFFER_BYTES = 1 << 20
# A longer record is assumed to be the remainder of the file after an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

# Match a record and its line terminator, or else the remaining text. A quote only opens a quoted
# cell when it is the cell's first character.
_RECORD = rf'(?:[^"\r\n]++|(?<=[^,\r\n])"|"{QUOTED_TEXT}")*+'
_RECORD_OR_REST = re.compile(rf"({_RECORD})(?:\r\n|\r|\n)|(.+)", re.DOTALL)


class UnclosedQuoteError(Exception):
    """An unclosed quote prevents splitting a file into records, so it is treated as corrupt."""


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for an absolute path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", folder))


def open_bytes(file: dict) -> BinaryIO:
    """Open a raw file as a binary stream, from either its inline ``content`` or its ``folder``."""
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, folder = resolve_file_system(file["folder"])
    return io.BufferedReader(
        file_system.open_input_file(f"{folder}/{file['file_name']}"), BUFFER_BYTES
    )


def is_archive(file: dict) -> bool:
    """Return whether the file should be read as a zip archive."""
    return file["file_name"].lower().endswith(".zip")


@contextmanager
def open_archive(stream: BinaryIO) -> Iterator[zipfile.ZipFile]:
    """Open a zip archive, re-raising corruption errors in the ``with`` block as ``BadZipFile``.

    Storage errors propagate unchanged: they must fail the task so that it is retried.
    """
    try:
        with zipfile.ZipFile(stream) as archive:
            if any(entry.header_offset < 0 for entry in archive.infolist()):
                raise zipfile.BadZipFile("The start of the archive is missing.")
            yield archive
    except (*_DAMAGE, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_DAMAGE:
            raise
        raise zipfile.BadZipFile(str(error)) from error


def list_archive_members(archive: zipfile.ZipFile) -> list[str]:
    """Return the member names in archive order, excluding directories."""
    return [entry.filename for entry in archive.infolist() if not entry.is_dir()]


def select_price_member(members: list[str]) -> str | None:
    """Return the first CSV or text member, preferring one named as a standard charges file."""
    candidates = (name for name in members if name[-4:].lower() in (".csv", ".txt"))
    return max(candidates, key=_is_named_as_price_file, default=None)


def _is_named_as_price_file(name: str) -> bool:
    return "standardcharges" in re.sub("[-_]", "", name.lower())


@contextmanager
def open_csv(file: dict) -> Iterator[BinaryIO]:
    """Open a plain or zipped CSV price file. An archive with no CSV member gives an empty stream."""
    with open_bytes(file) as stream:
        if not is_archive(file):
            yield stream
            return
        with open_archive(stream) as archive:
            member = select_price_member(list_archive_members(archive))
            yield archive.open(member) if member else io.BytesIO()


def _split_complete_records(text: str) -> tuple[list[str], str]:
    """Split text into complete records, without line terminators, and the trailing remainder."""
    if '"' not in text:
        *records, remainder = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        return records, remainder
    # Each match produces three entries: an empty string followed by its two capture groups.
    parts = _RECORD_OR_REST.split(text)
    return (parts[1::3], "") if parts[-2] is None else (parts[1:-3:3], parts[-2])


def read_record_blocks(
    stream: BinaryIO, at_file_start: bool = True, step: int = BUFFER_BYTES
) -> Iterator[list[str]]:
    """Yield raw records in blocks of about ``step`` bytes, replacing invalid UTF-8 with U+FFFD."""
    encoding = "utf-8-sig" if at_file_start else "utf-8"
    reader = io.TextIOWrapper(stream, encoding, errors="replace", newline="")
    remainder = ""
    while chunk := reader.read(max(step, len(remainder))) + reader.readline():
        records, remainder = _split_complete_records(remainder + chunk)
        if len(remainder) > MAX_RECORD_BYTES:
            raise UnclosedQuoteError
        yield records
    if remainder:
        yield [remainder]


def read_records(stream: BinaryIO, step: int = io.DEFAULT_BUFFER_SIZE) -> Iterator[str]:
    """Iterate over records one at a time, for callers that only need the first few."""
    return chain.from_iterable(read_record_blocks(stream, step=step))


def scan_range(stream: BinaryIO, start: int, end: int) -> list[dict]:
    """Find record boundaries among the lines that begin in the byte range ``start`` to ``end``.

    A task cannot know whether its range begins inside a quoted cell, so it returns a result for both
    cases, unquoted first: the first record's offset, the record count and the final quote state.
    """
    states = [
        {"offset": None, "n_records": 0, "in_quotes": in_quotes}
        for in_quotes in (False, True)
    ]
    position = stream.seek(max(start - 1, 0))
    # Latin-1 decodes one character per byte, so string lengths are byte counts.
    lines = io.TextIOWrapper(stream, "latin-1", newline="")
    if start:
        position += len(lines.readline())
    while position < end and (
        block := _read_lines_within(lines, min(end - position, BUFFER_BYTES))
    ):
        for state in states:
            _advance_scan_state(state, block, position)
        position += len(block)
    return states


def _read_lines_within(lines: io.TextIOWrapper, n_bytes: int) -> str:
    """Read the complete lines that begin within the next ``n_bytes``."""
    return lines.read(n_bytes - 1) + lines.readline()


def _advance_scan_state(state: dict, block: str, position: int) -> None:
    """Update ``state`` with the records that begin in a block of complete lines at ``position``."""
    text = block if position else block.removeprefix(codecs.BOM_UTF8.decode("latin-1"))
    text = '"' + text if state["in_quotes"] else text
    records, remainder = _split_complete_records(text)
    n_record_starts = len(records) + bool(remainder) - state["in_quotes"]
    if n_record_starts and not state["n_records"]:
        skipped_bytes = (
            _RECORD_OR_REST.match(text).end() - 1 if state["in_quotes"] else 0
        )
        state["offset"] = position + skipped_bytes
    state["n_records"] += n_record_starts
    state["in_quotes"] = bool(remainder)
