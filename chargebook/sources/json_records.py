"""Read JSON price files as one row per item, so that Spark can parse the items in parallel.

A price file is a single object, often gigabytes in size, which Spark's JSON reader would load as
one row. Instead, a task streams through the file and only finds the item boundaries.
"""

import io
import json
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from chargebook.sources.file_streams import BUFFER_BYTES, open_bytes
from chargebook.sources.raw_files import map_files

ITEMS_FIELD = "standard_charge_information"
FACT_FIELDS = ("hospital_name", "last_updated_on", "version")

_PARTS = pa.schema(
    {"source_file": pa.string(), "item": pa.string(), "facts": pa.string()}
)

_INVALID = (ValueError, RecursionError)
_NOT_SPACE = re.compile(r"[^ \t\r\n]")
# A value that ends or fails to parse this close to the end of the buffer may just be truncated.
_MARGIN = 16


def read_items_and_metadata(files: DataFrame) -> DataFrame:
    """Read each file in one pass, emitting a row per ``item`` and then a metadata row (``facts``).

    Both columns hold JSON. ``facts`` is null unless the whole file is one valid object; items
    that precede a parse error are still emitted.
    """

    def read_file(file: dict) -> Iterator[tuple]:
        metadata, metadata_json = {}, None
        with suppress(*_INVALID), open_bytes(file) as stream:
            for name, value in read_fields(stream):
                if name == ITEMS_FIELD:
                    yield file["file_name"], value, None
                elif name in FACT_FIELDS:
                    metadata[name] = value
            metadata_json = (
                "{"
                + ",".join(f'"{name}":{value}' for name, value in metadata.items())
                + "}"
            )
        yield file["file_name"], None, metadata_json

    return map_files(files, read_file, _PARTS)


def read_fields(
    stream: BinaryIO, step: int = BUFFER_BYTES
) -> Iterator[tuple[str, str]]:
    """Yield each top-level field's name and raw JSON, with one pair per element of the items array."""
    cursor = _JsonCursor(stream, step)
    for _ in cursor.entries("{", "}"):
        cursor.require('"')
        name = json.loads(cursor.value())
        cursor.skip(":")
        if name != ITEMS_FIELD:
            yield name, cursor.value()
        elif cursor.peek() == "[":
            yield from ((name, cursor.value()) for _ in cursor.entries("[", "]"))
        else:
            cursor.value()
    cursor.require("")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value.")


class _JsonCursor:
    """A streaming JSON cursor that buffers little more than the current value."""

    def __init__(self, stream: BinaryIO, step: int):
        self._source = io.TextIOWrapper(stream, "utf-8-sig", newline="")
        self._decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
        self._text, self._at, self._step = "", 0, step

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of input."""
        while not (match := _NOT_SPACE.search(self._text, self._at)):
            if not self._read_on():
                return ""
        self._at = match.start()
        return match[0]

    def require(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(f"Expected {token!r}.")

    def skip(self, token: str) -> None:
        self.require(token)
        self._at += 1

    def entries(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each entry of an object or array, so that the caller can consume it."""
        self.skip(opening)
        if self.peek() != closing:
            yield
        while self.peek() != closing:
            self.skip(",")
            yield
        self.skip(closing)

    def value(self) -> str:
        """Consume the next value and return its raw text, validated by Python's JSON decoder."""
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                is_truncated = (
                    error.pos > len(self._text) - _MARGIN or "Unterminated" in error.msg
                )
                if is_truncated and self._read_on():
                    continue
                raise
            if end <= len(self._text) - _MARGIN or not self._read_on():
                start, self._at = self._at, end
                return self._text[start:end]

    def _read_on(self) -> bool:
        chunk = self._source.read(max(self._step, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
