"""Parse CSV text into arrays, for files whose schema is not known in advance.

``from_csv`` requires a fixed schema and pads or truncates rows to fit it. Here every file has its
own header and ragged rows must remain detectable, so records are parsed as ``array<string>``.
A quote opens a quoted cell only at the start of a cell, and backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)

# All quantifiers are possessive, so cells of any length match without backtracking or recursion.
QUOTED_TEXT = r'(?:[^"]++|"")*+'

_CELL_IN_RECORD = rf',((?:"{QUOTED_TEXT}"?+)?+[^,]*+)'
_CELL_IN_TEXT = rf'(?:"{QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?!\z)({_CELL_IN_TEXT}(?:,{_CELL_IN_TEXT})*+)(?:\r\n|\r|\n|\z)"
_BLANK_CELL = r'(?:"\s*+(?:"|\z))?+\s*+'
_BLANK_RECORD = rf"(?U)\A{_BLANK_CELL}(?:,{_BLANK_CELL})*+\z"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, preserving line breaks inside quoted cells."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values; an empty line yields an empty array."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_IN_RECORD), 1)
    return (
        when(record.contains('"'), transform(raw_cells, _unquote))
        .when(record == "", array())
        .otherwise(split(record, ","))
    )


def _unquote(cell: Column) -> Column:
    """Unquote and unescape a raw cell. If a quoted cell is malformed, remove all its quotes."""
    unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(~cell.startswith('"'), cell)
        .when(cell.like('"%"'), unescaped)
        .otherwise(translate(cell, '"', ""))
    )


def is_blank_record(record: Column) -> Column:
    """Check whether every cell in the record is empty or contains only whitespace."""
    return record.rlike(_BLANK_RECORD)


def last_index_of(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of ``name``, or null if absent."""
    return (size(names) - nullifzero(array_position(reverse(names), name))).cast("int")
