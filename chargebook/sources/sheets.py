"""Read hand-edited CSV sheets by column name.

Columns may be added, dropped, duplicated or reordered, so they are resolved against each sheet's
header. A duplicate name resolves to its last occurrence; missing columns and cells are empty strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
)

from chargebook.functions.csv_text import last_index_of, split_cells, split_records
from chargebook.functions.text import drop_byte_order_mark
from chargebook.operators.joins import materialise_lookup
from chargebook.sources.csv_records import read_all_records, read_leading_records
from chargebook.sources.raw_files import list_files

_ROW_BITS = 40


def _get_column_positions(header: Column, columns: Sequence[str]) -> Column:
    """Return the index of each of ``columns`` in a header record."""

    def find_positions(header_names: Column) -> Column:
        return transform(
            lit(list(columns)), lambda name: last_index_of(header_names, name)
        )

    return transform(array(split_cells(header)), find_positions)[0]


def _build_row_struct(
    cells: Column, positions: Column, columns: Sequence[str]
) -> Column:
    """Build a ``struct<columns>`` from the cells of one record."""
    fields = (
        coalesce(get(cells, positions[index]), lit("")).alias(name)
        for index, name in enumerate(columns)
    )
    return struct(*fields)


def with_sheet_rows(
    sheets: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``rows``, an array of ``struct<columns>`` parsed from the CSV in ``text_column``."""
    row_cells = transform(expr("slice(records, 2, size(records))"), split_cells)
    rows = transform(
        row_cells, lambda cells: _build_row_struct(cells, col("positions"), columns)
    )
    return (
        sheets.withColumn("records", split_records(drop_byte_order_mark(text_column)))
        .withColumn("positions", _get_column_positions(get("records", 0), columns))
        .withColumn("rows", rows)
        .drop("records", "positions")
    )


def read_sheet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from a CSV file or folder of parts, with ``row_no`` increasing in row order."""
    part_files = list_files(spark, path).where(~col("file_name").rlike(r"\A[._]"))
    headers = materialise_lookup(
        read_leading_records(part_files.withColumn("n_records", lit(1)))
        .select(
            "source_file",
            _get_column_positions(col("record_text"), columns).alias("positions"),
        )
        .join(
            part_files.selectExpr("file_name AS source_file", "file_no"), "source_file"
        )
    )
    return (
        read_all_records(part_files)
        .where("record_no > 0")
        .join(headers, "source_file")
        .withColumn("cells", split_cells(col("record_text")))
        .withColumn("row", _build_row_struct(col("cells"), col("positions"), columns))
        .selectExpr(f"shiftleft(file_no, {_ROW_BITS}) + record_no AS row_no", "row.*")
    )
