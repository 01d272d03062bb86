"""Parse currency and percentage cells. Non-numeric cells become null, never zero."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, upper, when

from chargebook.functions.expressions import as_column
from chargebook.functions.text import strip

# Placeholders (uppercased) that hospitals use to explicitly mark a missing price.
MISSING_PRICE_MARKERS = ("", "N/A", "NA", "NULL", "NONE", "-")

# Fast path: most cells look like 123.45, $1,234.50 or 42% and need no further validation.
_COMMON_AMOUNT_PATTERN = r"\A\$?+[0-9][0-9,]{0,20}+(?:\.[0-9]*+)?+%?+\z"
# Checked before the cast, which would also accept 'NaN', '15d' and hexadecimal.
_DECIMAL = (
    r"(?U)\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)


def _strip_symbols(cell: Column | str) -> Column:
    """Remove dollar signs, commas and percent signs.

    Three ``replace`` calls that rarely match are much cheaper than one ``translate``.
    """
    return reduce(replace, map(lit, "$,%"), cell)


def amount(cell: Column | str) -> Column:
    """Parse a cell like ``$1,234.50``, ``42.5%`` or ``1.2E+03`` to a finite double, or null."""
    cell, numeric_text = as_column(cell), _strip_symbols(cell)
    number = strip(numeric_text).try_cast("double")
    is_number = numeric_text.rlike(_DECIMAL) & (F.abs(number) < float("inf"))
    return when((cell != "") & (cell.rlike(_COMMON_AMOUNT_PATTERN) | is_number), number)


def is_price_present(cell: Column | str) -> Column:
    """Check that the cell is not a missing-price marker.

    Unparseable values count as present. Returns null for a null cell.
    """
    return ~upper(strip(_strip_symbols(cell))).isin(*MISSING_PRICE_MARKERS)


def parse_whole_number(cell: Column, max_digits: int) -> Column:
    """Cast the cell to long if it consists of 1 to ``max_digits`` digits, else return null."""
    return when(cell.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), cell.try_cast("long"))
