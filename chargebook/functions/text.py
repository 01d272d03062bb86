"""Whitespace handling. Price files often contain tabs and no-break spaces that ``trim`` misses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from chargebook.functions.expressions import as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

_PLAIN_TEXT = r"\A[!-~][ -~]*+\z"
_NOT_SPACE = r"(?U)\S"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def strip(text: Column | str, extra_chars: str = "") -> Column:
    """Trim whitespace and any characters in ``extra_chars`` from both ends of ``text``."""
    return btrim(text, lit(WHITE_SPACE + extra_chars))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return empty_as_null(strip(text))


def collapse(text: Column | str) -> Column:
    """Trim ``text`` and collapse each whitespace run to a single space; return null if blank."""
    text = as_column(text)
    # Fast path: most values are single-spaced ASCII, which is much cheaper to detect than rewrite.
    is_plain = text.rlike(_PLAIN_TEXT) & ~text.contains("  ")
    collapsed = trim(regexp_replace(text, r"(?U)\s+", " "))
    return when(is_plain, rtrim(text)).when(text.rlike(_NOT_SPACE), collapsed)


def is_filled(text: Column | str) -> Column:
    """Check whether ``text`` contains a non-whitespace character; return false for null."""
    return as_column(text).rlike(_NOT_SPACE).eqNullSafe(True)


def drop_byte_order_mark(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def whole_word(pattern: str) -> str:
    """Build a regular expression that matches ``pattern`` only as a whole word."""
    return f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case."""
    return lower(text).contains(substring.lower())
