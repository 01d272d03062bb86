"""Tokenise item descriptions for comparison across hospitals."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, upper

from chargebook.functions.text import whole_word

# Description prefixes added by billing systems: hospital/professional billing/charge.
BILLING_TAGS = ("HB", "HC", "PB", "PR")

_TAG = rf"(?U)\A\s*(?:{'|'.join(BILLING_TAGS)})\s+(?=\S)"
_NEGATION = whole_word("WITHOUT|W/OUT|W/O|WO|NON|NO") + r"[\s-]*+(?=\p{L})"
_NUMBER_OR_WORD = r"\p{N}++(?:[.,]\p{N}++)*+|¬?\p{L}++"


def description_words(description: Column | str) -> Column:
    """Tokenise a description into numbers and uppercase words, preserving their order.

    ``W/`` expands to ``WITH``. A negation becomes a ``¬`` prefix on the negated word, so it
    survives token reordering: ``CT hip w/o dye`` yields ``CT``, ``HIP``, ``¬DYE``.
    """
    untagged = regexp_replace(upper(description), _TAG, "")
    normalised = regexp_replace(
        regexp_replace(untagged, _NEGATION, "¬"), whole_word("W"), "WITH"
    )
    return regexp_extract_all(normalised, lit(_NUMBER_OR_WORD), 0)
