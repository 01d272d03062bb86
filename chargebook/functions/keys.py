"""Compact hash-based surrogates for wide grouping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chargebook.schema import ITEM_KEY_COLUMNS

ITEM_ID = ("item_high", "item_low")


def row_hash(columns: tuple[str, ...], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the named columns, including a null indicator for each."""
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(f"xxhash64({seed}, {hash_inputs})")


def fingerprint(
    columns: tuple[str, ...], output_names: tuple[str, str]
) -> list[Column]:
    """Compute a 128-bit fingerprint of ``columns`` as two long columns named ``output_names``.

    Grouping and joining on them shuffles 16 bytes instead of several strings. For a trillion
    distinct keys, the probability of any collision is about one in 10**15.
    """
    high_name, low_name = output_names
    return [
        row_hash(columns, 1).alias(high_name),
        row_hash(columns[::-1], 2).alias(low_name),
    ]


def item_id() -> list[Column]:
    """Return the fingerprint of a tidy row's chargemaster item as the ``ITEM_ID`` columns."""
    return fingerprint(ITEM_KEY_COLUMNS, ITEM_ID)
