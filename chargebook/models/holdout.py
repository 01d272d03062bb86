"""Deterministic train/holdout split that is reproducible across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2


def is_held_out(key: str) -> Column:
    """Return true for about 3/16 of keys: those whose SHA-256 hex digest starts with 0, 1 or 2."""
    return sha2(key, 256) < "3"
