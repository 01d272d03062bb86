"""Progress logging for jobs. Messages show example rows and point to the full output."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("chargebook")

_MAX_LOGGED_EXAMPLES = 10


def log_examples(level: int, title: str, df: DataFrame) -> None:
    """Log a title and the first few rows of ``df``, unless it is empty."""
    if log.isEnabledFor(level) and (examples := df.take(_MAX_LOGGED_EXAMPLES)):
        log.log(
            level,
            "%s\n  %s",
            title,
            "\n  ".join(": ".join(map(str, row)) for row in examples),
        )
