"""Resolve abbreviations to full words by unambiguous prefix match."""

from pyspark.sql import DataFrame

# Shorter words are not treated as abbreviations.
MIN_ABBREVIATION_LENGTH = 3


def find_unique_completions(words: DataFrame, partition_col: str) -> DataFrame:
    """Return ``partition_col``, ``word`` and ``whole`` for each prefix of exactly one full word.

    ``words`` has one row per ``partition_col`` and ``word``, with ``is_whole`` flagging full words.
    In sorted order a prefix directly precedes its completions, so only the next two are checked.
    """
    window_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {partition_col} ORDER BY word DESC)"
    )
    return (
        words.selectExpr(
            "*",
            f"lag(if(is_whole, word, NULL), 1) {window_clause} AS whole",
            f"lag(if(is_whole, word, NULL), 2) {window_clause} AS rival",
        )
        .where(f"NOT is_whole AND length(word) >= {MIN_ABBREVIATION_LENGTH}")
        .where("startswith(whole, word) AND startswith(rival, word) IS NOT TRUE")
        .select(partition_col, "word", "whole")
    )
