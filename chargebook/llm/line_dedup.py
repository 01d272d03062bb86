"""Deduplicate repeated line sequences using a sliding window of a few lines.

A single line can repeat by chance, but three consecutive matching lines indicate a copy. Windows
are shuffled as digests, without their text, to find their first occurrences. These are joined back
rather than computed with a window function, so a skewed key, such as a footer shared by most
documents, is never sorted in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from chargebook.functions.expressions import evaluate_once
from chargebook.llm.corpus import (
    SPACES,
    to_keyed_rows,
    saved,
    scratch_table,
    text_or_empty,
    with_results,
)
from chargebook.operators.joins import null_safe_join

_DIGEST_BYTES = 16


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines``, ``removed_spans`` and ``clean_text`` to every row.

    Text is split on ``\\n``. A window is ``window`` consecutive non-blank lines, compared after
    trimming whitespace. The first occurrence, by corpus order and then line number, is not a
    duplicate. Every later occurrence, even in the same document, is removed along with any blank
    lines inside it. Duplicates are detected on the original input. ``removed_spans`` lists the
    merged ranges as ``(first, last)``, using zero-based line numbers.

    Null or empty text has no lines and yields an empty ``clean_text``. Text with too few lines is
    unchanged, regardless of line length. Duplicate rows count as later occurrences, and null ids
    sort last. Empty input returns no rows. Result columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    rows = to_keyed_rows(docs)
    with scratch_table(_hash_line_windows(rows, window)) as windows:
        spans = saved(_merge_spans(_find_duplicate_windows(windows)))

    with_spans = rows.join(spans, "key", "left").select(
        "row",
        evaluate_once(lines=_split_lines(), removed_spans=coalesce("spans", array())),
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return with_results(
        with_spans,
        n_lines=F.size("lines").cast("long"),
        n_removed_lines=n_removed.cast("long"),
        removed_spans=col("removed_spans"),
        clean_text=array_join(
            _lines_outside_spans(col("lines"), col("removed_spans")), "\n"
        ),
    )


def _split_lines() -> Column:
    return when(text_or_empty() == "", array()).otherwise(split(text_or_empty(), "\n"))


def _hash_line_windows(rows: DataFrame, size: int) -> DataFrame:
    """Return ``(key, first, last, digest)`` for each window."""

    def index_line(line: Column, index: Column) -> Column:
        return struct(index.alias("at"), btrim(line, lit(SPACES)).alias("body"))

    def hash_window(start: Column) -> Column:
        lines = F.slice("filled", start, size)
        digest = unhex(sha2(concat_ws("\n", lines["body"]), 256)).substr(
            1, _DIGEST_BYTES
        )
        first = lines[0]["at"]
        last = lines[size - 1]["at"]
        return struct(first.alias("first"), last.alias("last"), digest.alias("digest"))

    non_blank = F.filter(
        transform(_split_lines(), index_line), lambda line: line["body"] != ""
    )
    starts = when(
        F.size("filled") >= size, sequence(lit(1), F.size("filled") - size + 1)
    )
    doc_lines = rows.select("key", evaluate_once(filled=non_blank))
    return doc_lines.select("key", inline(transform(starts, hash_window)))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = struct("key", "first")
    duplicates = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    return null_safe_join(windows, duplicates, ["digest"]).where(
        position != col("earliest")
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge the windows' overlapping or adjacent line ranges and return ``(key, spans)``."""
    ranges = col("ranges")

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["last"] + 1 < right["first"], lit(True))

    starts = F.filter(ranges, lambda span, i: has_gap(get(ranges, i - 1), span))
    ends = F.filter(ranges, lambda span, i: has_gap(span, get(ranges, i + 1)))
    spans = zip_with(
        starts,
        ends,
        lambda a, b: struct(a["first"].alias("first"), b["last"].alias("last")),
    )
    sorted_ranges = sort_array(collect_list(struct("first", "last")))
    return (
        windows.groupBy("key")
        .agg(sorted_ranges.alias("ranges"))
        .select("key", spans.alias("spans"))
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""

    def slice_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["last"] + 1, lit(0))
        end = coalesce(get(spans, index)["first"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return flatten(transform(sequence(lit(0), F.size(spans)), slice_gap))
