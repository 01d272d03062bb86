"""Remove passages that also occur in an earlier document, using a partitioned suffix tree.

Most text is unique, and its suffixes would be shuffled only to end up as shallow leaves, so a
prefilter runs first. Each window of words is represented by its *minimizer*, the smallest hash
among its n-grams. Equal windows have equal minimizers, and adjacent windows usually share one, so
counting them is cheap. Windows whose minimizer occurs in no other document cannot be repeats. The
rest go into the tree, which compares the actual words. A run of windows that is duplicated in full
is inserted only once.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from chargebook.llm.corpus import (
    to_keyed_rows,
    saved,
    scratch_table,
    text_or_empty,
    with_results,
)
from chargebook.llm.parcels import plan_buckets
from chargebook.llm.shared_hashes import RECORDS_PER_BUCKET, shared_occurrences
from chargebook.llm.suffix_tree import PASSAGES_SCHEMA, find_maximal_repeats
from chargebook.llm.words import (
    chunks,
    concat_ranges,
    from_buffers,
    slice_ranges,
    sizes_to_offsets,
    to_buffers,
    run_offsets,
    split_words,
    hash_windows,
    hash_words,
)
from chargebook.operators.joins import null_safe_join

# Prose has a new minimizer about every 30 bytes; this leaves headroom for text with shorter words.
_BYTES_PER_MINIMIZER = 16
# The shuffle budget per wave of suffixes is the corpus text size, with this as the lower bound.
_MIN_WAVE_BYTES = 256 << 20
_MAX_RANK = 2**63 - 1
_RUNS_SCHEMA = "key long, starts array<int>, sizes array<int>"
_CLEANED_SCHEMA = "n_words long, n_removed long, clean_text string"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, suffixes_per_group: int = 200_000
) -> DataFrame:
    """Return ``docs`` with ``n_words``, ``n_removed``, ``clean_text`` and ``repeats`` added.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id, ignoring whitespace differences. Matching uses the original input, and
    repeats within a single document are kept. ``clean_text`` omits each removed word and its
    trailing whitespace. ``repeats`` lists ``(start, n_words, source_id, source_start)``, where the
    source is an earlier occurrence and word positions are zero-based.

    Null or empty text has no words and produces an empty ``clean_text``. Long texts are searched in
    full. Rows with the same id are not deduplicated against each other, and a null id sorts last.
    Empty input returns no rows, and result columns replace input columns of the same name.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    rows = to_keyed_rows(docs)
    rank = coalesce(col("row.doc_id").cast("long"), lit(_MAX_RANK))
    texts = rows.select("key", rank.alias("rank"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = plan_buckets(
        docs.sparkSession, n_bytes // _BYTES_PER_MINIMIZER, RECORDS_PER_BUCKET
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_passages(chunk, min_words) for chunk in chunks(batches))

    with ExitStack() as stack:
        minimizers = partial(_compute_minimizers, window=min_words)
        with shared_occurrences(texts.drop("rank"), minimizers, buckets) as shared:
            candidates = texts.join(
                buckets.apply(shared, _merge_candidate_runs, _RUNS_SCHEMA), "key"
            )
            extracted = stack.enter_context(
                scratch_table(candidates.mapInArrow(extract_passages, PASSAGES_SCHEMA))
            )
        passages = stack.enter_context(
            scratch_table(_mark_duplicate_passages(extracted))
        )
        duplicates = passages.where("copied IS NOT NULL").selectExpr(
            "key",
            "start",
            f"n_suffixes + {min_words - 1}",
            "copied.rank",
            "copied.start",
        )
        originals = passages.where("copied IS NULL").drop("copied")
        shuffle_bytes = max(n_bytes, _MIN_WAVE_BYTES)
        maximal_repeats = find_maximal_repeats(
            originals, min_words, suffixes_per_group, shuffle_bytes
        )
        repeat = expr("struct(start, n_words, source_rank AS source_id, source_start)")
        sorted_repeats = sort_array(collect_list(repeat)).alias("repeats")
        repeats = saved(
            maximal_repeats.union(duplicates).groupBy("key").agg(sorted_repeats)
        )

    annotated = rows.join(repeats, "key", "left")
    annotated = annotated.withColumn("repeats", coalesce("repeats", array()))
    cleaned = arrow_udf(_clean_texts, _CLEANED_SCHEMA)(
        text_or_empty(), "repeats.start", "repeats.n_words"
    )
    annotated = annotated.withColumn("cleaned", cleaned).select(
        "row", "repeats", "cleaned.*"
    )
    return with_results(annotated, "n_words", "n_removed", "clean_text", "repeats")


def _compute_minimizers(texts: pa.RecordBatch, window: int) -> pa.Table:
    """Return ``(key, hash, start, size)`` for each run of windows with the same minimizer."""
    words = split_words(texts["text"])
    ngram_size = (window + 1) // 2
    min_hashes = hash_windows(hash_words(words), ngram_size)
    for _ in range(window - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    n_windows = np.maximum(np.diff(words.firsts) - window + 1, 0)
    text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
    first_word = concat_ranges(words.firsts[:-1], n_windows)
    offsets = run_offsets(text_idx, min_hashes[first_word])
    text_idx = text_idx[offsets[:-1]]
    first_word = first_word[offsets[:-1]]
    return pa.table(
        {
            "key": texts["key"].to_numpy()[text_idx],
            "hash": min_hashes[first_word],
            "start": (first_word - words.firsts[text_idx]).astype(np.int32),
            "size": np.diff(offsets).astype(np.int32),
        }
    )


def _merge_candidate_runs(shared: pa.Table) -> pa.Table:
    """Merge adjacent runs of windows and return ``(key, starts, sizes)`` per document."""
    shared = shared.take(
        np.lexsort((shared["start"].to_numpy(), shared["key"].to_numpy()))
    )
    key, start, size = (shared[name].to_numpy() for name in ("key", "start", "size"))
    window_offsets = sizes_to_offsets(size)
    runs = run_offsets(key, start - window_offsets[:-1])
    key = key[runs[:-1]]
    start = start[runs[:-1]]
    size = np.diff(window_offsets[runs])
    doc_offsets = run_offsets(key)
    return pa.table(
        {
            "key": key[doc_offsets[:-1]],
            "starts": pa.ListArray.from_arrays(doc_offsets, start),
            "sizes": pa.ListArray.from_arrays(doc_offsets, size.astype(np.int32)),
        }
    )


def _passages(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the passage covered by each run of windows, joining its words with single spaces."""
    words = split_words(texts["text"])
    text_idx = pc.list_parent_indices(texts["starts"]).to_numpy()
    start = texts["starts"].flatten().to_numpy()
    size = texts["sizes"].flatten().to_numpy()
    word_idx = concat_ranges(words.firsts[text_idx] + start, size + window - 1)
    word_texts = slice_ranges(words.data, words.starts[word_idx], words.ends[word_idx])
    words_by_passage = pa.ListArray.from_arrays(
        sizes_to_offsets(size + window - 1), word_texts
    )
    return pa.record_batch(
        {
            "key": texts["key"].take(text_idx),
            "rank": texts["rank"].take(text_idx),
            "start": start,
            "n_suffixes": size,
            "text": pc.binary_join(words_by_passage, b" "),
        }
    )


def _mark_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Mark exact duplicates of earlier passages: set ``copied`` to the source and ``text`` to null."""
    passages = passages.withColumn("digest", unhex(sha2("text", 256)))
    earliest = passages.groupBy("digest").agg(
        F.min(struct("rank", "start")).alias("earliest")
    )
    is_duplicate = col("earliest.rank") < col("rank")
    updates = {
        "copied": when(is_duplicate, col("earliest")),
        "text": when(~is_duplicate, col("text")),
    }
    return (
        null_safe_join(passages, earliest, ["digest"])
        .withColumns(updates)
        .drop("digest", "earliest")
    )


def _clean_texts(text: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": text, "starts": starts, "sizes": sizes})
    return pa.concat_arrays(
        [_remove_spans(chunk).to_struct_array() for chunk in chunks([batch])]
    )


def _remove_spans(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(texts["text"])
    _, text_offsets = to_buffers(texts["text"])
    text_idx = pc.list_parent_indices(texts["starts"]).to_numpy()
    first_words = words.firsts[text_idx] + texts["starts"].flatten().to_numpy()
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(first_words, texts["sizes"].flatten().to_numpy())] = True

    removed_idx = np.flatnonzero(is_removed)
    removed_offsets = np.searchsorted(removed_idx, words.firsts)
    text_ends = np.repeat(text_offsets[1:], np.diff(removed_offsets))
    next_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    n_bytes = np.minimum(next_starts, text_ends) - words.starts[removed_idx]
    clean_data = np.delete(
        words.data, concat_ranges(words.starts[removed_idx], n_bytes)
    )
    clean_offsets = text_offsets - sizes_to_offsets(n_bytes)[removed_offsets]
    return pa.record_batch(
        {
            "n_words": np.diff(words.firsts),
            "n_removed": np.diff(removed_offsets),
            "clean_text": from_buffers(clean_data, clean_offsets, pa.string()),
        }
    )
