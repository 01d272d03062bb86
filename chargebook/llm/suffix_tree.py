"""Find maximal repeats with a word-level suffix tree built as many independent subtrees.

The tree is partitioned near its root, as in Mansour et al., "ERA: efficient serial and parallel
suffix tree construction for very long strings" (2011). Suffixes are counted by their first word.
Prefixes with too many suffixes are extended iteratively, so rare words become one-word prefixes and
common phrases become long ones. The suffixes are then shuffled by prefix into groups that fit in
memory, and a task builds each group's subtrees top-down.

An internal node that is ``depth`` words deep and has leaves from multiple documents is a repeat.
Nothing below it is needed, so suffixes are truncated to that depth before the shuffle. A longer
repeat appears as a chain of such nodes connected by suffix links, and is reassembled per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from chargebook.llm.corpus import repartition_for_write, saved
from chargebook.llm.parcels import PACKED_BATCH_SCHEMA, Buckets, plan_buckets
from chargebook.llm.words import (
    chunks,
    concat_ranges,
    slice_ranges,
    run_offsets,
    split_words,
    hash_windows,
    hash_words,
)
from chargebook.operators.joins import null_safe_join

PASSAGES_SCHEMA = "key long, rank long, start int, n_suffixes int, text binary"
REPEATS_SCHEMA = "key long, start int, n_words int, source_rank long, source_start int"

# Prefixes are counted in hash cells. A group holds this many cells per prefix length, and a
# cell is considered skewed above four times its expected size.
_CELLS_PER_GROUP = 16
# If a prefix length has more skewed cells than this, extend all its prefixes instead of listing them.
_MAX_LISTED_CELLS = 1 << 20
# Each word is copied into many suffixes, so passages are processed in small chunks.
_PASSAGE_CHUNK_BYTES = 1 << 20
# Minimum expected compression ratio of text in a packed batch.
_COMPRESSION = 2
_UNASSIGNED = -1
_LEAVES_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "start": pa.int32(),
        "source_rank": pa.int64(),
        "source_start": pa.int32(),
    }
)


def find_maximal_repeats(
    passages: DataFrame, depth: int, suffixes_per_group: int, shuffle_bytes: int
) -> DataFrame:
    """Find runs of at least ``depth`` words that also occur in a passage with a lower ``rank``.

    ``passages`` contain single-spaced words, the first of which is word ``start`` of document
    ``key``. Each repeat references its earliest occurrence and extends for as long as that source
    stays the same. Suffixes are many times larger than their text, so the groups are built in waves
    that each shuffle at most roughly ``shuffle_bytes``.
    """
    totals = passages.agg(F.sum("n_suffixes"), F.sum(octet_length("text"))).first()
    n_suffixes, n_bytes = (total or 0 for total in totals)
    n_waves = depth * n_bytes // (_COMPRESSION * shuffle_bytes) + 1
    groups = plan_buckets(passages.sparkSession, n_suffixes, suffixes_per_group)
    partition = plan_partition(passages, depth, groups, suffixes_per_group)

    def pack_by_document(leaves: pa.Table) -> pa.Table:
        return pa.table(groups.pack(leaves, groups.of(leaves["key"].to_numpy())))

    def pack_batches_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_by_document(
                pa.table(batch).cast(_LEAVES_SCHEMA)
            ).to_batches()

    def find_wave_leaves(wave: int) -> DataFrame:
        def pack_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, max_bytes=_PASSAGE_CHUNK_BYTES):
                suffixes = _Suffixes(chunk, depth)
                group = partition.groups_of(suffixes)
                is_in_wave = (group != _UNASSIGNED) & (
                    group * n_waves // groups.count == wave
                )
                yield groups.pack(suffixes.spelled(is_in_wave), group[is_in_wave])

        packed = groups.routed(passages.mapInArrow(pack_suffixes, PACKED_BATCH_SCHEMA))
        return groups.apply(
            packed,
            lambda group: pack_by_document(_find_duplicate_leaves(group, depth)),
            PACKED_BATCH_SCHEMA,
        )

    leaves = [
        saved(repartition_for_write(find_wave_leaves(wave), "bucket"))
        for wave in range(n_waves)
    ]
    if not partition.is_complete():
        skewed_leaves = _find_skewed_duplicate_leaves(passages, partition)
        leaves.append(
            skewed_leaves.mapInArrow(pack_batches_by_document, PACKED_BATCH_SCHEMA)
        )
    leaves_by_doc = groups.routed(reduce(DataFrame.union, leaves))
    return groups.apply(
        leaves_by_doc,
        lambda table: _merge_consecutive_leaves(table, depth),
        REPEATS_SCHEMA,
    )


class _Suffixes:
    """The suffixes of at least ``depth`` words in a batch of passages."""

    def __init__(self, passages: pa.RecordBatch, depth: int):
        self._passages, self._depth = passages, depth
        self._words = split_words(passages["text"])
        self._hashes = hash_words(self._words)
        sizes = passages["n_suffixes"].to_numpy()
        first_word = concat_ranges(self._words.firsts[:-1], sizes)
        # Suffixes that start a multiple of the depth apart do not overlap and can be sliced together.
        order = np.argsort(
            (first_word % depth).astype(np.min_scalar_type(depth)), kind="stable"
        )
        self._passage = np.repeat(np.arange(len(sizes)), sizes)[order]
        self._first_word = first_word[order]

    def __len__(self) -> int:
        return len(self._first_word)

    def cells(self, n_words: int, n_cells: int) -> np.ndarray:
        """Return the hash cell of the first ``n_words`` words of each suffix."""
        prefix_hashes = hash_windows(self._hashes, n_words)[self._first_word]
        return (prefix_hashes % np.uint64(n_cells)).astype(np.int64)

    def spelled(self, mask: np.ndarray) -> pa.Table:
        """Return ``(key, rank, start, text)`` for the selected suffixes, truncated to the depth."""
        words = self._words
        first = self._first_word[mask]
        passage_idx = self._passage[mask]
        start = (
            self._passages["start"].to_numpy()[passage_idx]
            + first
            - words.firsts[passage_idx]
        )
        texts = [
            slice_ranges(
                words.data,
                words.starts[word_idx],
                words.ends[word_idx + self._depth - 1],
            )
            for word_idx in np.split(first, run_offsets(first % self._depth)[1:-1])
        ]
        return pa.table(
            {
                "key": self._passages["key"].to_numpy()[passage_idx],
                "rank": self._passages["rank"].to_numpy()[passage_idx],
                "start": start.astype(np.int32),
                "text": pa.concat_arrays(texts),
            }
        )


@dataclass(frozen=True)
class PrefixPartition:
    """Partitioning scheme that assigns each subtree's root prefix to a group.

    ``crowded`` pairs each prefix length with the skewed cells whose prefixes are extended further,
    or with ``None`` if all are. Suffixes still in a skewed cell at full depth remain unassigned.
    """

    depth: int
    n_groups: int
    crowded: tuple[tuple[int, np.ndarray | None], ...] = ()

    def groups_of(self, suffixes: _Suffixes) -> np.ndarray:
        """Return the group of each suffix, determined by its shortest non-skewed prefix."""
        groups = np.full(len(suffixes), _UNASSIGNED)
        for n_words, skewed_cells in self.crowded:
            if skewed_cells is not None:
                cells = suffixes.cells(n_words, self.n_groups * _CELLS_PER_GROUP)
                is_assignable = (groups == _UNASSIGNED) & ~np.isin(cells, skewed_cells)
                groups[is_assignable] = cells[is_assignable] % self.n_groups
        return groups

    def is_complete(self) -> bool:
        """Return whether every suffix is assigned to a group."""
        return any(
            skewed_cells is not None and not len(skewed_cells)
            for _, skewed_cells in self.crowded
        )


def plan_partition(
    passages: DataFrame, depth: int, groups: Buckets, suffixes_per_group: int
) -> PrefixPartition:
    """Partition suffixes by prefixes of 1, 2, 4, ... words, up to ``depth``, until none is skewed."""
    partition = PrefixPartition(depth, groups.count)
    n_words = 0
    skew_threshold = max(4 * suffixes_per_group // _CELLS_PER_GROUP, 1)
    while n_words < depth and not partition.is_complete():
        n_words = min(2 * n_words or 1, depth)
        counts = _count_unassigned_by_cell(passages, partition, n_words).where(
            col("n") > skew_threshold
        )
        cells = (
            counts.select("cell")
            .limit(_MAX_LISTED_CELLS + 1)
            .toArrow()["cell"]
            .to_numpy()
        )
        skewed_cells = cells if len(cells) <= _MAX_LISTED_CELLS else None
        partition = replace(
            partition, crowded=(*partition.crowded, (n_words, skewed_cells))
        )
    return partition


def _count_unassigned_by_cell(
    passages: DataFrame, partition: PrefixPartition, n_words: int
) -> DataFrame:
    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            suffixes = _Suffixes(chunk, partition.depth)
            cells = suffixes.cells(n_words, partition.n_groups * _CELLS_PER_GROUP)
            is_unassigned = partition.groups_of(suffixes) == _UNASSIGNED
            cell, n = np.unique(cells[is_unassigned], return_counts=True)
            yield pa.record_batch({"cell": cell, "n": n})

    counts = passages.mapInArrow(count_cells, "cell long, n long")
    return counts.groupBy("cell").agg(F.sum("n").alias("n"))


def _find_duplicate_leaves(suffixes: pa.Table, depth: int) -> pa.Table:
    """Return the leaves in a group that share a full-depth node with a leaf of lower rank."""
    words = (
        pc.split_pattern(suffixes["text"].combine_chunks(), b" ")
        .flatten()
        .dictionary_encode()
    )
    symbols = words.indices.to_numpy().reshape(-1, depth)
    leaves = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    for level in range(depth):
        # Split each node by the next word. A child with a single suffix is a leaf and is pruned.
        nodes, _ = pd.factorize(nodes * len(words.dictionary) + symbols[leaves, level])
        is_internal = np.bincount(nodes)[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]

    key, rank, start = (suffixes[name].to_numpy() for name in ("key", "rank", "start"))
    order = np.lexsort((start[leaves], rank[leaves], nodes))
    leaves = leaves[order]
    offsets = run_offsets(nodes[order])
    earliest = np.repeat(leaves[offsets[:-1]], np.diff(offsets))
    columns = [key[leaves], start[leaves], rank[earliest], start[earliest]]
    return pa.table(columns, schema=_LEAVES_SCHEMA).filter(
        rank[leaves] > rank[earliest]
    )


def _find_skewed_duplicate_leaves(
    passages: DataFrame, partition: PrefixPartition
) -> DataFrame:
    """Find duplicate leaves of nodes too large for any group, using an aggregation and a join."""

    def extract_unassigned(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=_PASSAGE_CHUNK_BYTES):
            suffixes = _Suffixes(chunk, partition.depth)
            yield from suffixes.spelled(
                partition.groups_of(suffixes) == _UNASSIGNED
            ).to_batches()

    leaves = passages.mapInArrow(
        extract_unassigned, "key long, rank long, start int, text binary"
    )
    nodes = leaves.groupBy("text").agg(F.min(struct("rank", "start")).alias("earliest"))
    duplicates = null_safe_join(leaves, nodes.hint("merge"), ["text"]).where(
        "rank > earliest.rank"
    )
    return duplicates.selectExpr(
        "key", "start", "earliest.rank AS source_rank", "earliest.start AS source_start"
    )


def _merge_consecutive_leaves(leaves: pa.Table, depth: int) -> pa.Table:
    """Merge leaves that are consecutive in both their document and their source into one repeat."""
    leaves = leaves.take(
        np.lexsort((leaves["start"].to_numpy(), leaves["key"].to_numpy()))
    )
    key, start, source_rank, source_start = (
        leaves[name].to_numpy() for name in _LEAVES_SCHEMA.names
    )
    offsets = run_offsets(
        key, start - np.arange(len(start)), source_rank, source_start - start
    )
    n_words = (np.diff(offsets) + depth - 1).astype(np.int32)
    return leaves.take(offsets[:-1]).add_column(2, "n_words", pa.array(n_words))
