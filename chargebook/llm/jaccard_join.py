"""Find near duplicates by Jaccard similarity of word shingles, using an exact grouped prefix join.

Shingles are ordered by ascending document frequency. Two sets that meet the similarity threshold
must then share a shingle among their first few, their *prefixes*. Documents with the same prefix
and size behave identically in every filter, so they are collapsed into one group (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012). Group pairs are pruned by size and positional
filters, and only the remaining candidates are expanded to their members and verified.

A cluster of near duplicates would still produce a quadratic number of pairs, although a few edges
are enough to connect it. Each group is therefore first paired with one *pivot* per prefix shingle.
After that, only cross-component pairs are generated. None of those is skipped, so the connected
components match those of an all-pairs comparison.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chargebook.functions.expressions import evaluate_once
from chargebook.llm.corpus import (
    repartition_for_write,
    to_keyed_rows,
    saved,
    materialise_with_metrics,
    scratch_table,
    get_shuffle_partitions,
    text_or_empty,
    with_results,
)
from chargebook.llm.parcels import plan_buckets
from chargebook.llm.shared_hashes import RECORDS_PER_BUCKET, shared_occurrences
from chargebook.llm.words import (
    chunks,
    concat_ranges,
    sizes_to_offsets,
    run_offsets,
    split_words,
    hash_windows,
    hash_words,
)
from chargebook.operators.components import connected_components
from chargebook.operators.joins import null_safe_join, materialise_lookup, tiled_join
from chargebook.operators.partitions import materialise_and_coalesce

# A token packs a shingle's frequency into the bits above its hash, so tokens sort rarest first.
_HASH_BITS = 56
# Candidate pairs for a frequent token are filtered in tiles of this many postings per side.
_TILE_SIZE = 128
# A set in more than this many candidate pairs is replicated across tasks for verification.
_PAIRS_PER_SALT = 64
# Number of 64-bit words in a set's bitmap. Each token toggles one bit.
_BITMAP_WORDS = 8
_SETS_SCHEMA = "key long, size long, tokens array<long>, bitmap array<long>"


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` to every row.

    Each document is represented by its set of distinct ``shingle_words``-word shingles after ASCII
    lowercasing; a shorter text forms one shingle. Shingles are compared by hash. Two documents
    match if their Jaccard similarity is at least ``min_percent`` percent. In each connected
    component, the first document in corpus order is ``kept`` and its id is the ``component_id``.

    Text that is null or has no words yields an empty set and matches nothing. Long text is not
    truncated. Identical rows count as duplicates, and a component whose rows all have null ids gets
    a null id. Empty input returns no rows, and result columns replace input columns of the same
    name.
    """
    rows = to_keyed_rows(docs)
    with _open_similarity_join(rows, shingle_words, min_percent) as (join, sizes):
        components = join.components()
    ids = rows.select(
        col("key").alias("component"), col("row.doc_id").alias("component_id")
    )
    labels = _with_component_stats(components.withColumnRenamed("node", "key"), ids)
    return with_results(
        rows.join(sizes, "key", "left").join(labels, "key", "left"),
        n_shingles=zeroifnull("size"),
        component_id=coalesce("component_id", "row.doc_id"),
        component_size=coalesce("count", lit(1)),
        kept=coalesce("component", "key") == col("key"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return matching pairs as ``(doc_id, other_id, similarity)``, earlier document first.

    Shingling, matching and edge cases follow ``mark_near_duplicates``. Documents with identical
    sets are represented by the first one, which is paired with each of the others at similarity 1.
    Every pair of distinct sets that meets the threshold is returned, so the output is quadratic in
    cluster size.
    """
    rows = to_keyed_rows(docs)
    with _open_similarity_join(rows, shingle_words, min_percent) as (join, _):
        edges = join.all_links()
    ordered_keys = least("key", "other").alias("key"), greatest("key", "other").alias(
        "other"
    )
    ids = rows.select("key", "row.doc_id")
    pairs = null_safe_join(edges.select(*ordered_keys, "similarity"), ids, ["key"])
    pairs = null_safe_join(pairs, ids.toDF("other", "other_id"), ["other"])
    return pairs.select("doc_id", "other_id", "similarity")


def _with_component_stats(members: DataFrame, ids: DataFrame) -> DataFrame:
    """Add each member's component ``count`` and id, salting the join to split large components."""
    n_partitions = get_shuffle_partitions(members.sparkSession)
    members = members.withColumn("salt", pmod(xxhash64("key"), lit(n_partitions)))
    component_stats = (
        members.groupBy("component")
        .agg(F.count("*").alias("count"), collect_set("salt").alias("salts"))
        .join(ids, "component")
        .select("component", "component_id", "count", explode("salts").alias("salt"))
    )
    return null_safe_join(members, component_stats, ["component", "salt"])


@contextmanager
def _open_similarity_join(
    rows: DataFrame, shingle_words: int, min_percent: int
) -> Iterator[tuple["_GroupJoin", DataFrame]]:
    """Yield the similarity join, valid only inside the context, and each set's ``(key, size)``."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    texts = rows.select("key", text_or_empty().alias("text"))
    hash_shingles = partial(_hash_shingles, n_words=shingle_words)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            keys = hash_shingles(chunk)["key"].to_numpy()
            offsets = run_offsets(keys)
            yield pa.record_batch({"key": keys[offsets[:-1]], "size": np.diff(offsets)})

    sizes = texts.mapInArrow(count_shingles, "key long, size long")
    sizes, metrics = materialise_with_metrics(
        repartition_for_write(sizes, "key"), shingles=F.sum("size")
    )
    buckets = plan_buckets(rows.sparkSession, metrics["shingles"], RECORDS_PER_BUCKET)
    with shared_occurrences(texts, hash_shingles, buckets) as shared:
        tokens = buckets.apply(shared, _order_tokens_by_frequency, _SETS_SCHEMA)
        with scratch_table(_with_prefixes(tokens, min_percent)) as sets:
            yield _GroupJoin(sets, min_percent, metrics["shingles"]), sizes


def _hash_shingles(texts: pa.RecordBatch, n_words: int) -> pa.Table:
    """Return ``(key, size, hash)`` for each of a text's ``size`` distinct shingles."""
    words = split_words(pc.ascii_lower(texts["text"]))
    lengths = np.diff(words.firsts)
    # Zero-pad texts that are shorter than one shingle.
    offsets = sizes_to_offsets(np.maximum(lengths, n_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = hash_words(words)
    sizes = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = hash_windows(padded, n_words)[concat_ranges(offsets[:-1], sizes)] >> (
        64 - _HASH_BITS
    )
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        hashes[start:end].sort()
    keys = np.repeat(texts["key"].to_numpy(), sizes)
    unique_idx = run_offsets(keys, hashes)[:-1]
    keys, sizes = keys[unique_idx], np.diff(run_offsets(keys[unique_idx])).astype(
        np.int32
    )
    return pa.table(
        {"key": keys, "size": np.repeat(sizes, sizes), "hash": hashes[unique_idx]}
    )


def _order_tokens_by_frequency(shared: pa.Table) -> pa.Table:
    """Collect each document's shared shingles into ``tokens``, rarest first, and a ``bitmap``."""
    frequency = (2 * np.log2(shared["n_documents"].to_numpy() + 0.5)).astype(np.int64)
    hashes = shared["hash"].to_numpy().astype(np.int64)
    order = np.argsort(shared["key"].to_numpy())
    keys = shared["key"].to_numpy()[order]
    tokens = (frequency << _HASH_BITS | hashes)[order]
    offsets = run_offsets(keys)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    bitmap_offsets = np.arange(len(offsets)) * _BITMAP_WORDS
    word_idx = (
        np.repeat(bitmap_offsets[:-1], np.diff(offsets)) + (tokens >> 6) % _BITMAP_WORDS
    )
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (tokens & 63))
    return pa.table(
        {
            "key": keys[offsets[:-1]],
            "size": shared["size"].take(order[offsets[:-1]]).cast(pa.int64()),
            "tokens": pa.ListArray.from_arrays(offsets, tokens),
            "bitmap": pa.ListArray.from_arrays(bitmap_offsets, bitmaps),
        }
    )


def _with_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep sets with enough shared shingles to match, and add their ``prefix`` and ``group``.

    Shingles unique to one document sort first. They cannot match, so they only shorten the prefix.
    Group members with the same ``content`` differ only in those shingles.
    """
    n_shared = F.size("tokens").cast("long")
    min_overlap = expr(f"({min_percent} * size + 99) DIV 100")
    first_token = col("prefix")[0].alias("first")
    prefix_hash = xxhash64("prefix").alias("whole")
    return (
        sets.where(n_shared >= min_overlap)
        .withColumn(
            "prefix", F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        )
        .withColumn(
            "group",
            struct("size", n_shared.alias("n_shared"), first_token, prefix_hash),
        )
        .withColumn("content", xxhash64("tokens"))
    )


@dataclass(frozen=True)
class _GroupJoin:
    """Grouped prefix join over materialised shingle sets.

    *Members* are sets labelled with their currently known ``component``. Each group is split by
    component, and each part is a ``unit``. *Postings* index the units by their prefix tokens.
    """

    sets: DataFrame
    min_percent: int
    n_shingles: int

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every key with at least one match.

        Retries with new pivots while the candidate pair count keeps dropping substantially and
        still exceeds the number of shingles in the corpus.
        """
        prefixes = self.sets.drop("tokens")
        members = _group_into_units(prefixes, lit(0))
        postings = self._postings(members)
        labels = None
        prev_n_pairs = float("inf")
        for attempt in count():
            edges = self._verified(self._pivot_pairs(postings, members, attempt)).drop(
                "similarity"
            )
            labels = connected_components(
                edges if labels is None else labels.union(edges)
            )
            labelled = prefixes.join(
                labels.withColumnRenamed("node", "key"), "key", "left"
            )
            members = _stored(_group_into_units(labelled, coalesce("component", "key")))
            postings, n_pairs = self._unsettled(self._postings(members))
            if not n_pairs:
                return labels
            if n_pairs <= self.n_shingles or n_pairs > 0.75 * prev_n_pairs:
                break
            prev_n_pairs = n_pairs
        edges = self._verified(self._remaining_pairs(postings, members)).drop(
            "similarity"
        )
        return connected_components(labels.union(edges))

    def all_links(self) -> DataFrame:
        """Return ``(key, other, similarity)`` edges. Only identical sets are assumed connected."""
        prefixes = self.sets.drop("tokens")
        set_cols = ["group", "content"]
        grouped = prefixes.where("size = group.n_shared").groupBy(*set_cols)
        labelled = null_safe_join(
            prefixes, grouped.agg(F.min("key").alias("first")), set_cols, "left"
        )
        members = _stored(_group_into_units(labelled, coalesce("first", "key")))
        duplicates = members.where("key != first").selectExpr("key", "first", "1D")
        postings, _ = self._unsettled(self._postings(members))
        return saved(
            self._verified(self._remaining_pairs(postings, members)).union(duplicates)
        )

    def _suffices(self, overlap: Column, size: str, other_size: str) -> Column:
        return 100 * overlap >= self.min_percent * (
            col(size) + col(other_size) - overlap
        )

    def _may_link(self) -> Column:
        """Build the positional filter: a posting and its ``other`` need enough remaining tokens."""
        return self._suffices(least("rest", "other.rest"), "size", "other.size")

    def _bitmaps_allow(self) -> Column:
        """Build the bitmap filter: each differing bit implies a token present in only one set."""
        bit_diffs = (
            f"bit_count(bitmap[{n}] ^ other.bitmap[{n}])" for n in range(_BITMAP_WORDS)
        )
        max_overlap = expr(
            f"(n_shared + other.n_shared - {' - '.join(bit_diffs)}) DIV 2"
        )
        return coalesce(self._suffices(max_overlap, "size", "other.size"), lit(True))

    def _postings(self, members: DataFrame) -> DataFrame:
        """Return one posting per unit and prefix token.

        ``rest`` counts the tokens from this one onward. ``early`` is true if an overlap that large
        meets the threshold against a set of the same size.
        """
        units = members.groupBy("unit", "group", "component").agg(
            F.min("key").alias("leader"), first("prefix").alias("prefix")
        )
        tokens = posexplode("prefix").alias("at", "token")
        return (
            units.select(
                "unit", "leader", "component", "group.size", "group.n_shared", tokens
            )
            .withColumn("rest", col("n_shared") - col("at"))
            .withColumn("early", self._suffices(col("rest"), "size", "size"))
        )

    def _pivot_pairs(
        self, postings: DataFrame, members: DataFrame, attempt: int
    ) -> DataFrame:
        """Pair each member with its unit's leader and with the pivots of its unit's tokens.

        The first attempt picks the sets with the lowest fraction of unshared shingles, which
        favours an original over its edited copies. Later attempts pick pivots pseudo-randomly, so
        they tend to come from the largest clusters.
        """
        unique_ratio = lit(0.0) if attempt else 1 - col("n_shared") / col("size")
        rank = struct(
            unique_ratio, xxhash64(lit(attempt), "leader"), "leader", "size", "rest"
        )
        pivots = (
            postings.where("early").groupBy("token").agg(F.min(rank).alias("other"))
        )
        candidates = array("leader", when(self._may_link(), col("other.leader")))
        unit_pairs = (
            null_safe_join(postings, pivots, ["token"])
            .select("unit", explode(candidates).alias("other"))
            .distinct()
        )
        return (
            null_safe_join(members, unit_pairs, ["unit"])
            .select("key", "other")
            .where("key != other")
        )

    def _unsettled(self, postings: DataFrame) -> tuple[DataFrame, float]:
        """Return the postings whose token yields cross-component pairs, and the pair count."""
        n = col("n")
        n_early = col("n_early").cast("decimal(19)")
        token_stats = (
            postings.groupBy("token", "component")
            .agg(F.count("*").alias("n"), count_if("early").alias("n_early"))
            .groupBy("token")
            .agg(
                (F.sum(n) * F.sum(n_early) - F.sum(n * n_early))
                .cast("double")
                .alias("n_pairs"),
                max_by("component", n).alias("largest"),
                ceil(F.sum("n_early") / _TILE_SIZE).alias("across"),
                ceil(F.sum(n) / _TILE_SIZE).alias("down"),
            )
            .where("n_pairs > 0")
        )
        token_stats, metrics = materialise_with_metrics(
            token_stats, pairs=F.sum("n_pairs")
        )
        return null_safe_join(postings, token_stats, ["token"]), metrics["pairs"]

    def _remaining_pairs(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Return all cross-component member pairs whose units pass the positional filter.

        The first token shared by two matching sets is always ``early`` in the smaller set. Postings
        from a token's largest component use a separate ``lane`` in the join key, so they join with
        all other postings but not with each other. The bitmap filter is also applied to units whose
        members all have the same tokens.
        """
        n_partitions = get_shuffle_partitions(postings.sparkSession)
        join_keys = ["token", "lane", "across", "down"]
        bitmap = expr("if(min(content) = max(content), first(bitmap), NULL) AS bitmap")
        postings = _stored(
            null_safe_join(postings, members.groupBy("unit").agg(bitmap), ["unit"])
        )

        def assign_tiles(
            df: DataFrame, lanes: Column, hash_axis: str, explode_axis: str
        ) -> DataFrame:
            return (
                df.withColumn("lane", explode(lanes))
                .withColumn(hash_axis, pmod(col("unit"), col(hash_axis)))
                .withColumn(
                    explode_axis, expr(f"explode(sequence(0, {explode_axis} - 1))")
                )
                .repartition(n_partitions, *join_keys)
            )

        in_largest = col("component") == col("largest")
        smaller = assign_tiles(
            postings.where("early"), array(in_largest), "across", "down"
        )
        lanes = when(in_largest, lit([False])).otherwise(lit([False, True]))
        other = struct(
            "unit", "leader", "component", "size", "rest", "n_shared", "bitmap"
        )
        larger = assign_tiles(postings, lanes, "down", "across").select(
            *join_keys, other.alias("other")
        )
        unit_pairs = (
            smaller.join(larger.hint("merge"), join_keys)
            .where(
                "component != other.component AND (size, leader) < (other.size, other.leader)"
            )
            .where(self._may_link() & self._bitmaps_allow())
            .select("unit", col("other.unit").alias("other_unit"))
            .distinct()
        )
        deduped = members.groupBy("unit", "content", "component").agg(
            F.min("key").alias("key")
        )
        deduped = deduped.select("unit", "key")
        member_unit_pairs = _stored(
            null_safe_join(deduped, unit_pairs, ["unit"]).drop("unit")
        )
        pairs = tiled_join(
            member_unit_pairs, deduped.toDF("other_unit", "other"), "other_unit"
        )
        return pairs.select("key", "other")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(key, other)`` pairs whose exact ``similarity`` meets the threshold."""
        joined = _join_pair_sets(pairs, self.sets.select("key", "size", "tokens"))
        overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
        scored = joined.select(
            "key", "other", "size", "other_size", evaluate_once(overlap=overlap)
        )
        meets_threshold = self._suffices(col("overlap"), "size", "other_size")
        similarity_expr = "overlap / (size + other_size - overlap) AS similarity"
        return scored.where(meets_threshold).selectExpr("key", "other", similarity_expr)


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each ``(key, other)`` pair to the size and tokens of both sets.

    The join is skewed: a pivot is paired with its entire cluster, as is any set that narrowly fails
    to match that cluster. These hot keys are salted by replicating the set and distributing its
    pairs across the salts.
    """
    key_cols = ("key", "other")
    n_partitions = lit(get_shuffle_partitions(pairs.sparkSession))
    pairs = _stored(pairs.hint("rebalance", *key_cols))
    n_salts = least(ceil(F.count("*") / _PAIRS_PER_SALT), n_partitions).alias("n_salts")
    salt_counts = (
        pairs.select(explode(array(*key_cols)).alias("end")).groupBy("end").agg(n_salts)
    )
    hot_keys = materialise_lookup(salt_counts.where("n_salts > 1"))

    def add_salt(rows: DataFrame, key_col: str, salt_expr: str) -> DataFrame:
        joined = null_safe_join(
            rows, hot_keys.withColumnRenamed("end", key_col), [key_col], "left"
        )
        return joined.selectExpr(*rows.columns, f"{salt_expr} AS {key_col}_salt")

    for key_col, other_col in zip(key_cols, reversed(key_cols)):
        pairs = add_salt(
            pairs, key_col, f"pmod(xxhash64({other_col}), nvl(n_salts, 1))"
        )
    for key_col, side in zip(
        key_cols, (sets, sets.toDF("other", "other_size", "other_tokens"))
    ):
        replicated = add_salt(
            side, key_col, "explode(sequence(0L, nvl(n_salts, 1) - 1))"
        )
        pairs = null_safe_join(pairs, replicated, [key_col, f"{key_col}_salt"])
    return pairs


def _stored(rows: DataFrame) -> DataFrame:
    """Materialise and coalesce a reused intermediate table, small if near duplicates are rare."""
    return materialise_and_coalesce(rows, saved)


def _group_into_units(sets: DataFrame, component: Column) -> DataFrame:
    """Label each set with ``component`` and a ``unit`` id hashed from its group and component.

    Hash collisions between units only add false-positive candidates, which verification rejects.
    """
    labelled = sets.withColumn("component", component)
    return labelled.withColumn("unit", xxhash64("group", "component"))
