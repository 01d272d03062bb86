"""Find the hashes that each document shares with other documents, and their document frequency.

Nearly all word sequences in a corpus occur only once, so the deduplication operators can skip them.
This module counts by hash and joins the counts back, both on packed batches. Counts are
pre-aggregated before the shuffle, and buckets skewed by frequent hashes are salted for the join.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, spark_partition_id

from chargebook.llm.corpus import repartition_for_write, scratch_table
from chargebook.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Buckets,
    serialise_records,
    deserialise_records,
)
from chargebook.llm.words import chunks, run_offsets
from chargebook.operators.joins import materialise_lookup

RECORDS_PER_BUCKET = 1_000_000

OccurrenceExtractor = Callable[[pa.RecordBatch], pa.Table]


@contextmanager
def shared_occurrences(
    texts: DataFrame,
    occurrences: OccurrenceExtractor,
    buckets: Buckets,
    records_per_part: int = 2 * RECORDS_PER_BUCKET,
) -> Iterator[DataFrame]:
    """Yield packed batches of the occurrences whose hash appears in two or more documents.

    ``occurrences`` maps a batch of ``texts`` to records with a document ``key``, a 64-bit ``hash``
    and any other columns. Output records gain an ``n_documents`` column and are bucketed by
    document. The result is only valid inside the ``with`` block.
    """

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts = _count_documents_per_hash(occurrences(chunk))
            yield buckets.pack(counts, buckets.of(counts["hash"].to_numpy()))

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            records = occurrences(chunk)
            yield buckets.pack(records, buckets.of(records["hash"].to_numpy()))

    def join_counts(probe: pa.Table, lookup: pa.Table) -> pa.Table:
        if not (probe.num_rows and lookup.num_rows):
            return probe.select(["bucket", "parcel"]).slice(0, 0)
        matched = _with_counts(deserialise_records(probe), deserialise_records(lookup))
        return pa.table(buckets.pack(matched, buckets.of(matched["key"].to_numpy())))

    counts = buckets.routed(texts.mapInArrow(pack_counts, PACKED_BATCH_SCHEMA))
    totals = buckets.apply(
        counts,
        lambda table: _totals(table, buckets),
        f"{PACKED_BATCH_SCHEMA}, load long",
    )
    with scratch_table(repartition_for_write(totals, "bucket")) as shared:
        shared = shared.withColumn("n_parts", ceil(col("load") / records_per_part))
        skewed_buckets = materialise_lookup(
            shared.select("bucket", "n_parts").where("n_parts > 1")
        )
        probe = buckets.routed(texts.mapInArrow(pack_occurrences, PACKED_BATCH_SCHEMA))
        probe = probe.withColumn("sender", spark_partition_id()).join(
            skewed_buckets, "bucket", "left"
        )
        probe = probe.selectExpr("bucket", "sender % nvl(n_parts, 1) AS part", "parcel")
        lookup = shared.selectExpr(
            "bucket", "explode(sequence(0L, n_parts - 1)) AS part", "parcel"
        )
        groups = buckets.grouped(probe, "part").cogroup(buckets.grouped(lookup, "part"))
        yield buckets.routed(groups.applyInArrow(join_counts, PACKED_BATCH_SCHEMA))


def _count_documents_per_hash(records: pa.Table) -> pa.Table:
    """Count the distinct documents per hash. ``records`` must be in document order."""
    codes, hashes = pd.factorize(records["hash"].to_numpy())
    sizes = np.diff(run_offsets(records["key"].to_numpy()))
    pairs = np.sort(codes << 32 | np.repeat(np.arange(len(sizes)), sizes))
    n_documents = np.bincount(pairs[run_offsets(pairs)[:-1]] >> 32)
    return pa.table({"hash": hashes, "n_documents": n_documents.astype(np.int32)})


def _totals(counts: pa.Table, buckets: Buckets) -> pa.Table:
    """Aggregate a bucket into one row: its packed shared hashes and ``load``, the sum of all counts."""
    codes, hashes = pd.factorize(counts["hash"].to_numpy())
    n_documents = np.bincount(codes, counts["n_documents"].to_numpy()).astype(np.int64)
    shared = pa.table({"hash": hashes, "n_documents": n_documents}).filter(
        n_documents > 1
    )
    bucket = buckets.of(hashes[:1])
    load = n_documents.sum()
    return pa.table(
        {"bucket": bucket, "parcel": [serialise_records(shared)], "load": [load]}
    )


def _with_counts(records: pa.Table, shared: pa.Table) -> pa.Table:
    indices = pd.Index(shared["hash"].to_numpy()).get_indexer(
        records["hash"].to_numpy()
    )
    n_documents = shared["n_documents"].take(indices[indices >= 0])
    return records.filter(indices >= 0).append_column("n_documents", n_documents)
