"""Store a corpus as raw token ids on shared storage, with constant-time lookup by document key.

Texts are range-partitioned in corpus order, and each task tokenizes its partition directly into one
shard. Only the document locations are returned to Spark. They are hash-partitioned by key, and a
task builds a minimal perfect hash function for each index partition. See ``token_files`` for the
file format.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    lit,
    when,
)
from tokenizers import Tokenizer

from chargebook.llm.corpus import (
    repartition_for_write,
    to_keyed_rows,
    materialise_with_metrics,
    get_shuffle_partitions,
    text_or_empty,
)
from chargebook.llm.token_files import IDS_PER_BLOCK, LOCATION_FIELDS, TokenFiles
from chargebook.llm.vocabularies import WorkerSingleton
from chargebook.llm.word_cache import WordCache, supports_word_caching
from chargebook.llm.words import (
    chunks,
    from_buffers,
    sizes_to_offsets,
    to_buffers,
    run_offsets,
)
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.storage.folders import require_path_absent, write_parquet

# Approximate bounds on keys per index partition, used to choose the number of partitions.
_MAX_KEYS_PER_PART = 1_000_000
_MIN_KEYS_PER_PART = 500
_IDS_PER_BATCH = 1 << 21

_WRITTEN = "key long, doc_id long, shard long, offset long, n_tokens long"
_CATALOG = "doc_key string, doc_id long"
_PLACES = ", ".join(f"{field} long" for field in LOCATION_FIELDS)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed token store. Documents are keyed by ``doc_id`` cast to a string."""

    spark: SparkSession
    files: TokenFiles

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Open the token store in ``folder``."""
        return cls(spark, TokenFiles.at(folder))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Does not run a Spark job."""
        return self.files.get(str(key))

    def catalog(self) -> DataFrame:
        """Return ``(doc_key, doc_id)`` for all documents; the index cannot enumerate its keys."""
        return self.spark.read.schema(_CATALOG).parquet(f"{self.files.folder}/catalog")

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return ``(doc_key, start, n_tokens, ids)`` for each distinct ``doc_key`` that is found.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian
        uint32 values. Keys are shuffled by index partition, then by shard and block.
        """
        files = self.files

        def lookup_locations(group_key: tuple, requested: pa.Table) -> pa.Table:
            is_found, entries = files.find_all(
                group_key[0].as_py(), requested["doc_key"].to_pylist()
            )
            locations = {
                field: entries[field].astype(np.int64) for field in LOCATION_FIELDS
            }
            return pa.table(
                {"doc_key": requested["doc_key"].filter(is_found)} | locations
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, offset, shard, size = (
                    batch[field].to_numpy() for field in LOCATION_FIELDS
                )
                for lo, hi in pairwise(
                    run_offsets(shard, np.cumsum(size) // _IDS_PER_BATCH)
                ):
                    ids = files.read_documents(
                        shard[lo], offset[lo:hi], size[lo:hi]
                    ).astype("<u4")
                    docs = batch.slice(lo, hi - lo).select(
                        ["doc_key", "start", "n_tokens"]
                    )
                    yield docs.append_column(
                        "ids", from_buffers(ids, sizes_to_offsets(size[lo:hi]))
                    )

        keys = wanted.select(col("doc_key").cast("string")).dropna().distinct()
        keys_by_part = keys.withColumn("part", _index_part(files)).groupBy("part")
        block = expr(f"offset DIV {IDS_PER_BLOCK}")
        # Set the partition count explicitly, since these small rows trigger large reads.
        return (
            keys_by_part.applyInArrow(lookup_locations, f"doc_key string, {_PLACES}")
            .repartition(get_shuffle_partitions(self.spark), "shard", block)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens, "doc_key string, start long, n_tokens long, ids binary"
            )
        )


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> TokenStore:
    """Encode each text with the tokenizers library, append ``end_id``, and write a token store.

    ``folder`` must be an absolute path or URI accessible to all executors, and must not exist yet.
    Token ids are stored in two bytes if they all fit, otherwise in four.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Every row
    is stored, in corpus order. The first row with a given ``doc_id`` uses it as its key; duplicates
    and rows with a null id are keyed as ``<doc_id>#<row number>``. Other columns are dropped, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    require_path_absent(spark, folder)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    files = TokenFiles(folder.rstrip("/"), id_bytes=2 if max_token_id < 1 << 16 else 4)

    written = _write_shards(to_keyed_rows(docs), files, tokenizer_file, end_id)
    locations, metrics = materialise_with_metrics(
        repartition_for_write(written, "key"), keys=count("*")
    )
    parallelism = min(
        get_shuffle_partitions(spark), metrics["keys"] // _MIN_KEYS_PER_PART
    )
    n_parts = max(metrics["keys"] // _MAX_KEYS_PER_PART + 1, parallelism)
    files = replace(files, n_index_parts=n_parts)

    catalog = _write_index(_with_keys_and_starts(locations), files)
    write_parquet(catalog, f"{files.folder}/catalog")
    files.write_manifest()
    return TokenStore(spark, files)


def _write_shards(
    rows: DataFrame, files: TokenFiles, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return each row's shard location. Evaluating the result writes the shards."""
    encoder = WorkerSingleton(
        rows.sparkSession, tokenizer_file, partial(_build_encoder, files.id_type)
    )
    end_token = np.array([end_id], files.id_type).tobytes()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        with files.new_shard(shard) as file:
            for chunk in chunks(batches):
                ids = pc.binary_join_element_wise(
                    encoder.get()(chunk["text"]), end_token, b""
                )
                data, offsets = to_buffers(ids)
                file.write(data)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(ids), shard),
                        "offset": n_written + offsets[:-1] // files.id_bytes,
                        "n_tokens": np.diff(offsets) // files.id_bytes,
                    }
                )
                n_written += len(data) // files.id_bytes

    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    texts = rows.select("key", doc_id, text_or_empty().alias("text"))
    return (
        texts.repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(write_shard, _WRITTEN)
    )


def _build_encoder(
    id_type: np.dtype, tokenizer_json: str
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes an array of texts as a binary array of token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        # Encode one text at a time, since batch encoding would start a thread per CPU core.
        encoded = (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return [np.array(ids, id_type).tobytes() for ids in encoded]

    if supports_word_caching(json.loads(tokenizer_json)):
        return WordCache(encode).encode
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.binary())


def _with_keys_and_starts(locations: DataFrame) -> DataFrame:
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = locations.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = materialise_lookup(shards.select("shard", shard_start.alias("ids_before")))
    first_keys = locations.groupBy("doc_id").agg(F.min("key").alias("first"))
    id_str = coalesce(col("doc_id").cast("string"), lit(""))
    is_first_for_id = col("doc_id").isNotNull() & (col("key") == col("first"))
    return null_safe_join(
        locations.join(shards, "shard"), first_keys, ["doc_id"]
    ).withColumns(
        {
            "doc_key": when(is_first_for_id, id_str).otherwise(
                concat_ws("#", id_str, "key")
            ),
            "start": col("ids_before") + col("offset"),
        }
    )


def _write_index(locations: DataFrame, files: TokenFiles) -> DataFrame:
    """Return the catalog. Evaluating it writes every index partition, including empty ones."""

    def write_part(group_key: tuple, _: pa.Table, entries: pa.Table) -> pa.Table:
        files.write_index_part(
            group_key[0].as_py(), entries["doc_key"].to_pylist(), entries
        )
        return entries.select(["doc_key", "doc_id"])

    parts = locations.sparkSession.range(files.n_index_parts).toDF("part")
    entries = locations.select(
        _index_part(files).alias("part"), "doc_key", "doc_id", *LOCATION_FIELDS
    )
    return (
        parts.groupBy("part")
        .cogroup(entries.groupBy("part"))
        .applyInArrow(write_part, _CATALOG)
    )


def _index_part(files: TokenFiles) -> Column:
    return crc32(col("doc_key").cast("binary")) % files.n_index_parts
