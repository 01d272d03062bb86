"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to shared storage as Parquet and
read back by the next stage, so losing an executor reruns at most some tasks of one stage. All
stages but the last preserve the columns of ``docs``, including extra columns of any name. See each
operator for how it handles null, empty and long texts, null and duplicate ids, and empty
tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chargebook.llm.bpe import encode_documents
from chargebook.llm.corpus import read_documents
from chargebook.llm.exact_dedup import mark_exact_copies, sha256
from chargebook.llm.jaccard_join import mark_near_duplicates
from chargebook.llm.mixing import assign_round_robin_weights, mix_sources
from chargebook.llm.quality_rules import apply_host_policy, measure_documents
from chargebook.llm.queries import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, TEXT_TOKENIZER
from chargebook.llm.vocabularies import resolve_vocabulary_path
from chargebook.session import new_work_dir
from chargebook.storage.folders import write_parquet

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are empty, too short, repetitive or from a blocked source."""
    return _apply_filter_stage(
        docs, lambda df: apply_host_policy(measure_documents(df)).where("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id."""
    return _apply_filter_stage(docs, lambda df: mark_exact_copies(df).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all empty texts."""
    return _apply_filter_stage(docs, lambda df: mark_near_duplicates(df).where("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero, one or two times with the same id."""

    def resample(df: DataFrame) -> DataFrame:
        mixed_df = mix_sources(
            df, assign_round_robin_weights(df, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
        )
        return mixed_df.withColumn(
            "copy", expr("explode(array_repeat(true, int(copies)))")
        )

    return _apply_filter_stage(docs, resample)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        docs, resolve_vocabulary_path(TEXT_TOKENIZER), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha256(col("ids")).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        write_parquet(result_df, f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


def _apply_filter_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily renaming pass-through columns to avoid name collisions."""
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"_carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
