"""Queries that run each operator on the full ``documents`` table, returning one row per document.

Where an operator outputs text or token ids, the query reports their digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    expr,
    size,
    substring_index,
    trim,
)

from chargebook.llm.bpe import encode_documents
from chargebook.llm.corpus import read_documents, collapse_whitespace
from chargebook.llm.exact_dedup import mark_exact_copies, sha256
from chargebook.llm.jaccard_join import mark_near_duplicates
from chargebook.llm.line_dedup import remove_repeated_lines
from chargebook.llm.masked_lm import score_documents, train_masked_model
from chargebook.llm.mixing import assign_round_robin_weights, mix_sources
from chargebook.llm.quality_rules import apply_host_policy, measure_documents
from chargebook.llm.secret_scan import (
    BASE_KINDS,
    RANDOM_KIND,
    format_spans,
    scan_for_secrets,
)
from chargebook.llm.substring_dedup import remove_repeated_passages
from chargebook.llm.token_store import write_token_store
from chargebook.llm.vocabularies import resolve_vocabulary_path
from chargebook.session import new_work_dir

# Training corpus configuration.
STORE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
TEXT_TOKENIZER = "word_bpe_49k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a new token store and read each one back through the index."""
    store_dir = new_work_dir(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER)
    store = write_token_store(
        read_documents(spark, tables), store_dir, tokenizer_path, END_ID
    )
    doc_id = substring_index("doc_key", "#", 1).try_cast("long")
    return store.fetch(store.catalog()).select(
        doc_id.alias("doc_id"),
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        "doc_key",
    )


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    marked = mark_near_duplicates(read_documents(spark, tables))
    return marked.select(
        "doc_id", "n_shingles", "component_id", "component_size", "kept"
    )


def host_quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept under the host policy."""
    docs = read_documents(spark, tables).select("doc_id", "text", "source")
    return apply_host_policy(measure_documents(docs).drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "source", "host_failure_rate", "host_blocked"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    docs = read_documents(spark, tables)
    return encode_documents(
        docs, resolve_vocabulary_path(TEXT_TOKENIZER), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha256(col("ids")).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and summarise the remaining text."""
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha256(trim(collapse_whitespace(col("clean_text")))).alias("kept_sha256"),
        char_length("clean_text").cast("long").alias("kept_chars"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Detect credentials and random-looking strings in each document."""
    scanned = scan_for_secrets(
        read_documents(spark, tables), resolve_vocabulary_path(SECRET_VOCABULARY)
    )
    counts = (
        expr(f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    )
    base_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *counts,
        sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(base_spans)).cast("long").alias("n_random"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, tables)
    mixed = mix_sources(
        docs, assign_round_robin_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def pseudo_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_documents(spark, tables)
    return score_documents(docs, train_masked_model(docs))


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return mark_exact_copies(read_documents(spark, tables)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document with previously seen three-line sequences removed."""
    cleaned = remove_repeated_lines(read_documents(spark, tables))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "clean_text")
