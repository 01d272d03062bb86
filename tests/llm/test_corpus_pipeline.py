"""Tests for the five corpus pipeline stages, individually and end to end."""

from collections import Counter

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(
    spark, tmp_path, word_tokenizer
):
    clean_rows = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(30)]
    rows_to_drop = [
        (30, "too short", "a"),
        (31, "again and " * 50, "b"),
        (32, generate_text(3, 100).replace(" ", "  "), "c"),
        (33, generate_text(4, 100) + " and one more line", "a"),
    ]
    documents(spark, clean_rows + rows_to_drop).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = run(spark, str(tmp_path)).collect()

    counts_by_id = Counter(row.doc_id for row in rows)
    assert max(counts_by_id) < 30 and max(counts_by_id.values()) == 2
    assert Counter("abc"[row.doc_id % 3] for row in rows) == {"a": 20, "b": 17, "c": 8}
    reference = Tokenizer.from_file(word_tokenizer)
    assert all(
        row.n_tokens == len(reference.encode(generate_text(row.doc_id, 100)))
        for row in rows
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_docs):
    docs = odd_docs.withColumns(
        {name: lit("mine") for name in ("kept", "copies", "n_words")}
    )
    results = {name: stage(spark, docs, "") for name, stage in STAGES}
    assert results.pop("bpe_encoding").count() == len(EDGE_CASE_ROWS)
    stage_rows = {name: df.collect() for name, df in results.items()}
    assert all(df.dtypes == docs.dtypes for df in results.values())
    assert {row for rows in stage_rows.values() for row in rows} <= set(docs.collect())
    counts = [
        len(stage_rows[name])
        for name in ("quality_rules", "exact_dedup", "jaccard_join")
    ]
    assert counts == [10, 11, 13]


def test_stages_handle_empty_table(spark, no_docs):
    assert [stage(spark, no_docs, "").collect() for _, stage in STAGES] == [[]] * 5
