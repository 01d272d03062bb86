"""Tests for row keys, vectorized word splitting, bucketing and shared hash counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chargebook.llm.corpus import to_keyed_rows, with_results
from chargebook.llm.parcels import Buckets
from chargebook.llm.shared_hashes import shared_occurrences
from chargebook.llm.words import chunks, slice_ranges, split_words, hash_words
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words_of

TEXTS = st.lists(st.text("ab é\t\n\x00\x08\x0e ", max_size=60), max_size=8)


@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@settings(deadline=None)
def test_split_words_matches_regex_and_respects_text_boundaries(texts, arrow_type):
    words = split_words(pa.array(["cut off", *texts], arrow_type)[1:])
    decoded = [
        word.decode()
        for word in slice_ranges(words.data, words.starts, words.ends).to_pylist()
    ]
    words_by_text = [
        decoded[start:end] for start, end in zip(words.firsts, words.firsts[1:])
    ]
    assert words_by_text == [words_of(text) for text in texts]


def test_hashes_match_only_for_equal_words_of_any_length():
    words = ["a" * n + suffix for n in range(70) for suffix in ("a", "b", "\x00")]
    hashes = hash_words(split_words(pa.array([" ".join(words), "\n".join(words)])))
    assert len(set(hashes)) == len(words)
    assert list(hashes[: len(words)]) == list(hashes[len(words) :])


def test_chunks_respect_max_bytes_except_for_oversized_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "d"]})
    actual = [chunk["text"].to_pylist() for chunk in chunks([batch], max_bytes=4)]
    assert actual == [["aa", "bb"], ["c" * 9], ["", "d"]]


def test_uses_unique_ids_as_keys(spark):
    keyed_df = to_keyed_rows(documents(spark, [(7, "a"), (-3, "b")]))
    assert_same_rows(keyed_df.select("key", "row.text"), [(7, "a"), (-3, "b")])


def test_surrogate_keys_follow_corpus_order_regardless_of_partitioning(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = EDGE_CASE_ROWS + [(20, "again", "web")] * 30
    keyed, keyed_from_reversed = (
        sorted(to_keyed_rows(documents(spark, data)).collect())
        for data in (rows, rows[::-1])
    )
    assert keyed == keyed_from_reversed
    assert [row.key for row in keyed] == list(range(len(rows)))
    ids = [row.row.doc_id for row in keyed]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_with_results_replaces_columns_case_insensitively(spark):
    docs = spark.createDataFrame(
        [(1, "old", "mine")], "doc_id long, KEPT string, row string"
    )
    result_df = with_results(to_keyed_rows(docs), kept=lit(True))
    assert result_df.first().asDict() == {"doc_id": 1, "kept": True, "row": "mine"}


@pytest.mark.parametrize("buckets", [Buckets(5), Buckets(23, fan_out=3)])
def test_routes_shared_hashes_to_documents_with_single_or_multi_stage_shuffle(
    spark, buckets
):
    texts = {
        key: f"all all own{key} pair{key // 2} pair{key // 2}" for key in range(41)
    }

    def extract_occurrences(batch):
        words = split_words(batch["text"])
        return pa.table(
            {
                "key": np.repeat(batch["key"].to_numpy(), np.diff(words.firsts)),
                "hash": hash_words(words),
                "word": slice_ranges(words.data, words.starts, words.ends).cast(
                    pa.string()
                ),
            }
        )

    def with_bucket(records):
        min_key = pa.array([records["key"].to_numpy().min()] * len(records))
        return records.drop_columns("hash").append_column("bucket", min_key)

    df = spark.createDataFrame(texts.items(), "key long, text string")
    with shared_occurrences(
        df, extract_occurrences, buckets, records_per_part=10
    ) as shared:
        schema = "key long, word string, n_documents long, bucket long"
        actual = buckets.apply(shared, with_bucket, schema).collect()

    doc_freq = Counter(word for text in texts.values() for word in set(text.split()))
    expected = [
        (key, word, doc_freq[word])
        for key, text in texts.items()
        for word in text.split()
    ]
    assert_same_rows(
        [row[:3] for row in actual], [row for row in expected if row[2] > 1]
    )
    assert len({(row.key, row.bucket) for row in actual}) == len(texts)
