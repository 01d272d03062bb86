"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import col, length

from chargebook.llm.exact_dedup import mark_exact_copies
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, generate_text

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
TEXTS = [(5, "a b"), (3, "a\t\r\n b"), (9, "a\vb"), (1, " a b"), (2, "A b"), (4, "a b")]
EXPECTED_GROUPS = [
    (3, 3, 3, True),
    (5, 3, 3, False),
    (9, 3, 3, False),
    (1, 1, 1, True),
    (2, 2, 1, True),
    (4, 4, 1, True),
]


def test_normalization_only_collapses_ascii_whitespace(spark):
    marked_df = mark_exact_copies(documents(spark, TEXTS))
    assert_same_rows(marked_df.select(*RESULT_COLUMNS), EXPECTED_GROUPS)
    assert collect_by_id(marked_df)[9].digest == hashlib.sha256(b"a b").hexdigest()


def test_resolves_hash_collisions_by_content(spark):
    marked_df = mark_exact_copies(documents(spark, TEXTS), digest=length)
    assert_same_rows(marked_df.select(*RESULT_COLUMNS), EXPECTED_GROUPS)


@pytest.mark.parametrize("salts", [1, 3])
@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_handles_skewed_duplicate_group(spark, salts):
    rows = [(n, "everywhere" if n % 3 == 1 else f"text {n}") for n in range(3000)]
    marked_df = mark_exact_copies(documents(spark, rows).repartition(7), salts)
    expected = [
        (n, 1, 1000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(3000)
    ]
    assert_same_rows(marked_df.select(*RESULT_COLUMNS), expected)


def test_handles_edge_case_rows(odd_docs):
    marked_df = mark_exact_copies(odd_docs)
    assert marked_df.where("key = 'mine' AND digest != 'mine'").count() == len(
        EDGE_CASE_ROWS
    )
    duplicates_df = marked_df.where(
        col("text") == generate_text("repeated", 40)
    ).select(*RESULT_COLUMNS)
    assert_same_rows(
        duplicates_df, [(20, 20, 3, True), (20, 20, 3, False), (None, 20, 3, False)]
    )
    empty_text_df = marked_df.where("coalesce(text, '') = ''").select(*RESULT_COLUMNS)
    assert_same_rows(
        empty_text_df, [(0, 0, 3, True), (1, 0, 3, False), (None, 0, 3, False)]
    )
    null_id_df = marked_df.where(col("text") == generate_text("nameless", 40)).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(null_id_df, [(None, None, 1, True)])
    assert marked_df.where("kept AND doc_id IN (5, 6, 21)").count() == 4


def test_handles_empty_table(no_docs):
    assert mark_exact_copies(no_docs).collect() == []
