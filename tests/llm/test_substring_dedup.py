"""Tests for substring deduplication and suffix tree partitioning."""

import random

import pytest

from chargebook.llm.parcels import Buckets
from chargebook.llm.substring_dedup import remove_repeated_passages
from chargebook.llm.suffix_tree import (
    PASSAGES_SCHEMA,
    find_maximal_repeats,
    plan_partition,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)


def brute_force(rows, ngram_size):
    def get_ngrams(text):
        return list(zip(*(words_of(text)[offset:] for offset in range(ngram_size))))

    def rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    first_seen = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in get_ngrams(text):
            first_seen.setdefault(ngram, rank(doc_id))
    for doc_id, text, *_ in rows:
        duplicate_starts = (
            i
            for i, ngram in enumerate(get_ngrams(text))
            if first_seen[ngram] < rank(doc_id)
        )
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(ngram_size)
        }
        retained_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        yield doc_id, len(words_of(text)), len(removed_positions), retained_words


def outcome(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.clean_text))
        for row in rows
    ]


def test_minimum_repeat_length_is_thirteen_words(spark):
    shared = words_of(generate_text("shared", 60))
    rows = [
        (1, "It begins: " + " ".join(shared)),
        (2, "Before\n\n" + "\t".join(shared[5:55]) + "  after  this."),
        (3, " ".join(shared[:12])),
        (4, "x " + " ".join(shared[:13])),
        (5, generate_text("twice", 20) + " " + generate_text("twice", 20)),
    ]
    rows_by_id = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert [rows_by_id[n].n_removed for n in range(1, 6)] == [0, 50, 0, 13, 0]
    assert rows_by_id[2].clean_text == "Before\n\nafter  this."
    assert (rows_by_id[1].repeats, rows_by_id[2].repeats) == ([], [(1, 50, 1, 7)])


@pytest.mark.parametrize(
    "size, suffixes_per_group", [(13, 200_000), (13, 150), (2, 400), (1, 999)]
)
def test_matches_brute_force_with_large_and_small_groups(
    spark, size, suffixes_per_group
):
    rng = random.Random(size)
    rows = []
    for doc_id in rng.sample(range(-100, 900), 240):
        words = rng.choices(["a", "b", "é"], [6, 3, 1], k=rng.randrange(50))
        if doc_id % 3 == 0:
            position = rng.randint(0, len(words))
            words[position:position] = words_of(generate_text("everywhere", 16))
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    result = remove_repeated_passages(documents(spark, rows), size, suffixes_per_group)
    assert_same_rows(outcome(result.collect()), brute_force(rows, size))


def test_prefixes_are_extended_only_while_groups_are_oversized(spark):
    rows = [(n, n, 0, 1, f"all the same {n} a b c d".encode()) for n in range(400)]
    partition = plan_partition(
        spark.createDataFrame(rows, PASSAGES_SCHEMA), 8, Buckets(8), 100
    )
    sizes = [(n_words, len(cells)) for n_words, cells in partition.crowded]
    assert sizes == [(1, 1), (2, 1), (4, 0)]
    assert partition.is_complete()


@pytest.mark.parametrize("shuffle_bytes", [15, 1 << 30])
def test_repeats_are_maximal_for_any_number_of_shuffle_passes(spark, shuffle_bytes):
    texts = ["a b c d e", "x a b c d y", "b c d y b c"]
    rows = [
        (n, n, 10, len(text.split()) - 2, text.encode()) for n, text in enumerate(texts)
    ]
    repeats = find_maximal_repeats(
        spark.createDataFrame(rows, PASSAGES_SCHEMA), 3, 100, shuffle_bytes
    )
    assert_same_rows(repeats, [(1, 11, 4, 0, 10), (2, 10, 3, 0, 11), (2, 11, 3, 1, 13)])


def test_edge_case_rows(odd_docs):
    rows = remove_repeated_passages(odd_docs).collect()
    assert_same_rows(outcome(rows), brute_force(EDGE_CASE_ROWS, 13))
    assert all(row.key == "mine" for row in rows)
    assert all(row.clean_text == (row.text or "") for row in rows if not row.n_removed)


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
