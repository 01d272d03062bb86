"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from chargebook.llm.jaccard_join import (
    _join_pair_sets,
    mark_near_duplicates,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "kept")


def shingles(text, n_words):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def brute_force(rows, n_words=5, threshold_pct=75):
    sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for (id_a, a), (id_b, b) in combinations(sets.items(), 2):
        if (
            a
            and id_b not in components[id_a]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            n,
            len(sets[n]),
            min(components[n]),
            len(components[n]),
            n == min(components[n]),
        )
        for n in sets
    ]


def apply_random_edits(words, rng, n_edits, vocabulary):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randrange(3)] = rng.choices(
            vocabulary, k=rng.randrange(3)
        )
    return " ".join(words)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (4, " ".join(words[:13])),
        (3, " ".join(words[:16]).upper()),
        (5, "\n".join(words)),
        (1, " ".join(words[:10])),
        (6, "Two Words"),
        (7, "two  words"),
        (8, "two words more"),
        (9, "É"),
        (10, "é"),
    ]
    transitive_matches = [
        (3, 12, 3, 3, True),
        (4, 9, 3, 3, False),
        (5, 16, 3, 3, False),
    ]
    short_matches = [(6, 1, 6, 2, True), (7, 1, 6, 2, False)]
    singletons = [
        (1, 6, 1, 1, True),
        (8, 1, 8, 1, True),
        (9, 1, 9, 1, True),
        (10, 1, 10, 1, True),
    ]
    marked_df = mark_near_duplicates(documents(spark, rows))
    assert_same_rows(
        marked_df.select(*RESULT_COLUMNS),
        transitive_matches + short_matches + singletons,
    )


def make_near_duplicate_docs(seed, n_words):
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(40)]
    originals = [
        rng.choices(vocabulary, k=rng.randrange(1, 16 * n_words)) for _ in range(14)
    ]
    texts = [
        apply_random_edits(rng.choice(originals), rng, rng.randrange(6), vocabulary)
        for _ in range(500)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_docs(seed=2, n_words=5)
    canonical_ids = {}
    duplicate_edges = [
        (canonical_ids.setdefault(shingles(text, 5), n), n, 1.0)
        for n, text in sorted(rows)
        if text
    ]
    pairs = combinations(canonical_ids.items(), 2)
    edges = [(id_a, id_b, len(a & b) / len(a | b)) for (a, id_a), (b, id_b) in pairs]
    expected = [
        edge
        for edge in duplicate_edges + edges
        if edge[0] != edge[1] and edge[2] >= 0.75
    ]
    assert_same_rows(find_similar_pairs(documents(spark, rows)), expected)


@pytest.mark.parametrize("n_words, percent", [(5, 75), (2, 60), (1, 80)])
def test_components_match_brute_force_near_threshold(spark, n_words, percent):
    rows = make_near_duplicate_docs(percent, n_words)
    marked_df = mark_near_duplicates(documents(spark, rows), n_words, percent)
    assert_same_rows(
        marked_df.select(*RESULT_COLUMNS), brute_force(rows, n_words, percent)
    )


@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_handles_large_groups_of_duplicates_near_duplicates_and_templated_pages(spark):
    rng = random.Random(1)
    original = words_of(generate_text("original", 120))
    template = generate_text("template", 84)
    texts = [
        *[generate_text("copy", 50)] * 300,
        *(apply_random_edits(original, rng, 1, [f"edit{n}"]) for n in range(300)),
        *(f"{template} {generate_text(n, 20)}" for n in range(300)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert_same_rows(
        mark_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force(rows),
    )


def test_salts_skewed_join_keys_on_both_sides(spark, setting):
    setting("spark.sql.shuffle.partitions", 6)
    pairs = [pair for n in range(4, 1204) for pair in ((0, n), (n, 1))] + [(2, 3)]
    sets_df = spark.range(1300).selectExpr(
        "id AS key", "id + 10 AS size", "array(id) AS tokens"
    )
    joined_rows = _join_pair_sets(
        spark.createDataFrame(pairs, "key long, other long"), sets_df
    ).collect()
    actual = [(row.key, row.other, row.size, *row.other_tokens) for row in joined_rows]
    assert sorted(actual) == sorted(
        (key, other, key + 10, other) for key, other in pairs
    )
    for key_col, hot_key in (("key", 0), ("other", 1)):
        salted_counts = Counter(
            (row[key_col], row[f"{key_col}_salt"]) for row in joined_rows
        )
        assert max(salted_counts.values()) < 300
        assert {key for key, salt in salted_counts if salt} == {hot_key}


def test_handles_edge_case_rows(odd_docs):
    rows = mark_near_duplicates(odd_docs).collect()
    assert [(row["size"], row["count"]) for row in rows] == [("mine", "mine")] * len(
        EDGE_CASE_ROWS
    )

    def get_results(*texts):
        return [
            [row[name] for name in RESULT_COLUMNS] for row in rows if row.text in texts
        ]

    expected_empty = [(doc_id, 0, doc_id, 1, True) for doc_id in (0, 1, None)]
    assert_same_rows(get_results(None, ""), expected_empty)
    expected_duplicates = [
        (20, 36, 20, 3, True),
        (20, 36, 20, 3, False),
        (None, 36, 20, 3, False),
    ]
    assert_same_rows(get_results(generate_text("repeated", 40)), expected_duplicates)
    assert_same_rows(
        get_results(generate_text("one", 40), generate_text("other", 40)),
        [(21, 36, 21, 1, True)] * 2,
    )
    assert_same_rows(
        get_results(generate_text("long", 30_000)), [(6, 29_996, 6, 1, True)]
    )


def test_handles_empty_table(no_docs):
    assert (
        mark_near_duplicates(no_docs).collect()
        == find_similar_pairs(no_docs).collect()
        == []
    )
