"""Tests for mixing sources to target weights."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from chargebook.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_nested_mixes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, words_of


def weights(spark, **by_source):
    return spark.createDataFrame(by_source.items(), "source string, weight int")


def make_docs_with_token_counts(spark, sizes):
    rows = [(doc_id, None, *rest) for doc_id, rest in enumerate(sizes)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_tokens long"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in ("b", None, "é", "Z", "a", "b")]
    )
    expected = [("Z", 5.0), ("a", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert_same_rows(assign_round_robin_weights(docs, (5, 2, 1)), expected)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    n_documents = {"a": 10, "b": 50, "c": 240, "d": 100, "unweighted": 100}
    docs = make_docs_with_token_counts(
        spark, [(source, 1) for source, n in n_documents.items() for _ in range(n)]
    )
    mixed = mix_sources(
        docs, weights(spark, a=20, b=4, c=3, d=1), share=1, size="n_tokens"
    )
    source_totals = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    targets = {"a": 20, "b": 100, "c": 285, "d": 95, "unweighted": 0}
    expected = [
        (name, n_documents[name], float(target), target)
        for name, target in targets.items()
    ]
    assert_same_rows(source_totals, expected)


@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_threshold_sampling_matches_full_sort_and_mixes_are_nested(spark):
    rng = random.Random(7)
    sizes = [
        (rng.choice("aaab"), int(rng.lognormvariate(4, 1)) + 1) for _ in range(20_000)
    ]
    docs = make_docs_with_token_counts(spark, sizes).withColumn(
        "lot", xxhash64(lit(0), "doc_id")
    )
    mixes = build_nested_mixes(
        docs, weights(spark, a=1, b=1), [0, 0.3, 0.8, 3], size="n_tokens"
    )
    mixes = [collect_by_id(mix) for mix in mixes]

    for mix in mixes:
        rows = sorted(mix.values(), key=lambda row: row.lot % 2**64)
        running_totals = Counter()
        for row in rows:
            epochs, remainder = divmod(int(row.target + 0.5), row.source_size)
            assert row.copies == epochs + (
                2 * (remainder - running_totals[row.source]) >= row["size"]
            )
            running_totals[row.source] += row["size"]
    for smaller, larger in zip(mixes, mixes[1:]):
        assert all(
            row.copies <= larger[doc_id].copies for doc_id, row in smaller.items()
        )
    assert [{row.copies for row in mix.values()} for mix in mixes[::3]] == [{0}, {2}]


def test_mix_of_edge_case_rows_is_independent_of_partitioning(odd_docs):
    columns = ("doc_id", "text", "source", "size", "target", "taken", "draw")
    rows, repartitioned_rows = (
        mix_sources(docs, assign_round_robin_weights(docs, (5, 2, 1)), share=1.5)
        .select(*columns)
        .collect()
        for docs in (odd_docs, odd_docs.repartition(3))
    )
    assert_same_rows(rows, repartitioned_rows)
    assert_same_rows(
        [row[:4] for row in rows],
        [(*row, len(words_of(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert all(row.taken <= 2 * row["size"] and row.draw == "mine" for row in rows)
    assert sum(row.taken for row in rows if row.source is None) == 160


def test_corpus_without_words_samples_nothing(spark):
    mixed = mix_sources(documents(spark, [(1, None), (2, " ")]), weights(spark, web=1))
    assert_same_rows(mixed.select("size", "target", "copies"), [(0, 0.0, 0)] * 2)


def test_empty_table(no_docs):
    assert (
        mix_sources(no_docs, assign_round_robin_weights(no_docs, (1,))).collect() == []
    )
