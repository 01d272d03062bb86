"""Tests for document quality metrics and host-level filtering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, parse_url

from chargebook.llm.quality_rules import (
    fit_beta_prior,
    apply_host_policy,
    measure_documents,
)
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeat_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "🙂#", "< >"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(70)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    metrics = measure_documents(documents(spark, rows))
    expected = [(row[0], *brute_force(row[1])) for row in rows]
    assert_same_rows(metrics.select("doc_id", *METRIC_COLUMNS), expected)
    assert not re.search(
        "Python|Arrow|Pandas", executed_plan(metrics).replace("PythonRDD", "")
    )


def test_rules_fail_only_beyond_thresholds(spark):
    repeated_ngram = "a b c d e a b c d e "
    cases = {
        generate_text(1, 9): ["too_short"],
        generate_text(1, 10): [],
        repeated_ngram + generate_text(1, 40): [],
        repeated_ngram + generate_text(1, 39): ["repeated_words"],
        generate_text(1, 20) + "##": [],
        generate_text(1, 20) + "###": ["symbols"],
        "x\n" * 4 + generate_text(1, 72): [],
        "x\n" * 4 + generate_text(1, 60): ["repeated_lines"],
    }
    metrics = measure_documents(documents(spark, enumerate(cases)))
    assert_same_rows(metrics.select("text", "failed_rules"), cases.items())


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark):
    hosts = {f"good{n}": (36, 4) for n in range(30)}
    hosts |= {"spam": (8, 52), "tiny": (1, 2), None: (1, 9)}
    texts = [
        (text, host)
        for host, (n_clean, n_short) in hosts.items()
        for text in [generate_text(host, 20)] * n_clean + ["too short"] * n_short
    ]
    docs = documents(spark, [(doc_id, *rest) for doc_id, rest in enumerate(texts)])
    rows = apply_host_policy(measure_documents(docs)).collect()
    retained_counts = Counter(row.source for row in rows if row.kept)
    assert retained_counts == {
        host: n_clean for host, (n_clean, _) in hosts.items() if host != "spam"
    }
    rates = {row.source: row.host_failure_rate for row in rows}
    assert 0.1 < rates["good0"] < rates["tiny"] < 0.5 < rates["spam"] < 52 / 60
    assert rates[None] is None


def test_host_is_not_blocked_when_all_hosts_have_same_failure_rate(spark):
    rows = [
        (n, generate_text(n, 20 if n < 3 else 2), f"https://h{n % 3}.example/{n}")
        for n in range(90)
    ]
    metrics = measure_documents(documents(spark, rows))
    rows_by_id = collect_by_id(
        apply_host_policy(metrics, host=parse_url("source", lit("HOST")))
    )
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row.kept) == [0, 1, 2]


def test_recovers_beta_prior_from_counts(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 200) for _ in range(5000)]
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    mean, strength = fit_beta_prior(
        spark.createDataFrame(hosts, "n_documents long, n_failed long")
    )
    assert (mean, strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(20, rel=0.15),
    )


def test_edge_case_rows(odd_docs):
    result = apply_host_policy(
        measure_documents(odd_docs.withColumn("kept", lit("stale")))
    )
    expected = [
        (doc_id, "mine", "mine", len(words_of(text)) >= 10)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(result.select("doc_id", "host", "words", "kept"), expected)


def test_empty_table(no_docs):
    assert apply_host_policy(measure_documents(no_docs)).collect() == []
