"""Document quality rules, with host-level blocking based on failure rates.

The rules miss many low-quality documents, but a host whose documents mostly fail them rarely has
good ones. Failures are therefore aggregated by host, and each host's rate is shrunk towards the mean
across hosts using a beta prior fitted to the same counts (empirical Bayes): 3 failures out of 3 is
weak evidence, while 3,000 out of 4,000 is strong. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
)

from chargebook.functions.expressions import as_column, evaluate_once
from chargebook.llm.corpus import WORD, saved, text_or_empty, with_results
from chargebook.operators.joins import null_safe_join, materialise_lookup

REPEAT_WINDOW = 5

# Bounds on the prior's effective sample size, in documents. The upper bound lets a large host be
# detected as an outlier even when all other hosts have similar rates.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules, which reject a document on any host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30


@dataclass(frozen=True)
class HostPolicy:
    """Blocks a host if its smoothed failure rate is both high and significantly above the mean."""

    max_failure_rate: float = 0.5
    standard_deviations: float = 2.0


def measure_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``failed_rules`` and ``base_failed`` to every row of ``docs``.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once in the text.

    Null or empty text scores 0 on every metric and fails as too short. Long texts are not truncated.
    Duplicate rows are measured separately. Result columns overwrite input columns of the same name.
    """
    lines = F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    words = regexp_extract_all(text_or_empty(), lit(WORD), 0)
    rows = docs.select(struct("*").alias("row"))
    rows = rows.select("row", evaluate_once(words=words, lines=lines))
    counts = {
        "n_words": size("words"),
        "word_chars": char_length(concat_ws("", "words")),
        "n_symbols": regexp_count(text_or_empty(), lit("[#*$%&|<>]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    doc_metrics = _with_repeats(rows).select(
        "row",
        evaluate_once(**{name: count.cast("long") for name, count in counts.items()}),
    )

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    failures = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", rules.max_repeat_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", rules.max_symbols_per_100_words, "n_words"
        ),
        "repeated_lines": exceeds_percent(
            "n_dup_lines", rules.max_dup_line_percent, "n_lines"
        ),
    }
    failed_names = array(*(when(failed, name) for name, failed in failures.items()))
    return with_results(
        doc_metrics,
        *counts,
        failed_rules=array_compact(failed_names),
        base_failed=failures["too_short"] | failures["repeated_words"],
    )


def apply_host_policy(
    doc_metrics: DataFrame,
    host: Column | str = "source",
    policy: HostPolicy = HostPolicy(),
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_blocked`` and ``kept`` to ``measure_documents`` output.

    A document is kept unless it fails a base rule or its host is blocked. ``host`` may be any
    expression, such as the domain of a URL. Documents with a null host are not treated as a group:
    they get a null rate and are never blocked. Duplicate rows are counted each time, ids are ignored,
    and empty input returns no rows. Result columns overwrite input columns of the same name.

    The input is materialised so that the metrics are computed only once; drop the text column first
    if it is not needed.
    """
    rows = saved(
        doc_metrics.select(struct("*").alias("row"), as_column(host).alias("host"))
    )
    failed = (size("row.failed_rules") > 0).alias("failed")
    host_stats = materialise_lookup(evaluate_hosts(rows.select("host", failed), policy))
    blocked = coalesce("blocked", lit(False))
    return with_results(
        null_safe_join(rows, host_stats, ["host"], "left"),
        host_failure_rate=col("failure_rate"),
        host_blocked=blocked,
        kept=~(col("row.base_failed") | blocked),
    )


def evaluate_hosts(outcomes: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Aggregate ``(host, failed)`` to ``(host, n_documents, n_failed, failure_rate, blocked)``."""
    host_counts = saved(
        outcomes.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_strength = col("n_documents") + prior_strength
    rate = (col("n_failed") + prior_mean * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_outlier = rate - policy.standard_deviations * stddev > prior_mean
    return host_counts.withColumns(
        {"failure_rate": rate, "blocked": (rate > policy.max_failure_rate) & is_outlier}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Host failure rates are weighted equally, so a host with most of the documents does not dominate
    the prior. Sampling variance, which matters most for small hosts, is subtracted first.
    """
    rate = col("n_failed") / col("n_documents")
    moments = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    # Round for determinism, since floating-point sums depend on task completion order.
    mean, variance, mean_inverse_size = (round(moment or 0.0, 10) for moment in moments)
    min_strength, max_strength = _PRIOR_STRENGTH
    between_host_variance = variance - mean_inverse_size * mean * (1 - mean)
    if between_host_variance <= 0 or mean_inverse_size == 1:
        return mean, max_strength
    strength = mean * (1 - mean) * (1 - mean_inverse_size) / between_host_variance - 1
    return mean, min(max(strength, min_strength), max_strength)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: the ascending start positions of n-grams that occur more than once."""
    ngrams = col("windows")
    sorted_ngrams = col("ordered")
    starts = sequence(lit(1), size("words") - REPEAT_WINDOW + 1)
    ngram_texts = transform(
        starts, lambda i: concat_ws(" ", F.slice("words", i, REPEAT_WINDOW))
    )
    indexed = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("at"))
    )

    def has_duplicate(ngram: Column, index: Column) -> Column:
        previous = get(sorted_ngrams, index - 1)
        following = get(sorted_ngrams, index + 1)
        return (ngram["text"] == previous["text"]) | (
            ngram["text"] == following["text"]
        )

    # Most texts have no repeated n-grams, and a hash-based check detects that faster than sorting.
    has_repeats = size(array_distinct(ngrams)) < size(ngrams)
    repeats = coalesce(
        sort_array(F.filter(sorted_ngrams, has_duplicate)["at"]), array()
    )
    return (
        rows.select(
            "*", evaluate_once(windows=when(size("words") > REPEAT_WINDOW, ngram_texts))
        )
        .select(
            *rows.columns, evaluate_once(ordered=when(has_repeats, sort_array(indexed)))
        )
        .select(*rows.columns, evaluate_once(repeats=repeats))
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, without double-counting overlaps."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)
