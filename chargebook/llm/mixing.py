"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document gets a pseudo-random ``draw`` from a hash of its id. A source contributes all its
documents once per full epoch in its target, plus one more copy of those whose draw is below a
threshold. The threshold is found by summing sizes by source and by the leading bits of the draw.
Only the boundary bucket, where the cumulative size crosses the budget, is refined by the next bits,
until it holds a single document. Draws are independent of the budget, so the mix for a smaller
budget is always a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from chargebook.llm.corpus import (
    WORD,
    to_keyed_rows,
    saved,
    materialise_with_metrics,
    text_or_empty,
    with_results,
)
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.operators.partitions import numbered

_DRAW_BITS = 60
_BUCKET_BITS = 10


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row of ``docs``.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``share`` times the total
    corpus size is allocated to the sources by weight. Each source is capped at ``max_epochs`` times
    its own size, and any excess is redistributed. A document's size is its word count, or the value
    of the column named by ``size``. It appears ``copies`` times in the mix, contributing ``taken``
    words. Each source is within half a document of its ``target``, and the mix is deterministic for
    a given input.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null or empty text has size 0 and is sampled like any other. Long texts are not truncated.
    Duplicate rows and rows with a null id are sampled independently. Empty input returns no rows.
    Result columns overwrite input columns of the same name.
    """
    return build_nested_mixes(docs, weights, [share], max_epochs, size, seed)[0]


def build_nested_mixes(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float],
    max_epochs: float = 2.0,
    size: str | None = None,
    seed: int = 0,
) -> list[DataFrame]:
    """Compute the ``mix_sources`` result for several budgets, reusing the same histograms."""
    if not shares or min(shares) < 0 or max_epochs <= 0:
        raise ValueError(
            "Give at least one share, none negative, and a positive number of epochs."
        )
    doc_size = col("row")[size] if size else regexp_count(text_or_empty(), lit(WORD))
    rows = to_keyed_rows(docs).select(
        "row",
        col("row.source").alias("source"),
        greatest(doc_size.cast("long"), lit(0)).alias("size"),
        shiftrightunsigned(xxhash64(lit(seed), "key"), 64 - _DRAW_BITS).alias("draw"),
    )
    draws, totals = materialise_with_metrics(rows.drop("row"), size=F.sum("size"))
    sources = saved(_join_source_weights(draws, weights))
    targets = (
        _with_targets(sources, share * totals["size"], max_epochs) for share in shares
    )
    budgets = (
        df.withColumn("budget", lit(budget_id)) for budget_id, df in enumerate(targets)
    )
    plans = _with_thresholds(reduce(DataFrame.union, budgets), draws.where("size > 0"))
    plans = materialise_lookup(plans)

    copies = zeroifnull(col("epochs") + (col("draw") < col("threshold")).cast("long"))
    return [
        with_results(
            null_safe_join(rows, plans.where(col("budget") == budget_id), ["source"]),
            "size",
            "source_size",
            "target",
            copies=copies,
            taken=copies * col("size"),
        )
        for budget_id in range(len(shares))
    ]


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin by source name, nulls last."""
    sources = numbered(
        docs.select("source").distinct(), "turn", asc_nulls_last("source")
    )
    weight = get(lit([float(weight) for weight in weights]), col("turn") % len(weights))
    return sources.select("source", weight.alias("weight"))


def _join_source_weights(draws: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(sizes, weights, ["source"], "left")
    return sources.withColumn("weight", greatest("weight", lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, raising the words per unit weight until uncapped sources fill the budget."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            zeroifnull(F.sum(when(is_capped, cap))).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = (budget - stats.given) / stats.open_weight
        n_capped = stats.n_full


def _with_thresholds(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add ``epochs`` and ``threshold``; both are null for a source with no words."""
    rounded_targets = targets.withColumn("wanted", F.round("target").cast("long"))
    search_state = rounded_targets.where("source_size > 0").selectExpr(
        "source",
        "budget",
        "wanted DIV source_size AS epochs",
        "wanted % source_size AS missing",
        "0L AS prefix",
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        narrowed = _find_boundary_buckets(search_state, _build_histogram(draws, shift))
        search_state, metrics = materialise_with_metrics(
            narrowed, fullest=F.max("n_documents")
        )
        if metrics["fullest"] <= 1:
            break
        boundaries = materialise_lookup(search_state.select("source", "prefix"))
        draws = draws.withColumn("prefix", shiftright("draw", shift))
        draws = saved(
            null_safe_join(draws, boundaries, ["source", "prefix"], "left_semi")
        )

    # Include the boundary document if that brings the total at least as close to the target.
    include_boundary = (2 * col("missing") >= col("words")).cast("long")
    threshold = shiftleft(col("prefix") + include_boundary, shift).alias("threshold")
    thresholds = search_state.select("source", "budget", "epochs", threshold)
    return null_safe_join(targets, thresholds, ["source", "budget"], "left")


def _build_histogram(draws: DataFrame, shift: int) -> DataFrame:
    """Sum words per bucket, with an exclusive running total (``before``) per source and prefix."""
    buckets = draws.groupBy("source", shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("words"), count("*").alias("n_documents")
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source", "prefix").orderBy("bucket")
    )
    buckets = buckets.withColumn("prefix", shiftright("bucket", _BUCKET_BITS))
    return buckets.withColumn("before", running_total - col("words"))


def _find_boundary_buckets(search_state: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each search to the bucket where the running total crosses its remaining budget."""
    return (
        null_safe_join(
            search_state.drop("words", "n_documents"), histogram, ["source", "prefix"]
        )
        .where("before <= missing AND missing < before + words")
        .withColumns(
            {"missing": col("missing") - col("before"), "prefix": col("bucket")}
        )
        .drop("bucket", "before")
    )
