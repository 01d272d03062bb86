"""Estimate each payer's relative price level, controlling for its mix of contracted items.

The model is ``ln(price) = item effect + payer effect``, fitted by least squares with a ridge
penalty of 1 on the payer effects. An item's optimal effect is its mean residual, so the item
effects can be eliminated, leaving one linear equation per payer::

    (sum over its prices of the payer effect's deviation from the item mean) + payer effect
        = sum over its prices of ln(price)'s deviation from the item mean

The system is solved by conjugate gradients, which only requires a matrix-vector product: a join and
two aggregations. Terms for regular items are pre-aggregated by payer pair, so the cost of an
iteration does not grow with the number of those items. Pairwise terms for hot items (those with
very many prices) are never materialised, as they may cover every payer pair. All vectors are
DataFrames, so the method works for any number of payers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln

from chargebook.analysis.selections import filter_payer_rates
from chargebook.functions.keys import ITEM_ID, item_id
from chargebook.operators.joins import MaterialisedFrame, null_safe_join
from chargebook.operators.partitions import repartition_for_sort
from chargebook.session import checkpoint, checkpoint_with_metrics

# Each row of the inverse matrix sums to 1, so the largest residual bounds every effect's error.
TOLERANCE = 1e-6

# Maximum number of prices per item to collect and expand into payer pairs.
_MOST_PAIRED = 256

_PATTERN = ("pattern_high", "pattern_low")


def estimate_payer_factors(
    prices: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each payer's price count and ``price_factor``; 1.1 means 10% above the baseline."""
    cells = _build_compact_cells(
        filter_payer_rates(prices).select(*item_id(), "payer_name", "rate_dollar")
    )
    payers = cells.groupBy("payer_name").agg(
        F.sum("n").alias("n_prices"),
        F.sum("deviation").alias("residual"),
        expr("1 + sum(n * (1 - share)) AS diagonal"),
    )
    solution = _conjugate_gradients(cells.drop("deviation"), payers, tolerance)
    return solution.select(
        "payer_name", "n_prices", exp("effect").alias("price_factor")
    )


def _build_compact_cells(rates: DataFrame) -> DataFrame:
    """Build cells for all items, by payer pair where possible unless pairs outnumber prices."""
    hot_items = MaterialisedFrame(
        rates.groupBy(*ITEM_ID).count().where(col("count") > _MOST_PAIRED)
    )
    regular_rates = null_safe_join(rates, hot_items.for_join(), ITEM_ID, "left_anti")
    pair_cells, metrics = checkpoint_with_metrics(
        _aggregate_by_payer_pair(
            repartition_for_sort(regular_rates, rates.count(), *ITEM_ID)
        ),
        excess=expr("count(*) - nvl(sum(n), 0)"),
    )
    if metrics.get("excess", 0) > 0:
        return _aggregate_by_pattern(rates)
    if not hot_items.n_rows:
        return pair_cells
    hot_rates = null_safe_join(rates, hot_items.for_join(), ITEM_ID, "left_semi")
    return pair_cells.unionByName(_aggregate_by_pattern(hot_rates))


def _aggregate_by_item(rates: DataFrame) -> DataFrame:
    """Return the price count (``n``) and sum of log prices (``logs``) per item and payer."""
    log_sum = F.sum(ln("rate_dollar")).alias("logs")
    return rates.groupBy(*ITEM_ID, "payer_name").agg(count("*").alias("n"), log_sum)


def _aggregate_by_payer_pair(rates: DataFrame) -> DataFrame:
    """Return one cell per pair of payers that have an item in common.

    The cells give the same equations as ``_aggregate_by_pattern``. Each payer owns one pattern, the
    average of the items it has prices for. Co-occurring payers have a ``share`` in that pattern,
    but their prices are counted in their own patterns.
    """
    items = (
        _aggregate_by_item(rates)
        .groupBy(*ITEM_ID)
        .agg(
            F.sum("n").alias("total"),
            expr("sum(logs) / sum(n) AS mean"),
            expr("collect_list(struct(payer_name, n, logs)) AS cells"),
        )
    )
    pairs = checkpoint(
        items.selectExpr("total", "mean", "cells", "explode(cells) AS own")
        .selectExpr(
            "total",
            "mean",
            "own.payer_name AS owner",
            "own.n AS n_own",
            "inline(cells)",
        )
        .groupBy("owner", "payer_name")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n_own * n / total) AS weight"),
            expr("sum(logs - n * mean) AS deviation"),
        )
    )
    owner_counts = pairs.where("owner = payer_name").selectExpr("owner", "n AS n_owned")
    return null_safe_join(pairs, owner_counts, ["owner"]).selectExpr(
        *(f"xxhash64('{column}', owner) AS {column}" for column in _PATTERN),
        "payer_name",
        "if(owner = payer_name, n, 0) AS n",
        "weight / n_owned AS share",
        "if(owner = payer_name, deviation, 0) AS deviation",
    )


def _aggregate_by_pattern(rates: DataFrame) -> DataFrame:
    """Return the price count ``n``, its ``share`` and total ``deviation`` per payer and *pattern*.

    Items with the same payers and the same price count per payer contribute identical terms to the
    equations. This holds for most of a hospital's items, so they are grouped into one pattern.
    """
    cells = checkpoint(_aggregate_by_item(rates))
    items = cells.groupBy(*ITEM_ID).agg(
        F.sum("n").alias("total"),
        expr("sum(logs) / sum(n) AS mean"),
        *(
            expr(f"bit_xor(xxhash64('{column}', payer_name, n)) AS {column}")
            for column in _PATTERN
        ),
    )
    return checkpoint(
        null_safe_join(cells, items, ITEM_ID)
        .groupBy(*_PATTERN, "payer_name")
        .agg(
            F.sum("n").alias("n"),
            expr("max(n / total) AS share"),
            expr("sum(logs - n * mean) AS deviation"),
        )
    )


def _conjugate_gradients(
    cells: DataFrame, payers: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each payer's ``effect``. The matrix is positive definite, so this always converges.

    Uses a diagonal (Jacobi) preconditioner and the Chronopoulos and Gear (1989) formulation, so
    each iteration takes one pass: ``image`` is the matrix times ``scaled``, and ``change`` is the
    matrix times ``direction``.
    """
    state = payers.withColumns(
        dict.fromkeys(("effect", "direction", "change"), lit(0.0))
    )
    last_norm, step_size = float("inf"), 1.0
    while True:
        state, metrics = checkpoint_with_metrics(
            _with_matrix_vector_product(
                cells, state.withColumn("scaled", expr("residual / diagonal"))
            ),
            worst=expr("max(abs(residual))"),
            norm=expr("sum(residual * scaled)"),
            curvature=expr("sum(image * scaled)"),
        )
        if (metrics.get("worst") or 0) < tolerance:
            return state
        beta = metrics["norm"] / last_norm
        last_norm = metrics["norm"]
        step_size = last_norm / (metrics["curvature"] - beta * last_norm / step_size)
        direction = col("scaled") + beta * col("direction")
        change = col("image") + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": change,
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * change,
            }
        )


def _with_matrix_vector_product(cells: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``image``, the left-hand side of each payer's equation with ``scaled`` as the effects."""
    means = (
        null_safe_join(cells, state.select("payer_name", "scaled"), ["payer_name"])
        .groupBy(*_PATTERN)
        .agg(expr("sum(share * scaled) AS mean"))
    )
    sums = (
        null_safe_join(cells, means, _PATTERN)
        .groupBy("payer_name")
        .agg(expr("sum(n * mean) AS met"))
    )
    product = expr("(n_prices + 1) * scaled - met")
    return state.join(sums, "payer_name").withColumn("image", product).drop("met")
