"""Exact per-group medians and percentiles that never collect a large group in a single task.

Spark's ``median`` collects all values of a group in one aggregation buffer. ``summarise`` does that
only for groups of limited size. For each larger group it first uses mergeable sketches to find a
*bracket*: lower and upper bounds on the value at the target rank. The final aggregation then only
counts the values on or outside the bounds and collects the few strictly between them. Sketches are
used only to choose the bracket; the result is computed from exact counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    expr,
    floor,
    get,
    lit,
    percentile_approx,
    raise_error,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from chargebook.functions.expressions import any_of
from chargebook.operators.joins import (
    MaterialisedFrame,
    null_safe_join,
    materialise_lookup,
)
from chargebook.operators.partitions import repartition_for_sort

GROUP_LIMIT_SETTING = "spark.chargebook.maxValuesPerGroup"
DEFAULT_GROUP_LIMIT = 1_000_000

# Expected number of sampled rows for a group at the size limit. A group is treated as large above
# half this count, so the chance of missing one is about 1 in 10**8.
_SAMPLE_SIZE_AT_LIMIT = 100
# Each pass splits a bracket into this many equal-frequency slices and keeps about three of them.
_SLICES = 500
_SKETCH_ACCURACY = 10 * _SLICES


@dataclass(frozen=True)
class Quantile:
    """The value at rank ``fraction * (n - 1)`` of a column's ``n`` non-null values, ascending.

    A fractional rank is interpolated linearly, or takes the lower value if ``interpolate`` is false.
    """

    column: str
    fraction: float
    interpolate: bool = True

    def rank(self, count: Column) -> Column:
        """Return the zero-based target rank among ``count`` values."""
        return (count - 1) * self.fraction

    def between(self, lower: Column, upper: Column, rank: Column) -> Column:
        """Compute the quantile from the values at the floor and ceiling of ``rank``."""
        if not self.interpolate:
            return lower
        weight = rank - floor(rank)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )


@dataclass(frozen=True)
class DistinctCount:
    """The exact number of distinct non-null values in a column."""

    column: str

    def aggregate(self, may_gather: bool) -> Column:
        """Count distinct values, avoiding a second shuffle if groups are small enough to collect."""
        if may_gather:
            return size(collect_set(self.column)).cast("long")
        return count_distinct(self.column)


def median(column: str) -> Quantile:
    """Define a median that averages the two middle values when the count is even."""
    return Quantile(column, 0.5)


def lower_median(column: str) -> Quantile:
    """Define a median that takes the lower of two middle values, so it always occurs in the data."""
    return Quantile(column, 0.5, interpolate=False)


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    together: Sequence[str] = (),
    **aggregations: Column | Quantile | DistinctCount,
) -> DataFrame:
    """Run ``rows.groupBy(keys).agg(...)`` with support for ``Quantile`` and ``DistinctCount``.

    Detecting large groups costs one pass over the key columns. If ``rows`` is expensive to compute,
    pass its source table as ``sized_by``. That table must have the key columns and at least as
    many rows in each group.

    Very small groups do not benefit from map-side aggregation, which sorts a task's entire input.
    Pass a subset of the keys as ``together`` to repartition by them first, so that shared strings
    compress well in the shuffle. This is skipped if it would put too many rows in one task.
    """
    limit = int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    sized_by = rows if sized_by is None else sized_by
    large_groups = MaterialisedFrame(
        _find_large_groups(sized_by, together or keys, limit)
    )
    if together and large_groups.n_rows:
        large_groups = MaterialisedFrame(_find_large_groups(sized_by, keys, limit))
    elif together:
        rows = repartition_for_sort(rows, sized_by.count(), *together)
    quantiles, other_aggs = {}, []
    for name, spec in aggregations.items():
        if isinstance(spec, Quantile):
            quantiles[name] = spec
        elif isinstance(spec, DistinctCount):
            other_aggs.append(
                spec.aggregate(may_gather=not large_groups.n_rows).alias(name)
            )
        else:
            other_aggs.append(spec.alias(name))
    if not large_groups.n_rows:
        summary = _aggregate_small_groups(rows, keys, quantiles, other_aggs)
    else:
        brackets = _narrow_brackets(
            rows, keys, quantiles, large_groups.for_join(), limit
        )
        summary = _aggregate_large_groups(
            null_safe_join(rows, brackets, keys, "left"), keys, quantiles, other_aggs
        )
    return summary.select(*keys, *aggregations)


def _find_large_groups(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return keys that may exceed ``limit`` rows. Sampling affects the plan, not the final result."""
    fraction = min(1.0, _SAMPLE_SIZE_AT_LIMIT / limit)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.where(col("count") > fraction * limit / 2).drop("count")


def _aggregate_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, Quantile],
    other_aggs: list[Column],
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    sorted_arrays = [
        sort_array(collect_list(name)).alias(f"_sorted_{name}") for name in columns
    ]

    def compute_quantile(quantile: Quantile) -> Column:
        values = col(f"_sorted_{quantile.column}")
        rank = quantile.rank(size(values))
        return quantile.between(get(values, floor(rank)), get(values, ceil(rank)), rank)

    grouped = rows.groupBy(*keys).agg(*sorted_arrays, *other_aggs)
    return grouped.withColumns(
        {name: compute_quantile(quantile) for name, quantile in quantiles.items()}
    )


def _bracket_column_name(name: str) -> str:
    """Return the name of a quantile's ``struct<low, high>`` column; a null bound is unbounded."""
    return f"_bracket_{name}"


def _value_in_bracket(name: str, quantile: Quantile) -> Column:
    """Return the row's value if it is strictly inside its group's bracket, otherwise null."""
    value = col(quantile.column)
    bracket = col(_bracket_column_name(name))
    return when((value <= bracket["low"]) | (value >= bracket["high"]), None).otherwise(
        value
    )


def _aggregate_bracket_stats(
    name: str, quantile: Quantile, inside_agg: Column
) -> Column:
    """Compute exact value counts relative to a group's bracket and aggregate the values inside it."""
    value = col(quantile.column)
    bracket = col(_bracket_column_name(name))
    return struct(
        F.max(bracket["low"]).alias("low"),
        F.max(bracket["high"]).alias("high"),
        F.count(value).alias("n"),
        count_if(value < bracket["low"]).alias("n_under_low"),
        count_if(value <= bracket["low"]).alias("n_through_low"),
        F.count(_value_in_bracket(name, quantile)).alias("n_inside"),
        count_if(value > bracket["high"]).alias("n_over_high"),
        inside_agg.alias("inside"),
    ).alias(name)


def _narrow_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, Quantile],
    large_groups: DataFrame,
    limit: int,
) -> DataFrame:
    """Narrow each large group's brackets until at most about ``limit`` values are strictly inside.

    Each pass over ``rows`` shrinks a bracket by a factor of more than 100, so three passes are
    enough for a group with hundreds of billions of values.
    """
    unbounded = lit(None).cast("struct<low: double, high: double>")
    brackets = large_groups.withColumns(
        {_bracket_column_name(name): unbounded for name in quantiles}
    )
    fractions = expr(
        f"array({', '.join(f'{i / _SLICES}D' for i in range(_SLICES + 1))})"
    )
    stats_aggs = [
        _aggregate_bracket_stats(
            name,
            quantile,
            percentile_approx(
                _value_in_bracket(name, quantile), fractions, _SKETCH_ACCURACY
            ),
        )
        for name, quantile in quantiles.items()
    ]
    refined_brackets = [
        _refine_bracket(col(name), quantile).alias(_bracket_column_name(name))
        for name, quantile in quantiles.items()
    ]
    exceeds_limit = any_of(
        col(_bracket_column_name(name))["width"] > limit for name in quantiles
    )
    while True:
        bracket_stats = (
            null_safe_join(rows, brackets, keys).groupBy(*keys).agg(*stats_aggs)
        )
        brackets = materialise_lookup(bracket_stats.select(*keys, *refined_brackets))
        if brackets.where(exceeds_limit).isEmpty():
            return brackets


def _refine_bracket(stats: Column, quantile: Quantile) -> Column:
    """Return bounds around the target rank, padded by one slice per side to cover sketch error."""
    rank = quantile.rank(stats["n"]) - stats["n_through_low"]
    slice_size = stats["n_inside"] / _SLICES
    low_index = floor(try_divide(floor(rank) + 0.5, slice_size)) - 1
    high_index = ceil(try_divide(ceil(rank) + 0.5, slice_size)) + 1

    def get_boundary(index: Column, fallback: Column) -> Column:
        return when(index.between(0, _SLICES), get(stats["inside"], index)).otherwise(
            fallback
        )

    return struct(
        get_boundary(low_index, stats["low"]).alias("low"),
        get_boundary(high_index, stats["high"]).alias("high"),
        ((high_index - low_index + 2) * slice_size).alias("width"),
    )


def _aggregate_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, Quantile],
    other_aggs: list[Column],
) -> DataFrame:
    stats_aggs = [
        _aggregate_bracket_stats(
            name, quantile, sort_array(collect_list(_value_in_bracket(name, quantile)))
        )
        for name, quantile in quantiles.items()
    ]

    def get_value_at_rank(stats: Column, rank: Column) -> Column:
        is_outside_bracket = (rank < stats["n_under_low"]) | (
            rank >= stats["n"] - stats["n_over_high"]
        )
        offset = rank - stats["n_through_low"]
        return (
            when(stats["n"] == 0, None)
            .when(
                is_outside_bracket,
                raise_error("A quantile lies outside the bracket chosen for it."),
            )
            .when(offset < 0, stats["low"])
            .when(offset < stats["n_inside"], get(stats["inside"], offset))
            .otherwise(stats["high"])
        )

    def compute_quantile(stats: Column, quantile: Quantile) -> Column:
        rank = quantile.rank(stats["n"])
        return quantile.between(
            get_value_at_rank(stats, floor(rank)),
            get_value_at_rank(stats, ceil(rank)),
            rank,
        )

    grouped = rows.groupBy(*keys).agg(*stats_aggs, *other_aggs)
    return grouped.withColumns(
        {name: compute_quantile(col(name), spec) for name, spec in quantiles.items()}
    )
