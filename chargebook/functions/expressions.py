"""Small helpers for building expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    """Build a ``CASE`` with no ``ELSE`` that returns the label of the first true condition."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with ``OR``; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with ``AND``; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is absent."""
    map_expr = expr(
        "map" + sql_list(text for entry in mapping.items() for text in entry)
    )
    return try_element_at(map_expr, key)


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns in a generator so that ``select`` evaluates each once per row.

    Predicate pushdown through an ordinary projection copies the referenced expressions into the
    filter, repeating any expensive parsing. The optimizer cannot do this with generator output.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesised list of SQL literals, e.g. for an ``IN`` clause."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"
