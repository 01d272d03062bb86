"""Transformations shared by all layouts: billing codes and hospital-wide item prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, upper, when

from chargebook.functions.money import amount
from chargebook.functions.text import strip
from chargebook.schema import CODE_COLUMNS, HOSPITAL_WIDE_RATE_TYPES

# Deduplication key for hospital-wide prices in tall files. The code alone is not enough: one code
# often covers many items with different charges.
HOSPITAL_WIDE_KEY = (
    "source_file",
    *CODE_COLUMNS,
    "description",
    "modifiers",
    "setting",
    "rate_type",
    "rate_dollar",
)


def build_code_entry(
    slot: Column, code: Column | str, code_type: Column | str
) -> Column:
    """Build a ``struct<slot, code, code_type>``, trimming both cells and upper-casing the type."""
    return struct(
        slot.alias("slot"),
        strip(code).alias("code"),
        upper(strip(code_type)).alias("code_type"),
    )


def filter_present_codes(entries: Column) -> Column:
    """Keep only the entries with a non-empty code."""
    return F.filter(entries, lambda entry: entry["code"] != "")


def explode_codes(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Explode ``codes`` for rows matching ``condition``; a missing type defaults to ``UNKNOWN``.

    The condition is applied inside the generator to prevent predicate pushdown: the optimizer
    would push a filter below the parsing it depends on, evaluating that parsing twice.
    """
    codes = col("codes") if condition is None else when(condition, col("codes"))
    exploded = df.select("*", inline(codes)).drop("codes")
    return exploded.withColumn(
        "code_type", expr("if(code_type != '', code_type, 'UNKNOWN')")
    )


def has_amount() -> Column:
    """Return whether a row has a dollar or percentage rate."""
    return expr("rate_dollar IS NOT NULL OR rate_percent IS NOT NULL")


def unpivot_hospital_wide_prices(items: DataFrame) -> DataFrame:
    """Unpivot the rate type columns into one row per entry in ``codes`` and parseable amount."""
    stack_args = ", ".join(f"'{name}', `{name}`" for name in HOSPITAL_WIDE_RATE_TYPES)
    stack_expr = f"stack({len(HOSPITAL_WIDE_RATE_TYPES)}, {stack_args}) AS (rate_type, rate_dollar)"
    amounts = (
        items.selectExpr("*", stack_expr)
        .drop(*HOSPITAL_WIDE_RATE_TYPES)
        .withColumn("rate_dollar", amount("rate_dollar"))
    )
    return explode_codes(amounts, col("rate_dollar").isNotNull())


def deduplicate_hospital_wide_prices(
    items: DataFrame, order_column: str, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate hospital-wide prices, keeping the first ``order_column``, slot and billing class.

    Tall files repeat an item's cells on every payer row. These exact duplicates are removed first,
    with map-side aggregation, so amounts are parsed and codes exploded once per item rather than
    once per payer. ``passthrough_columns`` must be constant within a file.
    """
    item_columns = [name for name in items.columns if name != order_column]
    distinct_items = items.groupBy(*item_columns).agg(
        F.min(order_column).alias(order_column)
    )
    dedup_key = dict.fromkeys((*HOSPITAL_WIDE_KEY, *passthrough_columns))
    return (
        unpivot_hospital_wide_prices(distinct_items)
        .groupBy(*dedup_key)
        .agg(F.min(struct(order_column, "slot", "billing_class")).alias("first"))
        .select(*dedup_key, "first.*")
    )
