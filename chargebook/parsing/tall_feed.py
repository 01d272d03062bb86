"""Extract prices from a feed of tall rows that are already split into columns but not cleaned."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, row_number, struct, when

from chargebook.functions.money import amount, is_price_present
from chargebook.functions.payers import PAYER_RULES, PayerRule
from chargebook.functions.text import clean, collapse, is_filled
from chargebook.parsing.allowed_amounts import STATISTIC_CELLS, unpivot_allowed_amounts
from chargebook.parsing.columns import ITEM_TEXT_COLUMNS
from chargebook.parsing.items import (
    HOSPITAL_WIDE_KEY,
    build_code_entry,
    deduplicate_hospital_wide_prices,
    has_amount,
    explode_codes,
    filter_present_codes,
)
from chargebook.parsing.normalise import with_recognised_payer
from chargebook.schema import CODE_COLUMNS

CODE_CELLS = ("code_1", "code_2", "code_3")
CODE_TYPE_CELLS = tuple(f"{cell}_type" for cell in CODE_CELLS)
CONTRACT_CELLS = ("negotiated_dollar", "negotiated_percentage", "estimated_amount")

# Maps each hospital-wide rate type to its feed column.
HOSPITAL_WIDE_CELLS = {
    "gross": "gross",
    "discounted_cash": "discounted_cash",
    "min": "min_charge",
    "max": "max_charge",
}


def _build_code_entries() -> Column:
    slots = enumerate(zip(CODE_CELLS, CODE_TYPE_CELLS), start=1)
    entries = (
        build_code_entry(lit(slot), code, code_type)
        for slot, (code, code_type) in slots
    )
    return filter_present_codes(array(*entries)).alias("codes")


def _clean_columns(*names: str) -> list[Column]:
    return [clean(name).alias(name) for name in names]


def _parse_amount_columns(*names: str) -> list[Column]:
    return [amount(name).alias(name) for name in names]


def extract_row_codes(feed: DataFrame) -> DataFrame:
    """Unpivot each feed row into one row per billing code."""
    return explode_codes(feed.select("row_id", _build_code_entries()))


def parse_row_amounts(feed: DataFrame) -> DataFrame:
    """Parse each row's amounts as numbers and count the prices that are present but unparseable."""
    amount_columns = (*HOSPITAL_WIDE_CELLS.values(), *CONTRACT_CELLS)
    parsed = feed.select(
        "row_id",
        struct(*amount_columns).alias("written"),
        *_parse_amount_columns(*amount_columns),
    )
    error_flags = (
        when(col(name).isNull() & is_price_present(f"written.{name}"), 1).otherwise(0)
        for name in amount_columns
    )
    return parsed.select(
        "row_id",
        *amount_columns,
        reduce(operator.add, error_flags).alias("n_unreadable"),
    )


def select_item_cells(feed: DataFrame) -> DataFrame:
    """Select the item columns in the schema that ``unpivot_hospital_wide_prices`` expects."""
    amounts = (
        col(cell).alias(rate_type) for rate_type, cell in HOSPITAL_WIDE_CELLS.items()
    )
    return feed.select(
        "source_file",
        "row_id",
        *_clean_columns(*ITEM_TEXT_COLUMNS),
        _build_code_entries(),
        *amounts,
    )


def distinct_hospital_wide_prices(feed: DataFrame) -> DataFrame:
    """Deduplicate gross, cash, minimum and maximum prices per item, keeping the first row ID."""
    deduplicated = deduplicate_hospital_wide_prices(select_item_cells(feed), "row_id")
    return deduplicated.select(
        *HOSPITAL_WIDE_KEY, "billing_class", col("row_id").alias("first_row_id")
    )


def extract_payer_prices(feed: DataFrame) -> DataFrame:
    """Extract each payer and plan's negotiated and estimated prices, one row per price and code."""
    contracts = feed.where(is_filled("payer_name")).select(
        "row_id",
        "source_file",
        _build_code_entries(),
        *_clean_columns("payer_name", "plan_name"),
        clean("methodology").alias("contracting_method"),
        *_parse_amount_columns(*CONTRACT_CELLS),
    )
    rates = contracts.selectExpr(
        "*",
        """stack(2,
            'negotiated', negotiated_dollar, negotiated_percentage,
            'estimated', estimated_amount, double(NULL)
        ) AS (rate_type, rate_dollar, rate_percent)""",
    )
    return explode_codes(rates, has_amount()).select(
        "row_id",
        "slot",
        "rate_type",
        "source_file",
        *CODE_COLUMNS,
        "payer_name",
        "plan_name",
        "rate_dollar",
        "rate_percent",
        "contracting_method",
    )


def extract_feed_allowed_amounts(feed: DataFrame) -> DataFrame:
    """Extract allowed-amount statistics by ``row_id`` from the rows that have a payer name."""
    contracts = feed.where(is_filled("payer_name")).select(
        "row_id",
        _build_code_entries(),
        *_clean_columns("payer_name", "plan_name"),
        *STATISTIC_CELLS.values(),
    )
    return unpivot_allowed_amounts(contracts, "row_id")


def get_top_unmapped_payers(
    feed: DataFrame, top_n: int = 40, rules: Sequence[PayerRule] = PAYER_RULES
) -> DataFrame:
    """Return the ``top_n`` unmapped payers by price count, breaking ties by first occurrence."""
    counts_by_file = (
        extract_payer_prices(feed)
        .groupBy("payer_name", "source_file")
        .agg(count("*").alias("n_prices"), F.min("row_id").alias("row_id"))
    )
    counts_by_payer = counts_by_file.groupBy(
        collapse("payer_name").alias("payer_name")
    ).agg(
        F.sum("n_prices").alias("n_prices"),
        F.min(struct("source_file", "row_id")).alias("first_seen"),
    )
    # Sort recognised names last and drop them after the limit. An earlier filter would be pushed
    # down below the aggregation and evaluate the rules on every row.
    sort_keys = [col("recognised").isNotNull(), desc("n_prices"), "first_seen"]
    rank_window = Window.partitionBy("recognised").orderBy(*sort_keys)
    return (
        with_recognised_payer(counts_by_payer, "payer_name", rules)
        .orderBy(*sort_keys)
        .limit(top_n)
        .where("recognised IS NULL")
        .withColumn("position", row_number().over(rank_window))
        .select("position", "payer_name", "n_prices")
    )
