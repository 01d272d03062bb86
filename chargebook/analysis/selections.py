"""Common filters on the normalised price table, used by the price comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargebook.schema import PAYER_RATE_TYPES, PROCEDURE_CODE_TYPES


def filter_positive_prices(prices: DataFrame, *rate_types: str) -> DataFrame:
    """Return rows with a positive dollar amount, optionally restricted to ``rate_types``."""
    positive_prices = prices.where("rate_dollar > 0")
    return (
        positive_prices.where(col("rate_type").isin(*rate_types))
        if rate_types
        else positive_prices
    )


def filter_payer_rows(prices: DataFrame) -> DataFrame:
    """Return negotiated and estimated rows with a non-null payer, even without a dollar amount."""
    return prices.where(col("rate_type").isin(*PAYER_RATE_TYPES)).where(
        "payer_name IS NOT NULL"
    )


def filter_payer_rates(prices: DataFrame) -> DataFrame:
    """Return negotiated rows with a positive dollar amount and a non-null payer."""
    return filter_positive_prices(prices, "negotiated").where("payer_name IS NOT NULL")


def filter_procedures(prices: DataFrame) -> DataFrame:
    """Return rows with standard procedure codes, which are comparable across hospitals."""
    return prices.where(col("code_type").isin(*PROCEDURE_CODE_TYPES))
