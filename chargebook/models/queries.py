"""Named queries that fit a model to the normalised charges table and return its output.

Each function takes the directory containing the input tables and returns one DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.models import (
    code_suggestions,
    code_types,
    negotiated_rates,
    payer_effects,
    pricing_segments,
)
from chargebook.sources.tables import read_table


def adjusted_payer_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each payer's relative price level, controlling for its item mix."""
    return payer_effects.estimate_payer_factors(
        read_table(spark, tables_dir, "charges")
    )


def negotiated_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted and actual negotiated prices for held-out codes."""
    return negotiated_rates.predict_holdout_rates(
        read_table(spark, tables_dir, "charges")
    )


def code_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the code system of untyped and held-out codes."""
    return code_types.classify_codes(read_table(spark, tables_dir, "charges"))


def description_code_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest procedure codes from the item descriptions of held-out hospitals."""
    return code_suggestions.suggest_holdout_codes(
        read_table(spark, tables_dir, "charges")
    )


def hospital_pricing_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster hospitals into four pricing segments by their cash and negotiated discounts."""
    ratios = pricing_segments.compute_discount_ratios(
        read_table(spark, tables_dir, "charges")
    )
    return pricing_segments.assign_segments(ratios)
