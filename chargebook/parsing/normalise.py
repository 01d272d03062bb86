"""Normalise tidy rows for comparison across hospitals, and report raw-to-canonical mappings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, nullifzero, when

from chargebook.functions.payers import (
    NOISE_WORDS,
    PAYER_RULES,
    PayerRule,
    payer_key,
    match_payer,
)
from chargebook.functions.text import collapse, is_filled
from chargebook.functions.vocabulary import (
    normalise_text,
    canonical_code_system,
    standard_billing_class,
    standard_code_type,
    standard_method,
    standard_setting,
)
from chargebook.operators.joins import null_safe_join
from chargebook.schema import CONTRACT_TEXT_COLUMNS

TERM_RULES = {
    "setting": standard_setting,
    "billing_class": standard_billing_class,
    "contracting_method": standard_method,
}


def with_recognised_payer(
    df: DataFrame, payer_column: str, rules: Sequence[PayerRule] = PAYER_RULES
) -> DataFrame:
    """Add ``recognised``: the canonical name for ``payer_column``, or null if no rule matches."""
    normalised = df.withColumn("recognised", normalise_text(payer_column))
    return normalised.withColumn("recognised", match_payer(col("recognised"), rules))


def normalise(prices: DataFrame, rules: Sequence[PayerRule] = PAYER_RULES) -> DataFrame:
    """Standardise payers, terms, code types and whitespace, without adding or dropping rows.

    The transformation is row-wise and idempotent, and requires no shuffle.
    """
    return normalise_codes(normalise_contracts(normalise_items(prices), rules))


def normalise_items(df: DataFrame) -> DataFrame:
    """Normalise ``description``, ``setting`` and ``billing_class``."""
    term_columns = ("setting", "billing_class")
    standard_terms = {name: TERM_RULES[name](col(name)) for name in term_columns}
    normalised = df.withColumns({name: normalise_text(name) for name in term_columns})
    return normalised.withColumns(
        {"description": collapse("description"), **standard_terms}
    )


def normalise_contracts(
    df: DataFrame, rules: Sequence[PayerRule] = PAYER_RULES
) -> DataFrame:
    """The part of ``normalise`` for ``payer_name``, ``plan_name`` and ``contracting_method``."""
    return (
        df.withColumns({name: collapse(name) for name in CONTRACT_TEXT_COLUMNS})
        .selectExpr(
            "*", "lower(payer_name) AS _payer", "lower(contracting_method) AS _method"
        )
        .withColumns(
            {
                "payer_name": coalesce(match_payer(col("_payer"), rules), "payer_name"),
                "contracting_method": standard_method(col("_method")),
            }
        )
        .drop("_payer", "_method")
    )


def normalise_codes(df: DataFrame) -> DataFrame:
    """Normalise ``code_type``, leaving blank values unchanged."""
    code_type = col("code_type")
    return df.withColumn(
        "code_type", coalesce(standard_code_type(code_type), code_type)
    )


def map_payer_names(
    df: DataFrame, rules: Sequence[PayerRule] = PAYER_RULES
) -> DataFrame:
    """Map each raw ``payer_name`` to its canonical name. Rules run once per distinct value."""
    name_counts = df.where(is_filled("payer_name")).groupBy("payer_name").count()
    return with_recognised_payer(name_counts, "payer_name", rules).select(
        col("payer_name").alias("raw_name"),
        coalesce("recognised", collapse("payer_name")).alias("canonical_name"),
        col("recognised").isNotNull().alias("matched"),
        col("count").alias("n_rows"),
    )


def build_payer_join_keys(
    df: DataFrame,
    rules: Sequence[PayerRule] = PAYER_RULES,
    noise_words: Sequence[str] = NOISE_WORDS,
) -> DataFrame:
    """Map each raw ``payer_name`` to its join key and count the spellings that share that key."""
    payer_keys = map_payer_names(df, rules).select(
        "raw_name", payer_key("canonical_name", noise_words).alias("payer_key")
    )
    key_counts = payer_keys.groupBy("payer_key").agg(
        nullifzero(count("payer_key")).alias("n_spellings")
    )
    return null_safe_join(payer_keys, key_counts, ["payer_key"])


def map_terms(df: DataFrame) -> DataFrame:
    """Map each raw setting, billing class and contracting method to its standard term."""
    value_counts = (
        df.unpivot([], list(TERM_RULES), "field_name", "raw_value")
        .where(is_filled("raw_value"))
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", normalise_text("raw_value"))
    )
    field_exprs = (
        when(col("field_name") == name, standardise(col("folded")))
        for name, standardise in TERM_RULES.items()
    )
    standard_value = coalesce(*field_exprs).alias("standard_value")
    return value_counts.select("field_name", "raw_value", standard_value, "n_rows")


def map_code_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each raw code type found in ``columns`` to its standard name."""
    raw_value = col("raw_value")
    return (
        df.select(explode(array(*columns)).alias("raw_value"))
        .where(is_filled(raw_value))
        .groupBy(raw_value)
        .count()
        .select(
            raw_value,
            standard_code_type(raw_value).alias("code_type"),
            canonical_code_system(raw_value).isNotNull().alias("matched"),
            col("count").alias("n_cells"),
        )
    )
