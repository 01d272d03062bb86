"""Data quality checks for the tidy table: schema rules, grain uniqueness and implausible prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    when,
    xxhash64,
)

from chargebook.analysis.selections import filter_positive_prices, filter_procedures
from chargebook.functions.expressions import any_of
from chargebook.functions.keys import ITEM_ID, item_id
from chargebook.operators.joins import (
    MaterialisedFrame,
    null_safe_join,
    materialise_lookup,
)
from chargebook.operators.quantiles import median, summarise
from chargebook.schema import (
    CODE_COLUMNS,
    HOSPITAL_WIDE_RATE_TYPES,
    ITEM_KEY_COLUMNS,
    PAYER_RATE_TYPES,
    RATE_TYPES,
)


def _violation_conditions() -> dict[str, Column]:
    """Map each schema rule to a predicate that is true for rows that violate it."""
    rate_type = col("rate_type")
    has_payer_or_plan = expr("payer_name IS NOT NULL OR plan_name IS NOT NULL")
    return {
        "bad_type": ~rate_type.isin(*RATE_TYPES),
        "bad_payer": (rate_type.isin(*HOSPITAL_WIDE_RATE_TYPES) & has_payer_or_plan)
        | (rate_type.isin(*PAYER_RATE_TYPES) & col("payer_name").isNull()),
        "no_amount": expr(
            "rate_dollar IS NULL AND NOT (rate_type = 'negotiated' AND rate_percent IS NOT NULL)"
        ),
        "negative": expr("rate_dollar < 0 OR rate_percent < 0"),
        "bad_ein": ~col("hospital_ein").rlike(r"\A[0-9]{2}-[0-9]{7}\z"),
    }


def count_violations(prices: DataFrame) -> DataFrame:
    """Count the violations of each rule and the total invalid rows per source file."""
    conditions = _violation_conditions()
    return prices.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        *(
            count_if(condition).alias(f"n_{rule}")
            for rule, condition in conditions.items()
        ),
        count_if(any_of(conditions.values())).alias("n_invalid"),
    )


def find_invalid_rows(prices: DataFrame) -> DataFrame:
    """Return rows that violate any rule, listing the violated rules in ``broken_rules``."""
    conditions = _violation_conditions()
    violated_rules = array(
        *(when(condition, rule) for rule, condition in conditions.items())
    )
    invalid_rows = prices.where(any_of(conditions.values()))
    return invalid_rows.withColumn("broken_rules", array_compact(violated_rules))


def find_grain_violations(prices: DataFrame) -> DataFrame:
    """Find duplicate grain keys; ``n_prices`` above 1 means the duplicates have conflicting prices.

    Nearly all keys are unique, so only their hashes are shuffled to find candidate duplicates.
    The candidates are then grouped by their actual values to rule out hash collisions.
    """
    grain = (*ITEM_KEY_COLUMNS, "payer_name", "plan_name", "rate_type")
    hashed = prices.withColumn("grain_hash", xxhash64(*grain))
    duplicate_hashes = materialise_lookup(
        hashed.groupBy("grain_hash").count().where("count > 1").drop("count")
    )
    return (
        hashed.join(duplicate_hashes, "grain_hash", "left_semi")
        .groupBy(*grain, "rate_dollar", "rate_percent")
        .count()
        .groupBy(*grain)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_prices"),
            F.min("rate_dollar").alias("low_dollar"),
            F.max("rate_dollar").alias("high_dollar"),
        )
        .where("n_rows > 1")
    )


def find_range_violations(prices: DataFrame) -> DataFrame:
    """Find items with negotiated prices outside the hospital's published minimum and maximum."""
    dollar_prices = prices.where("rate_dollar IS NOT NULL").select("*", *item_id())
    out_of_range_items = (
        dollar_prices.where("rate_type IN ('min', 'max', 'negotiated')")
        .groupBy(*ITEM_ID)
        .agg(
            expr("min(if(rate_type = 'min', rate_dollar, NULL)) AS published_min"),
            expr("max(if(rate_type = 'max', rate_dollar, NULL)) AS published_max"),
            expr(
                "min(if(rate_type = 'negotiated', rate_dollar, NULL)) AS negotiated_low"
            ),
            expr(
                "max(if(rate_type = 'negotiated', rate_dollar, NULL)) AS negotiated_high"
            ),
        )
        .where("negotiated_low < published_min OR negotiated_high > published_max")
    )
    negotiated = dollar_prices.where("rate_type = 'negotiated'")
    return (
        null_safe_join(
            negotiated, MaterialisedFrame(out_of_range_items).for_hash_join(), ITEM_ID
        )
        .where("rate_dollar < published_min OR rate_dollar > published_max")
        .groupBy(
            *ITEM_KEY_COLUMNS,
            "published_min",
            "published_max",
            "negotiated_low",
            "negotiated_high",
        )
        .agg(
            expr("count_if(rate_dollar < published_min) AS n_below"),
            expr("count_if(rate_dollar > published_max) AS n_above"),
        )
    )


def find_outliers(
    prices: DataFrame, factor: float = 10, min_peers: int = 10
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median for their code and rate type."""
    group_keys = [*CODE_COLUMNS, "rate_type"]
    procedures = filter_procedures(prices).where("rate_dollar IS NOT NULL")
    peer_stats = summarise(
        filter_positive_prices(procedures),
        group_keys,
        n_peers=count("*"),
        peer_median=median("rate_dollar"),
    )
    ratio = col("rate_dollar") / col("peer_median")
    return (
        procedures.join(
            materialise_lookup(peer_stats.where(col("n_peers") >= min_peers)),
            group_keys,
        )
        .where((ratio > factor) | (ratio < 1 / factor))
        .select(
            "hospital_name",
            "source_file",
            *CODE_COLUMNS,
            "description",
            "payer_name",
            "plan_name",
            "rate_type",
            "rate_dollar",
            "n_peers",
            "peer_median",
            ratio.alias("ratio"),
        )
    )
