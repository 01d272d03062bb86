"""Price comparisons across payers for the same chargemaster item at the same hospital."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, expr

from chargebook.analysis.selections import (
    filter_payer_rates,
    filter_payer_rows,
    filter_positive_prices,
)
from chargebook.functions.keys import ITEM_ID, item_id
from chargebook.operators.joins import null_safe_join
from chargebook.operators.quantiles import DistinctCount, median, summarise
from chargebook.schema import ITEM_KEY_COLUMNS

# Placeholder payer name that hospitals use for a regulated rate that applies to all payers.
ALL_PAYERS = "All Payers"


def _has_multiple_payers() -> Column:
    """Check whether a group has multiple payers, avoiding a distinct count's extra shuffle."""
    return expr("min(xxhash64(payer_name)) != max(xxhash64(payer_name))")


def compute_price_uniformity(prices: DataFrame) -> DataFrame:
    """Count uniformly priced items and compute the median spread across payers, per hospital."""
    rates = filter_payer_rates(prices)
    item_stats = (
        rates.groupBy("hospital_name", *item_id())
        .agg(
            _has_multiple_payers().alias("is_comparable"),
            expr("max(rate_dollar) = min(rate_dollar) AS is_uniform"),
            expr("max(rate_dollar) / min(rate_dollar) AS spread"),
        )
        .where("is_comparable")
    )
    hospital_stats = summarise(
        item_stats,
        ["hospital_name"],
        sized_by=rates,
        n_items=count("*"),
        n_uniform=count_if("is_uniform"),
        median_spread=median("spread"),
    )
    has_all_payer_rate = bool_or(col("payer_name").eqNullSafe(ALL_PAYERS))
    hospitals = prices.groupBy("hospital_name").agg(
        has_all_payer_rate.alias("has_all_payer_rate")
    )
    return hospitals.join(hospital_stats, "hospital_name", "left").selectExpr(
        "hospital_name",
        "nvl(n_items, 0) AS n_items",
        "nvl(n_uniform, 0) AS n_uniform",
        "n_uniform / n_items AS uniform_share",
        "median_spread",
        "has_all_payer_rate",
    )


def compute_price_dispersion(prices: DataFrame) -> DataFrame:
    """Compute the price spread and the lowest- and highest-paying payers per multi-payer item."""
    item_stats = summarise(
        filter_payer_rates(prices),
        ITEM_KEY_COLUMNS,
        n_payers=DistinctCount("payer_name"),
        median_dollar=median("rate_dollar"),
        low=expr("min(struct(rate_dollar, payer_name))"),
        high=expr("min(struct(-rate_dollar AS negated, payer_name))"),
    )
    return item_stats.where("n_payers > 1").selectExpr(
        *ITEM_KEY_COLUMNS,
        "n_payers",
        "low.rate_dollar AS low_dollar",
        "median_dollar",
        "-high.negated AS high_dollar",
        "-high.negated / low.rate_dollar AS spread",
        "low.payer_name AS low_payer",
        "high.payer_name AS high_payer",
    )


def compute_payer_price_index(prices: DataFrame) -> DataFrame:
    """Compute the median ratio of negotiated price to item median per hospital and payer."""
    group_key = ["hospital_name", "payer_name"]
    rates = filter_payer_rates(prices).select(*group_key, *item_id(), "rate_dollar")
    item_medians = summarise(
        rates,
        ITEM_ID,
        usual=median("rate_dollar"),
        is_comparable=_has_multiple_payers(),
    )
    ratios = null_safe_join(
        rates, item_medians.where("is_comparable"), ITEM_ID
    ).withColumn("ratio", col("rate_dollar") / col("usual"))
    return summarise(
        ratios,
        group_key,
        sized_by=rates,
        n_prices=count("*"),
        n_items=count_distinct(*ITEM_ID),
        price_index=median("ratio"),
    )


def compare_cash_to_negotiated(prices: DataFrame) -> DataFrame:
    """Count how often an item's cash price is below, at or above negotiated rates, per hospital."""
    cash_prices = filter_positive_prices(prices, "discounted_cash")
    min_cash = cash_prices.groupBy(*item_id()).agg(F.min("rate_dollar").alias("cash"))
    negotiated = filter_positive_prices(prices, "negotiated").select(
        "hospital_name", *item_id(), "rate_dollar"
    )
    return summarise(
        null_safe_join(negotiated, min_cash, ITEM_ID).withColumn(
            "ratio", expr("cash / rate_dollar")
        ),
        ["hospital_name"],
        sized_by=negotiated,
        n_compared=count("*"),
        n_cash_lower=expr("count_if(cash < rate_dollar)"),
        n_equal=expr("count_if(cash = rate_dollar)"),
        n_cash_higher=expr("count_if(cash > rate_dollar)"),
        median_ratio=median("ratio"),
    )


def compute_effective_prices(prices: DataFrame) -> DataFrame:
    """Compute a comparable dollar price and its ``basis`` per item, payer and plan.

    Use the negotiated amount, falling back to the hospital's estimate, then a percentage of gross.
    """
    contract_key = [*ITEM_KEY_COLUMNS, "payer_name", "plan_name"]
    rates = filter_payer_rows(prices).selectExpr(
        *contract_key,
        "if(rate_type = 'negotiated' AND rate_dollar > 0, rate_dollar, NULL) AS negotiated",
        "if(rate_type = 'estimated' AND rate_dollar > 0, rate_dollar, NULL) AS estimated",
        "if(rate_type = 'negotiated' AND rate_percent > 0, rate_percent, NULL) AS percent",
    )
    gross_prices = filter_positive_prices(prices, "gross").select(
        *item_id(), "rate_dollar"
    )
    gross_medians = summarise(gross_prices, ITEM_ID, gross=median("rate_dollar"))
    # Only percentage-only rates need the gross charge, so other rows skip the join and its shuffle.
    needs_gross = expr("percent IS NOT NULL AND negotiated IS NULL")
    percent_rates = null_safe_join(
        rates.where(needs_gross).select("*", *item_id()), gross_medians, ITEM_ID, "left"
    )
    contracts = summarise(
        rates.where(~needs_gross).unionByName(
            percent_rates.drop(*ITEM_ID), allowMissingColumns=True
        ),
        contract_key,
        sized_by=rates,
        together=ITEM_KEY_COLUMNS,
        gross=F.max("gross"),
        **{name: median(name) for name in ("negotiated", "estimated", "percent")},
    )
    return contracts.selectExpr(
        *contract_key,
        """CASE
            WHEN negotiated IS NOT NULL THEN 'negotiated'
            WHEN estimated IS NOT NULL THEN 'estimated'
            WHEN percent * gross IS NOT NULL THEN 'percent_of_gross'
            ELSE 'none'
        END AS basis""",
        "coalesce(negotiated, estimated, percent / 100 * gross) AS effective_dollar",
    )
