"""Predict a negotiated price from the gross charge, the hospital and the payer.

Most contracts pay a percentage of the gross charge, so the model fits the log of that ratio. It
uses medians throughout, because published prices contain misplaced decimals and placeholder values.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, exp, expr, lit, zeroifnull

from chargebook.analysis.selections import (
    filter_payer_rates,
    filter_positive_prices,
    filter_procedures,
)
from chargebook.models.holdout import is_held_out
from chargebook.operators.joins import null_safe_join
from chargebook.operators.quantiles import median, summarise
from chargebook.schema import CODE_COLUMNS
from chargebook.session import checkpoint

# Weight of the hospital and payer prior, as an equivalent number of examples for a contract.
PRIOR_SAMPLE_SIZE = 0.25

_CONTRACT_KEY = ["hospital_name", "payer_name"]


def build_rate_examples(prices: DataFrame) -> DataFrame:
    """Return median gross and negotiated prices per hospital, procedure and payer that has both."""
    gross_key = ["hospital_name", *CODE_COLUMNS]
    procedures = filter_procedures(prices)
    gross = summarise(
        filter_positive_prices(procedures, "gross"),
        gross_key,
        gross_dollar=median("rate_dollar"),
    )
    rate_key = [*gross_key, "payer_name"]
    actual = summarise(
        filter_payer_rates(procedures), rate_key, actual_dollar=median("rate_dollar")
    )
    return null_safe_join(actual, gross, gross_key).select(
        *rate_key, "gross_dollar", "actual_dollar"
    )


def _approx_median(expression: str) -> Column:
    """Approximate the median with a bounded-size sketch, which is accurate enough for modelling."""
    return expr(f"percentile_approx({expression}, 0.5)")


@dataclass(frozen=True)
class RateModel:
    """Negotiated-to-gross log ratios: overall, by hospital and by contract, plus payer offsets."""

    overall: float
    hospitals: DataFrame
    payers: DataFrame
    contracts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on examples with the schema returned by ``build_rate_examples``."""
        contracts = checkpoint(
            examples.groupBy(*_CONTRACT_KEY).agg(
                _approx_median("ln(actual_dollar / gross_dollar)").alias(
                    "contract_share"
                ),
                count("*").alias("n_examples"),
            )
        )
        hospitals = contracts.groupBy("hospital_name").agg(
            _approx_median("contract_share").alias("hospital_share")
        )
        payers = (
            null_safe_join(contracts, hospitals, ["hospital_name"])
            .groupBy("payer_name")
            .agg(_approx_median("contract_share - hospital_share").alias("payer_shift"))
        )
        overall = contracts.agg(_approx_median("contract_share")).first()[0]
        return cls(overall or 0.0, hospitals, payers, contracts)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_dollar``, using priors for unseen contracts, payers and hospitals."""
        joined = null_safe_join(df, self.contracts, _CONTRACT_KEY, "left")
        joined = null_safe_join(joined, self.hospitals, ["hospital_name"], "left")
        joined = null_safe_join(joined, self.payers, ["payer_name"], "left")
        prior = coalesce("hospital_share", lit(self.overall)) + zeroifnull(
            "payer_shift"
        )
        contract_weight = col("n_examples") / (col("n_examples") + PRIOR_SAMPLE_SIZE)
        log_ratio = prior + zeroifnull(
            contract_weight * (col("contract_share") - prior)
        )
        predicted = col("gross_dollar") * exp(log_ratio)
        return joined.select(*df.columns, predicted.alias("predicted_dollar"))


def predict_holdout_rates(prices: DataFrame) -> DataFrame:
    """Return the predicted and actual prices for held-out codes."""
    examples = checkpoint(build_rate_examples(prices))
    model = RateModel.fit(examples.where(~is_held_out("code")))
    return model.predict(examples.where(is_held_out("code")))
