"""Predict the code system of a billing code from its format.

Each code is described by several *patterns*, ranging from its length alone to its shape plus its
leading characters. The model counts the code systems observed for each pattern. A prediction is a
weighted vote over these counts, favouring patterns that are more specific and have more examples.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, regexp_replace

from chargebook.models.holdout import is_held_out
from chargebook.operators.joins import null_safe_join
from chargebook.schema import CODE_COLUMNS
from chargebook.session import checkpoint

# The national code systems used as class labels.
LABELS = ("APC", "APR-DRG", "CPT", "EAPG", "HCPCS", "ICD10", "MS-DRG", "NDC", "RC")

# Pattern expressions and their weights. ``shape`` masks each digit as 9 and each letter as A.
PATTERN_WEIGHTS = {
    "''": 1,
    "string(length(code))": 10,
    "shape": 30,
    "shape || left(code, 1)": 100,
    "shape || left(code, 2)": 100,
    "shape || left(code, 1) || right(code, 1)": 200,
}

_PATTERN_KEY = ["kind", "pattern"]


def _extract_patterns(codes: DataFrame) -> DataFrame:
    shape = regexp_replace(regexp_replace("code", r"\p{L}", "A"), "[0-9]", "9")
    return codes.withColumn("shape", shape).selectExpr(
        *codes.columns,
        f"posexplode(array({', '.join(PATTERN_WEIGHTS)})) AS (kind, pattern)",
    )


@dataclass(frozen=True)
class CodeTypeModel:
    """Code system classifier. ``votes`` holds at most one weighted vote per pattern and label."""

    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on distinct ``code`` and ``code_type`` pairs."""
        counts = (
            _extract_patterns(examples)
            .groupBy(*_PATTERN_KEY, col("code_type").alias("label"))
            .count()
        )
        totals = counts.groupBy(*_PATTERN_KEY).agg(F.sum("count").alias("total"))
        weight = get(lit(list(PATTERN_WEIGHTS.values())), "kind")
        vote = weight * col("count") / (col("total") + 1)
        return cls(
            counts.join(totals, _PATTERN_KEY).select(
                *_PATTERN_KEY, "label", vote.alias("vote")
            )
        )

    def predict(self, codes: DataFrame) -> DataFrame:
        """Return ``predicted_type`` and ``confidence`` (its vote share) for each distinct code."""
        return (
            null_safe_join(
                _extract_patterns(codes.select("code").distinct()),
                self.votes,
                _PATTERN_KEY,
            )
            .groupBy("code", "label")
            .agg(F.round(F.sum("vote"), 9).alias("score"))
            .groupBy("code")
            .agg(
                expr("max(struct(score, label)).label AS predicted_type"),
                expr("max(score) / sum(score) AS confidence"),
            )
        )


def classify_codes(prices: DataFrame) -> DataFrame:
    """Predict the code system of ``UNKNOWN`` codes, and of held-out codes for evaluation."""
    is_labelled = col("code_type").isin(*LABELS)
    relevant = prices.where(is_labelled | (col("code_type") == "UNKNOWN"))
    codes = checkpoint(relevant.select(*CODE_COLUMNS).distinct())
    is_training = is_labelled & ~is_held_out("code")
    to_predict = codes.where(~is_training)
    return to_predict.join(
        CodeTypeModel.fit(codes.where(is_training)).predict(to_predict), "code", "left"
    )
