"""Suggest a procedure code from an item's description.

Descriptions are split into word n-grams (*phrases*) of up to four words. For each n-gram, the model
stores its most frequent code and a reliability weight. A new description is classified by a
weighted vote of its n-grams. Each n-gram maps to one code, so even the most common word adds only
one row to the join per description. An out-of-vocabulary word is expanded to the known word that it
is a prefix of, if there is exactly one.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
    substring,
)

from chargebook.functions.descriptions import description_words
from chargebook.functions.keys import fingerprint
from chargebook.functions.text import is_filled
from chargebook.models.holdout import is_held_out
from chargebook.operators.completions import (
    MIN_ABBREVIATION_LENGTH,
    find_unique_completions,
)
from chargebook.operators.joins import null_safe_join
from chargebook.session import checkpoint

SUGGESTED_CODE_TYPES = ("CPT", "HCPCS")
MAX_PHRASE_WORDS = 4

_TEXT_ID = ("text_high", "text_low")


def _extract_ngrams(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per distinct n-gram in ``words``, with its hash and word count."""

    def build_ngram_expr(n_words: int) -> str:
        words = ", ".join(f"words[start + {offset}]" for offset in range(n_words))
        end_words = f"slice(words, {n_words}, size(words))"
        hashes = f"array_distinct(transform({end_words}, (word, start) -> xxhash64({words})))"
        return f"struct({n_words} AS n_words, {hashes} AS hashes)"

    ngram_exprs = ", ".join(map(build_ngram_expr, range(1, MAX_PHRASE_WORDS + 1)))
    by_length = df.selectExpr(*keep_cols, f"inline(array({ngram_exprs}))")
    return by_length.selectExpr(*keep_cols, "n_words", "explode(hashes) AS phrase")


def _tokenise_descriptions(df: DataFrame) -> DataFrame:
    return df.withColumn("words", description_words("description"))


@dataclass(frozen=True)
class CodeSuggester:
    """N-gram classifier. ``phrases`` holds each n-gram's top ``code`` and its vote ``weight``."""

    phrases: DataFrame
    known_words: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on examples with ``description`` and ``code`` columns."""
        examples = _tokenise_descriptions(examples)
        counts = (
            _extract_ngrams(examples, "code")
            .groupBy("phrase", "n_words", "code")
            .count()
        )
        return cls(
            counts.groupBy("phrase").agg(
                expr("max(struct(count, code)).code AS code"),
                # Longer n-grams get more weight; those shared by many codes get almost none.
                expr(
                    "max(n_words) * pow(max(count) / (sum(count) + 0.5D), 2) AS weight"
                ),
            ),
            examples.select(explode("words").alias("word")).distinct(),
        )

    def suggest(self, items: DataFrame) -> DataFrame:
        """Add ``suggested_code`` to ``items``; null if the description has no known n-gram."""
        keyed_items = items.select("*", *fingerprint(("description",), _TEXT_ID))
        texts = checkpoint(
            _tokenise_descriptions(
                keyed_items.select("description", *_TEXT_ID).distinct()
            )
        )
        ngrams = _extract_ngrams(self._spelled_out(texts), *_TEXT_ID)
        suggestions = (
            null_safe_join(ngrams, self.phrases, ["phrase"])
            .groupBy(*_TEXT_ID, "code")
            .agg(F.round(F.sum("weight"), 9).alias("score"))
            .groupBy(*_TEXT_ID)
            .agg(expr("max(struct(score, code)).code AS suggested_code"))
        )
        return null_safe_join(keyed_items, suggestions, _TEXT_ID, "left").drop(
            *_TEXT_ID
        )

    def _spelled_out(self, texts: DataFrame) -> DataFrame:
        tokens = texts.select(*_TEXT_ID, explode(array_distinct("words")).alias("word"))
        words = (
            tokens.selectExpr("word", "false AS is_known")
            .union(self.known_words.selectExpr("word", "true"))
            .groupBy(
                "word", substring("word", 1, MIN_ABBREVIATION_LENGTH).alias("beginning")
            )
            .agg(expr("any(is_known) AS is_whole"))
        )
        completions = (
            null_safe_join(
                tokens, find_unique_completions(words, "beginning"), ["word"]
            )
            .groupBy(*_TEXT_ID)
            .agg(
                map_from_entries(collect_list(struct("word", "whole"))).alias(
                    "completions"
                )
            )
        )
        expanded = expr("transform(words, word -> nvl(completions[word], word))")
        return null_safe_join(texts, completions, _TEXT_ID, "left").withColumn(
            "words", expanded
        )


def suggest_holdout_codes(prices: DataFrame) -> DataFrame:
    """Return the suggested and actual codes for items from held-out hospitals."""
    examples = checkpoint(
        prices.where(col("code_type").isin(*SUGGESTED_CODE_TYPES))
        .select("hospital_name", "description", "code")
        .distinct()
    ).where(is_filled("description"))
    training = examples.where(~is_held_out("hospital_name"))
    seen = training.selectExpr("code", "true AS seen_in_training").distinct()
    holdout = null_safe_join(
        examples.where(is_held_out("hospital_name")), seen, ["code"], "left"
    )
    return (
        CodeSuggester.fit(training).suggest(holdout).fillna({"seen_in_training": False})
    )
