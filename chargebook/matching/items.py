"""Match chargemaster items for the same service across hospitals, despite differing descriptions.

Items are never compared pairwise. Each description is normalised to its words and numbers, ignoring
case, punctuation, word order, billing tags and stop words. Abbreviations are expanded when other
descriptions make them unambiguous. Within a billing code, a normalised description used by multiple
hospitals defines a service.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    map_from_entries,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from chargebook.analysis.selections import filter_positive_prices
from chargebook.functions.descriptions import description_words
from chargebook.functions.expressions import sql_list
from chargebook.functions.keys import fingerprint, row_hash
from chargebook.operators.completions import (
    MIN_ABBREVIATION_LENGTH,
    find_unique_completions,
)
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.operators.quantiles import median, summarise
from chargebook.schema import CODE_COLUMNS
from chargebook.session import checkpoint

# Code systems defined by each hospital. Items with these codes match on description only.
HOSPITAL_SPECIFIC_CODE_TYPES = ("CDM", "LOCAL")

# Words that do not identify the billed service. Any other extra word implies a different service.
STOP_WORDS = (
    "THE",
    "OF",
    "FOR",
    "ROUTINE",
    "STANDARD",
    "SERVICE",
    "PROCEDURE",
    "CHARGE",
)

_ITEM = ("hospital_name", *CODE_COLUMNS, "description")
_ITEM_ID = ("named_high", "named_low")


def match_items(prices: DataFrame) -> DataFrame:
    """Return the items that have a match at another hospital, with their shared ``service_id``.

    ``service_name`` is the service's least abbreviated description among those with the fewest
    stop words.
    """
    items = _assign_service_ids(prices)
    matched = null_safe_join(items, _find_shared_services(items), ["service_id"])
    return matched.select("service_id", "service_name", *_ITEM, "n_hospitals")


def _find_shared_services(items: DataFrame) -> DataFrame:
    """Return the services listed by more than one hospital."""
    name_sql = "max(struct(-n_parts, length(description), description)).description AS service_name"
    n_hospitals = count_distinct("hospital_name").alias("n_hospitals")
    services = items.groupBy("service_id").agg(n_hospitals, expr(name_sql))
    return checkpoint(services.where("n_hospitals > 1"))


def _assign_service_ids(prices: DataFrame) -> DataFrame:
    """Hash each distinct item's context and expanded words into a ``service_id``.

    Items with no words are dropped.
    """
    items = _tokenise_items(prices).where("size(words) > 0")
    expanded_words = expr(
        "sort_array(transform(words, word -> nvl(completions[word], word)))"
    )
    service_id = md5(to_json(struct("context", expanded_words))).alias("service_id")
    with_completions = null_safe_join(
        items, _build_abbreviation_maps(items), ["outline"], "left"
    )
    return checkpoint(with_completions.select(*_ITEM, *_ITEM_ID, "n_parts", service_id))


def _tokenise_items(prices: DataFrame) -> DataFrame:
    """Deduplicate items and tokenise their descriptions into unexpanded ``words``.

    ``context`` hashes the fields that must match exactly. ``outline`` also hashes the word
    prefixes, so descriptions that could abbreviate each other share it. It is only a blocking key
    for finding abbreviations.
    """
    is_standard_code = ~col("code_type").isin(*HOSPITAL_SPECIFIC_CODE_TYPES)
    is_number = r"part RLIKE '^\\p{N}'"
    is_stop_word = f"part IN {sql_list(STOP_WORDS)}"
    numbers_sql = f"replace(array_join(filter(parts, part -> {is_number}), ' '), ',')"
    prefixes = sort_array(
        transform("words", lambda w: w.substr(1, MIN_ABBREVIATION_LENGTH))
    )
    return checkpoint(
        prices.select(*_ITEM)
        .distinct()
        .withColumn("parts", description_words("description"))
        .withColumns(
            {
                "scope": when(is_standard_code, concat_ws(" ", "code_type", "code")),
                "numbers": expr(numbers_sql),
                "words": expr(
                    f"filter(parts, part -> NOT ({is_number} OR {is_stop_word}))"
                ),
                "n_parts": size("parts"),
            }
        )
        .withColumn("context", row_hash(("scope", "numbers")))
        .withColumn("outline", xxhash64("context", prefixes))
        .select(
            *_ITEM,
            *fingerprint(_ITEM, _ITEM_ID),
            "context",
            "outline",
            "words",
            "n_parts",
        )
    )


def _build_abbreviation_maps(items: DataFrame) -> DataFrame:
    """Build a map from abbreviation to full word for each ``outline`` block.

    A word is an abbreviation if it is a prefix of exactly one full word in its block, unless at
    least half of the hospitals that use it also have an item with that full word.
    """
    usages = items.select(
        "outline", "hospital_name", explode("words").alias("word")
    ).distinct()
    next_word = lead("word").over(Window.partitionBy("outline").orderBy("word"))
    is_full_word = ~next_word.startswith(col("word")).eqNullSafe(True)
    words = (
        usages.select("outline", "word").distinct().withColumn("is_whole", is_full_word)
    )
    abbrev_usages = null_safe_join(
        usages, find_unique_completions(words, "outline"), ["outline", "word"]
    )
    full_usages = usages.selectExpr(
        "outline", "hospital_name", "word AS whole", "true AS writes_both"
    )
    return (
        null_safe_join(
            abbrev_usages, full_usages, ["outline", "hospital_name", "whole"], "left"
        )
        .groupBy("outline", "word", "whole")
        .agg(expr("2 * count(writes_both) < count(*) AS is_abbreviation"))
        .where("is_abbreviation")
        .groupBy("outline")
        .agg(
            map_from_entries(collect_list(struct("word", "whole"))).alias("completions")
        )
    )


def compare_service_prices(prices: DataFrame) -> DataFrame:
    """Compare hospitals' median prices for each matched service and rate type."""
    items = _assign_service_ids(prices)
    services = _find_shared_services(items)
    matched_items = null_safe_join(items, services, ["service_id"], "left_semi")
    service_lookup = materialise_lookup(matched_items.select(*_ITEM_ID, "service_id"))
    rates = null_safe_join(
        filter_positive_prices(prices).select("*", *fingerprint(_ITEM, _ITEM_ID)),
        service_lookup,
        _ITEM_ID,
    )
    group_cols = ["service_id", "rate_type"]
    price_stats = summarise(
        checkpoint(
            summarise(
                rates, [*group_cols, "hospital_name"], price=median("rate_dollar")
            )
        ),
        group_cols,
        n_hospitals=count("*"),
        low_dollar=F.min("price"),
        median_dollar=median("price"),
        high_dollar=F.max("price"),
        cheapest_hospital=expr("min(struct(price, hospital_name)).hospital_name"),
    )
    service_names = services.select("service_id", "service_name")
    return service_names.join(price_stats.where("n_hospitals > 1"), "service_id")
