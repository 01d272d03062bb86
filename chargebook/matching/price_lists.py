"""Find near-duplicate gross price lists across hospitals, which are not independent observations.

To avoid an all-pairs comparison, identical lists are deduplicated and lists with too many unique
prices to match any other are pruned; both steps are exact. MinHash banding (LSH) then generates
candidate pairs. A widely shared price is not enough to pair two lists: they must agree on an entire
band. Candidates whose signatures differ too much are discarded, and the rest are verified by exact
Jaccard similarity on the full lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    flatten,
    greatest,
    least,
    size,
    struct,
    xxhash64,
)

from chargebook.functions.keys import fingerprint
from chargebook.operators.joins import null_safe_join, materialise_lookup, tiled_join
from chargebook.schema import CODE_COLUMNS
from chargebook.session import checkpoint

MIN_SIMILARITY = 0.8

# A pair with similarity s is a candidate with probability 1 - (1 - s ** HASHES_PER_BAND) ** BANDS:
# 99.7% at 0.8, 12% at 0.5, 0.2% at 0.3, and 3 in ten million at 0.1.
BANDS = 32
HASHES_PER_BAND = 8
# At similarity 0.8, about 0.2% of pairs fall below this fraction of matching signature hashes.
_MIN_SIGNATURE_SIMILARITY = 0.725

_PRICE_LIST_KEY = ("hospital_name", "source_file")
_ENTRY_ID = ("entry_high", "entry_low")


def find_similar_price_lists(prices: DataFrame) -> DataFrame:
    """Return cross-hospital file pairs whose gross price sets have Jaccard similarity >= 0.8."""
    entries = checkpoint(
        prices.where("rate_type = 'gross' AND rate_dollar IS NOT NULL")
        .select(
            *_PRICE_LIST_KEY, *fingerprint((*CODE_COLUMNS, "rate_dollar"), _ENTRY_ID)
        )
        .distinct()
    )
    # Deduplicate identical lists by content hash, keeping the first as the representative.
    content_hash = concat_ws("-", *(F.hex(bit_xor(column)) for column in _ENTRY_ID))
    price_lists = checkpoint(
        entries.groupBy(*_PRICE_LIST_KEY).agg(
            content_hash.alias("content"), count("*").alias("size")
        )
    )
    first_key = F.min(struct(*_PRICE_LIST_KEY)).alias("first")
    distinct_lists = (
        price_lists.groupBy("content", "size")
        .agg(first_key)
        .select("content", "size", "first.*")
    )
    entries = null_safe_join(
        entries, materialise_lookup(distinct_lists), _PRICE_LIST_KEY
    ).drop(*_PRICE_LIST_KEY)
    entries = entries.join(
        materialise_lookup(_find_unmatchable_lists(entries)), "content", "left_anti"
    )
    self_pairs = distinct_lists.selectExpr(
        "content AS one", "content AS other", "size AS n_shared", "1D AS similarity"
    )
    similar_pairs = _verified(_find_candidate_pairs(entries), entries.drop("size"))
    return _expand_to_file_pairs(similar_pairs.unionByName(self_pairs), price_lists)


def _find_unmatchable_lists(entries: DataFrame) -> DataFrame:
    """Return lists with too many unique prices to reach ``MIN_SIMILARITY`` with any other list."""
    return (
        entries.groupBy(*_ENTRY_ID)
        .agg(
            count("*").alias("n_lists"), first(struct("content", "size")).alias("list")
        )
        .where("n_lists = 1")
        .groupBy("list.content", "list.size")
        .count()
        .where(expr("(size - count) / size") < MIN_SIMILARITY)
        .select("content")
    )


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs of distinct lists in the same LSH bucket with similar sizes and signatures."""
    minhash_sql = ", ".join(
        f"min(xxhash64(band, {n}, {_ENTRY_ID[0]}))" for n in range(HASHES_PER_BAND)
    )
    bands = checkpoint(
        entries.selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        .groupBy("content", "size", "band")
        .agg(expr(f"array({minhash_sql}) AS minima"))
    )
    buckets = bands.select("content", "size", xxhash64("minima"))
    join_sides = (
        buckets.toDF(side, f"{side}_size", "bucket") for side in ("one", "other")
    )
    size_ratio = least("one_size", "other_size") / greatest("one_size", "other_size")
    pairs = (
        tiled_join(*join_sides, "bucket")
        .where((col("one") < col("other")) & (size_ratio >= MIN_SIMILARITY))
        .selectExpr("one", "other", "one_size + other_size AS sizes")
        .distinct()
    )
    signatures = bands.groupBy("content").agg(flatten(collect_list("minima")))
    for side in ("one", "other"):
        pairs = null_safe_join(pairs, signatures.toDF(side, f"{side}_hashes"), [side])
    signature_similarity = size(array_intersect("one_hashes", "other_hashes")) / (
        BANDS * HASHES_PER_BAND
    )
    return materialise_lookup(
        pairs.where(signature_similarity >= _MIN_SIGNATURE_SIMILARITY).select(
            "one", "other", "sizes"
        )
    )


def _verified(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        candidates.join(entries.withColumnRenamed("content", "one"), "one")
        .join(entries.withColumnRenamed("content", "other"), ["other", *_ENTRY_ID])
        .groupBy("one", "other", "sizes")
        .agg(count("*").alias("n_shared"))
        .selectExpr(
            "one", "other", "n_shared", "n_shared / (sizes - n_shared) AS similarity"
        )
        .where(col("similarity") >= MIN_SIMILARITY)
    )


def _expand_to_file_pairs(
    similar_pairs: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Expand pairs of content hashes into the corresponding cross-hospital file pairs."""
    files = price_lists.select("content", struct(*_PRICE_LIST_KEY))
    with_left_file = checkpoint(similar_pairs.join(files.toDF("one", "x"), "one"))
    return (
        tiled_join(with_left_file, files.toDF("other", "y"), "other")
        .where("x.hospital_name != y.hospital_name AND (one != other OR x < y)")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "n_shared", "similarity")
        .selectExpr(
            "a.hospital_name AS hospital_a",
            "a.source_file AS file_a",
            "b.hospital_name AS hospital_b",
            "b.source_file AS file_b",
            "n_shared",
            "similarity",
        )
    )
