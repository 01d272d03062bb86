"""Single-pass approximate reports, built from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    zeroifnull,
)
from pyspark.sql.types import StructType

from chargebook.analysis.selections import filter_payer_rows
from chargebook.functions.keys import row_hash
from chargebook.operators.joins import null_safe_join, materialise_lookup
from chargebook.schema import CODE_COLUMNS, ITEM_KEY_COLUMNS
from chargebook.storage.folders import VersionedFolder, write_parquet

# 2**14 registers give distinct counts a standard error of about 0.8%.
HLL_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
CODE_PERCENTILES = (10, 50, 90, 99)

_REACH_METRICS = {
    "n_hospitals": ("hospital_name",),
    "n_codes": CODE_COLUMNS,
    "n_items": ITEM_KEY_COLUMNS,
}


def _hll_sketch(column: Column) -> Column:
    return hll_sketch_agg(column, HLL_BITS)


def summarise_hospitals_approx(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct counts and median gross per hospital in a single shuffle."""
    hash_exprs = {
        "n_codes": row_hash(CODE_COLUMNS),
        "n_payers": F.expr("if(payer_name IS NULL, NULL, xxhash64(payer_name))"),
        "n_plans": F.expr("if(plan_name IS NULL, NULL, xxhash64(plan_name))"),
    }
    gross_price = F.expr("if(rate_type = 'gross', rate_dollar, NULL)")
    return prices.groupBy("hospital_name").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_estimate(_hll_sketch(expr)).alias(name)
            for name, expr in hash_exprs.items()
        ),
        percentile_approx(gross_price, 0.5, QUANTILE_ACCURACY).alias("median_gross"),
    )


def compute_code_quantiles(prices: DataFrame) -> DataFrame:
    """Compute exact min and max prices and approximate percentiles per code and rate type."""
    fractions = [percent / 100 for percent in CODE_PERCENTILES]
    return (
        prices.where("rate_dollar IS NOT NULL")
        .groupBy(*CODE_COLUMNS, "rate_type")
        .agg(
            count("*").alias("n_prices"),
            F.min("rate_dollar").alias("low_dollar"),
            F.max("rate_dollar").alias("high_dollar"),
            percentile_approx("rate_dollar", fractions, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .withColumns(
            {f"p{p}": col("cuts")[index] for index, p in enumerate(CODE_PERCENTILES)}
        )
        .drop("cuts")
    )


class PayerReachSketches:
    """Persisted HyperLogLog sketches of the distinct hospitals, codes and items per payer.

    ``add`` processes only new files and ``estimates`` merges the stored sketches, so historical
    prices are never rescanned.
    """

    _FILES = StructType().add("source_file", "string")
    _SKETCHES = (
        StructType()
        .add("payer_name", "string")
        .add("n_prices", "long")
        .add("n_hospitals", "binary")
        .add("n_codes", "binary")
        .add("n_items", "binary")
    )

    def __init__(self, spark: SparkSession, root: str):
        self._folder = VersionedFolder(spark, root)

    def add(self, prices: DataFrame) -> None:
        """Build and store sketches for source files that have not been processed yet."""
        folder = self._folder
        if versions := folder.versions():
            processed_files = materialise_lookup(
                folder.read("files", self._FILES, versions).drop("version")
            )
            prices = null_safe_join(
                prices, processed_files, ["source_file"], "left_anti"
            )
        sketches = (
            filter_payer_rows(prices)
            .select(
                "payer_name",
                *(row_hash(key).alias(name) for name, key in _REACH_METRICS.items()),
            )
            .groupBy("payer_name")
            .agg(
                count("*").alias("n_prices"),
                *(_hll_sketch(col(name)).alias(name) for name in _REACH_METRICS),
            )
        )
        with folder.new_version() as version:
            write_parquet(sketches, folder.path("sketches", version))
            write_parquet(
                prices.select("source_file").distinct(), folder.path("files", version)
            )

    def estimates(self) -> DataFrame:
        """Return estimates per payer, plus a grand total row with a null ``payer_name``."""
        sketches = self._folder.read(
            "sketches", self._SKETCHES, self._folder.versions()
        )
        agg_exprs = [
            zeroifnull(F.sum("n_prices")).alias("n_prices"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _REACH_METRICS
            ),
        ]
        per_payer = sketches.groupBy("payer_name").agg(*agg_exprs)
        return per_payer.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
