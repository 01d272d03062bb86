"""Summary reports on the normalised price table by hospital, code type, payer and EIN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
    struct,
)

from chargebook.operators.joins import null_safe_join
from chargebook.operators.quantiles import median, summarise
from chargebook.schema import CODE_COLUMNS

HOSPITAL_SUMMARY_INPUT_COLUMNS = (
    "hospital_name",
    "last_updated_on",
    *CODE_COLUMNS,
    "payer_name",
    "plan_name",
    "rate_type",
    "rate_dollar",
)


def summarise_hospitals(prices: DataFrame) -> DataFrame:
    """Summarise each hospital: last update, price/code/payer/plan counts and median gross charge.

    Multiple distinct counts in one aggregation would duplicate every row once per count. Codes and
    contracts are instead aggregated separately, each scanning only the columns it needs.
    """
    contract_stats = (
        prices.groupBy("hospital_name", "last_updated_on", "payer_name", "plan_name")
        .agg(
            count("*").alias("n_rows"),
            F.expr("count_if(rate_type = 'negotiated') AS n_negotiated"),
            F.expr("count_if(rate_type = 'estimated') AS n_estimated"),
        )
        .groupBy("hospital_name")
        .agg(
            F.max("last_updated_on").alias("updated"),
            count_distinct("payer_name").alias("n_payers"),
            count_distinct("plan_name").alias("n_plans"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_negotiated", "n_estimated")
            ),
        )
    )
    code_counts = prices.groupBy("hospital_name").agg(
        count_distinct(*CODE_COLUMNS).alias("n_codes")
    )
    gross_prices = prices.where("rate_type = 'gross'")
    gross_medians = summarise(
        gross_prices, ["hospital_name"], gross=median("rate_dollar")
    )
    return (
        contract_stats.join(code_counts, "hospital_name")
        .join(gross_medians, "hospital_name", "left")
        .select(
            "hospital_name",
            "updated",
            "n_rows",
            "n_codes",
            "n_payers",
            "n_plans",
            "n_negotiated",
            "n_estimated",
            # The inner round removes floating-point error, so half a cent always rounds up.
            F.round(F.round("gross", 6), 2).alias("median_gross"),
        )
    )


def compute_totals(prices: DataFrame) -> DataFrame:
    """Compute exact totals by code type and rate type, with subtotals and the grand total.

    The cube duplicates its input for each grouping set, so prices are pre-aggregated first.
    """
    dimensions = ("code_type", "rate_type")
    file_counts = prices.groupBy(*dimensions, "hospital_name", "source_file").count()
    codes = prices.select(
        *dimensions, struct(*CODE_COLUMNS).alias("typed_code")
    ).distinct()
    payers = prices.select(*dimensions, "payer_name").distinct()
    agg_exprs = {
        "n_rows": F.sum("count"),
        "n_hospitals": count_distinct("hospital_name"),
        "n_files": count_distinct("source_file"),
        "n_codes": count_distinct("typed_code"),
        "n_payers": count_distinct("payer_name"),
    }
    cube = (
        file_counts.unionByName(codes, allowMissingColumns=True)
        .unionByName(payers, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    # A cube over an empty table has no grand total row, so union in a row of zeros.
    zero_totals = prices.limit(0).agg(*(count("*").alias(name) for name in agg_exprs))
    grouped_totals = cube.unionByName(zero_totals, allowMissingColumns=True).groupBy(
        *dimensions
    )
    return grouped_totals.agg(*(F.max(name).alias(name) for name in agg_exprs))


def payer_medians(prices: DataFrame) -> DataFrame:
    """Compute the median negotiated price per code, hospital and payer."""
    return summarise(
        prices.where("rate_type = 'negotiated'"),
        [*CODE_COLUMNS, "hospital_name", "payer_name"],
        med=median("rate_dollar"),
        n=count("*"),
        n_dollar=count("rate_dollar"),
    )


def compute_contract_method_mix(prices: DataFrame) -> DataFrame:
    """Compute each payer's distribution of contracting methods and count percentage-only rates."""
    group_key = ["payer_name", "contracting_method"]
    contracts = prices.where("rate_type = 'negotiated' AND payer_name IS NOT NULL")
    method_counts = contracts.groupBy(*group_key).agg(
        count("*").alias("n_prices"),
        count_distinct("hospital_name").alias("n_hospitals"),
        F.expr(
            "count_if(rate_percent IS NOT NULL AND rate_dollar IS NULL) AS n_percent_only"
        ),
    )
    percent_medians = summarise(
        contracts.where("rate_percent IS NOT NULL"),
        group_key,
        median_percent=median("rate_percent"),
    )
    payer_totals = contracts.groupBy("payer_name").count()
    return (
        null_safe_join(
            null_safe_join(method_counts, percent_medians, group_key, "left"),
            payer_totals,
            ["payer_name"],
        )
        .withColumn("method_share", col("n_prices") / col("count"))
        .drop("count")
    )


def count_items_per_code(prices: DataFrame) -> DataFrame:
    """Return the item count and gross charge range for codes with multiple items in a file."""
    code_key = ("hospital_name", "source_file", *CODE_COLUMNS)
    price_desc_key = (
        "struct(-high AS cheapness, description IS NULL AS unnamed, description)"
    )
    return (
        prices.where("rate_type = 'gross' AND rate_dollar IS NOT NULL")
        .groupBy(*code_key, "description")
        .agg(F.min("rate_dollar").alias("low"), F.max("rate_dollar").alias("high"))
        .groupBy(*code_key)
        .agg(
            count("*").alias("n_descriptions"),
            F.min("low").alias("low_gross"),
            F.max("high").alias("high_gross"),
            F.expr(f"min({price_desc_key}).description AS dearest_description"),
        )
        .where("n_descriptions > 1")
    )


def find_shared_eins(prices: DataFrame) -> DataFrame:
    """Find EINs shared by multiple hospitals, which are why hospitals are keyed by name."""
    return (
        prices.where("hospital_ein IS NOT NULL")
        .groupBy("hospital_ein", "hospital_name", "source_file")
        .count()
        .groupBy("hospital_ein")
        .agg(
            sort_array(collect_set("hospital_name")).alias("hospital_names"),
            count_distinct("source_file").alias("n_files"),
            F.sum("count").alias("n_rows"),
        )
        .withColumn("n_hospitals", size("hospital_names").cast("long"))
        .where("n_hospitals > 1")
        .select("hospital_ein", "hospital_names", "n_hospitals", "n_files", "n_rows")
    )
