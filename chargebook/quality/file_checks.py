"""Validate published CSV files against each other and against the federal template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, lower

from chargebook.functions.expressions import all_of
from chargebook.parsing.columns import STATISTICS
from chargebook.parsing.layouts import PRICE_LAYOUTS, describe_files, stated
from chargebook.parsing.unpivot import map_columns, unpivot
from chargebook.schema import CODE_COLUMNS
from chargebook.sources.price_files import PriceFiles


def compare_layouts(files: PriceFiles) -> DataFrame:
    """Count the distinct prices found in one or both layouts, for hospitals that publish both."""
    prices = unpivot(files.records(), map_columns(files)).fillna(
        "", ["payer_name", "plan_name"]
    )
    price_key = (
        *CODE_COLUMNS,
        "payer_name",
        "plan_name",
        "rate_type",
        "rate_dollar",
        "rate_percent",
    )
    return (
        prices.groupBy("hospital_name", *price_key)
        .agg(
            *(expr(f"any(layout = '{layout}') AS {layout}") for layout in PRICE_LAYOUTS)
        )
        .groupBy("hospital_name")
        .agg(
            expr("count_if(wide AND tall) AS n_both"),
            expr("count_if(NOT tall) AS n_wide_only"),
            expr("count_if(NOT wide) AS n_tall_only"),
        )
        .where("n_both + n_wide_only > 0 AND n_both + n_tall_only > 0")
        .withColumn("layouts_agree", expr("n_wide_only + n_tall_only = 0"))
    )


def has_standard_name(file_name: Column | str) -> Column:
    """Return whether a file name contains "standardcharges", as the federal naming rule requires."""
    return lower(file_name).contains("standardcharges")


def is_version_3(version: Column) -> Column:
    """Return whether the declared template version is 3.x, the 2026 template."""
    return version.rlike(r"\A[vV]?3(?:\.|\z)")


def has_statistics() -> Column:
    """Return whether ``header_keys`` contains every allowed-amount column, for any payer."""
    return all_of(
        exists(
            "header_keys",
            lambda key: key.rlike(rf"(?U)\A{name}\s*(?:\||\z)|\|\s*{name}\z"),
        )
        for name in STATISTICS
    )


def check_template_readiness(files: PriceFiles) -> DataFrame:
    """Check each file's name and headers against the 2026 template; set ``is_ready`` if all checks pass."""
    checks = {
        "has_ein": col("hospital_ein").isNotNull(),
        "has_standard_name": has_standard_name("source_file"),
        "has_metadata": stated("hospital_name").isNotNull()
        & col("last_updated_on").isNotNull(),
        "is_version_3": is_version_3(stated("version")),
        "has_layout": col("layout").isin(*PRICE_LAYOUTS),
        "has_statistics": has_statistics(),
    }
    check_columns = (
        check.eqNullSafe(True).alias(name) for name, check in checks.items()
    )
    results = describe_files(files).select("source_file", *check_columns)
    return results.withColumn("is_ready", all_of(map(col, checks)))
