"""Named data quality queries over the tidy table and published files.

Each function takes the input table directory and returns a single DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargebook.analysis import editions
from chargebook.quality import compliance, conformance, file_checks, table_checks
from chargebook.sources.price_files import read_record_table_files
from chargebook.sources.tables import read_table


def grain_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate keys in the tidy table, which should have one row per price."""
    return table_checks.find_grain_violations(read_table(spark, tables, "charges"))


def published_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find items with negotiated prices outside the hospital's published minimum and maximum."""
    return table_checks.find_range_violations(read_table(spark, tables, "charges"))


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find prices far from the median for their code, such as those with a misplaced decimal point."""
    return table_checks.find_outliers(read_table(spark, tables, "charges"))


def layout_equivalence(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each hospital's wide and tall files contain the same prices."""
    return file_checks.compare_layouts(read_record_table_files(spark, tables))


def template_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Check each large file's name and headers against the 2026 federal template."""
    return file_checks.check_template_readiness(read_record_table_files(spark, tables))


def price_file_conformance(
    spark: SparkSession, tables: str, today: date = editions.REPORT_DATE
) -> DataFrame:
    """Check whether each file's percentage and algorithm contracts report their allowed amounts."""
    input_dfs = (
        read_table(spark, tables, name) for name in ("raw_files", "mrf_records")
    )
    return conformance.check_file_conformance(*input_dfs, today)


def regulatory_compliance_verdict(
    spark: SparkSession, tables: str, today: date = editions.REPORT_DATE
) -> DataFrame:
    """Report whether each hospital meets the 2026 federal requirements and list any that it fails."""
    table_names = ("source_registry", "pointer_responses", "raw_files", "mrf_records")
    return compliance.assess_compliance(
        *(read_table(spark, tables, name) for name in table_names), today
    )
