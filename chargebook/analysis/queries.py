"""Named queries on the normalised price table.

Each function takes the directory containing the input tables and returns a DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargebook.analysis import editions, market, payer_prices, reports, sketches
from chargebook.session import new_work_dir
from chargebook.sources.tables import read_table


def charges_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return totals by code type and rate type, with subtotals and the grand total."""
    return reports.compute_totals(read_table(spark, tables, "charges"))


def payer_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Return the median negotiated price per code, hospital and payer."""
    return reports.payer_medians(read_table(spark, tables, "charges"))


def contract_method_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of contracting methods for each payer."""
    return reports.compute_contract_method_mix(read_table(spark, tables, "charges"))


def items_per_code(spark: SparkSession, tables: str) -> DataFrame:
    """Return codes that a hospital uses for multiple chargemaster items."""
    return reports.count_items_per_code(read_table(spark, tables, "charges"))


def shared_eins(spark: SparkSession, tables: str) -> DataFrame:
    """Return employer identification numbers (EINs) shared by multiple hospitals."""
    return reports.find_shared_eins(read_table(spark, tables, "charges"))


def all_payer_uniformity(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often all payers pay a hospital the same price for the same item."""
    return payer_prices.compute_price_uniformity(read_table(spark, tables, "charges"))


def payer_price_dispersion(spark: SparkSession, tables: str) -> DataFrame:
    """Return each item's price spread across payers."""
    return payer_prices.compute_price_dispersion(read_table(spark, tables, "charges"))


def payer_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return a price index per hospital and payer, relative to each item's median price."""
    return payer_prices.compute_payer_price_index(read_table(spark, tables, "charges"))


def cash_versus_negotiated(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often the cash price is lower than a negotiated price."""
    return payer_prices.compare_cash_to_negotiated(read_table(spark, tables, "charges"))


def effective_payer_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return a comparable dollar price for each payer contract."""
    return payer_prices.compute_effective_prices(read_table(spark, tables, "charges"))


def price_variance_split(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose price variance into hospital, item and payer components."""
    return market.decompose_price_variance(read_table(spark, tables, "charges"))


def code_price_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Return market percentiles per code and rate type, weighting hospitals equally."""
    return market.compute_price_benchmarks(read_table(spark, tables, "charges"))


def hospital_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hospital's price index relative to market medians."""
    return market.compute_hospital_price_index(read_table(spark, tables, "charges"))


def cheapest_hospitals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five cheapest hospitals for each procedure and payer."""
    return market.find_cheapest_hospitals(read_table(spark, tables, "charges"))


def file_freshness(
    spark: SparkSession, tables: str, today: date = editions.REPORT_DATE
) -> DataFrame:
    """Return the age of each source file and flag each hospital's latest file."""
    return editions.compute_file_freshness(read_table(spark, tables, "charges"), today)


def latest_edition_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return prices from each hospital's latest file, excluding superseded files."""
    return editions.get_latest_prices(read_table(spark, tables, "charges"))


def edition_price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise price changes between each hospital's consecutive files."""
    return editions.compute_price_changes(read_table(spark, tables, "charges"))


def approx_hospital_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return an approximate hospital summary, computed from sketches in a single pass."""
    return sketches.summarise_hospitals_approx(read_table(spark, tables, "charges"))


def approx_code_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate price quantiles per code and rate type."""
    return sketches.compute_code_quantiles(read_table(spark, tables, "charges"))


def approx_payer_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct counts of hospitals, codes and items per payer."""
    reach_sketches = sketches.PayerReachSketches(
        spark, new_work_dir(spark, "payer-reach")
    )
    reach_sketches.add(read_table(spark, tables, "charges"))
    return reach_sketches.estimates()
