"""Named entity resolution queries.

Each function takes the directory containing the input tables and returns one DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from chargebook.matching import groups, items, price_lists
from chargebook.sources.tables import read_table


def hospital_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster registry rows into groups of related hospitals by name and EIN."""
    return groups.cluster_hospitals(read_table(spark, tables, "source_registry"))


def payer_spelling_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster payer names that differ only by typos, as candidates for new rules."""
    return groups.cluster_payer_spellings(read_table(spark, tables, "charges"))


def code_crosswalk_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Build a crosswalk between code systems from codes that co-occur on an item."""
    return groups.build_code_crosswalk(read_table(spark, tables, "tall_rows"))


def similar_price_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Find hospitals that publish near-duplicate gross price lists."""
    return price_lists.find_similar_price_lists(read_table(spark, tables, "charges"))


def cross_hospital_item_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match items that represent the same service at different hospitals."""
    return items.match_items(read_table(spark, tables, "charges"))


def matched_service_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Compare hospital prices by matched service, a finer grain than the billing code."""
    return items.compare_service_prices(read_table(spark, tables, "charges"))
