"""Cluster hospitals, payer spellings and billing codes using connected components.

Nodes that share a value form a clique. Linking each to the smallest node yields the same components
with one edge per node, so no function here generates all pairs.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)

from chargebook.functions.files import ein_in_name, url_file_name
from chargebook.functions.keys import fingerprint
from chargebook.functions.text import clean
from chargebook.functions.vocabulary import normalise_text, canonical_code_system
from chargebook.operators.components import with_component
from chargebook.operators.joins import null_safe_join
from chargebook.parsing.tall_feed import CODE_CELLS, CODE_TYPE_CELLS
from chargebook.provenance.registry import filter_named_rows
from chargebook.session import checkpoint

# Code systems that identify a service. Revenue and hospital-specific codes would link everything.
CROSSWALK_CODE_TYPES = (
    "APC",
    "APR-DRG",
    "CPT",
    "EAPG",
    "HCPCS",
    "ICD10",
    "MS-DRG",
    "NDC",
)

# Shorter names that are one edit apart are often different payers, such as UHC and UMC.
MIN_FUZZY_MATCH_LENGTH = 6


def _build_edges(df: DataFrame, node_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the smallest node with the same ``key_cols`` values."""
    hubs = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("hub"), count("*").alias("n")
    )
    return null_safe_join(df, hubs.where("n > 1"), key_cols).select(node_col, "hub")


def cluster_hospitals(registry: DataFrame) -> DataFrame:
    """Cluster registry rows transitively linked by name or by the EIN in their URLs."""
    hospitals = filter_named_rows(registry).select(
        "row_no",
        normalise_text("hospital_name").alias("name"),
        ein_in_name(url_file_name("mrf_url")).alias("hospital_ein"),
    )
    match_keys = hospitals.unpivot(
        "row_no", ["name", "hospital_ein"], "trait", "value"
    ).dropna()
    edges = _build_edges(match_keys, "row_no", ["trait", "value"])
    members = with_component(hospitals.drop("name"), "row_no", edges)
    sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return null_safe_join(members, sizes, ["component"]).withColumnRenamed(
        "component", "group_id"
    )


def cluster_payer_spellings(prices: DataFrame) -> DataFrame:
    """Cluster payer names transitively by edit distance 1 and propose a canonical spelling.

    Each spelling is split at every position, with and without deleting the character there. Two
    spellings are one edit apart if and only if they share a resulting (prefix, suffix) pair.
    """
    spellings = checkpoint(
        prices.groupBy("payer_name")
        .count()
        .groupBy(normalise_text("payer_name").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
    ).where("spelling IS NOT NULL")
    split_key = ("cut_high", "cut_low")
    splits = (
        spellings.where(length("spelling") >= MIN_FUZZY_MATCH_LENGTH)
        .selectExpr("spelling", "explode(sequence(0, 2 * length(spelling))) AS cut")
        .selectExpr(
            "spelling",
            "left(spelling, int(cut DIV 2)) AS before",
            "substr(spelling, int((cut + 1) DIV 2) + 1) AS after",
        )
        .select("spelling", *fingerprint(("before", "after"), split_key))
    )
    members = with_component(
        spellings, "spelling", _build_edges(splits, "spelling", split_key)
    )
    clusters = members.groupBy("component").agg(
        expr("min(struct(-n_rows AS rarity, spelling)).spelling AS proposed_spelling"),
        count("*").alias("cluster_size"),
    )
    return null_safe_join(members, clusters, ["component"]).drop("component")


def build_code_crosswalk(tall_rows: DataFrame) -> DataFrame:
    """Cluster codes transitively linked by co-occurrence on the same item row."""
    systems = [canonical_code_system(col(name)).alias(name) for name in CODE_TYPE_CELLS]
    # A space sorts before any character of a code type, so these nodes sort by type, then code.
    nodes = [
        when(
            col(system).isin(*CROSSWALK_CODE_TYPES),
            concat(system, lit(" "), clean(code)),
        )
        for code, system in zip(CODE_CELLS, CODE_TYPE_CELLS)
    ]
    item_codes = checkpoint(
        tall_rows.select(*CODE_CELLS, *CODE_TYPE_CELLS)
        .distinct()
        .select(*CODE_CELLS, *systems)
        .select(*nodes)
        .toDF(*CODE_CELLS)
    )
    code_pairs = [
        struct(least(a, b), greatest(a, b)) for a, b in combinations(CODE_CELLS, 2)
    ]
    all_nodes = item_codes.select(explode(array(*CODE_CELLS)).alias("node"))
    edges = (
        item_codes.select(inline(array(*code_pairs))).where("col1 != col2").distinct()
    )
    node_degrees = (
        edges.selectExpr("explode(array(col1, col2)) AS node", "1 AS link")
        .unionByName(all_nodes, allowMissingColumns=True)
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(count("link").alias("n_links"))
    )
    members = with_component(node_degrees, "node", edges)
    sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return null_safe_join(members, sizes, ["component"]).selectExpr(
        "split(node, ' ', 2)[1] AS code",
        "split(node, ' ', 2)[0] AS code_type",
        "n_links",
        "split(component, ' ', 2)[1] AS group_code",
        "split(component, ' ', 2)[0] AS group_code_type",
        "group_size",
    )
