"""Connected components of an edge table, for graphs of any diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of
the component size, and the edge count never increases. Large-star is a ``min`` aggregation and a
join. Small-star contracts the edges within each partition, before and after one shuffle, which also
eliminates most iterations. A node with millions of neighbours is never collected into one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from chargebook.operators.joins import null_safe_join
from chargebook.operators.partitions import materialise_and_coalesce
from chargebook.session import checkpoint

_EDGES_PER_CONTRACTION = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each connected node; a component's ID is its smallest node.

    ``edges`` has two columns of the same sortable type. Self-loops and edges with a null endpoint
    are ignored.
    """
    src, dst = edges.columns
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    links = links.where(col("node") != col("parent"))
    links = materialise_and_coalesce(_small_star(links), checkpoint)
    while not _is_star_forest(links):
        links = materialise_and_coalesce(_small_star(_large_star(links)), checkpoint)
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``; an isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node)
    labelled = null_safe_join(nodes, components, [node], "left")
    return labelled.withColumn("component", coalesce("component", node))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node to the smallest neighbour of its parent."""
    min_parents = links.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("smallest")
    )
    joined = null_safe_join(
        links.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return joined.select("node", coalesce("smallest", "via").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent or an even smaller node.

    After the first contraction a node has one parent per task, so high-degree nodes cause no skew.
    """
    # Without an explicit partition count, AQE would coalesce a small graph into one partition.
    n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _contract_edges(
        _contract_edges(links)
        .repartition(n_partitions, "node")
        .sortWithinPartitions("node")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    status = endpoints.groupBy("node").agg(
        expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return status.where("unsettled").isEmpty()


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract the edges within each partition."""
    return links.mapInArrow(_contract_batches, links.schema)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _EDGES_PER_CONTRACTION:
            links = pa.Table.from_batches(buffer)
            # Keep the last node's edges buffered, as the next batch may contain more of them.
            other_indices = pc.indices_nonzero(
                pc.not_equal(links["node"], links["node"][-1])
            )
            end = other_indices[-1].as_py() + 1 if len(other_indices) else n_buffered
            yield from _to_star_edges(links.slice(0, end)).to_batches()
            buffer = links.slice(end).to_batches()
            n_buffered = n_buffered - end
    if n_buffered:
        yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Rewrite the edges so that each node points directly to its smallest reachable node."""
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    src = pc.index_in(links["node"], nodes).to_numpy()
    dst = pc.index_in(links["parent"], nodes).to_numpy()
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(children), "parent": nodes.take(root[children])}
    )
