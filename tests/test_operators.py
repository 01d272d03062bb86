"""Tests that compare the operators with brute-force results on skewed and edge-case data."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from chargebook.operators import components
from chargebook.operators.components import connected_components
from chargebook.operators.joins import (
    BROADCAST_SETTING,
    null_safe_join,
    materialise_lookup,
    tiled_join,
)
from chargebook.operators.partitions import (
    MIN_ROWS_PER_TASK,
    lies_in_runs,
    spread,
    materialise_and_coalesce,
)
from chargebook.operators.portions import in_portions, compute_batch_boundaries
from chargebook.operators.quantiles import (
    GROUP_LIMIT_SETTING,
    DistinctCount,
    Quantile,
    lower_median,
    median,
    summarise,
)
from chargebook.session import checkpoint
from tests.comparing import assert_same_rows, executed_plan

QUANTILE_PROBABILITIES = (0.0, 0.1, 0.999, 1.0)


def make_edge_case_groups() -> dict:
    rng = random.Random(1)
    return {
        "hot": [rng.lognormvariate(0, 3) * rng.choice((1, -1)) for _ in range(30_000)],
        "copies": [7.25] * 3000,
        "two halves": [1.0] * 1000 + [999_999_999.0] * 1000,
        "few values": [float(rng.randrange(5)) for _ in range(2001)],
        "mostly null": [None] * 500 + [3.0, 1.0],
        "only null": [None] * 500,
        "single": [0.0],
        None: [rng.random() for _ in range(400)],
    }


@pytest.mark.parametrize("limit", [20, 1_000_000])
def test_quantiles_are_exact_with_and_without_bracketing(spark, setting, limit):
    setting(GROUP_LIMIT_SETTING, limit)
    groups = make_edge_case_groups()
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = summarise(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        n=count("*"),
        different=DistinctCount("value"),
        middle=median("value"),
        lower=lower_median("value"),
        **{
            f"q{i}": Quantile("value", probability)
            for i, probability in enumerate(QUANTILE_PROBABILITIES)
        },
    )

    def build_expected_row(key, values):
        non_null = sorted(value for value in values if value is not None)
        counts = key, len(values), len(set(non_null))
        if not non_null:
            return *counts, *[None] * 6
        median_value, *quantiles = np.quantile(
            non_null, [0.5, *QUANTILE_PROBABILITIES]
        ).tolist()
        return *counts, median_value, non_null[(len(non_null) - 1) // 2], *quantiles

    assert_same_rows(result, [build_expected_row(*group) for group in groups.items()])
    assert ("_bracket_" in executed_plan(result)) == (limit == 20)


def compute_reference_components(edges: list[tuple]) -> list[tuple]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return list(component_by_node.items())


def test_components_follow_long_chains_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    chain = rng.sample(range(3000), 3000)
    edges = list(zip(chain, chain[1:]))
    edges += [(9999, leaf) for leaf in range(5000, 6500)]
    edges += [
        (rng.randrange(7000, 8000), rng.randrange(7000, 8000)) for _ in range(500)
    ]
    edges += [(4000, 4000), (4001, None), edges[0], edges[0][::-1]]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result, compute_reference_components(edges))


def test_components_use_star_steps_even_for_small_graphs(spark, monkeypatch):
    spies = {
        name: Mock(wraps=getattr(components, name))
        for name in ("_large_star", "_small_star")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(components, name, spy)
    chain = random.Random(3).sample(range(20), 20)
    edges = list(zip(chain, chain[1:]))
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result, compute_reference_components(edges))
    assert all(spy.called for spy in spies.values())


def test_components_checkpoint_once_per_iteration_and_contract_in_batches(
    spark, monkeypatch, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(components, "_EDGES_PER_CONTRACTION", 4)
    for name in ("_large_star", "checkpoint"):
        monkeypatch.setattr(components, name, Mock(wraps=getattr(components, name)))
    chain = random.Random(4).sample(range(30), 30)
    edges = list(zip(chain, chain[1:])) * 2 + [(99, leaf) for leaf in range(50, 70)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result, compute_reference_components(edges))
    assert components.checkpoint.call_count == components._large_star.call_count + 1 > 1


def test_small_edge_checkpoints_coalesce_to_one_partition_per_core(
    spark, monkeypatch, setting
):
    n_cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", 3 * n_cores)
    monkeypatch.setattr(
        components, "_is_star_forest", Mock(wraps=components._is_star_forest)
    )
    edges = [(node, node + 1) for node in range(20)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(result, compute_reference_components(edges))
    checkpoints = (call.args[0] for call in components._is_star_forest.call_args_list)
    assert {edges_df.rdd.getNumPartitions() for edges_df in checkpoints} == {n_cores}


def test_large_checkpoint_partition_count_scales_with_row_count(spark):
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(n_partitions * MIN_ROWS_PER_TASK).repartition(3 * n_partitions)
    result = materialise_and_coalesce(df, checkpoint)
    assert (result.rdd.getNumPartitions(), result.count()) == (n_partitions, df.count())


@pytest.mark.parametrize("edges", [[("é", "z"), ("z", "Z"), ("😀", "ｚ")], []])
def test_string_component_labels_use_code_point_order(spark, edges):
    result = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert_same_rows(result, compute_reference_components(edges))


@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_null_safe_join_matches_nulls_and_splits_skewed_partition(spark, setting):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ids = spark.range(0, 60_000, numPartitions=8)
    df = ids.selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    result = (
        null_safe_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("count")
        .agg(F.max("id"))
    )
    assert_same_rows(result, [(20_000, 59_997), (1, 59_999)])
    assert "skew=true" in executed_plan(result)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
@pytest.mark.usefixtures("no_automatic_broadcasts")
def test_lookup_is_broadcast_only_within_size_limit(
    spark, setting, limit, is_broadcast
):
    setting(BROADCAST_SETTING, limit)
    joined = spark.range(1000).join(materialise_lookup(spark.range(100)), "id")
    assert len(joined.collect()) == 100
    assert ("BroadcastHashJoin" in executed_plan(joined)) == is_broadcast


def test_large_lookup_prevents_auto_broadcast_of_other_join_side(spark, setting):
    setting(BROADCAST_SETTING, 100)
    joined = spark.range(10).join(materialise_lookup(spark.range(100)), "id")
    assert len(joined.collect()) == 10
    assert "Broadcast" not in executed_plan(joined)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id DIV 2 END AS key"
    left = spark.range(600).selectExpr(key_expr, "id DIV 6 AS a")
    right = spark.range(300, 750).selectExpr(key_expr, "id AS b")
    joined = tiled_join(left, right, "key", rows_per_tile=20)
    rows = joined.select("key", "a", "b", spark_partition_id().alias("task")).collect()
    assert_same_rows([row[:3] for row in rows], left.join(right, "key"))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize(
    ("key", "n_tasks", "expected"),
    [
        ("id DIV 9000", 8, True),
        ("0", 8, True),
        ("id % 9", 8, False),
        ("id DIV 10", 8, False),
        ("id DIV 9000", 1, False),
    ],
)
def test_clustering_check_requires_long_runs_and_multiple_partitions(
    spark, key, n_tasks, expected
):
    df = spark.range(0, 80_000, numPartitions=n_tasks).selectExpr(f"{key} AS key")
    assert lies_in_runs(df, "key") == expected


@pytest.mark.parametrize(
    ("key", "expected"), [("id DIV 2500", True), ("id DIV 10000 * 4 + id % 4", False)]
)
def test_contiguity_check_rejects_keys_interleaved_within_a_partition(
    spark, key, expected
):
    df = spark.range(0, 80_000, numPartitions=8).selectExpr(f"{key} AS key")
    assert lies_in_runs(df, "key")
    assert lies_in_runs(df, "key", unbroken=True) == expected


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=3 * n_cores)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(spark.range(0, 100, numPartitions=1), "id").rdd.getNumPartitions()
        == n_cores
    )


@pytest.mark.parametrize(("n_rows", "sizes"), [(0, [0]), (3, [3]), (7, [3, 3, 1])])
def test_batches_cover_every_row_once(spark, n_rows, sizes):
    df = spark.range(n_rows)
    with in_portions(
        df, "id", compute_batch_boundaries(df, "id", n_rows, size=3)
    ) as batches:
        assert [batch.count() for batch in batches] == sizes
