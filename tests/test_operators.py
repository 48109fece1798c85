"""Tests for the skew-resistant operators against plain Python reference results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, repeat, spark_partition_id, struct

from casetrack.operators.chunks import (
    ChunkedRows,
    chunked_lead,
    chunked_lag,
    chunked_sum_before,
)
from casetrack.operators.components import connected_components
from casetrack.operators.joins import (
    COMPRESSION_RATIO,
    fits_broadcast,
    find_hot_keys,
    join_lookup,
)
from casetrack.operators.population import population_by_year
from casetrack.session import create_literal_df
from tests.support import assert_rows, plan_of

SKEWED_ROWS = [(f"k{n % 400}", n) if n % 3 else ("hot", 0) for n in range(3000)] + [
    (None, 1)
]
LOOKUP_ROWS = [
    ("hot", "x"),
    ("hot", "y"),
    ("k1", "z"),
    (None, "never"),
    ("unused", "never"),
]


@pytest.fixture
def skewed(spark):
    return create_literal_df(spark, SKEWED_ROWS, "key string, n int")


@pytest.fixture
def lookup(spark):
    return create_literal_df(spark, LOOKUP_ROWS, "key string, label string")


def test_lookup_is_broadcast_only_within_threshold(configure, skewed, lookup):
    assert "BroadcastHashJoin" in plan_of(join_lookup(skewed, lookup, ["key"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": f"{1024 // COMPRESSION_RATIO}b"})
    assert fits_broadcast(lookup)
    assert not fits_broadcast(lookup.withColumn("label", repeat("label", 100)))
    assert not fits_broadcast(
        lookup.withColumn("label", array_repeat(struct("label"), 9))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(skewed, lookup, how):
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert len(find_hot_keys(skewed, ["key"]).parts) == 1
    assert_rows(joined, skewed.join(lookup, "key", how).collect())


def test_sampling_sizes_hot_keys_and_join_preserves_all_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 = 1 THEN NULL ELSE id END AS key"
    )
    df = spark.range(180_000, numPartitions=5).selectExpr("id", key_expr)
    assert sorted(find_hot_keys(df, ["key"]).parts.values()) == [4, 11]
    joined = join_lookup(
        df, spark.range(180_000).selectExpr("id AS key", "1 AS one"), ["key"]
    )
    assert joined.agg(F.sum("id"), F.sum("one")).first() == (
        sum(range(180_000)),
        160_000,
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_duplicate_rows_across_partitions(
    configure, skewed, lookup
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined = join_lookup(skewed, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined.collect() if row.key == "hot"
    )
    assert len(rows_per_partition) >= 3


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_join_uses_reduced_rows_instead_of_raw_rows(skewed, lookup):
    joined = join_lookup(skewed, lookup, ["key"], "inner", reduced=skewed.distinct())
    assert_rows(joined.where("key = 'hot'"), [("hot", 0, "x"), ("hot", 0, "y")])


@pytest.mark.parametrize("chunks", [1, 7])
def test_chunked_windows_match_unchunked_windows(spark, chunks):
    rng = random.Random(0)
    rows = [(rng.choice("aabbbbbbcd"), n, rng.randrange(5)) for n in range(300)]
    df = create_literal_df(spark, rows, "key string, n int, value int")
    value = col("value")
    result = (
        ChunkedRows.cut(df, ["key"], ["n"], chunks)
        .where(~col("n").between(60, 220))
        .with_columns(
            before=chunked_lag(value),
            after=chunked_lead(value),
            total=chunked_sum_before(value),
        )
    )
    expected = []
    for key in "abcd":
        key_rows = [row for row in rows if row[0] == key and not 60 <= row[1] <= 220]
        values = [None, *(row[2] for row in key_rows), None]
        expected += [
            (*row, values[i], values[i + 2], sum(values[1 : i + 1]))
            for i, row in enumerate(key_rows)
        ]
    assert_rows(result.rows.select(*df.columns, "before", "after", "total"), expected)


def test_population_forward_fills_latest_positive_estimate(spark):
    rows = [
        ("a", 2000, 5),
        ("a", 2021, 0),
        ("a", 2022, 7),
        ("b", 2022, None),
        ("b", 2021, 3),
    ]
    schema = "codigo_municipio string, ano int, habitantes bigint"
    estimates = create_literal_df(spark, [*rows, ("c", 2023, 1)], schema)
    assert_rows(
        population_by_year(estimates, range(2020, 2023)),
        [
            ("a", 2020, 5),
            ("a", 2021, 5),
            ("a", 2022, 7),
            ("b", 2021, 3),
            ("b", 2022, 3),
        ],
    )


@pytest.mark.parametrize("block_edges", [50, 100_000])
def test_connected_components_handle_long_paths_hubs_and_cycles(
    spark, configure, block_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    ordered = [f"o{n:04d}" for n in range(400)]
    shuffled = random.Random(0).sample([f"s{n}" for n in range(400)], 400)
    leaves = [f"leaf{n}" for n in range(400)]
    edges = [*zip(ordered, ordered[1:]), *zip(shuffled, shuffled[1:])]
    edges += [("hub", leaf) for leaf in leaves] + [
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("", ""),
    ]
    nodes_by_component = {}
    edges_df = create_literal_df(spark, edges, "a string, b string")
    for node, component in connected_components(edges_df, block_edges).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [ordered, shuffled, [*leaves, "hub"], ["x", "y"], [""]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def get_index_and_exact_distances(index, vectors, k, search_range):
    neighbors = (
        index.nearest(k, search_range).toPandas().sort_values(["point", "posicao"])
    )
    exact_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[:k] for vector in vectors
    ]
    return neighbors["distancia"].to_numpy().reshape(len(vectors), -1), np.array(
        exact_distances
    )
