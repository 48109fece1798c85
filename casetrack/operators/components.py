"""Connected components of a graph of any size and shape, using iterative contraction.

Each task merges the nodes that are connected within a bounded block of edges. The cross-block edges
form a smaller graph, which is contracted in turn until it fits in one block. Because component
representatives are chosen by a seeded hash, the graph shrinks by a constant factor per iteration,
regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from casetrack.operators.joins import join_lookup
from casetrack.sources.scratch import materialize

NODE, COMPONENT = "node", "component"
EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its representative node, `component`."""
    levels = []
    while edges.count() > block_edges:
        contracted_df = materialize(
            _contract_edges(edges, block_edges, seed=len(levels))
        )
        is_resolved = col("root") == col(COMPONENT)
        levels.append(
            contracted_df.where(is_resolved & col("own"))
            .select(NODE, COMPONENT)
            .distinct()
        )
        edges = (
            contracted_df.where(~is_resolved)
            .select("root", COMPONENT)
            .toDF("a", "b")
            .distinct()
        )
    final_roots_df = _find_block_roots(
        edges.repartition(1), block_edges, seed=len(levels)
    )
    labels_df = materialize(final_roots_df.select(NODE, col("root").alias(COMPONENT)))
    for level_df in reversed(levels):
        parent_labels_df = labels_df.toDF(COMPONENT, "above")
        new_label = coalesce("above", COMPONENT).alias(COMPONENT)
        labels_df = materialize(
            join_lookup(level_df, parent_labels_df, [COMPONENT]).select(NODE, new_label)
        )
    return labels_df


def _contract_edges(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    """Return each node's `root` per block, with its smallest `own` block root as `component`."""
    min_own_root = F.min(when(col("own"), col("root"))).over(Window.partitionBy(NODE))
    # Range partitioning co-locates a node's edges and similar IDs, yet splits high-degree nodes.
    bidirectional_edges = (
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
    )
    return _find_block_roots(bidirectional_edges, block_edges, seed).withColumn(
        COMPONENT, min_own_root
    )


def _find_block_roots(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"lot_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    schema = f"node {node_type}, root {node_type}, own boolean"
    return hashed_edges.mapInArrow(partial(_merge_blocks, block_edges), schema)


def _merge_blocks(
    block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_edges:
            yield _merge_block(pa.Table.from_batches(block))
            block = []
    if block:
        yield _merge_block(pa.Table.from_batches(block))


def _merge_block(block: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        block["a"].chunks + block["b"].chunks
    ).dictionary_encode()
    nodes, (src, dst) = endpoints.dictionary, endpoints.indices.to_numpy().reshape(
        2, -1
    )
    hashes = np.empty(len(nodes), np.int64)
    hashes[src], hashes[dst] = block["lot_a"].to_numpy(), block["lot_b"].to_numpy()
    hash_order = np.argsort(hashes)
    nodes = nodes.take(hash_order)
    ranks = np.argsort(hash_order)
    roots = _min_component_labels(ranks[src], ranks[dst], len(nodes))
    is_source = np.bincount(ranks[src], minlength=len(nodes)) > 0
    return pa.record_batch({NODE: nodes, "root": nodes.take(roots), "own": is_source})


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
