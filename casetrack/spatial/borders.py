"""The adjacency graph of municipalities that share a border."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, struct

from casetrack.operators.joins import find_hot_keys, salted_join
from casetrack.schema import CODE
from casetrack.sources.scratch import materialize

NEIGHBOUR, NEIGHBOURS = "vizinho", "vizinhos"


class BorderGraph:
    """A deduplicated edge list of the source border pairs, materialized in both directions.

    High-degree codes are detected once as hot keys and salted in every join with the graph.
    """

    def __init__(self, edges: DataFrame):
        directed_edges = [
            struct(col(src).alias(CODE), col(dst).alias(NEIGHBOUR))
            for src, dst in (("codigo_a", "codigo_b"), ("codigo_b", "codigo_a"))
        ]
        self._pairs = materialize(
            edges.select(inline(array(*directed_edges))).distinct()
        )
        self._hubs = find_hot_keys(self._pairs, [CODE])

    def degrees(self) -> DataFrame:
        """Return every code in the graph with its degree as `vizinhos`, not counting self-loops."""
        return self._pairs.groupBy(CODE).agg(
            count_if(col(CODE) != col(NEIGHBOUR)).alias(NEIGHBOURS)
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every neighbour of its code, keyed by the neighbour's code.

        The input must have few rows per code, as it does after an aggregation.
        """
        return self._send(df, col(CODE) != col(NEIGHBOUR))

    def between(
        self, df: DataFrame, value_col: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return both endpoints' values as `a` and `b`, once per undirected edge and `within` group."""
        src_df, dst_df = (
            df.select(CODE, *within, col(value_col).alias(side)) for side in "ab"
        )
        messages = self._send(src_df, col(CODE) < col(NEIGHBOUR))
        return salted_join(messages, dst_df, [CODE, *within], self._hubs).select(
            *within, "a", "b"
        )

    def _send(self, df: DataFrame, edge_filter: Column) -> DataFrame:
        messages = salted_join(self._pairs.where(edge_filter), df, [CODE], self._hubs)
        return messages.drop(CODE).withColumnRenamed(NEIGHBOUR, CODE)
