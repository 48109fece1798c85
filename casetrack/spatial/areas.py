"""Areas: municipality codes with a population estimate for a year, with or without cases."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
)

from casetrack.functions.numbers import sum_where
from casetrack.operators.cases import pivot_cases_to_array
from casetrack.schema import CASES, CODE, DISEASE, DISEASES, INHABITANTS, YEAR
from casetrack.session import bounded_tasks, estimate_partitions
from casetrack.sources.scratch import materialize
from casetrack.spatial.borders import NEIGHBOURS, BorderGraph

POOL_CASES = "casos_grupo"
POOL_INHABITANTS = "habitantes_grupo"


class AreaTable:
    """A materialized table of population and case counts per area and year.

    Each row holds the counts for all diseases in an array, so graph joins produce one row per edge
    and year regardless of the number of diseases. Views explode to one row per disease at the end.
    """

    def __init__(
        self,
        cases: DataFrame,
        population: DataFrame,
        diseases: Sequence[str] = DISEASES,
    ):
        self._diseases = list(diseases)
        counts = cases.groupBy(CODE, YEAR).agg(
            pivot_cases_to_array(DISEASE, diseases).alias(CASES)
        )
        cases_or_zeros = coalesce(
            CASES, array_repeat(lit(0).cast("bigint"), len(diseases))
        )
        areas_df = population.join(counts, [CODE, YEAR], "left").withColumn(
            CASES, cases_or_zeros
        )
        self._rows = materialize(areas_df)

    def alone(self) -> DataFrame:
        """Return each area's unpooled `habitantes` and `casos`, with one row per disease."""
        return self._unfold(self._rows, CASES)

    def pooled(
        self,
        graph: BorderGraph,
        output_col: str = POOL_CASES,
        agg_fn: Callable[[Column], Column] = F.sum,
    ) -> DataFrame:
        """Return the rows of `alone` with aggregates over each area and its neighbours.

        Adds `vizinhos`, `habitantes_grupo` and `output_col`, the cases aggregated with `agg_fn`.
        """
        return self._unfold(self._pools(graph, output_col, agg_fn), CASES, output_col)

    def pooled_by_code(self, graph: BorderGraph) -> DataFrame:
        """Return the result of `pooled`, materialized and partitioned by municipality code.

        Rows are stored and repartitioned before the explode, so windows by code need no shuffle.
        """
        spark = self._rows.sparkSession
        exploded_count = self._rows.count() * len(self._diseases)
        with bounded_tasks(spark, exploded_count):
            pooled_df = materialize(self._pools(graph, POOL_CASES, F.sum))
        partitioned_df = pooled_df.repartition(
            estimate_partitions(spark, exploded_count), CODE
        )
        return self._unfold(partitioned_df, CASES, POOL_CASES)

    def adjoining(
        self, graph: BorderGraph, value_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """For each pair of adjacent areas, return `value_fn` of their cases as `a` and `b`."""
        values = array(*[value_fn(col(CASES)[i]) for i in range(len(self._diseases))])
        edge_values = graph.between(
            self._rows.withColumn("values", values), "values", within=[YEAR]
        )
        return self._unfold(edge_values, "a", "b")

    def _pools(
        self, graph: BorderGraph, output_col: str, agg_fn: Callable[[Column], Column]
    ) -> DataFrame:
        is_self = col("own")
        counts = [col(CASES)[i] for i in range(len(self._diseases))]
        pooled_df = (
            self._rows.withColumn("own", lit(True))
            .unionByName(graph.send(self._rows).withColumn("own", lit(False)))
            .groupBy(CODE, YEAR)
            .agg(
                sum_where(is_self, INHABITANTS).alias(INHABITANTS),
                array(*[sum_where(is_self, count) for count in counts]).alias(CASES),
                count_if(~is_self).alias(NEIGHBOURS),
                F.sum(INHABITANTS).alias(POOL_INHABITANTS),
                array(*map(agg_fn, counts)).alias(output_col),
            )
        )
        return pooled_df.where(col(INHABITANTS) > 0)

    def _unfold(self, df: DataFrame, *array_cols: str) -> DataFrame:
        exploded_df = df.select(
            "*", posexplode(lit(self._diseases)).alias("index", DISEASE)
        )
        values = {name: get(name, col("index")) for name in array_cols}
        return exploded_df.withColumns(values).drop("index")
