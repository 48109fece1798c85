"""Outbreak propagation over the border graph. Each iteration is one join and one aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when, zeroifnull

from casetrack.operators.cases import sum_cases
from casetrack.operators.conform import union_tables
from casetrack.schema import CASES, CODE, DISEASE
from casetrack.sources.scratch import materialize, repeat
from casetrack.spatial.borders import NEIGHBOURS, BorderGraph


def compute_buffer_rings(
    cases: DataFrame, graph: BorderGraph, radius: int = 5, min_cases: int = 100
) -> DataFrame:
    """Find the municipalities within `radius` hops of an outbreak focus, per disease.

    A focus is a municipality with at least `min_cases` cases. `foco` is the nearest focus, with
    ties broken by smallest code, and `anel` is the distance to it in hops.
    """
    foci = materialize(
        sum_cases(cases, DISEASE, CODE)
        .where(col(CASES) >= min_cases)
        .select(DISEASE, CODE, lit(0).alias("anel"), col(CODE).alias("foco"))
    )

    def expand_one_hop(visited: DataFrame) -> DataFrame:
        return (
            foci.unionByName(graph.send(visited.withColumn("anel", col("anel") + 1)))
            .groupBy(DISEASE, CODE)
            .agg(F.min(struct("anel", "foco")).alias("nearest"))
            .select(DISEASE, CODE, "nearest.*")
        )

    return repeat(expand_one_hop, foci, radius)


def compute_exposure(
    cases: DataFrame, graph: BorderGraph, steps: int = 10
) -> DataFrame:
    """Diffuse cases over the border graph, as in personalized PageRank, preserving their total.

    In each iteration, a node splits its `risco` equally among its neighbours, then updates it to
    the mean of its own cases and the total it received. Isolated nodes keep their case count.
    """
    own_cases = col(CASES)
    degree = col(NEIGHBOURS)
    nodes = materialize(_sum_by_code(graph.degrees(), cases.select(CODE, CASES)))

    def diffuse(risks: DataFrame) -> DataFrame:
        contributions = risks.select(
            CODE, try_divide("risco", degree).alias("received")
        )
        risk = when(degree > 0, (own_cases + col("received")) / 2).otherwise(own_cases)
        return _sum_by_code(nodes, graph.send(contributions)).withColumn("risco", risk)

    initial_risks = nodes.withColumn("risco", own_cases.cast("double"))
    return repeat(diffuse, initial_risks, steps).select(CODE, CASES, "risco")


def _sum_by_code(*tables: DataFrame) -> DataFrame:
    combined = union_tables(tables)
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in combined.columns if name != CODE
    ]
    return combined.groupBy(CODE).agg(*sums)
