"""Contiguous outbreak clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count

from casetrack.operators.cases import sum_cases
from casetrack.operators.components import COMPONENT, NODE, connected_components
from casetrack.operators.joins import join_lookup
from casetrack.schema import CASES, CODE, DISEASE, YEAR
from casetrack.sources.scratch import materialize
from casetrack.spatial.borders import BorderGraph


def find_contiguous_clusters(
    cases: DataFrame, graph: BorderGraph, min_cases: int = 20
) -> DataFrame:
    """Cluster adjacent municipalities with at least `min_cases` cases, per disease and year.

    `grupo` is the cluster ID: its smallest municipality code. Connected components are computed
    for all diseases and years in a single graph.
    """
    affected = materialize(
        sum_cases(cases, DISEASE, YEAR, CODE)
        .where(col(CASES) >= min_cases)
        .withColumn(NODE, concat_ws("/", DISEASE, YEAR, CODE))
    )
    edges = materialize(graph.between(affected, NODE, within=[DISEASE, YEAR]))
    members = materialize(
        affected.join(connected_components(edges), NODE, "left")
        .withColumn(COMPONENT, coalesce(COMPONENT, NODE))
        .drop(NODE)
    )
    clusters = members.groupBy(COMPONENT).agg(
        F.min(CODE).alias("grupo"),
        count("*").alias("municipios"),
        F.sum(CASES).alias("casos_grupo"),
    )
    return join_lookup(members, clusters, [COMPONENT], "inner").drop(COMPONENT)
