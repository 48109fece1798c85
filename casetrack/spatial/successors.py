"""Resolve retired municipality codes to their current codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from casetrack.functions.text import strip
from casetrack.operators.cases import sum_cases
from casetrack.operators.joins import join_lookup
from casetrack.schema import CASES, CODE, DISEASE, TOTAL_CASES
from casetrack.sources.scratch import materialize

CURRENT_CODE = "codigo_atual"


def total_by_current_code(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Sum cases per disease and current code, and count the reported codes in each total."""
    return (
        sum_cases(cases, DISEASE, CODE)
        .join(resolve_final_successors(municipalities), CODE, "left")
        .groupBy(DISEASE, coalesce(CURRENT_CODE, CODE).alias(CURRENT_CODE))
        .agg(F.sum(CASES).alias(TOTAL_CASES), count("*").alias("codigos"))
    )


def resolve_final_successors(municipalities: DataFrame) -> DataFrame:
    """Map each retired code to its final successor, or to the smallest code of the cycle it enters.

    Pointer jumping doubles the path length in each iteration, so a chain of a million codes takes
    about 20 iterations.
    """
    paths = materialize(
        municipalities.select(
            strip(CODE).alias(CODE), strip("codigo_sucessor").alias(CURRENT_CODE)
        )
        .where(col(CODE).isNotNull() & (col(CURRENT_CODE) != ""))
        .groupBy(CODE)
        .agg(F.min(CURRENT_CODE).alias(CURRENT_CODE))
        .withColumns({"smallest": col(CURRENT_CODE), "ended": lit(False)})
    )
    while not paths.where(~col("ended")).isEmpty():
        paths = materialize(paths.where("ended").unionByName(_double_paths(paths)))
    return paths.select(CODE, CURRENT_CODE)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    next_paths = paths.select(CODE, CURRENT_CODE, "smallest", "ended").toDF(
        CURRENT_CODE, "onward", "onward_smallest", "onward_ended"
    )
    # If both halves have the same minimum code, it was visited twice: the path spans a full cycle.
    has_cycle = ~col("onward_ended") & (col("smallest") == col("onward_smallest"))
    return join_lookup(paths.where(~col("ended")), next_paths, [CURRENT_CODE]).select(
        CODE,
        coalesce(when(has_cycle, col("smallest")), "onward", CURRENT_CODE).alias(
            CURRENT_CODE
        ),
        least("smallest", "onward_smallest").alias("smallest"),
        (col("onward").isNull() | col("onward_ended") | has_cycle).alias("ended"),
    )
