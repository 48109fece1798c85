"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor, so losing one never restarts a long chain of steps.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casetrack.errors import CasetrackError
from casetrack.sources.files import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STEPS_PER_PLAN = 5

_scratch_tables: ContextVar[list[str]] = ContextVar("working tables")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table, deleted on application exit, and read it back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    HadoopFiles(spark, path).remove_on_exit(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def keeping_only_the_result(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables written inside the block except the last one."""
    paths: list[str] = []
    token = _scratch_tables.set(paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        _scratch_tables.get([]).extend(paths[-1:])
        for path in paths[:-1]:
            HadoopFiles(spark, path).remove(path)


def repeat(
    step: Callable[[DataFrame], DataFrame], df: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` iteratively, truncating the lineage every `STEPS_PER_PLAN` iterations."""
    for i in range(iterations):
        df = step(materialize(df) if i and i % STEPS_PER_PLAN == 0 else df)
    return df


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise CasetrackError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="casetrack-"))
    return context.getCheckpointDir()
