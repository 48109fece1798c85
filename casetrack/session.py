"""SparkSession configuration and session-level helpers."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casetrack.functions.text import quoted

T = TypeVar("T")

# Keep one writer open per output partition (disease or year) so tasks skip the pre-write sort.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts compress to a few bytes per row. Spark's default 4 MB open cost would outweigh the
    # differences in file size, and all the large files would be packed into one task.
    "spark.sql.files.openCostInBytes": "256k",
    **WRITE_SETTINGS,
    # The same plans recur across diseases and iterations, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# A count takes about 3 bytes on disk, 20 in a shuffle and 150 in an aggregation hash table.
TASK_ROWS = 500_000
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 4 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
# For each overridden setting, the original session value followed by the active overrides.
_setting_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, leaving sizing to the cluster config."""
    builder = SparkSession.builder.appName("casetrack")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for the actions inside the block.

    Blocks in different threads may overlap. The last one to exit restores the original value.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Cap the task size for the actions inside the block, given an estimated row count `rows`.

    Intended for high-cardinality aggregations, where a task holds nearly all its input in memory.
    Session settings that already yield smaller tasks are preserved.
    """
    settings = {
        key: str(min(max_bytes, get_byte_setting(spark, key)))
        for key, max_bytes in TASK_BYTES.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(estimate_partitions(spark, rows))
    with configured(spark, settings):
        yield


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed `TASK_ROWS` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return the minimum task count that uses all cores with at most `TASK_ROWS` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_byte_setting(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as `10m`, in bytes."""
    setting = spark.conf.get(key).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool, so small tables don't leave executors idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) {quoted(f.name)}" for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).where("false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        values = _setting_overrides.get((spark, key)) or [spark.conf.get(key)]
        spark.conf.set(key, value)
        _setting_overrides[spark, key] = [*values, value]
    try:
        yield
    finally:
        with _overrides_lock:
            newest_first = _setting_overrides.pop((spark, key))[::-1]
            newest_first.remove(value)
            if len(newest_first) > 1:
                _setting_overrides[spark, key] = newest_first[::-1]
            spark.conf.set(key, newest_first[0])
