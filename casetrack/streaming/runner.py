"""Helpers for configuring and starting streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the output directory `path`.

    `every` is the trigger interval, such as "5 minutes". If omitted, the query processes all
    available data and stops, which suits a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is set.

    State that never expires would otherwise exhaust executor heap memory.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
