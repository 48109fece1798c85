"""Registry and entry point for running streams against a delivery directory."""

from pyspark.sql import DataFrame

from casetrack.delivery import Delivery
from casetrack.streaming.monthly import GoldStream, RankingStream, SilverStream
from casetrack.streaming.revisions import AlertStream, CountStream, VolumeStream

# Stream name -> (stream class, streaming source reader, optional static table reader).
STREAMS = {
    "silver": (SilverStream, Delivery.monthly_feed, Delivery.names),
    "gold": (GoldStream, Delivery.monthly_feed, Delivery.names),
    "ranking": (RankingStream, Delivery.monthly_feed),
    "counts": (CountStream, Delivery.revision_feed),
    "volume": (VolumeStream, Delivery.revision_feed, Delivery.states),
    "alerts": (AlertStream, Delivery.revision_feed, Delivery.population),
}


def run_stream(
    name: str, delivery: Delivery, path: str, every: str | None = None
) -> DataFrame:
    """Process all available files into the table at `path` and return the table.

    If the trigger interval `every` is set, keep polling for new files until the stream is stopped.
    """
    stream_cls, *readers = STREAMS[name]
    stream = stream_cls(delivery.spark, path)
    stream.start(*[read(delivery) for read in readers], every).awaitTermination()
    return stream.read()
