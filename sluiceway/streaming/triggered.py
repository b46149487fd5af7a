"""Streaming queries that process all available data and then stop."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class TriggeredStream(NamedTuple):
    """A streaming source with its checkpoint location and `foreachBatch` handler.

    After an interruption, the unfinished micro-batch is replayed with the same batch ID and rows.
    """

    source: DataFrame
    checkpoint: str
    handle: Callable[[DataFrame, int], None]


def run_until_caught_up(streams: Iterable[TriggeredStream]) -> None:
    """Run streams concurrently until each has caught up. None is left running if one fails."""
    queries = []
    try:
        for source, checkpoint, process_batch in streams:
            writer = source.writeStream.foreachBatch(process_batch).trigger(
                availableNow=True
            )
            queries.append(writer.start(checkpointLocation=checkpoint))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
