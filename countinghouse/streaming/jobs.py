"""Helpers for writing a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from countinghouse.sources.store import Load, TableStore


def stream_writer(
    stream: DataFrame, store: TableStore, job_name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its offsets in the store.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes all available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.location}/streams/{job_name}/checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_micro_batch_loads(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[Load, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch as one atomic load.

    The batch id is committed with the tables, which makes writes idempotent. A batch that Spark replays after a
    restart is skipped if it was already committed, and applied in full otherwise.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with store.load() as load:
            if batch_id > load.progress.get(job_name, -1):
                process_batch(load, batch)
                load.progress[job_name] = batch_id

    return (
        stream_writer(stream, store, job_name, every).foreachBatch(load_batch).start()
    )
