"""Run streaming queries that update a store through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.sources.scratch import scratch_scope
from airledger.sources.store import Store


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch`` per batch and checkpoints in the store under ``name``.

    ``every`` sets a trigger interval, such as ``"5 minutes"``; without it, the query processes available data and
    stops. On restart, Spark replays the unfinished batch with the same ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(scratch_scope()(process_batch))
        .option("checkpointLocation", store.folder(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
