"""Run streaming queries that write to an incremental store."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftline.errors import InputError
from driftline.sources import files
from driftline.sources.incremental import IncrementalStore


def _bind_store_to_stream(store: IncrementalStore) -> None:
    """Bind the store to the query ID in its checkpoint, since a different query would restart batch IDs from zero."""
    checkpoint_dir = f"{store.output.root}/_progress"
    stream_id_dir = f"{store.output.root}/_stream"
    has_checkpoint = "metadata" in files.names_in(store.spark, checkpoint_dir)
    stream_ids = (
        [json.loads(files.read_text(store.spark, f"{checkpoint_dir}/metadata"))["id"]]
        if has_checkpoint
        else []
    )
    bound_ids = files.names_in(store.spark, stream_id_dir)
    if bound_ids and bound_ids != stream_ids:
        raise InputError(
            f"{checkpoint_dir} was lost or reset; restore it, or stream into a new output"
        )
    if stream_ids and not bound_ids:
        files.create(store.spark, f"{stream_id_dir}/{stream_ids[0]}")


def start_stream(
    stream_df: DataFrame, store: IncrementalStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store exactly once, even across restarts.

    The checkpoint is stored alongside the tables, and the batch ID serves as the load ID, so replayed batches are
    skipped. With a trigger ``interval`` such as '1 minute' the query runs indefinitely; without one it stops after
    processing all available data. Raises ``InputError`` if the checkpoint was lost or reset.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bind_store_to_stream(store)
        store.apply(f"batch{batch_id}", batch_df)

    _bind_store_to_stream(store)
    input_df = stream_df.select(*store.INPUT_COLUMNS)
    writer = input_df.writeStream.foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{store.output.root}/_progress")
        .trigger(**trigger)
        .start()
    )


def process_available(stream_df: DataFrame, store: IncrementalStore) -> None:
    """Process all available data and block until it is committed to the store."""
    start_stream(stream_df, store).awaitTermination()
