"""Run a streaming query until all available data is processed, as a scheduled job would."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltline.sources.batch_table import BatchTable
from siltline.sources.filesystem import Location
from siltline.sources.snapshot_table import SnapshotTable
from siltline.sources.workspace import passing_stages

# A handler may return the row count if it computed one while writing.
BatchHandler = Callable[[DataFrame, int], int | None]


class PlannedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handle: BatchHandler,
    sinks: Iterable[BatchTable | SnapshotTable],
) -> StreamingQuery:
    """Call ``handle`` on each micro-batch not yet committed to the checkpoint, and return the finished query.

    After a failure, Spark replays the batch with the same ID, which the ``sinks`` use to make writes idempotent.
    A new checkpoint is rejected if a sink already has batches: the IDs would restart and it would skip new data.
    Anything ``handle`` materializes is deleted when it returns.
    """
    if not Location(stream_df.sparkSession, checkpoint_path).names():
        for sink in sinks:
            if sink.last_batch >= 0:
                raise ValueError(
                    f"{sink.path} was written under another checkpoint than {checkpoint_path}"
                )

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with passing_stages(stream_df.sparkSession):
            handle(batch_df, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(handle_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def append_stream_to_table(
    stream_df: DataFrame, checkpoint_path: str, table: BatchTable
) -> StreamingQuery:
    """Append the new rows of a stream to a table, exactly once."""
    table.create_if_absent(stream_df.schema)
    return process_available_batches(stream_df, checkpoint_path, table.append, [table])


def failing_after(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to fail after processing a batch but before the checkpoint commit, for recovery testing."""

    def handle_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        handle(batch_df, batch_id)
        raise PlannedFailure(f"stopping after batch {batch_id} was written")

    return handle_then_fail


@contextmanager
def allowing_planned_failure() -> Iterator[None]:
    """Suppress a query failure injected by :func:`failing_after`. All other failures propagate."""
    try:
        yield
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise


@contextmanager
def kept_for_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for several writes in one micro-batch. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
