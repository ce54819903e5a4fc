"""A transactional sink that applies each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.sources.scratch import scratch_scope
from adtally.sources.store import Store, Transaction
from adtally.tables import Table

MAX_FOLDERS_PER_PARTITION = 100
_LAST_BATCH_KEY = "last_batch"


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start_transactional_sink(
    store: Store,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``stream_df`` in its own transaction.

    The batch id is committed with the batch's changes, so a batch replayed after a restart is skipped
    and a missing batch fails the query. The checkpoint is kept in the store, which no other job may
    write to while the query runs. ``every`` is the trigger interval, such as ``"1 minute"``; by default
    the query processes all available data and stops. Spark cannot prune columns through
    ``process_batch``, so ``stream_df`` should contain only the required columns.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            last_batch_id = txn.note(table, _LAST_BATCH_KEY, -1)
            if batch_id == last_batch_id + 1:
                process_batch(txn, batch_df)
                txn.set_note(table, _LAST_BATCH_KEY, batch_id)
            elif batch_id == last_batch_id:
                # Stateful operators commit their state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                direction = "back" if batch_id < last_batch_id else "ahead"
                raise RuntimeError(
                    f"{table.name} holds batch {last_batch_id}, but its checkpoint is {direction} at batch {batch_id}"
                )

    with store.transaction() as txn:
        txn.create(table)
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_streams/{table.name}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()


def append_batch(changes: Transaction, table: Table, rows: DataFrame) -> None:
    """Append ``rows`` and compact any partition that small batches have fragmented into too many folders."""
    changes.append(table, rows)
    fragmented_partitions = [
        name
        for name, folders in changes.folders(table).items()
        if len(folders) > MAX_FOLDERS_PER_PARTITION
    ]
    if fragmented_partitions:
        changes.replace_partitions(
            table,
            changes.read_partitions(table, fragmented_partitions),
            fragmented_partitions,
        )
