"""Running incremental streaming jobs to a durable result.

Jobs run with ``availableNow``: each run processes every file that landed since the last run and
stops, and the checkpoint records progress so a restart neither repeats nor skips a file. Append
results go to Spark's Parquet file sink, whose commit log makes each micro-batch visible exactly
once; full results (complete output mode) replace a result table on every micro-batch; rows of update
mode are added to a table, in a folder for each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is chosen.

    Deduplication and per-key state grow with the number of keys ever seen; RocksDB keeps that
    state off the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_append(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append the stream's rows to Parquet at ``out_path`` and wait for the run to finish."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def run_complete(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep ``table_path`` equal to the stream's full result, replaced on every micro-batch."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_update(stream: DataFrame, table_path: str, checkpoint: str,
               summed_up: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add what each micro-batch gives in update mode to ``table_path``; a replayed one replaces its own rows.

    ``summed_up`` may reduce a micro-batch's rows to partial results, to be put together when the table is read.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        summed_up(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_batches(stream: DataFrame, handle, checkpoint: str) -> None:
    """Hand each micro-batch and its id to ``handle``; it must be idempotent per batch id."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
