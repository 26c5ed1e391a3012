"""Helpers for reading file streams and running streaming queries that upsert into a versioned table."""

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitloom.sources.versioned import VersionedTable

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's changes instead of entire state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that uses the RocksDB state store, so state can exceed the executor heap."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.fitloom."):
            session.conf.set(key, value)
    for key, value in ROCKSDB_STATE_SETTINGS.items():
        session.conf.set(key, value)
    return session


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent_dir, f"{{{name}}}"))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark. Rows that share a key are assumed to be identical.

    Spark's streaming deduplication does no partial aggregation before the shuffle. Deduplicating each Arrow batch
    first keeps a heavily repeated row from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query. Without an ``interval``, it processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def materialize_batch(spark: SparkSession, batch_df: DataFrame, path: str) -> DataFrame:
    """Write a stateful micro-batch to Parquet and read it back, so that its state update runs exactly once."""
    batch_df.write.parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def upsert_aggregates(
    aggregated_df: DataFrame,
    table: VersionedTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregation. The batch ID is the version, so retries are idempotent."""

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch must be evaluated to update the state store, even if its output is already committed.
            updates_df.write.format("noop").mode("append").save()
        table.commit(updates_df, batch_id)

    return start_foreach_batch(
        aggregated_df, upsert, checkpoint_path, "update", interval
    )
