"""Streaming inference with a fitted pipeline."""

import uuid

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fitloom.sources.hadoop import HadoopFolder
from fitloom.streaming.runner import start_foreach_batch


def score_stream(
    stream: DataFrame,
    model: Transformer,
    path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the model's output to a Parquet table partitioned by ``batch_no``, with exactly-once semantics.

    The model receives each micro-batch as a static DataFrame, so its stages may join, aggregate and checkpoint. Output
    is written to a hidden staging directory and then renamed, and existing partitions are skipped. This requires a file
    system with atomic directory renames, such as HDFS. A restarted query may use a different model for later batches.
    """
    output_dir = HadoopFolder(stream.sparkSession, path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_dir = f"batch_no={batch_id}"
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        if not output_dir.glob(partition_dir):
            model.transform(batch_df).write.parquet(f"{output_dir.uri}/{staging_dir}")
            output_dir.rename(staging_dir, partition_dir)

    return start_foreach_batch(stream, score_batch, checkpoint_path, interval=interval)
