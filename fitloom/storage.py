"""Persist intermediate results to the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ITERATIONS_PER_TABLE_WRITE = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` on the executors for the duration of a ``with`` block.

    Unlike a checkpoint, a cache preserves partitioning. It also keeps lineage, so lost partitions are recomputed.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def store(
    df: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``df`` as a new Parquet table, under the checkpoint directory by default, and read it back.

    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    # Partition columns are read back last, so restore the column order. Quote the names in case they contain dots.
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in df.columns]
    return spark.read.schema(df.schema).parquet(path).select(quoted_columns)


def truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Materialize ``df`` to truncate its lineage between loop iterations.

    Checkpoints are cheaper than tables, but they inherit the planner's size estimate, whose number of digits
    doubles with every self-join. Periodically writing a table resets the estimate.
    """
    return (
        materialize(df) if (iteration + 1) % ITERATIONS_PER_TABLE_WRITE else store(df)
    )
