"""Shuffle whole arrays as binary messages, avoiding the overhead of one Spark row per value.

A message (parcel) is a row with a routing key ``address``, a sort key ``turn`` and a compressed payload ``content``.
Spark shuffles all messages with the same address to one task, sorted by turn. The task deserializes them one at a
time, so a group does not need to fit in memory.

Payloads are arrays and tables in built-in containers, because this package may not be importable on executors.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, Self

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import (
    MAX_BATCH_BYTES,
    limit_batch_bytes,
    chunk_by_size,
    split_batches,
)

BYTES_PER_TASK = 2**26
# An RDD shuffle buffers up to 1,000 items in Python regardless of their size, so payloads are split into fragments.
FRAGMENT_BYTES = 2**16
_SCHEMA = "address bigint, turn bigint, content binary"
_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "turn": pa.int64(), "content": pa.binary()}
)
# Consecutive addresses are partitioned round-robin. Taking them modulo a prime first also spreads strided addresses.
_PRIME = 100_003

Message = tuple[int, int, Any]


def pack(
    df: DataFrame, to_messages: Callable[[Iterator[pa.RecordBatch]], Iterable[Message]]
) -> DataFrame:
    """Apply ``to_messages`` to each partition's record batches and serialize the resulting messages."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _to_record_batches(to_messages(split_batches(batches))), _SCHEMA
    )


def get_num_partitions(df: DataFrame, n_bytes: int) -> int:
    """Return enough partitions to use every core and to split ``n_bytes`` into at most about ``BYTES_PER_TASK`` each."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BYTES_PER_TASK),
    )


def deliver(parcels: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition messages by ``address`` and sort each partition by ``address`` and ``turn``."""
    partition_id = (F.col("address") % _PRIME % n_tasks).cast("int")
    return parcels.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "address", "turn"
    )


def repack(
    parcels: DataFrame, work: Callable[[int, Iterator], Iterable[Message]]
) -> DataFrame:
    """Apply ``work`` to each address and its shuffled payloads, and serialize the resulting messages."""
    return parcels.mapInArrow(
        lambda batches: _to_record_batches(_apply_by_address(batches, work)), _SCHEMA
    )


def unpack(
    parcels: DataFrame, work: Callable[[int, Iterator], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Like :func:`repack`, but ``work`` yields Arrow tables that become regular rows with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return parcels.mapInArrow(
        lambda batches: _rows(_apply_by_address(batches, work), arrow_schema), schema
    )


def serialize(content: Any) -> bytes:
    """Pickle and compress a payload, prefixing it with its uncompressed length."""
    pickled = pickle.dumps(content, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def opened(content: bytes) -> Any:
    """Deserialize a payload produced by :func:`serialize`."""
    return pickle.loads(
        pa.decompress(memoryview(content)[8:], int.from_bytes(content[:8]), "zstd")
    )


def arrow_rdd_to_df(spark: SparkSession, tables: RDD, schema: str) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame."""
    messages = spark.createDataFrame(
        tables.map(lambda table: (0, 0, serialize(table))), _SCHEMA
    )
    return unpack(messages, lambda _, payloads: payloads, schema)


class CachedMessages:
    """Context manager that shuffles messages once and caches them for reuse across iterations.

    Addresses must be less than ``n_tasks``, so that each maps to its own partition.
    """

    def __init__(self, parcels: DataFrame, n_tasks: int):
        self._n_tasks = n_tasks
        self._kept = self._dealt(parcels, True)

    def __enter__(self) -> Self:
        self._kept.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._kept.unpersist()

    def meet(
        self,
        incoming: DataFrame,
        work: Callable[[list, Iterator], Iterable[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Cogroup incoming and cached payloads by address, and return the rows that ``work`` produces from them."""

        def process_partition(fragments: Iterator[tuple]) -> Iterator[pa.Table]:
            incoming_payloads = []
            for is_cached, group in groupby(fragments, itemgetter(0)):
                payloads = map(opened, _reassemble_fragments(group))
                if is_cached:
                    yield from work(incoming_payloads, payloads)
                else:
                    incoming_payloads.extend(payloads)

        # A union of co-partitioned RDDs concatenates them partition by partition, left side first.
        combined = self._dealt(incoming, False).union(self._kept)
        return arrow_rdd_to_df(
            incoming.sparkSession,
            combined.values().mapPartitions(process_partition),
            schema,
        )

    def _dealt(self, parcels: DataFrame, resides: bool) -> RDD:
        with_ids = parcels.select("address", F.monotonically_increasing_id(), "content")
        return with_ids.rdd.flatMap(partial(_fragments, resides)).partitionBy(
            self._n_tasks
        )


def _fragments(
    resides: bool, parcel: tuple[int, int, bytes]
) -> Iterator[tuple[int, tuple]]:
    address, message_id, content = parcel
    starts = range(0, len(content), FRAGMENT_BYTES)
    return (
        (
            address,
            (
                resides,
                message_id,
                len(starts),
                start,
                content[start : start + FRAGMENT_BYTES],
            ),
        )
        for start in starts
    )


def _reassemble_fragments(fragments: Iterator[tuple]) -> Iterator[bytes]:
    """Yield each serialized payload as soon as all of its fragments have been received."""
    pending = {}
    for _, message_id, n_fragments, start, fragment in fragments:
        pending.setdefault(message_id, []).append((start, fragment))
        if len(pending[message_id]) == n_fragments:
            yield b"".join(data for _, data in sorted(pending.pop(message_id)))


def _to_record_batches(parcels: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    serialized = (
        (int(address), int(turn), serialize(content))
        for address, turn, content in parcels
    )
    for chunk in chunk_by_size(
        serialized, lambda parcel: len(parcel[2]), MAX_BATCH_BYTES
    ):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ARROW_SCHEMA)


def _apply_by_address(
    batches: Iterator[pa.RecordBatch], work: Callable[[int, Iterator], Iterable]
) -> Iterator:
    messages = (
        message
        for batch in batches
        for message in zip(batch["address"].to_pylist(), batch["content"])
    )
    for address, group in groupby(messages, itemgetter(0)):
        yield from work(address, (opened(content.as_py()) for _, content in group))


def _rows(tables: Iterable[pa.Table], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return split_batches(
        batch for table in tables for batch in table.cast(schema).to_batches()
    )
