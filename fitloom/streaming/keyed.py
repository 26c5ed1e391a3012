"""Per-user stateful processing for skewed streams, where a single hot key may dominate a micro-batch."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from fitloom.session import get_shuffle_partitions

# A key with fewer rows than this is never treated as hot, regardless of the number of tasks.
MIN_FLOOD_ROWS = 100

# Takes a user's state (initially None) and sorted rows. Returns the new state and the values to append to each row.
StateUpdateFn = Callable[[tuple | None, list], tuple[tuple, list[tuple]]]


def fold_by_user(
    stream: DataFrame,
    update_fn: StateUpdateFn,
    state_schema: str,
    added_schema: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Append the values computed by ``update_fn`` to each row. A micro-batch accesses only its own users' state.

    ``user_id``, ``sent_at`` and ``update_id`` must not be null. ``update_fn`` receives bounded, deduplicated chunks,
    each sorted by ``time`` (microseconds) and ``update_id``. Order is not guaranteed across chunks.

    A combination of ``user_id`` and ``extra_keys`` with more than a task's fair share of rows is a hot key. Only its
    first and last rows update the state, flagged as ``flooded``. The rest bypass the state, are spread across tasks
    and get nulls in the added columns.
    """
    other_columns = stream.drop("sent_at", "update_id").columns
    events_df = stream.select(
        F.unix_micros("sent_at").alias("time"), "update_id", *other_columns
    )
    flagged_df = _with_hot_key_flags(events_df, ["user_id", *extra_keys])
    added_type = StructType.fromDDL(added_schema)
    columns = [*events_df.columns, "flooded"]
    schema = StructType(events_df.schema.toNullable().fields + added_type.fields)
    Message = namedtuple("Message", columns)

    def process_group(
        key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        _, bypass = key
        for pdf in chunks:
            rows = sorted(
                {
                    row[:2]: Message(*row)
                    for row in zip(*(pdf[name].tolist() for name in columns))
                }.values()
            )
            if bypass:
                results = [(None,) * len(added_type)] * len(rows)
            else:
                new_state, results = update_fn(state.getOption, rows)
                state.update(new_state)
            yield pd.DataFrame(
                [row[:-1] + result for row, result in zip(rows, results)],
                columns=schema.names,
                dtype=object,
            )

    grouped = flagged_df.groupBy("user_id", "bypass")
    result_df = grouped.applyInPandasWithState(
        process_group, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    return result_df.withColumn("sent_at", F.timestamp_micros("time")).select(
        *stream.columns, *added_type.names
    )


def _with_hot_key_flags(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    n_partitions = get_shuffle_partitions(df)

    def flag_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("time", "ascending"), ("update_id", "ascending")]
            )
            groups = (
                sorted_batch.select(keys)
                .to_pandas()
                .groupby(list(keys), dropna=False, sort=False)
            )
            n_before, n_after = (
                groups.cumcount(ascending).to_numpy() for ascending in (True, False)
            )
            is_hot = n_before + n_after >= max(
                MIN_FLOOD_ROWS, len(batch) // n_partitions
            )
            bypass = (is_hot & (n_before > 0) & (n_after > 0)) * np.int32(
                TaskContext.get().partitionId() + 1
            )
            yield sorted_batch.append_column("flooded", pa.array(is_hot)).append_column(
                "bypass", pa.array(bypass)
            )

    return df.mapInArrow(
        flag_hot_keys,
        df.schema.toNullable().add("flooded", "boolean").add("bypass", "integer"),
    )
