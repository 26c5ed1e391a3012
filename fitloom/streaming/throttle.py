"""Rate limiting of messages per user and handler.

An in-order message is checked against its sender's latest message, which is kept in Spark's state store. A late
message is ordered by event time and can change existing decisions, so no watermark can be used. Late messages and hot
keys are therefore reprocessed in batch, together with the committed decisions they can affect. That data is
range-partitioned into equally sized slices, so a hot key is spread across many tasks.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitloom.arrow import create_local_df
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size
from fitloom.session import get_shuffle_partitions
from fitloom.sources.versioned import VersionedTable
from fitloom.storage import materialize, new_scratch_path
from fitloom.streaming.history import EVENT_ORDER_COLUMNS, build_late_data_filter
from fitloom.streaming.keyed import fold_by_user
from fitloom.streaming.runner import materialize_batch, start_foreach_batch

SENDER_KEY = ["user_id", "handler_name"]
MESSAGE_COLUMNS = ["update_id", "sent_at", *SENDER_KEY]
DECISION_SCHEMA = """update_id bigint, sent_at timestamp, user_id bigint, handler_name string,
    accepted boolean, exceeded int, warned boolean"""
# A user's latest message per handler. After a late message or hot key, the count stays null until the burst ends.
STATE_SCHEMA = "latest array<struct<handler_name string, time bigint, update_id bigint, exceeded int>>"
# The exceeded counter is 1 for an accepted message, so only the first rejection in a burst triggers a warning.
MAX_EXCEEDED_TO_WARN = 2


@dataclass(frozen=True)
class RateLimits:
    """Minimum interval between attempts, in seconds, with a default and per-handler overrides."""

    default: float = 0.1
    by_handler: Mapping[str, float] = field(default_factory=dict)

    def micros(self, handler: str | None) -> int:
        """Return the limit for ``handler`` in microseconds."""
        return round(self.by_handler.get(handler, self.default) * 1e6)

    def gap(self) -> Column:
        """Return a column with each row's limit in microseconds."""
        overrides = (
            F.when(F.col("handler_name") == name, self.micros(name))
            for name in self.by_handler
        )
        return F.coalesce(*overrides, F.lit(self.micros(None)))

    def longest(self) -> int:
        """Return the longest limit in microseconds."""
        return max(map(self.micros, [None, *self.by_handler]))


def throttle(messages: DataFrame, limits: RateLimits) -> DataFrame:
    """Apply rate limits to a static DataFrame of deduplicated messages.

    A message is rejected if it is sent too soon after the sender's previous attempt, accepted or not. Leading rows
    may already have an ``exceeded`` value, which is treated as final and seeds the count for later rows.
    """
    known_count = (
        F.col("exceeded") if "exceeded" in messages.columns else F.lit(None).cast("int")
    )
    # Range boundaries are sampled, so materialize the partition assignment before anything depends on it.
    partitioned_df = materialize(
        messages.repartitionByRange(*SENDER_KEY, *EVENT_ORDER_COLUMNS).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    window = Window.partitionBy("slice", *SENDER_KEY).orderBy(*EVENT_ORDER_COLUMNS)
    time = F.col("time")
    index = F.col("index")
    is_new_burst = time - F.lag(time).over(window) >= limits.gap()
    burst_start = F.last(
        F.coalesce(index - known_count, F.when(F.col("calm"), index - 1)), True
    ).over(window)
    indexed_df = materialize(
        partitioned_df.repartitionById(
            get_shuffle_partitions(partitioned_df), F.col("slice")
        )
        .withColumn("time", F.unix_micros("sent_at"))
        .withColumns({"index": F.row_number().over(window), "calm": is_new_burst})
        .select(
            *MESSAGE_COLUMNS, "slice", time, index, burst_start.alias("burst_start")
        )
    )
    schema = "slice int, user_id bigint, handler_name string, carried bigint"
    carryovers_df = create_local_df(
        messages.sparkSession, _iter_burst_carryovers(indexed_df, limits), schema
    )
    joined_df = lookup_join(
        indexed_df,
        carryovers_df,
        ["slice", *SENDER_KEY],
        "left",
        null_safe=True,
        small=True,
    )
    return _build_decisions(
        joined_df,
        (index - F.coalesce("burst_start", -F.col("carried"), F.lit(0))).cast("int"),
    )


def count_on(
    limits: RateLimits, memory: tuple | None, messages: list
) -> tuple[tuple, list[tuple]]:
    """Return one user's updated state and each message's ``exceeded`` count, null if the state cannot determine it."""
    latest = {handler: entry for handler, *entry in (memory[0] if memory else ())}
    counts = []
    for message in messages:
        min_gap = limits.micros(message.handler_name)
        time, update_id, exceeded = latest.get(
            message.handler_name, (message.time - min_gap - 1, 0, None)
        )
        if (message.time, message.update_id) > (time, update_id):
            count = (
                None
                if message.flooded
                else 1 if message.time - time >= min_gap else exceeded and exceeded + 1
            )
            latest[message.handler_name] = message.time, message.update_id, count
        else:
            count = None
            may_join_burst = exceeded and time - message.time < exceeded * min_gap
            latest[message.handler_name] = (
                time,
                update_id,
                None if may_join_burst else exceeded,
            )
        counts.append((count,))
    return ([(handler, *entry) for handler, entry in latest.items()],), counts


def _build_decisions(messages: DataFrame, exceeded: Column) -> DataFrame:
    return messages.select(
        *MESSAGE_COLUMNS,
        (exceeded == 1).alias("accepted"),
        exceeded.alias("exceeded"),
        exceeded.between(2, MAX_EXCEEDED_TO_WARN).alias("warned"),
    )


def _iter_burst_carryovers(
    indexed_df: DataFrame, limits: RateLimits
) -> Iterator[tuple]:
    """Yield the slice ID, sender key and running burst length for each slice whose first message continues a burst."""
    row = F.struct(
        F.struct(*SENDER_KEY).alias("sender"), "time", "index", "burst_start"
    )
    boundaries = sorted(
        indexed_df.groupBy("slice").agg(F.min(row), F.max(row)).collect()
    )
    carryover = 0
    for (_, prev_first, prev_last), (slice_id, first, _) in pairwise(boundaries):
        prev_carryover = carryover if prev_last.sender == prev_first.sender else 0
        burst_length = prev_last["index"] + (
            prev_carryover if prev_last.burst_start is None else -prev_last.burst_start
        )
        continues_burst = (
            first.sender == prev_last.sender
            and first.time - prev_last.time < limits.micros(first.sender.handler_name)
        )
        if carryover := burst_length * continues_burst:
            yield slice_id, *first.sender, carryover


class ThrottleJob:
    """Streaming job that maintains the ``decisions`` table under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, limits: RateLimits = RateLimits()
    ):
        self.decisions = VersionedTable(
            spark, f"{path}/decisions", DECISION_SCHEMA, MESSAGE_COLUMNS, grows=True
        )
        self._spark = spark
        self._progress_path = f"{path}/progress"
        self._limits = limits

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        update_fn = partial(count_on, self._limits)
        counts_df = fold_by_user(
            messages.select(MESSAGE_COLUMNS),
            update_fn,
            STATE_SCHEMA,
            "exceeded int",
            ["handler_name"],
        )
        return start_foreach_batch(
            counts_df, self._absorb, self._progress_path, interval=interval
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the decisions that a micro-batch adds or changes. Retries are idempotent."""
        counts_df = materialize_batch(
            self._spark, batch_df, new_scratch_path(self._spark, "messages")
        )
        if not self.decisions.has(batch_id):
            self.decisions.commit(self._decide(counts_df), batch_id)

    def _decide(self, counts_df: DataFrame) -> DataFrame:
        """Build decisions from the counts, recomputing from one limit interval before a sender's first null count."""
        pending_df = (
            counts_df.filter(F.col("exceeded").isNull())
            .groupBy(SENDER_KEY)
            .agg(F.min(F.struct(*EVENT_ORDER_COLUMNS)).alias("first"))
        )
        late_df, is_small = checkpoint_and_check_size(
            pending_df.withColumn(
                "horizon", F.unix_micros("first.sent_at") - self._limits.gap()
            )
        )
        if (history_filter := build_late_data_filter(late_df)) is None:
            return _build_decisions(counts_df, F.col("exceeded"))
        with_horizons = partial(
            lookup_join,
            lookup=late_df,
            on=SENDER_KEY,
            null_safe=True,
            small=is_small,
            spread_by="update_id",
        )
        is_affected = (F.unix_micros("sent_at") >= F.col("horizon")).eqNullSafe(True)
        existing_df = materialize(
            with_horizons(self.decisions.read().filter(history_filter)).filter(
                is_affected
            )
        )
        incoming_df = with_horizons(counts_df, how="left")
        known_count = F.max(
            F.when(F.struct(*EVENT_ORDER_COLUMNS) < F.col("first"), F.col("exceeded"))
        )
        merged_df = (
            existing_df.unionByName(incoming_df.filter(is_affected), True)
            .groupBy(MESSAGE_COLUMNS)
            .agg(known_count.alias("exceeded"))
        )
        updates_df = throttle(merged_df, self._limits).subtract(
            existing_df.drop("first", "horizon")
        )
        return updates_df.union(
            _build_decisions(incoming_df.filter(~is_affected), F.col("exceeded"))
        )
