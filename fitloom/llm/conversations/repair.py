"""Repair a table of conversation turns. Texts are shuffled once and stay in the JVM; Python gets one symbol per turn.

A conversation that is too large for one row is split into segments that are processed in parallel. Each segment yields
its minimum cost between every pair of grammar states, and only those costs are aggregated to choose the overall path.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import collect_in_order
from fitloom.functions.numbers import truncating_div
from fitloom.llm.conversations import edits
from fitloom.llm.conversations.edits import EditCosts, OutlineEditor, best_route
from fitloom.llm.corpus import text_or_empty
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size
from fitloom.operators.ordering import Ordered, with_prefix_sums
from fitloom.storage import store

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
SEGMENT_BYTES = 4 * 2**20
# Per-turn overhead added to the text size, so that a segment's byte limit also bounds its number of turns.
TURN_BYTES = 256
_TURN_ORDER = ("turn", "role", "text")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an optional system turn and complete exchanges.

    Returns one row per conversation, or one per ``segment`` for conversations larger than ``segment_bytes``;
    ``is_whole`` distinguishes the two. Summing the counts and concatenating the sequences in segment order gives the
    same result for any segment size.

    - ``blank``, ``duplicate`` and ``truncated`` count turns by the first check they fail: whitespace only, same role
      and text as an earlier turn, or no sentence-ending punctuation. Blank and duplicate turns are always deleted.
    - ``gaps`` counts missing turn numbers, or is null on long overflow. ``illegal`` counts role transitions other than
      system to user, user to assistant, or assistant to user. Roles are identified by their first letter.
    - ``audit`` is the edit script with the minimum ``cost``, with ties broken lexicographically, and ``messages`` is
      the result of applying it. An inserted message has a null ``turn`` and an empty ``text``.

    Turns are ordered by number, nulls first, then by role and text. Texts are never truncated. A null text or role is
    treated as empty, null is a valid ``conv_id``, and a repeated row counts as a duplicate. Other columns are
    ignored, and empty input gives empty output.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("weight", F.octet_length("text").cast("long") + TURN_BYTES)
    conv_sizes = rows.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    large_ids, can_broadcast = checkpoint_and_check_size(
        conv_sizes.filter(F.col("weight") > segment_bytes).select("conv_id")
    )
    editor = OutlineEditor(costs)
    if large_ids.isEmpty():
        return _apply_repairs(_build_single_segments(rows), editor)
    small_df, large_df = (
        lookup_join(
            rows, large_ids, "conv_id", how, null_safe=True, small=can_broadcast
        )
        for how in ("anti", "semi")
    )
    return _apply_repairs(
        _build_single_segments(small_df).unionByName(
            _with_boundary_states(_split_into_segments(large_df, segment_bytes), editor)
        ),
        editor,
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per turn, numbered consecutively from 0 across segments.

    ``original_turn`` is null for an inserted turn. A conversation with no remaining messages produces no rows.
    """
    stored_df = store(repaired.select("conv_id", "segment", "messages", "is_whole"))
    join_keys = ["conv_id", "segment"]
    sizes = stored_df.filter(~F.col("is_whole")).select(
        *join_keys, F.array_size("messages").cast("long").alias("n")
    )
    offsets = with_prefix_sums(sizes, ["segment"], ["n"], ["conv_id"]).select(
        *join_keys, "n_before"
    )
    joined_df = lookup_join(stored_df, offsets, join_keys, "left", null_safe=True)
    rows = joined_df.select(
        "conv_id", "n_before", F.posexplode("messages").alias("place", "message")
    )
    turn = (F.zeroifnull("n_before") + F.col("place")).alias("turn")
    return rows.select(
        "conv_id",
        turn,
        "message.role",
        "message.text",
        F.col("message.turn").alias("original_turn"),
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation of bounded size. The windows and the aggregation share one shuffle."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER, "is_repeat")
    context_cols = {
        "place": F.row_number().over(turn_window),
        "previous": F.lag(F.struct("turn", "role")).over(turn_window),
        "segment": F.lit(0).cast("long"),
        "ends": F.lit(True),
    }
    segments = _aggregate_segments(
        rows.repartition("conv_id")
        .withColumn("is_repeat", is_duplicate)
        .withColumns(context_cols)
    )
    return segments.withColumns(
        {"source": F.lit(edits.START), "target": F.lit(edits.FINISHED)}
    )


def _split_into_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Split conversations of any size into segments using a distributed sort. Duplicates are detected by SHA-256."""
    # Identical rows are interchangeable. Breaking ties by source partition lets the sort split a heavily skewed key.
    ordered = Ordered.of(
        rows.withColumn("origin", F.spark_partition_id()),
        [*_TURN_ORDER, "origin"],
        ["conv_id"],
    )
    cumulative_df = (
        ordered.prefix_sums("weight").previous(previous=F.struct("turn", "role")).rows()
    )
    hashed_df = store(
        cumulative_df.withColumnRenamed("weight_before", "place").withColumn(
            "digest", F.sha2("text", 256)
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    offset = F.col("place")
    first_offsets = (
        hashed_df.groupBy(dedup_keys)
        .agg(F.min(offset).alias("first_place"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    context_cols = {
        "is_repeat": offset > F.coalesce("first_place", offset),
        "segment": truncating_div(offset, segment_bytes),
        "ends": offset + F.col("weight") == F.col("weight_total"),
    }
    return _aggregate_segments(
        lookup_join(
            hashed_df,
            first_offsets,
            dedup_keys,
            "left",
            null_safe=True,
            spread_by="place",
        ).withColumns(context_cols)
    )


def _aggregate_segments(rows: DataFrame) -> DataFrame:
    """Collect each segment's ``turns``, count its faults, and encode its ``outline`` with one symbol per turn."""
    last_char, fault = F.col("ending"), F.col("fault")
    classified_df = rows.withColumn(
        "ending", F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    ).withColumn(
        "fault",
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*SENTENCE_ENDS), "truncated"),
    )
    speaker = F.when(
        _role_initial("role").isin(*edits.SPEAKERS), _role_initial("role")
    ).otherwise(edits.OTHER)
    symbol = (
        F.when(fault.isNull(), speaker)
        .when(fault == "truncated", F.upper(speaker))
        .otherwise(edits.UNUSABLE)
    )
    span = F.try_subtract(F.max("turn"), F.least(F.min("previous.turn"), F.min("turn")))
    gaps = F.when(
        F.count("turn") > 0, span - F.count_if(F.col("turn") > F.col("previous.turn"))
    ).otherwise(0)
    segments = classified_df.groupBy("conv_id", "segment").agg(
        gaps.alias("gaps"),
        *(
            F.count_if(fault == name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ),
        F.count_if(
            ~F.concat(_role_initial("previous.role"), _role_initial("role")).isin(
                "su", "ua", "au"
            )
        ).alias("illegal"),
        collect_in_order(F.struct(*_TURN_ORDER, symbol.alias("symbol")), "place").alias(
            "turns"
        ),
        F.when(F.bool_or("ends"), edits.END).otherwise("").alias("end"),
    )
    return segments.withColumn(
        "outline", F.concat(F.array_join("turns.symbol", ""), "end")
    ).drop("end")


def _with_boundary_states(segments: DataFrame, editor: OutlineEditor) -> DataFrame:
    """Add each segment's entry state ``source`` and exit state ``target`` on the minimum-cost repair path."""

    @F.arrow_udf("array<array<bigint>>")
    def compute_crossings(outlines: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(editor.crossings), outlines.to_pylist()),
            pa.list_(pa.list_(pa.int64())),
        )

    @F.arrow_udf("array<array<int>>")
    def find_best_routes(conversations: pa.Array) -> pa.Array:
        return pa.array(
            map(best_route, conversations.to_pylist()), pa.list_(pa.list_(pa.int32()))
        )

    stored_df = store(segments)
    parts = collect_in_order(F.struct("segment", "crossings"), "segment").alias("parts")
    summaries = (
        stored_df.withColumn("crossings", compute_crossings("outline"))
        .groupBy("conv_id")
        .agg(parts)
    )
    routes = summaries.select(
        "conv_id",
        F.col("parts.segment"),
        find_best_routes("parts.crossings").alias("states"),
    )
    states = routes.select(
        "conv_id", F.inline(F.arrays_zip("segment", "states"))
    ).select(
        "conv_id",
        "segment",
        F.col("states")[0].alias("source"),
        F.col("states")[1].alias("target"),
    )
    return lookup_join(stored_df, states, ["conv_id", "segment"], null_safe=True)


def _apply_repairs(segments: DataFrame, editor: OutlineEditor) -> DataFrame:
    @F.arrow_udf(
        "cost bigint, audit string, picks array<struct<place int, role string>>"
    )
    def repair_outlines(
        outlines: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        picks_type = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
        repairs = map(
            cache(editor.repair),
            outlines.to_pylist(),
            sources.to_pylist(),
            targets.to_pylist(),
        )
        return pa.array(
            repairs,
            pa.struct({"cost": pa.int64(), "audit": pa.string(), "picks": picks_type}),
        )

    def build_message(pick: Column) -> Column:
        original = F.get("turns", pick["place"])
        return F.struct(
            original["turn"].alias("turn"),
            F.coalesce(pick["role"], original["role"]).alias("role"),
            F.coalesce(original["text"], F.lit("")).alias("text"),
        )

    return segments.withColumn(
        "repair", repair_outlines("outline", "source", "target")
    ).select(
        *segments.drop("turns", "outline", "source", "target").columns,
        "repair.cost",
        "repair.audit",
        F.transform("repair.picks", build_message).alias("messages"),
        ((F.col("segment") == 0) & (F.col("target") == edits.FINISHED)).alias(
            "is_whole"
        ),
    )


def _role_initial(role_col: str) -> Column:
    return F.left(role_col, F.lit(1))
