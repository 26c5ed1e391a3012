"""A counting Bloom filter, stored as a DataFrame, that identifies fingerprints guaranteed to be unique.

A fingerprint increments one counter in each quarter of a 64-counter block. Counters saturate at two, so a block is two
64-bit masks: counters that reached one, and counters that reached two. Each task sketches its own rows, and the
sketches are then merged per shard. The filter scales with the row count and never has to fit on a single machine.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import map_batches
from fitloom.llm.buckets import (
    compute_num_buckets,
    gather_from_buckets,
    map_groups,
    scatter_to_buckets,
)
from fitloom.llm.text_arrays import positions_in_group, run_bounds
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size

BLOCK_COUNTERS, QUARTER_COUNTERS = 64, 16
_QUARTER_OFFSETS = range(0, BLOCK_COUNTERS, QUARTER_COUNTERS)


@dataclass(frozen=True)
class CountingBloom:
    """The merged sketch: each ``block`` that may contain a duplicate, with its saturated counters in ``twice``."""

    blocks: DataFrame
    n_blocks: int
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, counters_per_row: float = 16) -> "CountingBloom":
        """Build a filter on the long ``fingerprint`` column. The false positive rate is 0.6% at 16 counters per row."""
        n_rows = rows.count()
        n_blocks = max(math.ceil(n_rows * counters_per_row / BLOCK_COUNTERS), 1)
        n_shards = compute_num_buckets(rows, n_rows)

        def build_sketch(batch: pa.RecordBatch) -> list:
            blocks, masks = (column.to_numpy() for column in batch.columns)
            sketch = merge_block_counters(blocks, masks, np.zeros_like(masks))
            return scatter_to_buckets(sketch[0] % n_shards, *sketch)

        def merge_sketches(partials: pa.Table) -> list:
            blocks, _, twice = merge_block_counters(
                *(
                    gather_from_buckets(partials[name], np.int64)[0]
                    for name in ("blocks", "once", "twice")
                )
            )
            may_have_duplicate = (
                twice.view(np.uint16).reshape(-1, len(_QUARTER_OFFSETS)).all(axis=1)
            )
            return [blocks[may_have_duplicate], twice[may_have_duplicate]]

        masks_df = rows.select(
            _block_index(n_blocks).alias("block"), _counter_mask().alias("raised")
        )
        sketches = map_batches(
            masks_df,
            build_sketch,
            "shard int, blocks binary, once binary, twice binary",
        )
        merged_df, is_small = checkpoint_and_check_size(
            map_groups(sketches, "shard", merge_sketches, "block bigint, twice bigint")
        )
        return cls(merged_df, n_blocks, is_small)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``may_repeat`` column, which is false only if the ``fingerprint`` was counted at most once."""
        keyed_df = rows.withColumn("block", _block_index(self.n_blocks))
        joined_df = lookup_join(
            keyed_df, self.blocks, "block", "left", small=self.is_small
        )
        may_repeat = (
            F.col("twice").bitwiseAND(_counter_mask()).eqNullSafe(_counter_mask())
        )
        return joined_df.select(*rows.columns, may_repeat.alias("may_repeat"))


def merge_block_counters(
    blocks: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge counters with the same block index by pairwise saturating addition, returning one entry per block."""
    order = np.argsort(blocks)
    blocks = blocks[order]
    once = once[order]
    twice = twice[order]
    while (is_odd := positions_in_group(run_bounds(blocks)) % 2 == 1).any():
        odd_idx = np.flatnonzero(is_odd)
        twice[odd_idx - 1] |= twice[odd_idx] | once[odd_idx - 1] & once[odd_idx]
        once[odd_idx - 1] |= once[odd_idx]
        blocks = blocks[~is_odd]
        once = once[~is_odd]
        twice = twice[~is_odd]
    return blocks, once, twice


def _block_index(n_blocks: int) -> Column:
    return F.pmod("fingerprint", F.lit(n_blocks).cast("long"))


def _counter_mask() -> Column:
    """Return a 64-bit mask of the fingerprint's counters within its block."""
    hash_bits = F.xxhash64("fingerprint")
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(hash_bits, offset).bitwiseAND(QUARTER_COUNTERS - 1).cast("int")
        + offset
        for offset in _QUARTER_OFFSETS
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in positions),
    )
