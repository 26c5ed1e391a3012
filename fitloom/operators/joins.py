"""Joins against lookup tables with one row per key, safe for any table size and any key skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from fitloom.functions.arrays import constant_array
from fitloom.session import get_shuffle_partitions
from fitloom.storage import materialize, store

BROADCAST_LIMIT_CONF_KEY = "spark.fitloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
# Once this many of the most frequent keys are salted, no other key can hold more than 0.1% of the rows.
MAX_HOT_KEYS = 1000
SALT_BUCKETS_PER_PARTITION = 4
# A hash table of short keys takes several times their raw size, and a job may hold several on the driver at once.
FREQUENT_KEYS_BROADCAST_FRACTION = 1 / 8


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys, which have more rows than an average shuffle partition, and their salt bucket counts.

    Compute them once per fact table and pass them to every :func:`lookup_join` of that table.
    """

    _digest: Column
    _lanes: Mapping[int, int]

    @classmethod
    def of(
        cls, facts: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "HotKeys":
        """Detect the hot keys in ``facts``. For pre-aggregated input, pass the count column as ``weight``."""
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(facts.schema.toNullable()[key].dataType)
                for key in keys
            )
        )
        counts = facts.groupBy(key_hash.alias("digest")).agg(
            F.sum(weight or F.lit(1)).alias("n")
        )
        sorted_counts = counts.union(
            counts.agg(F.sum("n")).select(F.lit(None), "*")
        ).orderBy(F.desc("n"))
        top_counts = dict(sorted_counts.take(MAX_HOT_KEYS + 1))
        rows_per_partition = max(
            (top_counts.pop(None) or 0) / get_shuffle_partitions(facts), 1
        )
        skew_factors = {
            key: count / rows_per_partition
            for key, count in top_counts.items()
            if count > rows_per_partition
        }
        return cls(
            key_hash,
            {
                key: math.ceil(SALT_BUCKETS_PER_PARTITION * skew)
                for key, skew in skew_factors.items()
            },
        )

    def lanes(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self._lanes:
            return F.lit(1)
        position = F.array_position(
            constant_array(self._lanes.keys(), LongType()), self._digest
        ).cast("int")
        n_buckets = F.element_at(
            constant_array(self._lanes.values(), IntegerType()), position
        )
        return F.when(self._digest.isin(list(self._lanes)), n_buckets).otherwise(1)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of ``df``."""
    return F.lit(
        sum(
            _estimate_value_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        )
    )


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the session's maximum size in bytes for broadcasting a lookup table."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and return it with a flag indicating whether it fits within the broadcast limit."""
    checkpointed = materialize(df)
    # An Observation would avoid this extra job, but in Spark 4.1 it leaves the session's MLlib models unserialisable.
    return checkpointed, (
        checkpointed.agg(F.sum(estimate_row_bytes(checkpointed))).collect()[0][0] or 0
    ) <= get_broadcast_limit(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    small: bool | None = None,
    hot: HotKeys | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key. ``how`` is ``inner`` or any left join type.

    The lookup is broadcast if its estimated size is within the limit. Otherwise both sides are shuffled and ``hot``
    keys are salted, using the ``spread_by`` column if given or else the source partition ID. Pass ``small`` to skip
    the size check if :func:`checkpoint_and_check_size` has already run or the size is bounded by construction. With
    ``null_safe``, null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if small is None:
        lookup, small = checkpoint_and_check_size(lookup)
    if small:
        lookup = F.broadcast(lookup)
    else:
        facts, lookup = _add_salt(
            facts, lookup, hot or HotKeys.of(facts, keys), spread_by
        )
        keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equals = F.equal_null if null_safe else lambda left, right: left == right
    condition = [equals(F.col(key), F.col(key_aliases[key])) for key in keys]
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        "_salt", *key_aliases.values()
    )


def long_tail_join(
    facts: DataFrame, lookup: DataFrame, on: str, rarity_col: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup_join` where a few keys, such as common words, cover most rows.

    The lookup has one row per key and a numeric ``rarity_col`` that is low for frequent keys. Regardless of its size,
    only a bounded number of the most frequent keys are broadcast, and only rows with the remaining keys are shuffled.
    """
    lookup, budget_bytes = (
        materialize(lookup),
        get_broadcast_limit(lookup) * FREQUENT_KEYS_BROADCAST_FRACTION,
    )
    n_bytes = lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0
    if n_bytes <= budget_bytes or budget_bytes <= 0:
        return lookup_join(facts, lookup, on, how, small=n_bytes <= budget_bytes)
    (cutoff,) = lookup.agg(
        F.percentile_approx(rarity_col, budget_bytes / n_bytes)
    ).first()
    frequent_lookup, small = checkpoint_and_check_size(
        lookup.filter(F.col(rarity_col) < cutoff)
    )
    joined = store(lookup_join(facts, frequent_lookup, on, "left", small=small))
    is_frequent = F.col(rarity_col).isNotNull()
    unmatched = joined.filter(~is_frequent).drop(*lookup.drop(on).columns)
    return joined.filter(is_frequent).unionByName(
        lookup_join(unmatched, lookup, on, how, small=False)
    )


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Left join ``facts`` to ``lookup`` and fill nulls with ``defaults``."""
    joined = lookup_join(facts, lookup, on, "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def semi_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``facts`` whose join key exists in ``lookup``."""
    return lookup_join(facts, lookup.select(on).distinct(), on, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str] = (),
    *,
    is_saved: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to every row, or table-level aggregates if ``by`` is empty.

    This is equivalent to a window over the whole group, but avoids moving each group into a single task. The input
    is read twice, so it is checkpointed first unless ``is_saved`` indicates that it is already cheap to read.
    """
    source_df = df if is_saved else materialize(df)
    agg_df = source_df.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    if by:
        return lookup_join(source_df, agg_df, by, null_safe=True)
    agg_row = agg_df.first()
    return source_df.withColumns(
        {
            field.name: F.lit(agg_row[field.name]).cast(field.dataType)
            for field in agg_df.schema
        }
    )


def _add_salt(
    facts: DataFrame, lookup: DataFrame, hot: HotKeys, spread_by: str | None
) -> tuple[DataFrame, DataFrame]:
    n_buckets = hot.lanes()
    return (
        facts.withColumn(
            "_salt",
            F.pmod(
                F.hash(spread_by) if spread_by else F.spark_partition_id(), n_buckets
            ),
        ),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))).hint(
            "merge"
        ),
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(dtype, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            16,
        )
    if isinstance(dtype, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(dtype.valueType)
        )
    if isinstance(dtype, UserDefinedType):
        return _estimate_value_bytes(F.unwrap_udt(value), dtype.sqlType())
    if not isinstance(dtype, ArrayType):
        return 8
    if isinstance(dtype.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("long") * 8
    else:
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + 24
