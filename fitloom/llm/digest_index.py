"""An index of the distinct digests in a corpus, stored as a sharded minimal perfect hash table."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.perfect_hash import NO_SLOT, PerfectHash
from fitloom.llm.text_arrays import run_bounds, string_buffers
from fitloom.operators.joins import HotKeys
from fitloom.session import get_shuffle_partitions
from fitloom.storage import store

DIGEST_WORDS = 4
# At 40 bytes per slot, each shard is a row of about 4 MB.
SLOTS_PER_SHARD = 100_000
MIN_SHARDS_PER_TASK = 4
SHARD_SCHEMA = (
    "shard int, n_shards int, levels array<binary>, digests binary, winners binary"
)
LOOKUP_SCHEMA = "doc_id bigint, digest binary, winner bigint"


@dataclass(frozen=True)
class DigestIndex:
    """One row per shard, holding the perfect hash levels and each slot's full digest and canonical document id."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, digests: DataFrame, path: str | None = None) -> "DigestIndex":
        """Index rows of ``doc_id`` and a 32-byte ``digest`` into a new table, keeping the largest id per digest."""
        n_partitions = get_shuffle_partitions(digests)
        n_shards = max(
            MIN_SHARDS_PER_TASK * n_partitions,
            math.ceil(digests.count() / SLOTS_PER_SHARD),
        )
        canonical_df = digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
        sharded_df = canonical_df.withColumns(
            {"shard": _shard_id(n_shards), "n_shards": F.lit(n_shards)}
        )
        return cls(
            store(
                sharded_df.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA),
                path,
            ),
            n_shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by :meth:`build`."""
        shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        first_row = shards.select("n_shards").first()
        return cls(shards, first_row.n_shards if first_row else 1)

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``digest`` and ``winner``: the canonical id, or null if not in the index.

        Each shard is sorted ahead of its probe rows, so they can be streamed against it. Hot shards are salted and
        replicated once per salt value (``lane``), so that duplicates of one text are spread across tasks.
        """
        probes = digests.select(
            "doc_id", "digest", _shard_id(self.n_shards).alias("shard")
        )
        n_salts = HotKeys.of(probes, ["shard"]).lanes()
        salted_probes = probes.withColumn("lane", F.pmod(F.hash("doc_id"), n_salts))
        replicated_shards = self.shards.drop("n_shards").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        combined_df = replicated_shards.unionByName(
            salted_probes, allowMissingColumns=True
        ).repartition("shard", "lane")
        sorted_df = combined_df.sortWithinPartitions("shard", F.col("levels").isNull())
        return sorted_df.mapInArrow(_lookup_batches, LOOKUP_SCHEMA)


class _Shard:
    def __init__(self, row: dict):
        self.number = row["shard"]
        self._hash = PerfectHash(row["levels"])
        self._digests = np.frombuffer(row["digests"], "<u8").reshape(-1, DIGEST_WORDS)
        self._winners = np.frombuffer(row["winners"], "<i8")

    def winners(self, keys: np.ndarray) -> pa.Array:
        slots = self._hash.slots(keys)
        is_member = (slots != NO_SLOT) & (self._digests[slots] == keys).all(axis=1)
        return pa.array(self._winners[slots], mask=~is_member)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), n_shards).cast("int")


def _keys(digests: pa.Array) -> np.ndarray:
    return (
        string_buffers(digests.cast(pa.binary()))[0]
        .view("<u8")
        .reshape(len(digests), DIGEST_WORDS)
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _keys(rows["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    slot_data = {
        "digests": keys[slot_order].tobytes(),
        "winners": rows["winner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    shard = rows.select(["shard", "n_shards"]).slice(0, 1)
    for name, value in {"levels": perfect_hash.levels, **slot_data}.items():
        shard = shard.append_column(name, pa.array([value]))
    return shard


def _lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_shard_row = batch["levels"].is_valid().to_numpy(zero_copy_only=False)
        bounds = run_bounds(shard_ids, is_shard_row)
        for start, end in zip(bounds, bounds[1:]):
            if is_shard_row[start]:
                shard = _Shard(batch.slice(start, 1).to_pylist()[0])
                continue
            rows = batch[start:end].select(["doc_id", "digest"])
            has_shard = shard is not None and shard.number == shard_ids[start]
            canonical_ids = (
                shard.winners(_keys(rows["digest"]))
                if has_shard
                else pa.nulls(len(rows), pa.int64())
            )
            yield rows.append_column("winner", canonical_ids)
