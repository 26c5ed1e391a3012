import pickle

import numpy as np
import pyarrow as pa
import pytest

from fitloom.parcels import CachedMessages, pack


def test_large_cached_messages_are_shuffled_in_chunks_and_reassembled(spark):
    def make_vector(seed):
        return np.random.default_rng(seed).random(30_000)

    def build_messages(batches):
        return (
            (seed % 2, 0, make_vector(seed))
            for batch in batches
            for seed in batch["id"].to_pylist()
        )

    def compute_dot_products(incoming_vectors, cached_vectors):
        return (
            pa.table({"product": [vector @ other for other in incoming_vectors]})
            for vector in cached_vectors
        )

    with CachedMessages(pack(spark.range(0, 6, 1, 2), build_messages), 2) as cached:
        assert cached._kept.map(lambda item: len(pickle.dumps(item))).max() < 70_000
        result = cached.meet(
            pack(spark.range(6, 10, 1, 2), build_messages),
            compute_dot_products,
            "product double",
        )
        expected = sorted(
            make_vector(a) @ make_vector(b)
            for a in range(6)
            for b in range(6, 10)
            if a % 2 == b % 2
        )
        assert sorted(row.product for row in result.collect()) == pytest.approx(
            expected, rel=1e-12
        )
